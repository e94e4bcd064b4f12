"""Pipeline that converts the documents in a corpus directory into token IDs for training.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Every
stage except the last preserves its input columns. See each stage's operator for how it handles
null, empty and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.llm.decontamination import drop_contaminated
from quaymart.llm.frames import utf8_bytes
from quaymart.llm.line_chunks import drop_repeated_chunks
from quaymart.llm.minhash.classes import drop_near_duplicates
from quaymart.llm.quality import drop_low_quality
from quaymart.llm.queries import RANK_FILE, read_table
from quaymart.llm.tokens.codec import decode, encode
from quaymart.llm.tokens.vocabulary import Vocabulary
from quaymart.operators.sizes import repartition_if_needed
from quaymart.storage.scratch import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents left empty as a result."""
    deduped_df = drop_repeated_chunks(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap in five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, and add a token count and a round-trip decoding check."""
    vocabulary = Vocabulary.read(RANK_FILE)
    token_ids = F.col("token_ids")
    checks = {
        "n_tokens": F.size(token_ids).cast("bigint"),
        "decodes_to_text": decode(token_ids, vocabulary) == utf8_bytes("text"),
    }
    return encode(docs, vocabulary).withColumns(checks).drop("text")


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages. Each intermediate result is materialized in shared storage until the next one replaces it."""
    docs = repartition_if_needed(read_table(spark, sf_dir, "documents"), "doc_id")
    previous_scratch = Scratch(spark)
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    for _, stage in filter_stages:
        current_scratch = Scratch.lasting(spark)
        with previous_scratch:
            docs = current_scratch.save(stage(spark, docs, sf_dir))
        previous_scratch = current_scratch
    return final_stage(spark, docs, sf_dir)
