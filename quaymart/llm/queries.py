"""Queries that run each operator on a full corpus table and return results compact enough to audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.llm.decontamination import find_contamination
from quaymart.llm.frames import utf8_bytes
from quaymart.llm.line_chunks import remove_repeated_chunks
from quaymart.llm.minhash.classes import cluster_near_duplicates
from quaymart.llm.minhash.settings import SimilarityConfig
from quaymart.llm.pages.extraction import with_main_text
from quaymart.llm.pages.url_rules import evaluate_url_rules
from quaymart.llm.quality import evaluate_quality
from quaymart.llm.sharding import shuffle_into_shards
from quaymart.llm.tokens.codec import decode, encode, pack_token_ids
from quaymart.llm.tokens.vocabulary import Vocabulary
from quaymart.operators.sizes import repartition_if_needed
from quaymart.storage.folders import Folder

NUM_SHARDS = 24
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow') AS rules(host, path, verdict)
"""


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(Folder(spark, location).table(name).path)


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Cluster documents that share 85% of their three-word shingles, and flag the one kept per cluster."""
    documents = repartition_if_needed(
        read_table(spark, location, "documents"), "doc_id"
    )
    return cluster_near_duplicates(
        documents, SimilarityConfig(shingle_words=3, percent=85)
    )


def shuffled_shards(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's shard, slot, size and text checksum after a uniform shuffle."""
    sharded = shuffle_into_shards(
        read_table(spark, location, "documents"), NUM_SHARDS, stored=True
    )
    return sharded.select(
        "doc_id",
        (F.octet_length(utf8_bytes("text")).cast("bigint") + 8).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def contamination(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    documents = repartition_if_needed(
        read_table(spark, location, "documents"), "doc_id"
    )
    return find_contamination(
        documents, read_table(spark, location, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_round_trip(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded bytes."""
    vocabulary = Vocabulary.read(RANK_FILE, tokenizer_dir)
    ids = F.col("token_ids")
    return encode(
        repartition_if_needed(read_table(spark, location, "documents"), "doc_id"),
        vocabulary,
    ).select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(pack_token_ids(ids), 256).alias("ids_sha256"),
        F.sha2(decode(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the robust outlier check."""
    evaluated = evaluate_quality(
        repartition_if_needed(read_table(spark, location, "documents"), "doc_id")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.round("distance", 3).alias("distance"),
    )


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = with_main_text(
        repartition_if_needed(read_table(spark, location, "pages"), "page_id")
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Evaluate each page's URL against ``URL_RULES``."""
    urls = read_table(spark, location, "pages").select("page_id", "url")
    return evaluate_url_rules(urls, spark.sql(URL_RULES)).drop("url")


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus, and report the removals per document."""
    documents = repartition_if_needed(
        read_table(spark, location, "documents"), "doc_id"
    ).select("doc_id", "text")
    return remove_repeated_chunks(documents)
