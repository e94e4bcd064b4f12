"""Encodes and decodes whole corpora.

Distinct words are counted and encoded once, using the BPE encoder in ``merging``. Texts are then
tokenized by lookup within each partition, so neither texts nor word occurrences are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.llm.batches import make_arrow_udf, map_batches, prevent_inlining
from quaymart.llm.frames import AliasedFrame
from quaymart.llm.tokens.lexicon import (
    PAGE_BITS,
    SEGMENTS_SCHEMA,
    Lexicon,
    count_words,
    join_pieces,
    pack_ids,
    pack_page,
    page_numbers,
)
from quaymart.llm.tokens.merging import with_encoder
from quaymart.llm.tokens.vocabulary import Vocabulary
from quaymart.storage.folders import OwnedFolder
from quaymart.storage.scratch import Scratch, get_shared_folder

MAX_LEXICON_BYTES = 64 * 1024 * 1024
_LEXICON_BYTES_PER_TASK = 1024 * 1024


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_lexicon_bytes: int = MAX_LEXICON_BYTES,
) -> DataFrame:
    """Add ``token_ids``, the encoding of each document's full ``text``, without special tokens.

    The most frequent words are cached on every executor, up to ``max_lexicon_bytes`` assuming the worst
    case of one ID per byte. Rarer words are encoded inline, so the limit never affects the result.

    Null or empty text yields no IDs, and invalid UTF-8 is treated as U+FFFD. Rows are encoded
    independently, including duplicates, and an existing ``token_ids`` column is overwritten.
    """
    spark = documents.sparkSession
    aliased = AliasedFrame(
        documents,
        text=prevent_inlining(
            F.make_valid_utf8(F.coalesce("text", F.lit(""))).cast("binary")
        ),
    )
    lexicon = _build_lexicon(aliased.rows.select("text"), vocabulary, max_lexicon_bytes)
    segmented = aliased.rows.withColumn(
        "stretches", make_arrow_udf(spark, lexicon.stretches, SEGMENTS_SCHEMA)("text")
    )
    return aliased.restore(
        segmented,
        token_ids=prevent_inlining(with_encoder(vocabulary, _encode_remaining_words)),
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to bytes. Null input yields null, and unknown IDs decode to U+FFFD."""
    pieces = pa.array([*vocabulary.pieces, "\ufffd".encode()], pa.large_binary())
    return make_arrow_udf(
        SparkSession.active(), partial(join_pieces, pieces), "binary"
    )(token_ids)


def pack_token_ids(token_ids: Column) -> Column:
    """Pack an array of token IDs as little-endian uint32 values, the format that training code memory-maps."""
    return make_arrow_udf(SparkSession.active(), pack_ids, "binary")(token_ids)


def _encode_remaining_words(encode_word: Callable[[Column], Column]) -> Column:
    pairs = F.transform(
        "stretches",
        lambda segment: F.array(segment.ids, encode_word(segment.then_word)),
    )
    return F.flatten(F.flatten(pairs))


def _build_lexicon(texts: DataFrame, vocabulary: Vocabulary, max_bytes: int) -> Lexicon:
    spark = texts.sparkSession
    counts = map_batches(texts, count_words, "word binary, count bigint").groupBy(
        "word"
    )
    with Scratch(spark) as scratch:
        # Bucket words into four tiers per doubling in frequency, which gives at most 256 tiers.
        words = scratch.save(
            counts.agg(
                F.floor(4 * F.log2(F.sum("count"))).cast("smallint").alias("tier")
            )
        )
        tier_sizes = sorted(
            words.groupBy("tier").agg(F.sum(16 + 5 * F.octet_length("word"))).collect(),
            reverse=True,
        )
        cumulative_sizes = [
            total
            for total in accumulate(size for _, size in tier_sizes)
            if total <= max_bytes
        ]
        num_partitions = min(
            math.ceil(max(cumulative_sizes, default=1) / _LEXICON_BYTES_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
        # Materialize first: a plan with a shuffle is rendered again after each stage, including the literal rank map.
        is_frequent = F.col("tier").isin(
            [tier for tier, _ in tier_sizes[: len(cumulative_sizes)]]
        )
        frequent_words = scratch.save(
            words.filter(is_frequent).select("word").repartition(num_partitions)
        )
        ids = with_encoder(vocabulary, lambda encode_word: encode_word(F.col("word")))
        return _publish_lexicon(scratch.save(frequent_words.withColumn("ids", ids)))


def _publish_lexicon(entries: DataFrame) -> Lexicon:
    """Write one file per page to the shared folder and distribute them to all executors, including any added later."""
    spark = entries.sparkSession
    numbered = entries.withColumn(
        "number", make_arrow_udf(spark, page_numbers, "int")("word")
    )
    pages = map_batches(
        numbered.repartitionById(2**PAGE_BITS, "number").drop("number"),
        pack_page,
        "page binary",
    )
    folder = OwnedFolder(get_shared_folder(spark), "lexicon")
    folder.remove_at_exit()
    path = (folder / "pages").path
    # The text writer writes bytes unchanged. Its trailing newline falls after the end of the Arrow stream.
    pages.select(F.col("page").cast("string")).write.text(path, compression="none")
    files = spark.read.text(path).inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)
    return Lexicon([file.rpartition("/")[2] for file in files])
