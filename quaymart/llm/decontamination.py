"""Detect benchmark contamination in training documents and remove the affected spans or documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. The corpus is scanned without
a shuffle, and every hash match is verified word by word.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.llm.batches import make_arrow_udf, prevent_inlining
from quaymart.llm.frames import AliasedFrame, concat_bytes, bind_once, utf8_bytes
from quaymart.llm.window_set import HITS_SCHEMA, SPANS_SCHEMA, WindowSet
from quaymart.operators.joins import look_up
from quaymart.storage.scratch import materialize

# The hash set for this much benchmark text uses about 200 MB.
MAX_BLOCK_BYTES = 16 * 1024 * 1024


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to every document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each
    ``benchmark`` item (item_id, text) yields sliding windows of ``window`` words; a shorter item is
    a single window. A document word is matched if it lies within an occurrence of any window.
    ``spans`` holds the runs of matched words with their UTF-8 byte ranges, and ``item_ids`` the
    distinct matched item ids, as sorted strings. A document is contaminated if it has at least one
    match and at least ``percent`` percent of its words are matched.

    Null and empty texts have no words in either input. An item with a null id still matches but is
    omitted from ``item_ids``. Rows are evaluated independently, including duplicates, and result
    columns overwrite existing columns of the same name. An empty benchmark matches nothing.

    A benchmark larger than ``MAX_BLOCK_BYTES`` is broadcast in blocks, with one corpus scan per block.
    """
    spark = documents.sparkSession
    aliased = AliasedFrame(documents, text=prevent_inlining(utf8_bytes("text")))
    rows = aliased.rows.withColumn(
        "earlier",
        F.lit(None).cast(f"struct<spans: {SPANS_SCHEMA}, item_ids: array<string>>"),
    )
    *earlier_blocks, last_block = _split_benchmark(benchmark)
    if earlier_blocks:
        with_digest = rows.withColumn("digest", F.sha2("text", 256))
        rows = look_up(
            with_digest.drop("earlier"),
            {"digest": _materialize_hits(with_digest, earlier_blocks, window)},
        )
    scan_udf = make_arrow_udf(
        spark, partial(_scan_texts, _broadcast_windows(last_block, window)), HITS_SCHEMA
    )
    hits = F.col("hits")
    return aliased.restore(
        rows.withColumn("hits", scan_udf("text", "earlier.spans")),
        n_words=hits.n_words,
        n_hit=hits.n_hit,
        item_ids=F.sort_array(
            F.array_compact(
                F.array_union(hits.item_ids, F.coalesce("earlier.item_ids", F.array()))
            )
        ),
        spans=hits.spans,
        contaminated=(hits.n_hit > 0) & (100 * hits.n_hit >= percent * hits.n_words),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the rest unchanged."""
    aliased = AliasedFrame(documents, text=F.col("text"))
    return aliased.restore(
        find_contamination(aliased.rows, benchmark, window, percent).filter(
            "NOT contaminated"
        )
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Return all documents with the matched spans removed from ``text``. A null text stays null."""
    aliased = AliasedFrame(documents, text=F.col("text"))

    def remove_spans(data: Column) -> Column:
        starts = F.array_prepend(F.col("spans.end_byte"), F.lit(0).cast("bigint"))
        ends = F.array_append(
            F.col("spans.start_byte"), F.octet_length(data).cast("bigint")
        )
        return concat_bytes(
            F.zip_with(
                starts,
                ends,
                lambda start, end: F.substring(data, start + 1, end - start),
            )
        )

    clean_text = F.when(
        F.col("n_hit") > 0, bind_once(utf8_bytes("text"), remove_spans).cast("string")
    ).otherwise(F.col("text"))
    return aliased.restore(
        find_contamination(aliased.rows, benchmark, window), text=clean_text
    )


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Hash-partition the distinct items into blocks of at most ``MAX_BLOCK_BYTES``, excluding each block's largest item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8_bytes("text").alias("text")
    ).distinct()
    item_bytes = F.octet_length("text") + F.octet_length(utf8_bytes("item_id")) + 8
    n_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        largest_block_bytes = block_sizes.agg(F.max("bytes")).first()[0] or 0
        if largest_block_bytes <= MAX_BLOCK_BYTES:
            return [items.filter(block_id == i) for i in range(n_blocks)]
        n_blocks = math.ceil(n_blocks * largest_block_bytes / MAX_BLOCK_BYTES)


def _broadcast_windows(block: DataFrame, window: int) -> Broadcast:
    item_ids, texts = (column.combine_chunks() for column in block.toArrow().columns)
    return block.sparkSession.sparkContext.broadcast(
        vars(WindowSet.of(item_ids, texts, window))
    )


def _scan_texts(
    windows: Broadcast, texts: pa.Array, earlier_spans: pa.Array
) -> pa.Array:
    return WindowSet(**windows.value).scan(texts, earlier_spans)


def _materialize_hits(
    rows: DataFrame, blocks: list[DataFrame], window: int
) -> DataFrame:
    """Return one row per text ``digest`` with matches in ``blocks``, with its spans and item ids in ``earlier``."""
    block_hits = []
    for block in blocks:
        windows = _broadcast_windows(block, window)
        hits = make_arrow_udf(
            rows.sparkSession, partial(_scan_texts, windows), HITS_SCHEMA
        )("text", "earlier.spans")
        matched = rows.select("digest", hits.alias("hits")).filter("hits.n_hit > 0")
        block_hits.append(materialize(matched.distinct()))
        windows.destroy()
    agg_exprs = (
        F.flatten(F.collect_list(f"hits.{name}")).alias(name)
        for name in ("spans", "item_ids")
    )
    return (
        reduce(DataFrame.union, block_hits)
        .groupBy("digest")
        .agg(F.struct(*agg_exprs).alias("earlier"))
    )
