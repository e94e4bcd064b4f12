"""Deduplicate runs of lines across a corpus, keeping the first occurrence of each.

Texts are split by content-defined chunking, with boundaries at the local minima of a rolling hash
over their line hashes. A boundary depends only on nearby lines, so a passage is chunked the same way
wherever it appears, and a changed line affects only the surrounding chunks. Short passages and the
edges of long ones rarely fill a chunk, so each pair of adjacent lines is also used as an anchor.
Candidate chunks and anchors are found by hash and verified byte for byte. Overlapping or adjacent
duplicates are then merged to recover the full repeated run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymart.llm.frames import (
    MAX_BROADCAST_BYTES,
    AliasedFrame,
    bind_once,
    split_by_bitmap_filter,
)
from quaymart.operators.joins import look_up
from quaymart.storage.scratch import Scratch, materialize

# "version" is a hash of the text, which distinguishes rows that share a doc_id.
_DOCUMENT_KEY = ["doc_id", "version"]


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking of lines.

    The rolling hash covers ``window`` lines, and a boundary is placed where it is the minimum within
    ``reach`` positions on either side. A chunk therefore has more than ``reach`` lines, and
    ``2 * reach + 1`` on average, not counting blank lines. Only multi-line runs of at least
    ``min_bytes`` can be removed.
    """

    window: int = 2
    reach: int = 1
    min_bytes: int = 20

    def __post_init__(self):
        if not 1 <= self.window <= 32 or self.reach < 1:
            raise ValueError(f"out of range: {self}")

    def spans(self, lines: Column) -> Column:
        """Return the chunk and anchor spans as an array of structs.

        Each has its 1-based ``first`` line, its ``length`` in lines, and the ``next`` non-blank line.
        Trailing blank lines are not part of a span, but are removed with it.
        """
        nonblank_or_null = F.transform(
            lines, lambda line, i: F.when(line.rlike(r"\S"), i + 1)
        )

        def build_spans(nonblank: Column) -> Column:
            def unpack_span(packed: Column) -> Column:
                start = (packed % 2**32).cast("int")
                end = start + F.shiftright(packed, 32).cast("int")
                return F.struct(
                    nonblank[start].alias("first"),
                    (nonblank[end - 1] - nonblank[start] + 1).alias("length"),
                    F.coalesce(F.get(nonblank, end), F.size(lines) + 1).alias("next"),
                )

            packed_spans = F.array_union(
                self._chunks(lines, nonblank), self._anchors(lines, nonblank)
            )
            return F.transform(F.array_compact(packed_spans), unpack_span)

        return bind_once(F.array_compact(nonblank_or_null), build_spans)

    def _chunks(self, lines: Column, nonblank: Column) -> Column:
        """Return the packed spans between chunk boundaries, with null for any that are too short to remove."""

        def pack_chunk(start: Column, end: Column) -> Column:
            return self._removable(lines, nonblank, start, end - start)

        hashes = F.transform(
            nonblank, lambda line_number: F.xxhash64(F.element_at(lines, line_number))
        )
        return bind_once(
            bind_once(bind_once(hashes, self._rolled), self._cuts),
            lambda bounds: F.zip_with(
                F.array_prepend(bounds, 0),
                F.array_append(bounds, F.size(nonblank)),
                pack_chunk,
            ),
        )

    def _anchors(self, lines: Column, nonblank: Column) -> Column:
        """Return the shortest removable spans that start and that end at each line, packed, or null if none exists.

        Anchors have two lines unless the lines are very short. The anchors within a removable run cover it fully.
        """
        span_lengths = F.sequence(F.lit(2), F.lit(max(2, self.min_bytes // 2 + 1)))

        def find_shortest_span(start: Callable[[Column], Column]) -> Column:
            def keep_first_match(acc: Column, count: Column) -> Column:
                return F.coalesce(
                    acc, self._removable(lines, nonblank, start(count), count)
                )

            return F.aggregate(
                span_lengths, F.lit(None).cast("bigint"), keep_first_match
            )

        return F.concat(
            F.transform(nonblank, lambda _, i: find_shortest_span(lambda count: i)),
            F.transform(
                nonblank, lambda _, i: find_shortest_span(lambda count: i + 1 - count)
            ),
        )

    def _removable(
        self, lines: Column, nonblank: Column, start: Column, count: Column
    ) -> Column:
        """Pack the span of ``count`` non-blank lines from ``start``, or return null if out of bounds or too short."""
        span_lines = F.slice(
            lines, nonblank[start], nonblank[start + count - 1] - nonblank[start] + 1
        )
        size_bytes = F.aggregate(
            span_lines, F.lit(-1), lambda acc, line: acc + F.octet_length(line) + 1
        )
        is_valid_span = (count > 1) & (start >= 0) & (start + count <= F.size(nonblank))
        return F.when(
            is_valid_span, F.when(size_bytes >= self.min_bytes, _packed(start, count))
        )

    def _rolled(self, hashes: Column) -> Column:
        """Return the Gear hash of the window ending at each line. Each new line shifts older hashes left by one bit."""

        def compute_gear_hash(_: Column, i: Column) -> Column:
            shifted = (
                F.shiftleft(F.coalesce(F.get(hashes, i - lag), F.lit(0)), lag)
                for lag in range(self.window)
            )
            return reduce(lambda acc, x: acc.bitwiseXOR(x), shifted)

        return F.transform(hashes, compute_gear_hash)

    def _cuts(self, gear_hashes: Column) -> Column:
        """Return the chunk boundaries as 0-based indexes of the lines that start a new chunk."""

        def mark_boundary(value: Column, i: Column) -> Column:
            left_min, right_min = (
                F.array_min(F.slice(gear_hashes, start, self.reach))
                for start in (i + 1 - self.reach, i + 2)
            )
            is_interior = (i > self.reach) & (i < F.size(gear_hashes) - self.reach)
            return F.when(
                is_interior, F.when((value < left_min) & (value <= right_min), i)
            )

        return F.array_compact(F.transform(gear_hashes, mark_boundary))


def remove_repeated_chunks(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return all documents with duplicate runs removed from ``text``, adding ``chunks_removed`` and ``lines_removed``.

    Text is split on line feeds. A line is removed if it is part of a removable run that also appears,
    byte for byte, in a document with a lower ``doc_id`` or earlier in the same document without
    overlapping. Each contiguous removed range counts once in ``chunks_removed``. A text with all its
    lines removed becomes empty. Null, empty and single-line texts are unchanged, as are rows with a null
    id. Rows with the same id and text count as one document and get the same result. Existing columns
    with the same names as the output columns are overwritten.
    """
    aliased = AliasedFrame(documents, doc_id=F.col("doc_id"), text=F.col("text"))
    rows = aliased.rows.withColumn("version", F.xxhash64("text"))
    with Scratch(documents.sparkSession) as scratch:
        candidates = scratch.save(_find_candidate_spans(rows, chunking, scratch))
        duplicate_spans = materialize(
            _merge_spans(_find_duplicate_spans(rows, candidates))
        )
    removed = F.coalesce("removed", F.array())
    return aliased.restore(
        _join_span_lists(rows, duplicate_spans, "left"),
        text=F.when(F.col("removed").isNull(), F.col("text")).otherwise(
            bind_once(_split_lines(), _join_remaining_lines)
        ),
        chunks_removed=F.size(removed).cast("bigint"),
        lines_removed=F.aggregate(
            removed, F.lit(0), lambda acc, span: acc + span.next - span.first
        ).cast("bigint"),
    )


def drop_repeated_chunks(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Apply ``remove_repeated_chunks``, drop the documents it makes blank, and return only the input columns."""
    aliased = AliasedFrame(documents, doc_id=F.col("doc_id"), text=F.col("text"))
    cleaned = remove_repeated_chunks(aliased.rows, chunking)
    remaining = cleaned.filter(
        (F.col("chunks_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return aliased.restore(remaining, text=F.col("text"))


def _split_lines() -> Column:
    return F.split("text", "\n")


def _packed(start: Column, count: Column) -> Column:
    """Pack a span of non-blank lines into a bigint: ``array_union`` hashes numbers but is quadratic for structs."""
    return F.shiftleft(count.cast("bigint"), 32) + start


def _span_text(lines: Column, span: Column) -> Column:
    return F.array_join(F.slice(lines, span.first, span.length), "\n")


def _join_span_lists(rows: DataFrame, span_lists: DataFrame, how: str) -> DataFrame:
    """Join each document to its materialized span list.

    If the lists are too large to broadcast, a bitmap filter limits the shuffle to likely matches.
    """
    estimated_bytes = (
        span_lists.agg(
            F.sum(64 + 48 * F.size(span_lists.columns[-1]).cast("bigint"))
        ).first()[0]
        or 0
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(span_lists), _DOCUMENT_KEY, how)
    possible_matches, unmatched = split_by_bitmap_filter(rows, "doc_id", span_lists)
    joined = possible_matches.join(span_lists, _DOCUMENT_KEY, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def _find_candidate_spans(
    rows: DataFrame, chunking: ChunkingConfig, scratch: Scratch
) -> DataFrame:
    """Return each document's ``spans`` whose ``hash`` occurs more than once in the corpus."""

    def hash_spans(lines: Column) -> Column:
        return F.transform(
            chunking.spans(lines),
            lambda span: span.withField("hash", F.xxhash64(_span_text(lines, span))),
        )

    spans = scratch.save(
        rows.filter("doc_id IS NOT NULL").select(
            *_DOCUMENT_KEY, F.inline(bind_once(_split_lines(), hash_spans))
        )
    )
    duplicate_hashes = spans.groupBy("hash").count().filter("count > 1").select("hash")
    span_list = F.collect_set(F.struct("first", "length", "next", "hash")).alias(
        "spans"
    )
    return (
        look_up(spans, {"hash": duplicate_hashes}, "semi")
        .groupBy(*_DOCUMENT_KEY)
        .agg(span_list)
    )


def _find_duplicate_spans(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the spans that start after the first occurrence of the same bytes ends.

    Partial aggregation combines identical spans before the shuffle.
    """

    def add_span_text(lines: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: F.struct(
                span.alias("span"), _span_text(lines, span).alias("bytes")
            ),
        )

    span_texts = _join_span_lists(rows, candidates, "inner").select(
        *_DOCUMENT_KEY, F.inline(bind_once(_split_lines(), add_span_text))
    )
    first_spans = span_texts.groupBy(F.col("bytes").cast("binary")).agg(
        F.min(F.struct(*_DOCUMENT_KEY, "span")).alias("first")
    )
    covered_lines = F.explode(
        F.expr("sequence(span.first, span.first + span.length - 1)")
    ).alias("first")
    original_lines = first_spans.select("first.*").select(
        *_DOCUMENT_KEY, "span.hash", covered_lines
    )
    return candidates.select(*_DOCUMENT_KEY, F.inline("spans")).join(
        original_lines, [*_DOCUMENT_KEY, "hash", "first"], "anti"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted ``removed`` array of line ranges."""
    window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("first", "next")
    max_previous_end = F.max("next").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "opens", F.col("first") > F.zeroifnull(max_previous_end)
    )
    with_run_ids = with_run_starts.withColumn("run", F.count_if("opens").over(window))
    runs = with_run_ids.groupBy(*_DOCUMENT_KEY, "run").agg(
        F.min("first").alias("first"), F.max("next").alias("next")
    )
    return runs.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("first", "next"))).alias("removed")
    )


def _join_remaining_lines(lines: Column) -> Column:
    starts = F.array_prepend(F.col("removed.next"), 1)
    ends = F.array_append(F.col("removed.first"), F.size(lines) + 1)
    segments = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start, end - start)
    )
    return F.array_join(F.flatten(segments), "\n")
