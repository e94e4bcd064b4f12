"""Exact deduplication of messages by offset, without streaming state.

Each micro-batch writes its new offsets to a Parquet partition named after its batch ID and the
highest offset seen so far (the high-water mark). A later batch reads only the partitions whose
high-water mark is at least its minimum offset, filtered to its own offset range. An in-order feed
therefore reads no history, while arbitrarily late offsets are still checked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quaymart.operators.joins import anti_join
from quaymart.sources.messages import OFFSET
from quaymart.storage.folders import Folder, zero_pad
from quaymart.storage.scratch import Scratch
from quaymart.storage.tables import AppendTable

DELIVERIES = "deliveries"


class MessageBatch(NamedTuple):
    """A micro-batch deduplicated by offset.

    ``all`` holds every message with its ``deliveries`` count; ``new`` holds those not seen in earlier batches.
    """

    all: DataFrame
    new: DataFrame

    @classmethod
    def all_new(cls, batch_df: DataFrame) -> MessageBatch:
        return cls(batch_df.withColumn(DELIVERIES, F.lit(1)), batch_df)


class OffsetLedger:
    """Tracks the offsets that one query has seen. Stores nothing if the topic never repeats offsets."""

    def __init__(self, folder: Folder, offsets_repeat: bool = True):
        self._table = AppendTable(folder, f"{OFFSET} bigint")
        self._offsets_repeat = offsets_repeat

    def enter(
        self, batch_df: DataFrame, batch_id: int, scratch: Scratch
    ) -> MessageBatch:
        """Materialize a micro-batch and record its new offsets. Replaying a batch returns the same new messages."""
        if not self._offsets_repeat:
            return MessageBatch.all_new(scratch.save(batch_df))
        # Partial aggregation collapses heavily duplicated offsets before the shuffle.
        agg_exprs = (
            F.first(column).alias(column)
            for column in batch_df.columns
            if column != OFFSET
        )
        deduped_df = batch_df.groupBy(OFFSET).agg(
            *agg_exprs, F.count("*").alias(DELIVERIES)
        )
        bounds = Observation()
        messages_df = scratch.save(
            deduped_df.observe(
                bounds, F.min(OFFSET).alias("low"), F.max(OFFSET).alias("high")
            )
        )
        new_df = messages_df.drop(DELIVERIES)
        min_offset = bounds.get["low"]
        max_offset = bounds.get["high"]
        if min_offset is None:
            return MessageBatch(messages_df, new_df)
        if candidates := self._reaching(min_offset, batch_id):
            seen_df = self._table.read_parts(list(candidates)).filter(
                F.col(OFFSET).between(min_offset, max_offset)
            )
            new_df = anti_join(new_df, seen_df, OFFSET)
        partition = f"{zero_pad(batch_id)}_{max([max_offset, *candidates.values()])}"
        if not self._table.has(partition):
            self._table.append(new_df.select(OFFSET), partition)
        return MessageBatch(messages_df, new_df)

    def _reaching(self, min_offset: int, before_batch_id: int) -> dict[str, int]:
        """Map each earlier partition that may contain ``min_offset`` or higher to its high-water mark."""
        candidates = {}
        for partition in self._table.parts_descending():
            batch_id, high_water_mark = map(int, partition.split("_"))
            if high_water_mark < min_offset:
                break
            if batch_id < before_batch_id:
                candidates[partition] = high_water_mark
        return candidates
