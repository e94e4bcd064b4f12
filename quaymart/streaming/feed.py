"""Starts streaming queries over the message feed."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quaymart.sources.messages import FolderTopic, StartPosition, Topic
from quaymart.storage.folders import Folder
from quaymart.streaming.ledger import OffsetLedger

# Keep state off-heap and upload only each micro-batch's changes. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Spark's default checkpoint file manager spawns several processes per file on a local disk.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A message source with its start position and trigger interval.

    Without an ``interval``, such as ``"10 seconds"``, a query processes all available messages
    and stops. Late messages are never dropped.
    """

    topic: Topic
    start: StartPosition = "earliest"
    interval: str | None = None

    @classmethod
    def backlog(cls, spark: SparkSession, location: str) -> Feed:
        """Create a feed of all messages stored at ``location``."""
        return cls(FolderTopic.at(spark, location))

    def messages(self, progress: Folder) -> DataFrame:
        """Return the message stream for the query checkpointed at ``progress``."""
        return self.topic.stream(progress, self.start)

    def ledger(self, progress: Folder) -> OffsetLedger:
        """Return the offset ledger that detects redeliveries for the query checkpointed at ``progress``."""
        return OffsetLedger(progress / "ledger", self.topic.repeats_offsets)

    def run(
        self,
        stream_df: DataFrame,
        progress: Folder,
        write_batch: Callable[[DataFrame, int], object],
        is_committed: Callable[[int], bool] = lambda batch_id: False,
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch's new or updated rows and its batch ID.

        After a crash, Spark replays the last micro-batch. The write is skipped if ``is_committed`` returns True.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if is_committed(batch_id):
                # The batch must still be computed, or its streaming state is not saved.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").trigger(**trigger)
        with _stream_defaults(progress):
            return (
                writer.foreachBatch(process_batch)
                .option("checkpointLocation", progress.path)
                .start()
            )


@contextmanager
def _stream_defaults(progress: Folder) -> Iterator[None]:
    """Temporarily apply defaults for unset Spark settings while a query starts. The query keeps its own copy."""
    spark = progress.spark
    defaults = _STATE_SETTINGS | (
        _LOCAL_DISK_SETTINGS if progress.is_on_local_disk() else {}
    )
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and Spark's default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
