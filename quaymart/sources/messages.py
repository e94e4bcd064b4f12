"""The message feed: rows of ``msg_offset``, ``received_at`` and a JSON ``payload``.

The feed is backed by a Kafka topic, or by a folder of Parquet files that emulates one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.model.record import (
    MESSAGE_FIELDS,
    RejectReason,
    Field,
    FieldKind,
    get_fields,
)
from quaymart.operators.cleaning import FAULTS, validate, clean, single_fault
from quaymart.operators.sizes import is_underpartitioned
from quaymart.sources.json_records import IS_CORRUPT, decode_objects
from quaymart.storage.folders import Folder
from quaymart.storage.tables import AppendTable

MESSAGES = "operation_messages"
OFFSET = "msg_offset"
MESSAGE_SCHEMA = "msg_offset bigint, received_at timestamp_ntz, payload string"

# Default micro-batch size limits for processing a backlog. A topic can override them.
BYTES_PER_BATCH = 4 * 1024**3
MESSAGES_PER_BATCH = 20_000_000

StartPosition = Literal["earliest", "latest"]

# Kafka offsets are per partition, so this many low bits of msg_offset store the partition ID.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files, read oldest first. Messages may be delivered more than once."""

    path: str
    max_files_per_batch: int | None = None
    repeats_offsets: ClassVar[bool] = True

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> FolderTopic:
        """Return the topic for the messages table under ``location``."""
        return cls(Folder(spark, location).table(MESSAGES).path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages delivered so far as a batch DataFrame."""
        return (
            spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(
        self, checkpoint: Folder, start: StartPosition = "earliest"
    ) -> DataFrame:
        """Read the messages as a stream. ``start`` is ignored when resuming from ``checkpoint``."""
        spark = checkpoint.spark
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # The file source accepts a single file only if its path is a glob pattern.
        parent, slash, name = self.path.rpartition("/")
        messages = reader.parquet(
            self.path
            if Folder(spark, self.path).is_folder()
            else f"{parent}{slash}{{{name}}}"
        )
        if is_underpartitioned(self.read(spark)):
            messages = messages.repartition(OFFSET, "_metadata.row_index")
        last_skipped = self._last_skipped_offset(checkpoint, start)
        return (
            messages
            if last_skipped is None
            else messages.filter(F.col(OFFSET) > last_skipped)
        )

    def send(self, messages: DataFrame) -> None:
        """Publish ``messages`` atomically."""
        topic = Folder(messages.sparkSession, self.path)
        with topic.draft() as staging:
            messages.select(OFFSET, "received_at", "payload").write.parquet(
                staging.path
            )
            staging.publish_next(topic, "delivery=")

    def _last_skipped_offset(
        self, checkpoint: Folder, start: StartPosition
    ) -> int | None:
        skipped = AppendTable(checkpoint / "skipped", f"{OFFSET} bigint")
        if (
            start == "latest"
            and not skipped.has("backlog")
            and not (checkpoint / "offsets").exists()
        ):
            skipped.append(
                self.read(checkpoint.spark).agg(F.max(OFFSET).alias(OFFSET)), "backlog"
            )
        return skipped.read().first()[OFFSET] if skipped.has("backlog") else None


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs Spark's ``spark-sql-kafka-0-10`` package."""

    bootstrap_servers: str
    name: str
    max_messages_per_batch: int | None = None
    repeats_offsets: ClassVar[bool] = False

    def source_options(
        self, start: StartPosition, min_partitions: int
    ) -> dict[str, str]:
        """Return the reader options. Large Kafka partitions are split by offset range to reach ``min_partitions``."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "minPartitions": str(min_partitions),
            "maxOffsetsPerTrigger": str(
                self.max_messages_per_batch or MESSAGES_PER_BATCH
            ),
        }

    def stream(
        self, checkpoint: Folder, start: StartPosition = "earliest"
    ) -> DataFrame:
        """Read the messages as a stream. ``start`` is ignored when resuming from ``checkpoint``."""
        options = self.source_options(
            start, checkpoint.spark.sparkContext.defaultParallelism
        )
        return from_kafka(
            checkpoint.spark.readStream.format("kafka").options(**options).load()
        )

    def send(self, messages: DataFrame) -> None:
        """Publish the payloads of ``messages``. Kafka assigns their offsets and timestamps."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
        }
        messages.select(F.col("payload").alias("value")).write.format("kafka").options(
            **options
        ).save()


Topic = FolderTopic | KafkaTopic


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with offsets that are unique across partitions and increase within each."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(OFFSET),
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )


def decode_messages(
    messages: DataFrame, fields: Sequence[Field] = MESSAGE_FIELDS
) -> DataFrame:
    """Extract ``fields`` from the payload into raw sheet columns, and add ``is_corrupt``."""
    text_keys = [
        field.source for field in fields if field.domain.kind is FieldKind.TEXT
    ]
    return decode_objects(
        messages, "payload", {field.source: field.column for field in fields}, text_keys
    )


def parse_message_values(messages: DataFrame, *field_names: str) -> DataFrame:
    """Replace the payload with ``is_corrupt`` and the cleaned values of the given fields."""
    fields = get_fields(*field_names)
    return clean(decode_messages(messages, fields).drop("payload"), fields)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Replace the payload with all its cleaned values and its validation errors (``faults``)."""
    validated = validate(decode_messages(messages).drop("payload"), MESSAGE_FIELDS)
    faults = F.when(
        F.col(IS_CORRUPT), single_fault(RejectReason.CORRUPT_JSON, "payload")
    ).otherwise(F.col(FAULTS))
    return validated.withColumn(FAULTS, faults).drop(IS_CORRUPT)
