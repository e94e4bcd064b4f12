"""Streaming queries that filter messages and append the results to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaymart.functions.exact import mean
from quaymart.model.star import PORT
from quaymart.operators.rows import union_all
from quaymart.operators.sizes import broadcast_if_small
from quaymart.plans.common import with_port_name
from quaymart.sources.messages import MESSAGE_SCHEMA, OFFSET, parse_message_values
from quaymart.sources.star import Star
from quaymart.storage.folders import Folder, zero_pad
from quaymart.storage.scratch import Scratch, materialize, get_output_folder
from quaymart.storage.tables import AppendTable
from quaymart.streaming.feed import Feed

UNIQUE_MESSAGES = "unique_messages"
SLOW_OPERATIONS = "slow_operations"

# An operation is slow if its duration exceeds this multiple of its port's average.
SLOW_FACTOR = 2

_SLOW_SCHEMA = (
    f"{OFFSET} bigint, call_key bigint, imo string, port_name string, "
    "operation_time decimal(10,2), port_avg_operation_time double, difference double"
)


def get_unique_messages_table(output: Folder) -> AppendTable:
    """Return the table that stores the first occurrence of each payload with its SHA-256 ``digest``.

    The stream load can read this table as a topic.
    """
    return AppendTable(
        output.table(UNIQUE_MESSAGES), f"{MESSAGE_SCHEMA}, digest binary"
    )


def get_slow_operations_table(output: Folder) -> AppendTable:
    return AppendTable(output.table(SLOW_OPERATIONS), _SLOW_SCHEMA)


def start_payload_deduplication(feed: Feed, output: Folder) -> StreamingQuery:
    """Deduplicate messages by payload, keeping the lowest offset, however far apart the duplicates arrive.

    Keyed state counts the deliveries of each digest. A payload is new if all its deliveries are in the
    current micro-batch, so only that batch's digests are looked up. ``dropDuplicates`` would keep
    an arbitrary row and shuffle all duplicates of a payload to one task.
    """
    table = get_unique_messages_table(output)
    table.folder.create()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_message = F.min_by(
            F.struct(OFFSET, "received_at", "payload"), OFFSET
        ).alias("first")
        payloads_df = batch_df.groupBy("digest").agg(
            first_message, (F.count(OFFSET) == F.max("count")).alias("is_new")
        )
        table.append(
            payloads_df.filter("is_new").select("first.*", "digest"), zero_pad(batch_id)
        )

    checkpoint = output / "_progress" / UNIQUE_MESSAGES
    hashed_df = (
        feed.messages(checkpoint)
        .dropna(subset="payload")
        .withColumn("digest", F.unhex(F.sha2("payload", 256)))
    )
    messages_and_counts_df = union_all([hashed_df, hashed_df.groupBy("digest").count()])
    return feed.run(
        messages_and_counts_df,
        checkpoint,
        write_batch,
        lambda batch_id: table.has(zero_pad(batch_id)),
    )


def start_slow_operation_monitor(
    feed: Feed, history: Star, output: Folder
) -> StreamingQuery:
    """Flag operations that are slow relative to their port's average, computed from ``history`` at startup."""
    averages_df = history.facts.groupBy(PORT.key).agg(
        mean("operation_time").cast("decimal(10,2)").alias("usual")
    )
    port_averages_df = materialize(
        with_port_name(averages_df.filter("usual > 0"), history)
    )
    checkpoint = output / "_progress" / SLOW_OPERATIONS
    value_cols = ("call_key", "imo", "port_name", "operation_time")
    slow_df = (
        parse_message_values(feed.messages(checkpoint), *value_cols)
        .join(broadcast_if_small(port_averages_df), "port_name")
        .filter(F.col("operation_time") > SLOW_FACTOR * F.col("usual"))
    )
    flagged_df = slow_df.selectExpr(
        OFFSET,
        *value_cols,
        "double(usual) AS port_avg_operation_time",
        "double(operation_time - usual) AS difference",
    )
    table = get_slow_operations_table(output)
    table.folder.create()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(output.spark) as scratch:
            new_df = feed.ledger(checkpoint).enter(batch_df, batch_id, scratch).new
            table.append_if_any(new_df, zero_pad(batch_id))

    return feed.run(
        flagged_df,
        checkpoint,
        write_batch,
        lambda batch_id: table.has(zero_pad(batch_id)),
    )


def stream_drop_resends(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Drop resends and redeliveries, and return the remaining messages with their call key and equipment ID."""
    folder = get_output_folder(spark, UNIQUE_MESSAGES, output)
    start_payload_deduplication(
        Feed.backlog(spark, location), folder
    ).awaitTermination()
    cols = ("call_key", "eqp_id")
    return parse_message_values(get_unique_messages_table(folder).read(), *cols).select(
        OFFSET, "received_at", *cols
    )


def live_vs_history(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return the live operations that take more than twice their port's historical average."""
    folder = get_output_folder(spark, SLOW_OPERATIONS, output)
    start_slow_operation_monitor(
        Feed.backlog(spark, location), Star(spark, location), folder
    ).awaitTermination()
    return get_slow_operations_table(folder).read()
