"""Real-time dashboard tables, updated incrementally from the message feed.

Each micro-batch is parsed once and reduced to mergeable partial aggregates, such as sums, maxima
and sketches. These are appended to a table that can be read at any time, so a batch's cost depends
only on its size and the query is stateless. The tables use cleaned values and ignore validation
errors in other fields. There is no watermark: messages can arrive years late and must still count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaymart.functions.calendar import to_local_date, period_start
from quaymart.functions.exact import safe_divide
from quaymart.operators.joins import look_up
from quaymart.operators.rows import create_literal_df, union_all
from quaymart.plans.common import sum_containers, count_delayed_rows
from quaymart.plans.estimates import distinct_sketch
from quaymart.sources.json_records import IS_CORRUPT
from quaymart.sources.messages import MESSAGE_SCHEMA, OFFSET, parse_message_values
from quaymart.storage.folders import Folder
from quaymart.storage.scratch import Scratch, get_output_folder
from quaymart.storage.tables import UpsertTable
from quaymart.streaming.feed import Feed
from quaymart.streaming.ledger import DELIVERIES, MessageBatch

KPI_WINDOW_MINUTES = 15
SESSION_GAP_MINUTES = 30
LATE_AFTER = "INTERVAL 24 HOURS"
ALERT_WINDOW = "6 hours"
ALERT_SLIDE = "1 hour"
ALERT_MIN_MESSAGES = 5

_CALL_DETAILS = (
    "departed_at",
    "call_key",
    "vessel_name",
    "port_name",
    "berth_id",
    "status",
)


@dataclass(frozen=True)
class LiveTable:
    """A streaming table: ``summarize`` aggregates cleaned message ``values``, and ``present`` builds the view.

    A summary has one row per ``keys``. Summaries are merged across micro-batches by summing each
    column, unless ``combined_by`` specifies another aggregate. If ``counts_messages`` is false,
    redeliveries do not affect correctness, so deduplication is skipped.
    """

    name: str
    keys: tuple[str, ...]
    values: tuple[str, ...]
    summarize: Callable[[MessageBatch], DataFrame]
    present: Callable[[DataFrame], DataFrame] = lambda df: df
    combined_by: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    counts_messages: bool = True

    def start(self, feed: Feed, output: Folder) -> StreamingQuery:
        """Start the query that updates the table under ``output``, resuming from its checkpoint."""
        checkpoint_dir = output / "_progress" / self.name
        table = self._table(output)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(output.spark) as scratch:
                if self.counts_messages:
                    arrivals = feed.ledger(checkpoint_dir).enter(
                        batch_df, batch_id, scratch
                    )
                else:
                    arrivals = MessageBatch.all_new(batch_df)
                table.upsert(self.summarize(arrivals), batch_id)

        parsed_df = parse_message_values(feed.messages(checkpoint_dir), *self.values)
        return feed.run(
            parsed_df,
            checkpoint_dir,
            upsert_batch,
            lambda batch_id: batch_id <= table.last_revision(),
        )

    def read(self, output: Folder) -> DataFrame:
        """Return the table as of the last committed micro-batch, or an empty DataFrame if there is none."""
        table = self._table(output)
        if table.last_revision() < 0:
            empty_df = parse_message_values(
                create_literal_df(output.spark, [], MESSAGE_SCHEMA), *self.values
            )
            return self.present(self.summarize(MessageBatch.all_new(empty_df)))
        return self.present(table.read())

    def catch_up(
        self, spark: SparkSession, location: str, output: str | None
    ) -> DataFrame:
        """Stream the unprocessed messages at ``location`` into ``output`` and return the table."""
        folder = get_output_folder(spark, self.name, output)
        self.start(Feed.backlog(spark, location), folder).awaitTermination()
        return self.read(folder)

    def _table(self, output: Folder) -> UpsertTable:
        return UpsertTable(output.table(self.name), self.keys, combine=self._combine)

    def _combine(self, column: str) -> Column:
        return self.combined_by.get(column, F.sum)(column)


def _summarize_feed_health(arrivals: MessageBatch) -> DataFrame:
    return (
        union_all([arrivals.new, arrivals.all.select("received_at", DELIVERIES)])
        .groupBy(period_start("received_at", 60).alias("hour_start"))
        .agg(
            F.sum(DELIVERIES).alias(DELIVERIES),
            F.count(OFFSET).alias("messages"),
            F.count_if(IS_CORRUPT).alias("corrupt_messages"),
            F.count_if(
                F.col("received_at") > F.col("departed_at") + F.expr(LATE_AFTER)
            ).alias("late_messages"),
            F.max(OFFSET).alias("last_offset"),
        )
    )


def _summarize_window_calls(arrivals: MessageBatch) -> DataFrame:
    """Aggregate by port, window and call, since distinct call counts are not additive across batches."""
    window_start = period_start("arrived_at", KPI_WINDOW_MINUTES).alias("window_start")
    return (
        arrivals.new.dropna(subset=["port_name", "arrived_at"])
        .groupBy("port_name", window_start, "call_key")
        .agg(
            F.count("*").alias("messages"),
            sum_containers().alias("containers"),
            count_delayed_rows().alias("delayed_messages"),
            F.sum("operation_time").alias("hours"),
            F.count("operation_time").alias("timed_messages"),
        )
    )


def _present_window_kpis(calls: DataFrame) -> DataFrame:
    return calls.groupBy("port_name", "window_start").agg(
        F.sum("messages").alias("messages"),
        F.count("call_key").alias("calls"),
        F.sum("containers").alias("containers"),
        F.sum("delayed_messages").alias("delayed_messages"),
        safe_divide(
            F.sum("hours").cast("decimal(26,2)"), F.sum("timed_messages")
        ).alias("avg_operation_hours"),
    )


def _summarize_delay_windows(arrivals: MessageBatch) -> DataFrame:
    messages = arrivals.new.dropna(subset="port_name")
    windows = messages.groupBy(
        "port_name", F.window("received_at", ALERT_WINDOW, ALERT_SLIDE)
    ).agg(
        F.count("*").alias("messages"),
        count_delayed_rows().alias("delayed_messages"),
        F.max("delay_weight").alias("max_delay_weight"),
    )
    bounds = ("window.start AS window_start", "window.end AS window_end")
    return windows.selectExpr("port_name", *bounds, *windows.columns[2:])


def _present_active_alerts(windows: DataFrame) -> DataFrame:
    """Filter to alerting windows. All windows are stored, since later messages can raise or clear an alert."""
    return windows.filter(
        f"messages >= {ALERT_MIN_MESSAGES} AND 2 * delayed_messages >= messages"
    )


def _summarize_latest_calls(arrivals: MessageBatch) -> DataFrame:
    latest = F.max(F.struct("arrived_at", OFFSET, *_CALL_DETAILS)).alias("latest")
    return arrivals.new.dropna(subset=["imo", "arrived_at"]).groupBy("imo").agg(latest)


def _present_vessel_status(vessels: DataFrame) -> DataFrame:
    return vessels.select(
        "imo",
        *(f"latest.{column}" for column in (OFFSET, "arrived_at", *_CALL_DETAILS)),
    )


def _summarize_session_slots(arrivals: MessageBatch) -> DataFrame:
    """Aggregate by call, half-hour slot and equipment unit. A slot is too short to contain a session gap."""
    return (
        arrivals.new.dropna(subset="call_key")
        .groupBy(
            "call_key",
            period_start("received_at", SESSION_GAP_MINUTES).alias("slot"),
            "eqp_id",
        )
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("messages"),
            F.sum("eqp_operating_time").alias("hours"),
        )
    )


def _sessionize(unit_slots: DataFrame) -> DataFrame:
    """Merge adjacent time slots into sessions.

    Unlike ``session_window``, this includes open sessions, keeps late messages, and limits skew:
    the task for a busy call receives one row per half hour rather than every message.
    """
    slot_bounds = unit_slots.groupBy("call_key", "slot").agg(
        F.min("first_at").alias("opens"), F.max("last_at").alias("closes")
    )
    call_window = Window.partitionBy("call_key").orderBy("slot")
    exceeds_gap = F.col("opens") > F.lag("closes").over(call_window) + F.expr(
        f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    )
    session_ids = slot_bounds.withColumn("after_pause", exceeds_gap).select(
        "call_key", "slot", F.count_if("after_pause").over(call_window).alias("session")
    )
    return (
        look_up(unit_slots, {("call_key", "slot"): session_ids}, "inner")
        .groupBy("call_key", "session")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("messages").alias("messages"),
            F.count_distinct("eqp_id").alias("equipment_units"),
            F.sum("hours").cast("double").alias("equipment_hours"),
        )
        .drop("session")
    )


def _summarize_daily_sketches(arrivals: MessageBatch) -> DataFrame:
    return (
        arrivals.all.dropna(subset="port_name")
        .groupBy("port_name", to_local_date("received_at").alias("received_date"))
        .agg(
            F.sum(DELIVERIES).alias(DELIVERIES),
            distinct_sketch("call_key").alias("calls"),
            distinct_sketch("imo").alias("vessels"),
        )
    )


def _present_daily_estimates(days: DataFrame) -> DataFrame:
    sketch_cols = ("calls", "vessels")
    return days.withColumns(
        {f"approx_{name}": F.hll_sketch_estimate(name) for name in sketch_cols}
    ).drop(*sketch_cols)


FEED_HEALTH = LiveTable(
    "feed_health",
    ("hour_start",),
    ("departed_at",),
    _summarize_feed_health,
    combined_by={"last_offset": F.max},
)
WINDOW_KPIS = LiveTable(
    "window_kpis",
    keys=("port_name", "window_start", "call_key"),
    values=(
        "port_name",
        "arrived_at",
        "call_key",
        "containers_handled",
        "operation_time",
        "status",
    ),
    summarize=_summarize_window_calls,
    present=_present_window_kpis,
)
DELAY_ALERTS = LiveTable(
    "delay_alerts",
    keys=("port_name", "window_start", "window_end"),
    values=("port_name", "status", "delay_weight"),
    summarize=_summarize_delay_windows,
    present=_present_active_alerts,
    combined_by={"max_delay_weight": F.max},
)
VESSEL_STATUS = LiveTable(
    "vessel_status",
    keys=("imo",),
    values=("imo", "arrived_at", *_CALL_DETAILS),
    summarize=_summarize_latest_calls,
    present=_present_vessel_status,
    combined_by={"latest": F.max},
    counts_messages=False,
)
CALL_SESSIONS = LiveTable(
    "call_sessions",
    keys=("call_key", "slot", "eqp_id"),
    values=("call_key", "eqp_id", "eqp_operating_time"),
    summarize=_summarize_session_slots,
    present=_sessionize,
    combined_by={"first_at": F.min, "last_at": F.max},
)
DAILY_ESTIMATES = LiveTable(
    "daily_estimates",
    keys=("port_name", "received_date"),
    values=("port_name", "call_key", "imo"),
    summarize=_summarize_daily_sketches,
    present=_present_daily_estimates,
    combined_by={"calls": F.hll_union_agg, "vessels": F.hll_union_agg},
    counts_messages=False,
)

LIVE_TABLES = {
    table.name: table
    for table in (
        FEED_HEALTH,
        WINDOW_KPIS,
        DELAY_ALERTS,
        VESSEL_STATUS,
        CALL_SESSIONS,
        DAILY_ESTIMATES,
    )
}


def stream_progress_counts(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return hourly feed health metrics: counts of deliveries and of distinct, corrupt and late messages."""
    return FEED_HEALTH.catch_up(spark, location, output)


def live_window_kpis(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return message, call, container, delay and operation time KPIs per port and 15-minute arrival window."""
    return WINDOW_KPIS.catch_up(spark, location, output)


def live_delay_alerts(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return the sliding six-hour windows in which at least half of a port's messages report a delay."""
    return DELAY_ALERTS.catch_up(spark, location, output)


def live_vessel_status(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return each vessel's latest call by arrival time. Late messages cannot overwrite a newer call."""
    return VESSEL_STATUS.catch_up(spark, location, output)


def live_call_sessions(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return one row per session of a call's messages. A gap of more than 30 minutes starts a new session."""
    return CALL_SESSIONS.catch_up(spark, location, output)


def live_approx_distinct(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct calls and vessels per port and day, using HyperLogLog sketches of bounded size."""
    return DAILY_ESTIMATES.catch_up(spark, location, output)
