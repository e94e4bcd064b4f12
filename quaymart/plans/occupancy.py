"""Berth and port occupancy reports. These need timestamps, which are only available in the sheet.

A stay is the non-empty, half-open interval ``[arrived_at, departed_at)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.calendar import MICROS_PER_HOUR, micros_between, month_start
from quaymart.operators.ordered import OrderedGroups
from quaymart.sources.sheet import read_sheet_values


def berth_occupancy(spark: SparkSession, location: str) -> DataFrame:
    """Return occupied hours and occupancy percentage per berth and month, counting overlapping time once."""
    berth_keys = ["port_name", "berth_id"]
    stays = (
        _read_stays(spark, location, *berth_keys)
        .groupBy(*berth_keys, "arrived_at")
        .agg(F.max("departed_at").alias("departed_at"))
    )
    # Trim the time already covered by earlier stays so the remaining intervals do not overlap.
    disjoint_intervals = (
        OrderedGroups.of(stays, berth_keys, ["arrived_at"])
        .with_max_before("covered_until", "departed_at")
        .rows.withColumn("begins", F.greatest("arrived_at", "covered_until"))
        .filter("begins < departed_at")
    )
    clipped_start = "greatest(begins, CAST(month_start AS timestamp_ntz))"
    clipped_end = (
        "least(departed_at, CAST(add_months(month_start, 1) AS timestamp_ntz))"
    )
    occupied_hours = F.expr(
        f"sum({micros_between(clipped_start, clipped_end)}) / {MICROS_PER_HOUR}"
    )
    month_hours = 24 * F.dayofmonth(F.last_day("month_start"))
    months = F.sequence(
        month_start("begins"), month_start("departed_at"), F.expr("INTERVAL 1 MONTH")
    )
    return (
        disjoint_intervals.withColumn("month_start", F.explode(months))
        .filter(f"{clipped_start} < {clipped_end}")
        .groupBy(*berth_keys, "month_start")
        .agg(
            occupied_hours.alias("occupied_hours"),
            (100 * occupied_hours / month_hours).alias("occupancy_pct"),
        )
    )


def port_peak_concurrency(spark: SparkSession, location: str) -> DataFrame:
    """Return the peak number of concurrent calls per port and when that peak first occurred."""
    stays = (
        _read_stays(spark, location, "port_name", "call_key")
        .groupBy("port_name", "call_key")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.max("departed_at").alias("departed_at"),
        )
    )
    events = (
        stays.selectExpr(
            "port_name", "stack(2, arrived_at, 1, departed_at, -1) AS (moment, change)"
        )
        .groupBy("port_name", "moment")
        .agg(
            F.count_if(F.col("change") > 0).alias("arrivals"),
            F.sum("change").alias("change"),
        )
    )
    concurrent_calls = F.col("before") + F.col("change")
    return (
        OrderedGroups.of(events, ["port_name"], ["moment"])
        .with_sum_before("before", "change")
        .rows.groupBy("port_name")
        .agg(
            F.sum("arrivals").alias("stays"),
            F.max(concurrent_calls).alias("peak_calls"),
            F.min(F.struct(-concurrent_calls, "moment")).moment.alias("first_peak_at"),
        )
    )


def _read_stays(spark: SparkSession, location: str, *columns: str) -> DataFrame:
    return (
        read_sheet_values(spark, location, *columns, "arrived_at", "departed_at")
        .dropna()
        .filter("arrived_at < departed_at")
    )
