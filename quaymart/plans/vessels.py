"""Reports per vessel, owner and liner service.

Where possible, facts are aggregated by key before joining the vessel dimension. This avoids
join skew on the placeholder key for unregistered vessels, which covers a tenth of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.exact import mean, percent, precise_mean, safe_divide, total
from quaymart.model.star import FACT, PORT, SERVICE, SHIP_OWNER, VESSEL
from quaymart.operators.grouping import summarize
from quaymart.operators.joins import look_up
from quaymart.operators.rows import get_top_ranked
from quaymart.operators.sizes import broadcast_if_small
from quaymart.plans.common import (
    DISTINCT_CALLS,
    DISTINCT_VESSELS,
    count_calls,
    sum_containers,
    count_delayed_rows,
    count_vessels,
    with_port_name,
)
from quaymart.sources.star import Star

# Penalty in hours per unit of delay weight in the efficiency index.
HOURS_PER_DELAY_WEIGHT = 10


def vessel_productivity(spark: SparkSession, location: str) -> DataFrame:
    """Return the owner, calls, containers, productivity and hours for each vessel with fact rows."""
    star = Star(spark, location)
    metrics = star.facts.groupBy(VESSEL.key).agg(
        count_calls().alias("calls_count"),
        sum_containers().alias("total_containers"),
        mean("vessel_gross_prdvty").alias("avg_gross_productivity"),
        mean("vessel_net_prdvty").alias("avg_net_productivity"),
        mean("operation_time").alias("avg_operation_hours"),
        mean("berth_operation_time").alias("avg_berth_hours"),
    )
    vessels = look_up(
        star.read(VESSEL), {SHIP_OWNER.key: star.read(SHIP_OWNER, "ship_owner_name")}
    )
    return (
        metrics.join(vessels, VESSEL.key)
        .select("vessel_name", "imo", "ship_owner_name", *metrics.columns[1:])
        .orderBy(F.desc_nulls_first("total_containers"), "imo")
    )


def most_active_vessels(spark: SparkSession, location: str, top: int = 10) -> DataFrame:
    """Return the top vessels by call count. Ties share a rank; at the cutoff, the lower IMO number is kept."""
    star = Star(spark, location)
    metrics = star.facts.groupBy(VESSEL.key).agg(
        count_calls().alias("port_calls"),
        sum_containers().alias("containers_handled"),
        mean("operation_time").alias("avg_operation_hours"),
    )
    ranked = get_top_ranked(
        metrics.join(star.read(VESSEL), VESSEL.key), F.desc("port_calls"), ["imo"], top
    )
    return ranked.select(
        "rank", "vessel_name", "imo", "vessel_class", *metrics.columns[1:]
    )


def most_delayed_vessels(
    spark: SparkSession, location: str, top: int = 15, min_calls: int = 5
) -> DataFrame:
    """Return the top vessels by delayed fact rows per call, among those with at least ``min_calls`` calls."""
    star = Star(spark, location)
    metrics = star.facts.groupBy(VESSEL.key).agg(
        count_calls().alias("total_calls"),
        count_delayed_rows().alias("delayed_calls"),
        percent(count_delayed_rows(), count_calls()).alias("delay_percentage"),
        mean("delay_weight", 4).alias("avg_delay_weight"),
    )
    return (
        metrics.filter(F.col("total_calls") >= min_calls)
        .join(star.read(VESSEL), VESSEL.key)
        .select("vessel_name", "imo", *metrics.columns[1:])
        .orderBy(F.desc("delay_percentage"), "imo")
        .limit(top)
    )


def vessel_turnaround(spark: SparkSession, location: str) -> DataFrame:
    """Return the average and maximum turnaround time for each vessel."""
    star = Star(spark, location)
    metrics = star.facts.groupBy(VESSEL.key).agg(
        count_calls().alias("calls"),
        mean("duration_in_hours").alias("avg_turnaround_hours"),
        F.max("duration_in_hours").cast("double").alias("max_turnaround_hours"),
    )
    return metrics.join(star.read(VESSEL), VESSEL.key).select(
        "imo", "vessel_name", *metrics.columns[1:]
    )


def vessel_vs_port_average(
    spark: SparkSession, location: str, top: int = 20, min_calls: int = 3
) -> DataFrame:
    """Return the vessel-port pairs whose mean operation time most exceeds the port's reported (rounded) mean."""
    star = Star(spark, location)
    port_means = star.facts.groupBy(PORT.key).agg(
        mean("operation_time").alias("port_avg_operation_time")
    )
    ports = broadcast_if_small(with_port_name(port_means, star), bound=star.read(PORT))
    metrics = star.facts.groupBy(VESSEL.key, PORT.key).agg(
        count_calls().alias("calls"),
        total("operation_time").alias("hours"),
        F.count("operation_time").alias("timed"),
    )
    excess_hours = F.col("hours") - F.col("port_avg_operation_time").cast(
        "decimal(10,2)"
    ) * F.col("timed")
    return (
        metrics.filter(F.col("calls") >= min_calls)
        .join(ports, PORT.key)
        .join(star.read(VESSEL), VESSEL.key)
        .select(
            "vessel_name",
            "imo",
            "port_name",
            "calls",
            safe_divide(F.col("hours"), F.col("timed")).alias(
                "vessel_avg_operation_time"
            ),
            "port_avg_operation_time",
            safe_divide(excess_hours, F.col("timed")).alias("difference"),
        )
        .orderBy(F.desc_nulls_first("difference"), "imo", "port_name")
        .limit(top)
    )


def efficiency_index_ranking(
    spark: SparkSession, location: str, top: int = 20, min_calls: int = 3
) -> DataFrame:
    """Rank vessel-port pairs by efficiency index: the mean of operation, delay and idle hours (lower is better)."""
    star = Star(spark, location)
    combined_hours = (
        precise_mean("operation_time")
        + precise_mean("delay_weight") * HOURS_PER_DELAY_WEIGHT
        + precise_mean("idle_time_before_ops")
    )
    # Round off the precision error in the means, which could make an exact half round the wrong way.
    efficiency_index = safe_divide(F.round(combined_hours, 17), F.lit(3))
    metrics = (
        star.facts.filter("operation_time > 0")
        .groupBy(VESSEL.key, PORT.key)
        .agg(count_calls().alias("calls"), efficiency_index.alias("efficiency_index"))
        .filter(F.col("calls") >= min_calls)
    )
    enriched = with_port_name(metrics, star).join(star.read(VESSEL), VESSEL.key)
    columns = ("vessel_name", "imo", "port_name", "efficiency_index")
    ranked = get_top_ranked(
        enriched.select(*columns),
        F.asc_nulls_last("efficiency_index"),
        ["imo", "port_name"],
        top,
    )
    return ranked.select("rank", *columns)


def ship_owner_statistics(spark: SparkSession, location: str) -> DataFrame:
    """Return active fleet size, calls, containers, hours and delay weight for each owner with a non-null name."""
    star = Star(spark, location)
    facts = star.facts.select(
        FACT.key,
        VESSEL.key,
        "call_key",
        "containers_handled",
        "operation_time",
        "delay_weight",
    )
    metrics = (
        look_up(facts, {VESSEL.key: star.read(VESSEL, SHIP_OWNER.key)}, "inner")
        .groupBy(SHIP_OWNER.key)
        .agg(
            count_vessels().alias("fleet_size"),
            count_calls().alias("total_calls"),
            sum_containers().alias("total_containers"),
            mean("operation_time").alias("avg_operation_hours"),
            mean("delay_weight", 4).alias("avg_delay_weight"),
        )
    )
    return (
        star.read(SHIP_OWNER)
        .filter("ship_owner_name IS NOT NULL")
        .join(metrics, SHIP_OWNER.key)
        .drop(SHIP_OWNER.key)
        .orderBy(F.desc_nulls_first("total_containers"), "ship_owner_id")
    )


def service_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return traffic, hours, productivity and delays per service. Unmatched facts are grouped under a null service."""
    star = Star(spark, location)
    services = star.read(SERVICE)
    # Group by the surrogate key instead of two string columns to reduce shuffle size.
    service_keys = services.select(SERVICE.key, F.col(SERVICE.key).alias("found_key"))
    metrics = summarize(
        look_up(star.facts, {SERVICE.key: service_keys}).withColumn(
            SERVICE.key, F.col("found_key")
        ),
        [SERVICE.key],
        total_calls=DISTINCT_CALLS,
        unique_vessels=DISTINCT_VESSELS,
        total_containers=sum_containers(),
        avg_operation_hours=mean("operation_time"),
        avg_berth_productivity=mean("berth_prdvty"),
        delayed_calls=count_delayed_rows(),
    )
    return (
        metrics.join(services, SERVICE.key, "left")
        .select("service_id", "service_name", *metrics.columns[1:])
        .orderBy(F.desc_nulls_first("total_containers"), "service_id")
    )
