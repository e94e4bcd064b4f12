"""Port-level reports. Fact rows with no matching port are excluded, and names are compared exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaymart.functions.exact import mean, percent, safe_divide, total
from quaymart.model.star import PORT, SHIP_OWNER, VESSEL
from quaymart.operators.grouping import DistinctCount, summarize
from quaymart.operators.joins import look_up
from quaymart.plans.common import (
    DISTINCT_CALLS,
    DISTINCT_VESSELS,
    sum_containers,
    count_delayed_rows,
    with_port_name,
)
from quaymart.sources.star import Star


def aggregate_by_port(star: Star, **metrics: Column | DistinctCount) -> DataFrame:
    """Return ``port_name`` followed by the aggregated ``metrics`` for each port that has fact rows."""
    return with_port_name(
        summarize(star.facts, [PORT.key], **metrics), star
    ).selectExpr("port_name", *metrics)


def build_port_dashboard(star: Star, **extra_metrics: Column) -> DataFrame:
    """Compute the port summary metrics, preceded by any ``extra_metrics``.

    Delays are counted per fact row but divided by distinct calls, so ``delay_percentage`` may exceed 100.
    """
    return aggregate_by_port(
        star,
        **extra_metrics,
        total_calls=DISTINCT_CALLS,
        unique_vessels=DISTINCT_VESSELS,
        total_containers=sum_containers(),
        avg_berth_operation_hours=mean("berth_operation_time"),
        avg_total_operation_hours=mean("operation_time"),
        delayed_calls=count_delayed_rows(),
    ).withColumn(
        "delay_percentage", percent(F.col("delayed_calls"), F.col("total_calls"))
    )


def port_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize calls, vessels, containers, operation hours and delays per port, by descending container volume."""
    return build_port_dashboard(Star(spark, location)).orderBy(
        F.desc_nulls_first("total_containers"), "port_name"
    )


def port_idle_time(spark: SparkSession, location: str) -> DataFrame:
    """Return each port's mean anchorage time and mean idle time before and after operations."""
    return aggregate_by_port(
        Star(spark, location),
        avg_idle_before=mean("idle_time_before_ops"),
        avg_idle_after=mean("idle_time_after_ops"),
        avg_anchorage_hours=mean("anchorage_time_in_hours"),
        calls=DISTINCT_CALLS,
    ).orderBy(F.desc_nulls_first("avg_idle_before"), "port_name")


def port_productivity_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank ports by mean berth productivity. Ports with null productivity rank first."""
    port_metrics = aggregate_by_port(
        Star(spark, location),
        calls=DISTINCT_CALLS,
        avg_berth_productivity=mean("berth_prdvty"),
        avg_vessel_productivity=mean("vessel_gross_prdvty"),
    )
    # The unpartitioned window is safe because there is only one row per port.
    rank = F.rank().over(Window.orderBy(F.desc_nulls_first("avg_berth_productivity")))
    return port_metrics.select(rank.cast("bigint").alias("rank"), "*").orderBy(
        "rank", "port_name"
    )


def yard_utilization(spark: SparkSession, location: str) -> DataFrame:
    """Compute yard utilization per port from fact rows with a non-null inventory and a positive capacity."""
    capacity = F.when(F.col("yard_capacity") > 0, F.col("yard_capacity"))
    inventory = F.col("current_container_inventory")
    utilization_pct = 100 * inventory.cast("double") / capacity.cast("double")
    return aggregate_by_port(
        Star(spark, location),
        readings=F.count(utilization_pct),
        avg_yard_fill_pct=F.avg(utilization_pct),
        max_yard_fill_pct=F.max(utilization_pct),
        over_capacity_readings=F.count_if(inventory > capacity),
    )


def operational_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Return each port's gate moves, damage rate, truck time, crane hours and moves per crane cycle."""
    return aggregate_by_port(
        Star(spark, location),
        gate_moves=F.sum("gate_moves"),
        damaged_per_1000=safe_divide(
            F.sum("damaged_containers").cast("decimal(20,0)") * 1000, sum_containers()
        ),
        avg_truck_time=mean("truck_processing_time"),
        crane_hours=total("crane_operating_hours").cast("double"),
        moves_per_cycle=safe_divide(sum_containers(), F.sum("operating_cycles")),
    )


def owner_port_share(spark: SparkSession, location: str, leaders: int = 3) -> DataFrame:
    """Return each port's top ``leaders`` ship owners, including ties, with their share of its total containers."""
    star = Star(spark, location)
    container_facts = star.facts.filter("containers_handled > 0")
    per_vessel = container_facts.groupBy(PORT.key, VESSEL.key).agg(
        sum_containers().alias("moved")
    )
    per_owner = (
        per_vessel.join(star.read(VESSEL, SHIP_OWNER.key), VESSEL.key, "left")
        .groupBy(PORT.key, SHIP_OWNER.key)
        .agg(F.sum("moved").alias("containers"))
    )
    # Each window partition holds only one row per owner.
    port_window = Window.partitionBy(PORT.key)
    top_owners = (
        look_up(
            per_owner,
            {SHIP_OWNER.key: star.read(SHIP_OWNER, "ship_owner_id", "ship_owner_name")},
        )
        .withColumn(
            "share_pct",
            percent(F.col("containers"), F.sum("containers").over(port_window)),
        )
        .filter("ship_owner_id IS NOT NULL")
        .withColumn(
            "rank",
            F.rank().over(port_window.orderBy(F.desc("containers"))).cast("bigint"),
        )
        .filter(F.col("rank") <= leaders)
    )
    output_cols = (
        "port_name",
        "ship_owner_id",
        "ship_owner_name",
        "containers",
        "share_pct",
        "rank",
    )
    return with_port_name(top_owners, star).select(*output_cols)
