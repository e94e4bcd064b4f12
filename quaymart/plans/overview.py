"""Warehouse-wide summary metrics and the underlying operation details."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.exact import mean, percent
from quaymart.model.record import DELAYED, NOT_DELAYED
from quaymart.model.star import ARRIVAL_KEY, BERTH, DATE, PORT, SERVICE, VESSEL
from quaymart.operators.grouping import DistinctCount, summarize
from quaymart.operators.joins import look_up
from quaymart.operators.rows import explode_labelled_rows
from quaymart.plans.common import DISTINCT_CALLS, DISTINCT_VESSELS, sum_containers
from quaymart.sources.star import Star

# Maps each delay weight band to its exclusive upper bound.
DELAY_BANDS = {
    "Very Low (0.0-0.3)": Decimal("0.3"),
    "Low (0.3-0.6)": Decimal("0.6"),
    "Medium (0.6-0.8)": Decimal("0.8"),
    "High (0.8+)": None,
}


def export_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return a single-row warehouse summary for reporting tools. Distinct counts include orphaned foreign keys."""
    return summarize(
        Star(spark, location).facts,
        [],
        total_calls=DISTINCT_CALLS,
        total_containers=sum_containers(),
        unique_vessels=DISTINCT_VESSELS,
        ports=DistinctCount(PORT.key),
        avg_operation_hours=mean("operation_time"),
    ).selectExpr("'Summary' AS report_type", "*")


def delay_statistics(spark: SparkSession, location: str) -> DataFrame:
    """Return five delay metrics. Total operations counts distinct calls; the two status metrics count fact rows."""
    return _aggregate_metrics(
        Star(spark, location).facts,
        {
            "Total Operations": DISTINCT_CALLS,
            "Delayed Operations": F.sum(
                F.col("status").eqNullSafe(DELAYED).cast("int")
            ),
            "Non-Delayed Operations": F.sum(
                F.col("status").eqNullSafe(NOT_DELAYED).cast("int")
            ),
            "Avg Delay Weight": mean("delay_weight", 4),
            "Total Containers": sum_containers(),
        },
    )


def productivity_averages(spark: SparkSession, location: str) -> DataFrame:
    """Return mean gross, net and berth productivity, using only the positive values of each column."""
    metric_cols = {
        "Avg Vessel Gross Productivity": "vessel_gross_prdvty",
        "Avg Vessel Net Productivity": "vessel_net_prdvty",
        "Avg Berth Productivity": "berth_prdvty",
    }
    means = {
        metric: mean(f"IF({column} > 0, {column}, NULL)")
        for metric, column in metric_cols.items()
    }
    return _aggregate_metrics(Star(spark, location).facts, means)


def delay_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Return the distribution of fact rows by delay weight band, highest first. Null weights are excluded."""
    weight = F.col("delay_weight")
    band_index = sum(
        (weight >= upper_bound).cast("int")
        for upper_bound in DELAY_BANDS.values()
        if upper_bound is not None
    )
    histogram = Star(spark, location).facts.agg(
        F.count(weight).alias("total"),
        F.array(
            *(F.count_if(band_index == index) for index in range(len(DELAY_BANDS)))
        ).alias("counts"),
    )
    band_metrics = {
        label: {
            "operation_count": histogram.counts[index],
            "percentage": percent(histogram.counts[index], histogram.total),
        }
        for index, label in reversed(list(enumerate(DELAY_BANDS)))
    }
    return histogram.select(
        explode_labelled_rows("delay_category", band_metrics)
    ).filter("operation_count > 0")


def container_type_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Return totals by move type and the 20 ft and 40 ft shares, for fact rows with a positive container count."""
    move_types = ("tc20", "tc40", "deba", "emba", "deba_oog", "emba_oog")
    return (
        Star(spark, location)
        .facts.filter("containers_handled > 0")
        .agg(
            *(
                F.sum(f"te_{move_type}").alias(f"{move_type}_total")
                for move_type in move_types
            ),
            percent(F.sum("te_tc20"), sum_containers()).alias("tc20_percentage"),
            percent(F.sum("te_tc40"), sum_containers()).alias("tc40_percentage"),
            sum_containers().alias("total_containers"),
        )
    )


def operation_details(spark: SparkSession, location: str) -> DataFrame:
    """Enrich every fact row with its vessel, port, berth, service and arrival date for drill-down analysis."""
    star = Star(spark, location)
    lookups = {
        VESSEL.key: star.read(VESSEL, "vessel_name", "imo"),
        PORT.key: star.read(PORT, "port_name"),
        BERTH.key: star.read(BERTH, "berth_id"),
        SERVICE.key: star.read(SERVICE, "service_name"),
        ARRIVAL_KEY: star.read(DATE, "full_date").toDF(ARRIVAL_KEY, "arrival_date"),
    }
    fact_cols = (
        "containers_handled",
        "operation_time",
        "berth_operation_time",
        "status",
        "delay_weight",
    )
    dimension_cols = ("vessel_name", "imo", "port_name", "berth_id", "service_name")
    return (
        look_up(
            star.facts.select("fact_key", "call_key", *lookups, *fact_cols), lookups
        )
        .select("fact_key", "call_key", *dimension_cols, *fact_cols, "arrival_date")
        .withColumnsRenamed(
            {
                "operation_time": "operation_hours",
                "berth_operation_time": "berth_operation_hours",
            }
        )
    )


def _aggregate_metrics(
    facts: DataFrame, metrics: dict[str, Column | DistinctCount]
) -> DataFrame:
    """Compute the aggregates and unpivot them into ``metric`` and ``value`` columns."""
    stack_args = ", ".join(f"'{metric}', double(`{metric}`)" for metric in metrics)
    return summarize(facts, [], **metrics).selectExpr(
        f"stack({len(metrics)}, {stack_args}) AS (metric, value)"
    )
