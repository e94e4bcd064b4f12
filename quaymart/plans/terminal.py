"""Berth-level and equipment-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.exact import (
    mean,
    percent,
    safe_divide,
    exact_sample_stddev,
    total,
)
from quaymart.model.star import BERTH, EQUIPMENT, FACT, PORT
from quaymart.operators.joins import look_up
from quaymart.operators.rows import union_all
from quaymart.plans.common import count_calls, sum_containers, with_port_name
from quaymart.sources.star import Star


def berth_utilization(spark: SparkSession, location: str) -> DataFrame:
    """Summarize calls, containers, hours and productivity per port and berth.

    The port comes from the fact row, not the berth dimension.
    """
    star = Star(spark, location)
    berth_metrics = star.facts.groupBy(PORT.key, BERTH.key).agg(
        count_calls().alias("calls"),
        sum_containers().alias("containers"),
        mean("berth_operation_time").alias("avg_berth_hours"),
        mean("berth_prdvty").alias("avg_berth_productivity"),
    )
    return (
        with_port_name(berth_metrics, star)
        .join(star.read(BERTH, "berth_id", "berth_custom_grouping"), BERTH.key)
        .select(
            "port_name", "berth_id", "berth_custom_grouping", *berth_metrics.columns[2:]
        )
        .orderBy(F.desc_nulls_first("containers"), "port_name", "berth_id")
    )


def berth_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Return the mean, minimum, maximum and sample standard deviation of operation hours per berth."""
    star = Star(spark, location)
    hours_col = "berth_operation_time"
    berth_metrics = star.facts.groupBy(BERTH.key).agg(
        count_calls().alias("calls"),
        mean(hours_col).alias("avg_operation_hours"),
        F.min(hours_col).cast("double").alias("min_operation_hours"),
        F.max(hours_col).cast("double").alias("max_operation_hours"),
        exact_sample_stddev(hours_col).alias("stddev_operation_hours"),
    )
    return (
        star.read(BERTH, "berth_id")
        .join(berth_metrics, BERTH.key)
        .drop(BERTH.key)
        .orderBy(F.desc("calls"), "berth_id")
    )


def equipment_productivity(spark: SparkSession, location: str) -> DataFrame:
    """Summarize calls, operating hours and containers per equipment unit.

    Fact rows with no matching equipment are aggregated into one row with null equipment attributes.
    """
    star = Star(spark, location)
    equipment = star.read(EQUIPMENT, "eqp_id", "eqp_type", "eqp_type_custom")
    facts = star.facts.select(
        FACT.key, EQUIPMENT.key, "call_key", "operating_time_avg", "containers_handled"
    )
    metrics = (
        count_calls().alias("operations"),
        mean("operating_time_avg").alias("avg_operating_hours"),
        sum_containers().alias("total_containers_handled"),
    )
    per_unit = facts.groupBy(EQUIPMENT.key).agg(
        F.lit(1).alias("equipment_units"), *metrics
    )
    unmatched_metrics = (
        look_up(facts, {EQUIPMENT.key: equipment.select(EQUIPMENT.key)}, "anti")
        .agg(F.count_distinct(EQUIPMENT.key).alias("equipment_units"), *metrics)
        .filter("operations > 0")
    )
    matched_metrics = equipment.join(per_unit, EQUIPMENT.key).drop(EQUIPMENT.key)
    return union_all([matched_metrics, unmatched_metrics]).orderBy(
        F.desc("operations"), "eqp_id"
    )


def containers_by_equipment_type(spark: SparkSession, location: str) -> DataFrame:
    """Sum containers by move type and equipment type. A call counts toward every equipment type that served it."""
    star = Star(spark, location)
    column_aliases = {
        "te_tc20": "tc20_containers",
        "te_tc40": "tc40_containers",
        "te_deba": "deba_containers",
        "te_emba": "emba_containers",
        "te_deba_oog": "deba_oog",
        "te_emba_oog": "emba_oog",
    }
    equipment_types = star.read(EQUIPMENT, "equipment_type").filter(
        "equipment_type IS NOT NULL"
    )
    return (
        look_up(
            star.facts.select(FACT.key, EQUIPMENT.key, "call_key", *column_aliases),
            {EQUIPMENT.key: equipment_types},
            "inner",
        )
        .groupBy("equipment_type")
        .agg(
            *(F.sum(column).alias(alias) for column, alias in column_aliases.items()),
            count_calls().alias("operations"),
        )
        .orderBy(F.desc("operations"), "equipment_type")
    )


def equipment_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return operating hours per ``eqp_type``, with net working time as a percentage of those hours."""
    star = Star(spark, location)
    operating_hours = F.sum("eqp_operating_time")
    net_working_hours = F.sum("eqp_networking_time")
    per_unit = star.facts.groupBy(EQUIPMENT.key).agg(
        total("eqp_operating_time").cast("decimal(20,2)").alias("eqp_operating_time"),
        total("eqp_networking_time").cast("decimal(20,2)").alias("eqp_networking_time"),
        F.count("eqp_operating_time").alias("timed"),
    )
    return (
        per_unit.join(star.read(EQUIPMENT, "eqp_type"), EQUIPMENT.key)
        .groupBy("eqp_type")
        .agg(
            F.count(EQUIPMENT.key).alias("equipment_units"),
            operating_hours.cast("double").alias("operating_hours"),
            net_working_hours.cast("double").alias("networking_hours"),
            safe_divide(operating_hours, F.sum("timed")).alias("avg_operating_hours"),
            percent(net_working_hours, operating_hours).alias("net_working_pct"),
        )
    )
