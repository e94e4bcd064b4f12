"""Reports per call. A call's own figures repeat on each of its facts, and are taken from the first."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.exact import total
from quaymart.model.star import ARRIVAL_KEY, BERTH, CALL, DATE, FACT, PORT, VESSEL
from quaymart.operators.components import COMPONENT, with_connected_components
from quaymart.operators.joins import look_up
from quaymart.operators.ordered import OrderedGroups
from quaymart.operators.sizes import broadcast_if_small
from quaymart.plans.common import first_facts, is_delayed, with_arrival, with_port_name
from quaymart.sources.star import Star
from quaymart.storage.scratch import materialize

# Tukey's fence: this many interquartile ranges above the third quartile.
IQR_MULTIPLIER = Decimal("1.5")


def call_summary(spark: SparkSession, location: str) -> DataFrame:
    """One row per call, so that its containers and its delay count once rather than once per crane."""
    star = Star(spark, location)
    members = {
        VESSEL.key: star.read(VESSEL, "imo"),
        PORT.key: star.read(PORT, "port_name"),
        ARRIVAL_KEY: star.read(DATE, "full_date").toDF(ARRIVAL_KEY, "arrival_date"),
    }
    figures = {
        "containers": F.min_by("containers_handled", FACT.key),
        "turnaround_hours": F.min_by("duration_in_hours", FACT.key),
        "fact_rows": F.count(FACT.key),
        "equipment_units": F.count_distinct("equipment_key"),
        "equipment_hours": total("eqp_operating_time").cast("double"),
        "is_delayed": F.bool_or(is_delayed()),
    }
    per_call = star.facts.groupBy(CALL.key).agg(
        *(F.min_by(key, FACT.key).alias(key) for key in members),
        *(figure.alias(name) for name, figure in figures.items()),
    )
    described = per_call.join(star.read(CALL, "call_id", "call_type"), CALL.key, "left")
    named = look_up(described, members, source=star.facts)
    return named.select(
        CALL.key, "call_id", "call_type", "imo", "port_name", "arrival_date", *figures
    )


def call_productivity_rank(spark: SparkSession, location: str) -> DataFrame:
    """Every call with a positive gross productivity, ranked overall and within its port. Ties share a rank."""
    star = Star(spark, location)
    productivity = F.col("vessel_gross_prdvty").alias("productivity")
    calls = materialize(
        first_facts(star, PORT.key, productivity).filter("productivity > 0")
    )
    # Ranks are worked out on the counts per value, for both scopes in one pass.
    counts = (
        calls.selectExpr(
            "productivity",
            f"stack(2, true, 0L, false, {PORT.key}) AS (is_overall, {PORT.key})",
        )
        .dropna()
        .groupBy("is_overall", PORT.key, "productivity")
        .count()
        .withColumn("descending", -F.col("productivity"))
    )
    ordered = OrderedGroups.of(
        counts, ["is_overall", PORT.key], ["descending"]
    ).with_sum_before("higher", "count")
    ranks = materialize(ordered.rows)
    ranked = look_up(
        calls,
        {
            "productivity": ranks.filter("is_overall").selectExpr(
                "productivity", "higher + 1 AS overall_rank"
            ),
            (PORT.key, "productivity"): ranks.filter("NOT is_overall").selectExpr(
                PORT.key, "productivity", "higher + 1 AS port_rank"
            ),
        },
    )
    return ranked.select(
        CALL.key, PORT.key, "productivity", "overall_rank", "port_rank"
    )


def turnaround_outliers(spark: SparkSession, location: str) -> DataFrame:
    """The calls whose stay lies above their port's upper fence, which comes from its exact quartiles."""
    star = Star(spark, location)
    ports = star.read(PORT)
    calls = materialize(
        first_facts(star, PORT.key, F.col("duration_in_hours").alias("hours")).dropna()
    )
    counts = calls.groupBy(PORT.key, "hours").count()
    sizes = with_port_name(
        calls.groupBy(PORT.key).agg(F.count("hours").alias("size")), star
    )
    positions = (
        OrderedGroups.of(counts, [PORT.key], ["hours"])
        .with_sum_before("shorter", "count")
        .rows.join(broadcast_if_small(sizes, bound=ports), PORT.key)
    )

    def quartile(number: int) -> Column:
        return F.min(
            F.when(
                4 * (F.col("shorter") + F.col("count")) >= number * F.col("size"),
                F.col("hours"),
            )
        )

    fence = quartile(3) + (quartile(3) - quartile(1)) * IQR_MULTIPLIER
    fences = positions.groupBy(PORT.key, "port_name").agg(fence.alias("fence"))
    return (
        calls.join(broadcast_if_small(fences, bound=ports), PORT.key)
        .filter("hours > fence")
        .selectExpr(
            CALL.key,
            "port_name",
            "hours AS turnaround_hours",
            "double(fence) AS upper_fence",
        )
    )


def delay_episodes(
    spark: SparkSession, location: str, max_gap_days: int = 14
) -> DataFrame:
    """Knock-on delays: every delayed call with the chain of delays that it belongs to.

    Two delayed calls are linked if one directly follows the other on a vessel or at a berth,
    within ``max_gap_days``. An episode is named after its lowest call key.
    """
    star = Star(spark, location)
    first = first_facts(
        star, VESSEL.key, BERTH.key, ARRIVAL_KEY, is_delayed().alias("delayed")
    )
    calls = materialize(with_arrival(first, star, "full_date"))
    queues = calls.selectExpr(
        CALL.key,
        "full_date",
        "delayed",
        f"stack(2, true, {VESSEL.key}, false, {BERTH.key}) AS (on_vessel, queue)",
    ).dropna()
    links = (
        OrderedGroups.of(queues, ["on_vessel", "queue"], ["full_date", CALL.key])
        .with_previous("previous", "delayed")
        .rows.filter("delayed AND previous.delayed")
        .filter(F.datediff("full_date", "previous.full_date") <= max_gap_days)
        .select(CALL.key, f"previous.{CALL.key}")
    )
    delayed = materialize(
        with_connected_components(
            calls.filter("delayed").select(CALL.key, "full_date"), CALL.key, links
        )
    )
    episodes = delayed.groupBy(COMPONENT).agg(
        F.min(CALL.key).alias("episode_id"),
        F.count(CALL.key).alias("episode_calls"),
        F.min("full_date").alias("episode_start"),
    )
    return look_up(delayed, {COMPONENT: episodes}).select(
        CALL.key, *episodes.columns[1:]
    )
