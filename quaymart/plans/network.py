"""Traffic between ports, derived from each vessel's consecutive calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.exact import mean
from quaymart.model.star import ARRIVAL_KEY, CALL, DATE, DEPARTURE_KEY, PORT, VESSEL
from quaymart.operators.joins import look_up
from quaymart.operators.ordered import OrderedGroups
from quaymart.operators.pagerank import pagerank
from quaymart.plans.common import (
    first_facts,
    count_vessels,
    with_arrival,
    with_port_name,
)
from quaymart.sources.star import Star
from quaymart.storage.scratch import materialize


def port_to_port_legs(spark: SparkSession, location: str) -> DataFrame:
    """Legs, vessels and mean days at sea for each ordered pair of ports."""
    star = Star(spark, location)
    routes = (
        _build_voyage_legs(star)
        .groupBy("from_key", "to_key")
        .agg(
            F.count("*").alias("legs"),
            count_vessels().alias("vessels"),
            mean("days_between").alias("avg_days_between"),
        )
    )
    ports = star.read(PORT, "port_name")
    names = {
        f"{end}_key": ports.toDF(f"{end}_key", f"{end}_port") for end in ("from", "to")
    }
    return look_up(routes, names).select("from_port", "to_port", *routes.columns[2:])


def port_network_rank(spark: SparkSession, location: str) -> DataFrame:
    """How central each port is: its PageRank in the network of legs, with its legs in and out."""
    star = Star(spark, location)
    routes = materialize(_build_voyage_legs(star).groupBy("from_key", "to_key").count())
    degrees = (
        routes.selectExpr(
            f"stack(2, to_key, count, 0L, from_key, 0L, count) AS ({PORT.key}, legs_in, legs_out)"
        )
        .groupBy(PORT.key)
        .agg(F.sum("legs_in").alias("legs_in"), F.sum("legs_out").alias("legs_out"))
    )
    scored = degrees.join(pagerank(routes).toDF(PORT.key, "score"), PORT.key)
    return with_port_name(scored, star).select(
        "port_name", "legs_in", "legs_out", "score"
    )


def _build_voyage_legs(star: Star) -> DataFrame:
    """One row for each two consecutive calls of a vessel at different ports."""
    first = first_facts(star, VESSEL.key, PORT.key, ARRIVAL_KEY, DEPARTURE_KEY).dropna(
        subset=VESSEL.key
    )
    located = look_up(
        with_arrival(first, star, "full_date"), {PORT.key: star.read(PORT)}, "semi"
    )
    calls = look_up(
        located,
        {DEPARTURE_KEY: star.read(DATE, "full_date").toDF(DEPARTURE_KEY, "departed")},
    )
    return (
        OrderedGroups.of(
            calls.drop(DEPARTURE_KEY), [VESSEL.key], ["full_date", CALL.key]
        )
        .with_previous("previous", PORT.key, "departed")
        .rows.select(
            VESSEL.key,
            F.col(f"previous.{PORT.key}").alias("from_key"),
            F.col(PORT.key).alias("to_key"),
            F.datediff("full_date", "previous.departed").alias("days_between"),
        )
        .filter("from_key != to_key")
    )
