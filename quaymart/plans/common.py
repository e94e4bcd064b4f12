"""Measures and fact table transformations shared across reports.

All reports count every fact row, including duplicates. Sums and means ignore nulls and return null
when there are no values. Descending sorts put nulls first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.model.record import DELAYED
from quaymart.model.star import ARRIVAL_KEY, CALL, DATE, FACT, PORT
from quaymart.operators.grouping import DistinctCount
from quaymart.operators.joins import look_up
from quaymart.operators.rows import get_first_per_key
from quaymart.sources.star import Star

# Distinct counts for ``summarize``. Reports with many small groups use the plain aggregates below.
DISTINCT_CALLS = DistinctCount("call_key")
DISTINCT_VESSELS = DistinctCount("vessel_key")


def count_calls() -> Column:
    return F.count_distinct("call_key")


def count_vessels() -> Column:
    return F.count_distinct("vessel_key")


def sum_containers() -> Column:
    return F.sum("containers_handled")


def is_delayed() -> Column:
    return F.col("status").eqNullSafe(DELAYED)


def count_delayed_rows() -> Column:
    """Count delayed rows, not calls: a delayed call counts once for each equipment unit that served it."""
    return F.count_if(is_delayed())


def first_facts(star: Star, *columns: str | Column) -> DataFrame:
    """Return one row per call, taking ``columns`` from the row with the lowest fact key."""
    return get_first_per_key(
        star.facts.select(FACT.key, CALL.key, *columns), [CALL.key], FACT.key
    ).drop(FACT.key)


def with_port_name(df: DataFrame, star: Star) -> DataFrame:
    """Inner join the port dimension to add ``port_name``."""
    return look_up(df, {PORT.key: star.read(PORT, "port_name")}, "inner")


def with_arrival(df: DataFrame, star: Star, *attributes: str) -> DataFrame:
    """Inner join the date dimension, replacing the arrival key with the given date ``attributes``."""
    arrival_dates = star.read(DATE, *attributes).withColumnRenamed(
        DATE.key, ARRIVAL_KEY
    )
    return look_up(df, {ARRIVAL_KEY: arrival_dates}, "inner").drop(ARRIVAL_KEY)


def with_arrival_month(df: DataFrame, star: Star) -> DataFrame:
    """Inner join the date dimension, replacing the arrival key with ``year`` and ``month``."""
    joined_df = with_arrival(df, star, "cal_year", "cal_month")
    return joined_df.withColumnsRenamed({"cal_year": "year", "cal_month": "month"})
