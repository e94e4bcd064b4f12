"""Builds facts from records by looking up surrogate keys, and resolves those keys back to natural keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quaymart.loading.staging import SERIAL
from quaymart.model.star import (
    ARRIVAL_MONTH,
    CALL,
    DATE,
    DATE_ROLES,
    FACT,
    FACT_DIMENSIONS,
    FACT_FOREIGN_KEYS,
    FACT_VALUES,
    SHIP_OWNER,
    VESSEL,
)
from quaymart.operators.joins import look_up, look_up_wide_rows
from quaymart.operators.sizes import is_broadcastable
from quaymart.sources.star import Star
from quaymart.storage.folders import Folder
from quaymart.storage.tables import write_rows

_NATURAL_KEYS = tuple(dimension.natural_key for dimension in FACT_DIMENSIONS)

# The cleaned columns used to look up a record's nine surrogate keys.
KEY_LOOKUP_COLUMNS = (*_NATURAL_KEYS, *DATE_ROLES.values())


def with_surrogate_keys(
    records_df: DataFrame, star: Star, id_column: str, *passthrough_columns: str
) -> DataFrame:
    """Return each record's unique ``id_column``, ``passthrough_columns`` and nine surrogate keys (null if not in ``star``)."""
    dates_df = star.keys_by_natural_key(DATE)
    lookups = {
        dimension.natural_key: star.keys_by_natural_key(dimension)
        for dimension in FACT_DIMENSIONS
    }
    lookups |= {role: dates_df.toDF(role, f"{role}_key") for role in DATE_ROLES}
    date_exprs = (
        f"date({time_column}) AS {role}" for role, time_column in DATE_ROLES.items()
    )
    natural_keys_df = records_df.selectExpr(
        id_column, *passthrough_columns, *_NATURAL_KEYS, *date_exprs
    )
    return look_up_wide_rows(natural_keys_df, id_column, lookups).drop(*lookups)


def write_facts(loadable_df: DataFrame, star: Star, part: Folder) -> int:
    """Write one fact per loadable record, keyed by its serial and partitioned by arrival month. Return the row count."""
    month_expr = f"year(arrived_at) * 100 + month(arrived_at) AS {ARRIVAL_MONTH}"
    # Pack the values into a struct: each of the nine joins copies a struct as one block, but columns one by one.
    values_expr = f"struct({', '.join(FACT_VALUES)}) AS _values"
    keyed_df = with_surrogate_keys(
        loadable_df, star, SERIAL, CALL.key, month_expr, values_expr
    )
    facts_df = keyed_df.selectExpr(
        f"{SERIAL} AS {FACT.key}", *FACT_FOREIGN_KEYS, "_values.*", ARRIVAL_MONTH
    )
    if is_broadcastable(loadable_df):
        # Each task would otherwise write a small file to every month partition.
        facts_df = facts_df.repartitionById(
            star.spark.sparkContext.defaultParallelism, ARRIVAL_MONTH
        )
    return write_rows(facts_df, part, ARRIVAL_MONTH)


def with_natural_keys(facts_df: DataFrame, star: Star) -> DataFrame:
    """Join ``facts_df`` to the dimensions, replacing surrogate keys with natural keys and dates."""
    dates_df = star.read(DATE, DATE.natural_key)
    lookups = {
        dimension.key: star.read(dimension, dimension.natural_key)
        for dimension in FACT_DIMENSIONS
    }
    lookups[VESSEL.key] = star.read(VESSEL, "imo", "vessel_name", SHIP_OWNER.key)
    lookups[CALL.key] = star.read(CALL, "call_id")
    lookups |= {
        f"{role}_key": dates_df.toDF(f"{role}_key", role) for role in DATE_ROLES
    }
    owner_lookup = {SHIP_OWNER.key: star.read(SHIP_OWNER, "ship_owner_id")}
    joined_df = look_up(look_up_wide_rows(facts_df, FACT.key, lookups), owner_lookup)
    dimension_columns = (
        "call_id",
        "imo",
        "vessel_name",
        "ship_owner_id",
        "port_name",
        "berth_id",
        "service_id",
        "eqp_id",
    )
    return joined_df.selectExpr(
        FACT.key, CALL.key, *dimension_columns, *DATE_ROLES, *FACT_VALUES
    )
