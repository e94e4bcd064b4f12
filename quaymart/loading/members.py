"""Inserts missing dimension members referenced by records. Members keep their first-seen attributes.

A record references at most one member per dimension, so a new member can use the ``serial`` of its
first record as its surrogate key. Calls already have a key, and dates are numbered in calendar order.
The natural key of a merged member resolves to the surviving member and is not inserted again.

Records are deduplicated to one candidate per member before the warehouse lock is acquired, so a large
load does not block other loads. Inserts are idempotent, so an interrupted load can be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.concurrency import run_concurrently
from quaymart.functions.calendar import calendar_attributes
from quaymart.loading.screening import (
    get_call_candidates,
    get_rejected_call_keys,
    settle,
)
from quaymart.loading.staging import POSITION, SERIAL
from quaymart.loading.warehouse import Warehouse
from quaymart.model.star import CALL, DATE, DATE_ROLES, Dimension
from quaymart.operators.joins import anti_join, look_up
from quaymart.operators.rows import get_first_per_key
from quaymart.operators.sizes import is_broadcastable
from quaymart.storage.scratch import Scratch


def get_dimension_inputs(dimensions: Sequence[Dimension]) -> set[str]:
    """Return the names of the cleaned columns needed to build the members of ``dimensions``."""
    return {
        column
        for dimension in dimensions
        for column in (
            DATE_ROLES.values()
            if dimension is DATE
            else (dimension.natural_key, *dimension.attributes)
        )
    }


def insert_new_calls(
    warehouse: Warehouse,
    records_df: DataFrame,
    scratch: Scratch,
    previously_rejected_df: DataFrame | None,
) -> tuple[int, DataFrame]:
    """Insert the new calls that pass conflict resolution. Return the inserted count and the rejected call keys."""
    candidates_df = _materialize_if_large(get_call_candidates(records_df), scratch)
    table = warehouse.table(CALL)
    with warehouse.turn():
        # If this load's lock expires, a concurrent writer takes the part number first and this load fails.
        part = table.next_part()
        resolved_df = settle(
            candidates_df, scratch, warehouse.stored(CALL), previously_rejected_df
        )
        inserted_count = table.append_if_any(
            resolved_df.filter("has_won").selectExpr(*CALL.columns), part
        )
    return inserted_count, get_rejected_call_keys(resolved_df, scratch)


def insert_new_members(
    warehouse: Warehouse,
    loadable_df: DataFrame,
    scratch: Scratch,
    dimensions: Sequence[Dimension],
) -> dict[str, int]:
    """Insert missing members into dimensions other than the call dimension, and return the inserted count for each.

    Each dimension is written after its parent, and concurrently with unrelated dimensions.
    """
    candidate_tasks = (
        partial(_candidates, loadable_df, dimension, scratch)
        for dimension in dimensions
    )
    candidates = dict(
        zip(dimensions, run_concurrently(warehouse.spark, candidate_tasks))
    )

    def insert_hierarchy(root: Dimension) -> dict[str, int]:
        hierarchy = [
            root,
            *(dimension for dimension in dimensions if dimension.parent is root),
        ]
        return {
            dimension.name: _add(warehouse, candidates[dimension], dimension)
            for dimension in hierarchy
        }

    roots = [
        dimension for dimension in dimensions if dimension.parent not in dimensions
    ]
    with warehouse.turn():
        hierarchy_counts = run_concurrently(
            warehouse.spark, (partial(insert_hierarchy, root) for root in roots)
        )
    return {
        name: count for counts in hierarchy_counts for name, count in counts.items()
    }


def _materialize_if_large(candidates_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize candidates from large inputs. Small ones are cheaper to compute under the lock than to write first."""
    return (
        candidates_df
        if is_broadcastable(candidates_df)
        else scratch.save(candidates_df)
    )


def _candidates(
    records: DataFrame, dimension: Dimension, scratch: Scratch
) -> DataFrame:
    natural_key = dimension.natural_key
    if dimension is DATE:
        date_exprs = ", ".join(
            f"date({time_column})" for time_column in DATE_ROLES.values()
        )
        return _materialize_if_large(
            records.selectExpr(
                f"explode(array({date_exprs})) AS {natural_key}"
            ).distinct(),
            scratch,
        )
    non_null_df = records.filter(f"{natural_key} IS NOT NULL")
    members_df = non_null_df.selectExpr(
        POSITION, natural_key, f"{SERIAL} AS {dimension.key}", *dimension.attributes
    )
    return _materialize_if_large(
        get_first_per_key(members_df, [natural_key], POSITION), scratch
    )


def _add(warehouse: Warehouse, candidates_df: DataFrame, dimension: Dimension) -> int:
    table = warehouse.table(dimension)
    part = table.next_part()
    if dimension is DATE:
        new_members_df = _build_new_date_rows(candidates_df, warehouse.stored(DATE))
    else:
        existing_keys_df = (
            warehouse.known_names(dimension) if table.part_count() else None
        )
        new_members_df = anti_join(
            candidates_df, existing_keys_df, dimension.natural_key
        )
    if parent := dimension.parent:
        new_members_df = look_up(
            new_members_df,
            {parent.natural_key: warehouse.keys_by_natural_key(parent)},
            source=candidates_df,
        )
    return table.append_if_any(new_members_df.selectExpr(*dimension.columns), part)


def _build_new_date_rows(
    candidates_df: DataFrame, stored: DataFrame | None
) -> DataFrame:
    date_column = DATE.natural_key
    key_column = DATE.key
    dates_df = candidates_df.selectExpr(date_column, f"bigint(NULL) AS {key_column}")
    if stored is not None:
        dates_df = dates_df.unionByName(stored.selectExpr(date_column, key_column))
    # The collected list is bounded by the number of calendar dates, regardless of the record count.
    missing_dates = F.expr(
        f"sort_array(collect_list({date_column}) FILTER (WHERE {key_column} IS NULL)) AS absent"
    )
    return (
        dates_df.groupBy(date_column)
        .agg(F.max(key_column).alias(key_column))
        .agg(missing_dates, F.expr(f"coalesce(max({key_column}), 0) AS highest"))
        .selectExpr("highest", f"posexplode(absent) AS (at, {date_column})")
        .withColumns(
            {key_column: F.expr("highest + 1 + at"), **calendar_attributes(date_column)}
        )
    )
