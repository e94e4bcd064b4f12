"""Aggregations over low-cardinality grouping keys, such as port or month."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.operators.rows import union_all


@dataclass(frozen=True)
class DistinctCount:
    """An exact count of the distinct non-null values in a column."""

    column: str


def summarize(
    rows: DataFrame, group: Sequence[str], **metrics: Column | DistinctCount
) -> DataFrame:
    """Return one row per group, with a column for each named aggregate or distinct count.

    In a single aggregation, Spark shuffles every aggregation buffer with every distinct value. Here the
    regular aggregates reduce to one row per group and task, and distinct values are shuffled separately.
    ``rows`` is recomputed for each distinct count, so it should be little more than a scan.
    """
    distinct_columns = {
        name: metric.column
        for name, metric in metrics.items()
        if isinstance(metric, DistinctCount)
    }
    aggregated_df = rows.groupBy(*group).agg(
        *(
            metric.alias(name)
            for name, metric in metrics.items()
            if name not in distinct_columns
        )
    )
    if not distinct_columns:
        return aggregated_df
    distinct_dfs = (
        rows.selectExpr(*group, f"{column} AS `{name}`").distinct()
        for name, column in distinct_columns.items()
    )
    final_aggs = (
        F.expr(
            f"{'count' if name in distinct_columns else 'max'}(`{name}`) AS `{name}`"
        )
        for name in metrics
    )
    return union_all([aggregated_df, *distinct_dfs]).groupBy(*group).agg(*final_aggs)
