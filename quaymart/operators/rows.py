"""Common DataFrame transformations shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key, preserving its null values.

    Rows that tie on ``order_col`` must be exact duplicates. Uses an aggregation instead of a
    window so that hot keys are reduced before the shuffle.
    """
    value_cols = [
        column for column in df.columns if column not in keys and column != order_col
    ]
    agg_exprs = [
        f"min({order_col}) AS {order_col}",
        *(f"min_by({column}, {order_col}) AS {column}" for column in value_cols),
    ]
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def get_top_ranked(
    df: DataFrame, score: Column, tiebreakers: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows by ``score`` and ``tiebreakers``, with a ``rank`` based on score only.

    A row's rank depends only on preceding rows, so ranking after the limit is exact and
    the window processes at most ``limit`` rows.
    """
    top_df = df.orderBy(score, *tiebreakers).limit(limit)
    return top_df.withColumn(
        "rank", F.rank().over(Window.orderBy(score)).cast("bigint")
    ).orderBy(score, *tiebreakers)


def explode_labelled_rows(
    label_col: str, rows_by_label: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build a generator expression that emits one row per entry: its key as ``label_col``, then its columns."""
    structs = [
        F.struct(
            F.lit(label).alias(label_col),
            *(value.alias(column) for column, value in values.items()),
        )
        for label, values in rows_by_label.items()
    ]
    return F.inline(F.array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows without requiring a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = [[row[index] for row in rows] for index in range(len(struct_type))]
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(struct_type)), struct_type
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with nulls."""
    existing_cols = set(df.columns)
    types = {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(schema)
    }
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_cols else 'NULL'} AS {types[name]}) {name}"
            for name in types
        )
    )


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op step that blocks predicate pushdown.

    Catalyst inlines a column's expression into every filter it pushes down, which would
    evaluate an expensive parser several times per row.
    """
    return df.selectExpr("inline(array(struct(*)))")
