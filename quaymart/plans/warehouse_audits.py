"""Warehouse completeness and integrity checks, covering constraints that Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaymart.model.constraints import FOREIGN_KEYS
from quaymart.model.star import CALL, FACT, PORT, TABLES, Table
from quaymart.operators.rows import create_literal_df, union_all
from quaymart.sources.star import Star

# Fact columns monitored for nulls.
NULL_CHECK_COLUMNS = ("call_key", "vessel_key", "berth_key", "containers_handled")

# Columns that should be consistent across all fact rows of a call.
CALL_COLUMNS = (
    "vessel_key",
    "port_key",
    "berth_key",
    "arrival_date_key",
    "containers_handled",
    "status",
)


def summarize_tables(compute_metrics: Callable[[Table], DataFrame]) -> DataFrame:
    """Union the single-row result of ``compute_metrics`` for all nine tables, with ``table_name`` first."""
    return union_all(
        compute_metrics(table).selectExpr(f"'{table.name}' AS table_name", "*")
        for table in TABLES
    )


def count_keys(df: DataFrame, key: str, *extra_aggs: str) -> DataFrame:
    """Return one row with ``row_count`` and ``distinct_keys``, which should match, plus any extra SQL aggregates."""
    return df.selectExpr(
        "count(*) AS row_count", f"count(DISTINCT {key}) AS distinct_keys", *extra_aggs
    )


def count_table_rows(star: Star) -> DataFrame:
    return summarize_tables(
        lambda table: star.read(table).selectExpr("count(*) AS row_count")
    )


def warehouse_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the row count of each of the nine tables."""
    return count_table_rows(Star(spark, location)).orderBy("table_name")


def uniqueness_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count rows, duplicate primary keys, and duplicate natural keys or call IDs per table.

    Both duplicate counts should be 0.
    """
    star = Star(spark, location)

    def count_duplicates(table: Table) -> DataFrame:
        # A dimension's second column must be unique, in addition to its primary key.
        duplicates_expr = (
            "0L"
            if table is FACT
            else f"count({table.columns[1]}) - count(DISTINCT {table.columns[1]})"
        )
        return star.read(table).selectExpr(
            "count(*) AS row_count",
            f"count(*) - count(DISTINCT {table.key}) AS clashing_keys",
            f"{duplicates_expr} AS doubled_members",
        )

    return summarize_tables(count_duplicates)


def compare_tables(
    before: Callable[[Table], DataFrame], after: Callable[[Table], DataFrame]
) -> DataFrame:
    """Compare two snapshots of each table.

    Returns ``rows_before``, ``rows_after``, ``rows_unchanged`` (equal in every column) and the
    ``distinct_keys`` in ``after``. Only each row's key and a 96-bit hash of its values and null
    flags are shuffled.
    """

    def hash_rows(table: Table, df: DataFrame, is_before: bool) -> DataFrame:
        hash_args = ", ".join(f"{column}, isnull({column})" for column in table.columns)
        exprs = (
            f"{table.key} AS key",
            f"xxhash64({hash_args}) AS high",
            f"hash({hash_args}) AS low",
        )
        return df.selectExpr(
            f"'{table.name}' AS table_name", *exprs, f"{is_before} AS is_before"
        )

    hashes = union_all(
        hash_rows(table, read(table), read is before)
        for read in (before, after)
        for table in TABLES
    )
    metrics = (
        hashes.repartition("table_name", "key")
        .groupBy("table_name", "key", "high", "low")
        .agg(
            F.expr("count_if(is_before) AS old"),
            F.expr("count_if(NOT is_before) AS new"),
        )
        .groupBy("table_name", "key")
        .agg(
            F.expr("sum(old) AS old"),
            F.expr("sum(new) AS new"),
            F.expr("sum(least(old, new)) AS same"),
        )
        .groupBy("table_name")
        .agg(
            F.sum("old").alias("rows_before"),
            F.sum("new").alias("rows_after"),
            F.sum("same").alias("rows_unchanged"),
            F.expr("count_if(new > 0) AS distinct_keys"),
        )
    )
    table_names = create_literal_df(
        hashes.sparkSession, [(table.name,) for table in TABLES], "table_name string"
    )
    return table_names.join(metrics, "table_name", "left").fillna(0)


def count_nulls(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Count the nulls in each of ``columns`` in a single scan."""
    counts = df.agg(*(F.count_if(F.isnull(column)).alias(column) for column in columns))
    return counts.unpivot([], list(columns), "column_name", "null_count")


def fact_null_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return null counts for the monitored fact columns, in descending order."""
    return count_nulls(Star(spark, location).facts, NULL_CHECK_COLUMNS).orderBy(
        F.desc("null_count"), "column_name"
    )


def referential_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count null, orphaned and matched rows, and unreferenced dimension members, for each foreign key.

    Foreign and primary keys are unioned and aggregated, which avoids twelve joins and scans the facts once.
    """
    star = Star(spark, location)
    foreign_keys = dict(enumerate(FOREIGN_KEYS))
    key_dfs = []
    for table in dict.fromkeys(table for table, _, _ in FOREIGN_KEYS):
        stack_args = [
            f"{fk_id}, {column}"
            for fk_id, (fk_table, column, _) in foreign_keys.items()
            if fk_table is table
        ]
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (link, key)"
        key_dfs.append(star.read(table).selectExpr(stack_expr, "true AS is_use"))
    for fk_id, (_, _, dimension) in foreign_keys.items():
        key_dfs.append(
            star.read(dimension).selectExpr(
                f"{fk_id} AS link", f"{dimension.key} AS key", "false AS is_use"
            )
        )
    metrics = (
        union_all(key_dfs)
        .groupBy("link", "key")
        .agg(
            F.count_if("is_use").alias("uses"),
            F.bool_or(~F.col("is_use")).alias("is_member"),
        )
        .groupBy("link")
        .agg(
            F.expr("sum(uses) FILTER (WHERE key IS NULL) AS null_rows"),
            F.expr(
                "sum(uses) FILTER (WHERE key IS NOT NULL AND NOT is_member) AS orphan_rows"
            ),
            F.expr("sum(uses) FILTER (WHERE is_member) AS matched_rows"),
            F.expr("count_if(uses = 0) AS unused_members"),
        )
    )
    fk_names = [
        (fk_id, table.name, column)
        for fk_id, (table, column, _) in foreign_keys.items()
    ]
    fk_names_df = create_literal_df(
        spark, fk_names, "link int, table_name string, column_name string"
    )
    return fk_names_df.join(metrics, "link", "left").drop("link").fillna(0)


def call_inconsistencies(spark: SparkSession, location: str) -> DataFrame:
    """Return calls whose fact rows have conflicting call-level values, and the affected columns.

    Call-level reports use the first fact row, so they may be wrong for these calls.
    Nulls are ignored in the comparison.
    """
    conflicting_columns = (
        F.when(F.min(column) != F.max(column), column)
        for column in sorted(CALL_COLUMNS)
    )
    return (
        Star(spark, location)
        .facts.groupBy(CALL.key)
        .agg(
            F.count("*").alias("fact_rows"),
            F.concat_ws(",", *conflicting_columns).alias("differing_columns"),
        )
        .filter("differing_columns != ''")
    )


def port_name_variants(spark: SparkSession, location: str) -> DataFrame:
    """Find port names that differ only in case or surrounding spaces, which splits their metrics in every report.

    Each variant includes its fact row count and its group's ``main_name``: the variant with the most fact rows.
    """
    star = Star(spark, location)
    ports = star.read(PORT, "port_name").join(
        star.facts.groupBy(PORT.key).count(), PORT.key, "left"
    )
    # Each window partition holds the name variants of a single port.
    name_window = Window.partitionBy(F.lower(F.trim("port_name")))
    return (
        ports.select(
            "port_name",
            F.zeroifnull("count").alias("fact_rows"),
            F.first("port_name")
            .over(name_window.orderBy(F.desc("count"), "port_name"))
            .alias("main_name"),
            F.count("*").over(name_window).alias("spellings"),
        )
        .filter("spellings > 1")
        .drop("spellings")
    )
