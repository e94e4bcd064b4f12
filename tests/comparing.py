"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from quaymart.definitions import load_sql_definition


def run_sql(statement: str, location: str) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB against the tables at ``location`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(location).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_matches_definition(df: DataFrame, name: str, location: str) -> None:
    """Assert that ``df`` matches the SQL definition ``name``, including row order if it ends in ORDER BY."""
    statement = load_sql_definition(name)
    columns, rows = run_sql(statement, location)
    assert [column for column in df.columns if column in columns] == columns
    expected = [tuple(map(_normalize_value, row)) for row in rows]
    actual = [
        tuple(_normalize_value(row[column]) for column in columns)
        for row in df.collect()
    ]
    assert (
        Counter(actual) - Counter(expected),
        Counter(expected) - Counter(actual),
    ) == ({}, {})
    if statement.splitlines()[-1].startswith("ORDER BY"):
        assert actual == expected


def _normalize_value(value):
    """Round floats to 13 significant digits, since their lowest bits depend on summation order."""
    return float(f"{value:.13g}") if isinstance(value, float) else value
