"""Compacts the many small parts written by a streaming load into a few large files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from quaymart.concurrency import run_concurrently
from quaymart.loading.warehouse import Warehouse
from quaymart.model.rejects import REJECT_TABLES, REPLACED_REJECTS, RejectTable
from quaymart.model.star import ARRIVAL_KEY, FACT, TABLES, Table
from quaymart.session import wide_rows
from quaymart.sources.star import Star
from quaymart.storage.folders import zero_pad


def compact(
    source: Star,
    target_path: str,
    overrides: Mapping[Table | RejectTable, DataFrame] | None = None,
) -> Warehouse:
    """Rewrite all rows of ``source`` as the next version at ``target_path``, which may be the source's own path.

    Facts are clustered by arrival date, so scans filtered by month can skip unrelated files.
    Stop all loads first. They resume where they left off afterwards, and the old version is retained.
    Tables in ``overrides`` are written from the given DataFrames instead.
    """

    def get_part_counts() -> dict[Table | RejectTable, int]:
        return {
            table: source.table(table).part_count()
            for table in (*TABLES, *REJECT_TABLES)
        }

    initial_counts = get_part_counts()
    tables = (
        *TABLES,
        *(
            table
            for table in REJECT_TABLES
            if initial_counts[table] and table is not REPLACED_REJECTS
        ),
    )
    table_dfs = {table: source.read(table) for table in tables} | dict(overrides or {})
    with wide_rows(source.spark), Warehouse.replacement(
        source.spark, target_path
    ) as target:
        run_concurrently(
            source.spark,
            (
                partial(_rewrite_table, target, table, df)
                for table, df in table_dfs.items()
            ),
        )
        target.continue_from(source)
        if get_part_counts() != initial_counts:
            raise RuntimeError(
                f"a load wrote to {source.folder.path} meanwhile; stop it and compact again"
            )
    return Warehouse(source.spark, target_path)


def _rewrite_table(
    target: Warehouse, table: Table | RejectTable, rows: DataFrame
) -> None:
    if isinstance(table, RejectTable):
        output_df = rows.hint("rebalance")
    else:
        output_df = (
            rows.orderBy(ARRIVAL_KEY, FACT.key)
            if table is FACT
            else rows.orderBy(table.key)
        )
    target.table(table).append(output_df, zero_pad(1))
