"""Batch jobs for each load mode. Each returns a report read back from the written warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaymart.loading.batch import LoadMode, run_batch_load
from quaymart.loading.facts import with_natural_keys
from quaymart.loading.warehouse import Warehouse
from quaymart.model.rejects import QUARANTINE, REJECTED_FILES
from quaymart.operators.rows import create_literal_df, union_all
from quaymart.plans.warehouse_audits import compare_tables, count_table_rows
from quaymart.sources.sheet import get_sheet_path
from quaymart.sources.star import Star
from quaymart.sources.workbooks import WORKBOOKS
from quaymart.storage.folders import Folder
from quaymart.storage.scratch import get_output_folder


def batch_warehouse_load(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    full_reload: bool | str = False,
) -> DataFrame:
    """Load the sheet into a new star schema and return the facts with their dimensions' natural keys."""
    warehouse_path = get_output_folder(spark, "warehouse", output).path
    run_batch_load(
        spark,
        get_sheet_path(spark, location),
        warehouse_path,
        LoadMode.from_switch(full_reload),
    )
    return _read_facts_with_natural_keys(spark, warehouse_path)


def load_csv_exports(
    spark: SparkSession, csv_path: str, output: str | None = None
) -> DataFrame:
    """Load a CSV directory into a new star schema and return the facts with their dimensions' natural keys."""
    warehouse_path = get_output_folder(spark, "warehouse", output).path
    run_batch_load(spark, csv_path, warehouse_path, source_format="csv")
    return _read_facts_with_natural_keys(spark, warehouse_path)


def _read_facts_with_natural_keys(
    spark: SparkSession, warehouse_path: str
) -> DataFrame:
    star = Star(spark, warehouse_path)
    return with_natural_keys(star.facts, star)


def workbook_warehouse_load(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load uploaded workbooks into a new star schema and return counts of rejected files and rows read, written and quarantined."""
    warehouse_path = get_output_folder(spark, "warehouse", output).path
    uploads_path = Folder(spark, location).table(WORKBOOKS).path
    report = run_batch_load(
        spark, uploads_path, warehouse_path, source_format="uploads"
    )
    warehouse = Warehouse.open(spark, warehouse_path)
    return union_all(
        [
            count_table_rows(warehouse).toDF("item", "row_count"),
            warehouse.read(REJECTED_FILES).selectExpr(
                "'files_refused' AS item", "count(*) AS row_count"
            ),
            create_literal_df(
                spark,
                [("rows_read", report.rows_read)],
                "item string, row_count bigint",
            ),
            warehouse.read(QUARANTINE).selectExpr(
                "'rows_quarantined' AS item", "count(*) AS row_count"
            ),
        ]
    )


def batch_full_reload(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Fully reload a copy of the existing warehouse from the sheet and return row counts before and after."""
    warehouse_path = get_output_folder(spark, "warehouse", output).path
    warehouse_before = Warehouse.copy_of(Star(spark, location), warehouse_path)
    run_batch_load(
        spark, get_sheet_path(spark, location), warehouse_path, LoadMode.FULL_RELOAD
    )
    counts_after_df = count_table_rows(Star(spark, warehouse_path)).toDF(
        "table_name", "rows_after"
    )
    return (
        count_table_rows(warehouse_before)
        .toDF("table_name", "rows_before")
        .join(counts_after_df, "table_name")
    )


def batch_incremental_load(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Append the sheet to a copy of the warehouse and return counts to verify that rows were only added, with new keys."""
    source = Star(spark, location)
    warehouse_path = get_output_folder(spark, "warehouse", output).path
    warehouse = Warehouse.copy_of(source, warehouse_path)
    run_batch_load(
        spark, get_sheet_path(spark, location), warehouse_path, LoadMode.APPEND
    )
    return compare_tables(source.read, warehouse.read).selectExpr(
        "table_name",
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_unchanged",
        "distinct_keys",
    )
