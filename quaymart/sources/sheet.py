"""Readers for the flat operations sheet, a Parquet table with ``row_no`` and one raw column per field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaymart.model.record import get_fields
from quaymart.operators.cleaning import get_cell_rules, clean
from quaymart.operators.rows import with_pushdown_barrier
from quaymart.storage.folders import Folder

SHEET = "operation_sheet"
ROW_NO = "row_no"

# Distinguishes rows from different files that share a row number.
FILE_ID = "file_id"


def get_sheet_path(spark: SparkSession, location: str) -> str:
    """Return the path of the sheet table under ``location``."""
    return Folder(spark, location).table(SHEET).path


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read ``row_no`` and the 66 raw columns by name. Raises ``ValueError`` if a column is missing."""
    raw = spark.read.parquet(path)
    return raw.selectExpr(ROW_NO, *(field.column for field in get_cell_rules(raw)))


def read_raw_sheet(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw sheet table under ``location``."""
    return read_sheet(spark, get_sheet_path(spark, location))


def read_sheet_values(
    spark: SparkSession, location: str, *field_names: str
) -> DataFrame:
    """Return ``row_no`` and the cleaned values of the given fields for every sheet row, including invalid rows."""
    return with_pushdown_barrier(
        clean(read_raw_sheet(spark, location), get_fields(*field_names))
    )
