"""The batch job: loads a sheet, flat files or workbooks into a warehouse."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from enum import Enum
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quaymart.loading.increment import Increment, LoadReport, load_increment
from quaymart.loading.staging import POSITION
from quaymart.loading.warehouse import Warehouse
from quaymart.model.rejects import (
    MALFORMED_LINES,
    QUARANTINE,
    REJECTED_FILES,
    RejectTable,
)
from quaymart.model.star import FACT, TABLES, Table
from quaymart.operators.cleaning import validate
from quaymart.operators.sizes import repartition_if_needed
from quaymart.session import wide_rows
from quaymart.sources.flat_files import (
    FILE_NO,
    CsvReadResult,
    read_csv,
    read_json_lines,
    read_sheet_csv,
)
from quaymart.sources.sheet import FILE_ID, ROW_NO, read_sheet
from quaymart.sources.workbooks import read_workbook_folder, unpack_workbooks
from quaymart.storage.scratch import Scratch

log = logging.getLogger(__name__)

# Case-insensitive values that enable the full-reload flag.
TRUTHY_VALUES = ("true", "1", "yes")


class LoadMode(Enum):
    """How the job handles a warehouse that already contains facts."""

    INITIAL = "leave it alone"
    APPEND = "add to it"
    FULL_RELOAD = "replace it"

    @classmethod
    def from_switch(cls, full_reload: bool | str | None) -> LoadMode:
        """Return the load mode for a full-reload flag, which may be a string."""
        return (
            cls.FULL_RELOAD
            if str(full_reload).lower() in TRUTHY_VALUES
            else cls.INITIAL
        )


@dataclass(frozen=True)
class RawBatch:
    """Raw rows, the columns that define their source order, and rejected input that produced no rows."""

    rows: DataFrame
    order: Sequence[str] = (ROW_NO,)
    set_aside: dict[RejectTable, DataFrame] = field(default_factory=dict)

    @cached_property
    def positioned(self) -> DataFrame:
        """The rows with a ``position`` column, which is a struct if there are several ordering columns."""
        return self.rows.selectExpr("*", f"({', '.join(self.order)}) AS {POSITION}")

    def checked(self) -> DataFrame:
        """Validate the rows, replacing their raw cells with cleaned values and ``faults``."""
        return validate(repartition_if_needed(self.positioned, POSITION))


def _batch_from_csv(result: CsvReadResult, *order_columns: str) -> RawBatch:
    return RawBatch(
        result.rows,
        order_columns,
        {MALFORMED_LINES: result.malformed, REJECTED_FILES: result.refused},
    )


def _batch_from_json_lines(raw_df: DataFrame, malformed_df: DataFrame) -> RawBatch:
    return RawBatch(raw_df, (ROW_NO, FILE_ID), {MALFORMED_LINES: malformed_df})


def _batch_from_workbooks(files_df: DataFrame, scratch: Scratch) -> RawBatch:
    raw_df, rejected_df = unpack_workbooks(files_df, scratch)
    return RawBatch(raw_df, (FILE_ID, ROW_NO), {REJECTED_FILES: rejected_df})


# Readers by input format: a Parquet sheet, the terminals' CSV exports, sheet exports as CSV
# or JSON Lines, .xlsx files, or a Parquet table of uploaded workbooks.
READERS: dict[str, Callable[[SparkSession, str, Scratch], RawBatch]] = {
    "parquet": lambda spark, path, scratch: RawBatch(read_sheet(spark, path)),
    "csv": lambda spark, path, scratch: _batch_from_csv(
        read_csv(spark, path, scratch), FILE_NO, ROW_NO
    ),
    "sheet-csv": lambda spark, path, scratch: _batch_from_csv(
        read_sheet_csv(spark, path, scratch), ROW_NO, FILE_NO
    ),
    "json": lambda spark, path, scratch: _batch_from_json_lines(
        *read_json_lines(spark, path, scratch)
    ),
    "xlsx": lambda spark, path, scratch: _batch_from_workbooks(
        read_workbook_folder(spark, path), scratch
    ),
    "uploads": lambda spark, path, scratch: _batch_from_workbooks(
        spark.read.parquet(path), scratch
    ),
}


def run_batch_load(
    spark: SparkSession,
    source_path: str,
    warehouse_path: str,
    mode: LoadMode = LoadMode.INITIAL,
    source_format: str = "parquet",
    tables: Sequence[Table] = TABLES,
) -> LoadReport:
    """Load the input at ``source_path`` into the warehouse at ``warehouse_path``.

    In the default mode the job is idempotent: a rerun completes an interrupted load, and skips
    reading the input once the warehouse contains facts. A full reload builds a new version
    separately, so the old one serves readers until the new one is complete.
    """
    if mode is LoadMode.FULL_RELOAD:
        with Warehouse.replacement(spark, warehouse_path) as warehouse:
            return load_batch(warehouse, source_path, mode, source_format, tables)
    return load_batch(
        Warehouse.open(spark, warehouse_path), source_path, mode, source_format, tables
    )


def load_batch(
    warehouse: Warehouse,
    source_path: str,
    mode: LoadMode = LoadMode.INITIAL,
    source_format: str = "parquet",
    tables: Sequence[Table] = TABLES,
) -> LoadReport:
    """Load the input at ``source_path`` into an already open warehouse. See ``run_batch_load``."""
    load_id = _next_load_id(warehouse, f"{source_format} {source_path}")
    if mode is LoadMode.INITIAL and warehouse.has_facts():
        log.info("%s already holds facts; nothing is loaded", warehouse.folder.path)
        return LoadReport(load_id)
    with wide_rows(warehouse.spark), Scratch(warehouse.spark) as scratch:
        batch = READERS[source_format](warehouse.spark, source_path, scratch)
        increment = Increment(
            load_id, batch.checked(), {QUARANTINE: batch.positioned}, batch.set_aside
        )
        return load_increment(warehouse, increment, scratch, tables)


def _next_load_id(warehouse: Warehouse, source_id: str) -> str:
    """Return a load id for ``source_id`` that is stable across retries until the load completes."""
    return warehouse.table(FACT).next_part(
        f"batch-{hashlib.sha256(source_id.encode()).hexdigest()[:12]}-"
    )
