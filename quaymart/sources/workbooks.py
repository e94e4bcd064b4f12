"""Parse uploaded .xlsx workbooks into raw rows, distributing the files across executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.model.record import FIELDS
from quaymart.operators.joins import look_up
from quaymart.operators.sizes import repartition_if_needed
from quaymart.sources.sheet import FILE_ID, ROW_NO
from quaymart.sources.xlsx import first_tab_rows
from quaymart.storage.scratch import Scratch
from quaymart.workers import pickle_modules_by_value

WORKBOOKS = "workbook_files"

_ROWS_PER_BATCH = 2048


def read_workbook_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the .xlsx files at or under ``path``. Paths serve as file IDs, so files load in path order."""
    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    return files.selectExpr(
        f"path AS {FILE_ID}", "_metadata.file_name", "content AS file_bytes"
    )


def unpack_workbooks(files: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Return the raw rows from each file's first worksheet, and the rejected files with a ``reason``.

    ``files`` must have a unique ``file_id``, plus ``file_name`` and ``file_bytes``. A whole file is
    rejected if it is not a readable workbook or its header row is missing any of the 66 source columns.
    """
    pickle_modules_by_value(__name__, first_tab_rows.__module__)
    files = repartition_if_needed(
        files.select(FILE_ID, "file_name", "file_bytes"), FILE_ID
    )
    fields_ddl = ", ".join(f"{field.column} string" for field in FIELDS)
    schema = f"{FILE_ID} {dict(files.dtypes)[FILE_ID]}, file_name string, reason string, {ROW_NO} bigint, {fields_ddl}"
    unpacked = scratch.save(
        files.mapInArrow(
            partial(_unpack_batches, {f.source: f.column for f in FIELDS}), schema
        )
    )
    is_rejected = F.col("reason").isNotNull()
    rejected = scratch.save(
        unpacked.filter(is_rejected).select(FILE_ID, "file_name", "reason")
    )
    # Parsing can fail after some rows have been emitted, so drop all rows from rejected files.
    rows = look_up(
        unpacked.filter(~is_rejected).drop("reason"),
        {FILE_ID: rejected.select(FILE_ID)},
        "anti",
    )
    return rows, rejected


def _unpack_batches(
    columns: dict[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    names = [FILE_ID, "file_name", "reason", ROW_NO, *columns.values()]
    for batch in batches:
        types = [
            batch.schema.field(FILE_ID).type,
            pa.string(),
            pa.string(),
            pa.int64(),
            *[pa.string()] * len(columns),
        ]
        rows = (
            (file_id.as_py(), file_name.as_py(), *row)
            for file_id, file_name, content in zip(*batch.columns)
            for row in _iter_file_rows(content.as_py(), list(columns))
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(values, dtype) for values, dtype in zip(zip(*chunk), types)],
                names,
            )


def _iter_file_rows(content: bytes, headers: Sequence[str]) -> Iterator[tuple]:
    """Yield ``(reason, row_no, *cells)`` tuples. If the file is rejected, the last tuple has only ``reason`` set."""
    null_values = [None] * (1 + len(headers))
    try:
        rows = first_tab_rows(content)
        row_no, header_row = next(rows, (1, {}))
        column_by_header = (
            {name: column for column, name in reversed(header_row.items())}
            if row_no == 1
            else {}
        )
        if missing := [header for header in headers if header not in column_by_header]:
            yield (f"missing_columns: {', '.join(missing)}", *null_values)
            return
        columns = [column_by_header[header] for header in headers]
        for row_no, cells in rows:
            yield (None, row_no, *map(cells.get, columns))
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt archives and XML raise too many exception types to list, and a bad upload must not fail the job.
        yield (f"unreadable: {type(error).__name__}: {error}", *null_values)
