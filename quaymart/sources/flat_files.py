"""Readers for folders of CSV or JSON Lines exports.

Every value is read as a string, so an unparseable value becomes a validation error on its record,
as in any other source. A line is malformed only if it cannot be parsed as a record.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.concurrency import run_concurrently
from quaymart.model.record import FIELDS, FieldKind
from quaymart.model.rejects import REJECTED_FILES
from quaymart.operators.joins import look_up
from quaymart.operators.rows import create_literal_df, union_all
from quaymart.sources.json_records import decode_objects
from quaymart.sources.sheet import FILE_ID, ROW_NO
from quaymart.storage.folders import read_first_line
from quaymart.storage.scratch import Scratch

# Index of a CSV file among all input files, sorted by name.
FILE_NO = "file_no"

MAX_HEADER_LENGTH = 100_000

_RAW_COLUMNS = [field.column for field in FIELDS]
_FILE_ID_EXPR = f"_metadata.file_path AS {FILE_ID}"
_LINE_ID_EXPR = "monotonically_increasing_id() AS line_id"
_POSITION_IN_FILE = "place_in_file"


class CsvReadResult(NamedTuple):
    """The raw rows, malformed lines and rejected files from reading a CSV folder."""

    rows: DataFrame
    malformed: DataFrame
    refused: DataFrame


def read_csv(spark: SparkSession, path: str, scratch: Scratch) -> CsvReadResult:
    """Read RFC 4180 files with the 66 source columns in any order, ignoring extra columns.

    ``row_no`` is the 1-based record number within a file, and ``file_id`` is the file path. Files with
    missing columns are rejected. In files with CRLF line endings, CRLF inside values is normalized to LF.
    Values may span multiple lines, so each file is read by a single task.
    """
    result = _read_by_header(
        spark, path, scratch, {field.source: field.column for field in FIELDS}
    )
    return result._replace(
        rows=result.rows.withColumnRenamed(_POSITION_IN_FILE, ROW_NO)
    )


def read_sheet_csv(spark: SparkSession, path: str, scratch: Scratch) -> CsvReadResult:
    """Like ``read_csv``, but for files that use the sheet's column names and include ``row_no``."""
    result = _read_by_header(
        spark, path, scratch, {column: column for column in (ROW_NO, *_RAW_COLUMNS)}
    )
    row_no = F.col(ROW_NO).try_cast("bigint")
    line = F.when(row_no.isNull(), F.to_csv(F.struct(ROW_NO, *_RAW_COLUMNS)))
    rows, malformed = _split_malformed(
        result.rows.drop(_POSITION_IN_FILE).withColumns({"line": line, ROW_NO: row_no})
    )
    return CsvReadResult(rows, result.malformed.union(malformed), result.refused)


def read_json_lines(
    spark: SparkSession, path: str, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Read JSON Lines files keyed by sheet column name, returning the raw rows and malformed lines."""
    lines = (
        spark.read.text(path, recursiveFileLookup=True)
        .selectExpr(_FILE_ID_EXPR, "value")
        .filter("value != ''")
    )
    text_keys = [
        field.column for field in FIELDS if field.domain.kind is FieldKind.TEXT
    ]
    decoded = decode_objects(
        lines, "value", {key: key for key in (ROW_NO, *_RAW_COLUMNS)}, text_keys
    )
    row_no = f"try_cast({ROW_NO} AS bigint)"
    line = f"IF({row_no} IS NULL, value, NULL) AS line"
    return _split_malformed(
        scratch.save(
            decoded.selectExpr(
                _FILE_ID_EXPR, line, f"{row_no} AS {ROW_NO}", *_RAW_COLUMNS
            )
        )
    )


def _read_by_header(
    spark: SparkSession, path: str, scratch: Scratch, column_map: Mapping[str, str]
) -> CsvReadResult:
    """Parse files in groups with the same column count, then map each row's values using its file's header."""
    layouts = []
    rejected = []
    files_by_width = defaultdict(list)
    for file_no, (file_name, file_path, header) in enumerate(
        _read_headers(spark, path)
    ):
        if missing := [column for column in column_map if column not in header]:
            rejected.append(
                (file_path, file_name, f"missing_columns: {', '.join(missing)}")
            )
        else:
            layouts.append(
                (
                    file_path,
                    file_name,
                    file_no,
                    [header.index(column) for column in column_map],
                )
            )
            files_by_width[len(header)].append(file_path)
    lines = scratch.save(
        union_all(
            _read_csv_lines(spark, path, *group)
            for group in files_by_width.items() or [(1, [])]
        )
    )
    first_ids = lines.groupBy(FILE_ID).agg(F.min("line_id").alias("first_id"))
    layouts_df = create_literal_df(
        spark,
        layouts,
        f"{FILE_ID} string, file_name string, {FILE_NO} int, places array<int>",
    )
    records, malformed = _split_malformed(lines)
    rows = look_up(
        records, {FILE_ID: scratch.save(layouts_df.join(first_ids, FILE_ID))}, "inner"
    ).selectExpr(
        FILE_ID,
        "file_name",
        FILE_NO,
        f"line_id - first_id + 1 AS {_POSITION_IN_FILE}",
        *(
            f"cells[places[{i}]] AS {column}"
            for i, column in enumerate(column_map.values())
        ),
    )
    return CsvReadResult(
        rows, malformed, create_literal_df(spark, rejected, REJECTED_FILES.schema)
    )


def _read_headers(spark: SparkSession, path: str) -> list[tuple[str, str, list[str]]]:
    """Return (name, path, header) tuples sorted by name. Like Spark's file listing, this has one entry per file.

    A Spark scan cannot stop after a file's first line, so the start of each file is read directly.
    """

    def read_header(file_path: str) -> tuple[str, str, list[str]]:
        file_name = file_path.rpartition("/")[2]
        line = read_first_line(spark, file_path, MAX_HEADER_LENGTH)
        return (
            (file_name, file_path, next(csv.reader([line])))
            if line
            else (unquote(file_name), file_path, [])
        )

    files = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    return sorted(
        run_concurrently(
            spark,
            (partial(read_header, file.replace(":///", ":/", 1)) for file in files),
        )
    )


def _read_csv_lines(
    spark: SparkSession, path: str, num_columns: int, files: Sequence[str]
) -> DataFrame:
    """Parse each data line into ``cells``, keeping the raw ``line`` if it does not have ``num_columns`` values."""
    cell_columns = [f"cell_{i}" for i in range(num_columns)]
    lines = spark.read.csv(
        path,
        ", ".join(f"{name} string" for name in (*cell_columns, "line")),
        header=True,
        multiLine=True,
        escape='"',
        columnNameOfCorruptRecord="line",
        recursiveFileLookup=True,
    )
    filtered = lines.filter(F.col("_metadata.file_path").isin(files))
    return filtered.selectExpr(
        _FILE_ID_EXPR,
        "line",
        f"array({', '.join(cell_columns)}) AS cells",
        _LINE_ID_EXPR,
    )


def _split_malformed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_malformed = F.col("line").isNotNull()
    return parsed.filter(~is_malformed).drop("line"), parsed.filter(
        is_malformed
    ).select(FILE_ID, "line")
