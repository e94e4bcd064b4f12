"""Builders for small input tables. All vessels, ports and figures in the tests are synthetic."""

import io
import json
import os
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from quaymart.model.record import FIELDS, MESSAGE_FIELDS
from quaymart.model.star import TABLES, get_column_type

NOON = datetime(2025, 1, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(10,4)": pa.decimal128(10, 4),
}
_SHEET_FIELDS = [
    ("row_no", pa.int64()),
    *((field.column, pa.string()) for field in FIELDS),
]
_SCHEMAS = {
    "operation_sheet": _SHEET_FIELDS,
    "sheet_corrections": [("correction_id", pa.int64()), *_SHEET_FIELDS],
    "message_corrections": [
        ("correction_id", pa.int64()),
        ("msg_offset", pa.int64()),
        ("payload", pa.string()),
    ],
    "operation_messages": [
        ("msg_offset", pa.int64()),
        ("received_at", pa.timestamp("us")),
        ("payload", pa.string()),
    ],
    "workbook_files": [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("file_bytes", pa.binary()),
    ],
    **{
        table.name: [
            (name, _ARROW_TYPES[get_column_type(name)]) for name in table.columns
        ]
        for table in TABLES
    },
}

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are empty, and missing values are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in _SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_sheet(folder: Path, *rows: dict) -> str:
    """Write raw rows, numbered from 1, to the operation sheet table and return its path."""
    raw_rows = [
        {column: None if cell is None else str(cell) for column, cell in row.items()}
        for row in rows
    ]
    write_tables(
        folder,
        operation_sheet=[
            {**row, "row_no": row_no} for row_no, row in enumerate(raw_rows, start=1)
        ],
    )
    return str(folder / "operation_sheet.parquet")


def make_message(offset: int, minutes: float = 0, **cells) -> dict:
    """Build a message from sheet cell values, received ``minutes`` after ``NOON``."""
    payload = {
        field.source: cells[field.column]
        for field in MESSAGE_FIELDS
        if field.column in cells
    }
    return {
        "msg_offset": offset,
        "received_at": NOON + timedelta(minutes=minutes),
        "payload": json.dumps(payload),
    }


def publish_messages(topic_dir: Path, messages: list[dict]) -> None:
    """Add one Parquet file of messages to a directory that simulates a topic."""
    topic_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(messages, pa.schema(_SCHEMAS["operation_messages"]))
    file_index = len(list(topic_dir.iterdir()))
    staging_path = topic_dir / "_unfinished"
    pq.write_table(table, staging_path)
    # Files are read in modification time order, so each needs a distinct timestamp.
    os.utime(staging_path, (NOON.timestamp() + file_index,) * 2)
    staging_path.rename(topic_dir / f"{file_index}.parquet")


def text_row(cells: list) -> str:
    """Return the XML for a worksheet row of inline strings."""
    return "<row>{}</row>".format(
        "".join(
            (
                "<c/>"
                if c is None
                else f'<c t="inlineStr"><is><t>{escape(str(c))}</t></is></c>'
            )
            for c in cells
        )
    )


def make_record_workbook(*rows: dict, fields=FIELDS, ending: str = "") -> bytes:
    """Build a workbook with a header of ``fields``, one row per record, and ``ending`` as trailing XML."""
    sheet_rows = [
        [field.source for field in fields],
        *([row.get(field.column) for field in fields] for row in rows),
    ]
    return make_workbook("".join(map(text_row, sheet_rows)) + ending)


def make_workbook(
    rows: str, strings: str = "", styles: str = "", settings: str = ""
) -> bytes:
    """Build an .xlsx file from XML parts. The first tab is stored as sheet2.xml, and sheet1.xml is empty."""

    def build_relationships(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
            for index, (rel_type, path) in enumerate(targets)
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{settings}'
            '<sheets><sheet name="Data" r:id="r1"/><sheet name="Notes" r:id="r0"/></sheets></workbook>'
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{styles}</styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()
