"""Reads the cells of a workbook's first worksheet as text. Runs inside Spark tasks, one row at a time."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

# Built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {str(format_id) for format_id in (*range(14, 23), 45, 46, 47)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')

# Placeholder for error cells, which count as non-empty but have no value.
_ERROR_TEXT = "NaN"


def first_tab_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield ``(row number, {column number: text})`` from the first worksheet, skipping empty cells and rows."""
    with ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        workbook = fromstring(archive.read(workbook_path))
        relationships = _read_relationships(archive, workbook_path)
        sheet = workbook.find("{*}sheets/{*}sheet")
        sheet_path = relationships[
            next(value for name, value in sheet.items() if name.endswith("}id"))
        ]
        reader = _CellReader(
            _read_shared_strings(archive, relationships.get("sharedStrings")),
            _read_date_styles(archive, relationships.get("styles")),
            _get_epoch(workbook),
        )
        row_number = 0
        for row in _iter_elements(archive, sheet_path, "row"):
            row_number = max(int(row.get("r", 0)), row_number + 1)
            if cells := reader.cells(row):
                yield row_number, cells


@dataclass(frozen=True)
class _CellReader:
    strings: list[str]
    date_styles: set[str]
    epoch: datetime

    def cells(self, row: Element) -> dict[int, str]:
        cells, column_number = {}, 0
        for cell in row:
            column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
            if text := self._text(cell):
                cells[column_number] = text
        return cells

    def _text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_parse_rich_text, cell))
        value = cell.findtext(cell.tag[:-1] + "v")
        if not value or cell_type in ("str", "d"):
            return value and _unescape(value)
        if cell_type == "s":
            return self.strings[int(value)]
        if cell_type == "b":
            return "false" if value == "0" else "true"
        return (
            _ERROR_TEXT
            if cell_type == "e"
            else self._number_text(value, cell.get("s", "0") in self.date_styles)
        )

    def _number_text(self, value: str, is_date: bool) -> str:
        try:
            if is_date:
                return (
                    self.epoch + timedelta(seconds=(float(value) * 86_400 + 0.5) // 1)
                ).isoformat(" ")
            return value if value.lstrip("-").isdigit() else repr(float(value))
        except (ValueError, OverflowError):
            return value


def _read_relationships(archive: ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of an archive part's relationships, keyed by both ID and type."""
    folder, name = posixpath.split(part_path)
    targets = {}
    for relationship in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join("/", folder, relationship.get("Target"))
        ).lstrip("/")
        targets[relationship.get("Id")] = targets[
            posixpath.basename(relationship.get("Type"))
        ] = path
    return targets


def _iter_elements(archive: ZipFile, path: str, tag_name: str) -> Iterator[Element]:
    suffix = f"}}{tag_name}"
    with archive.open(path) as stream:
        for _, element in iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _parse_rich_text(item: Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic hints."""
    return "".join(
        (
            _unescape(child.text or "")
            if child.tag.endswith("}t")
            else _parse_rich_text(child)
        )
        for child in item
        if child.tag.endswith(("}t", "}r"))
    )


def _unescape(text: str) -> str:
    """Decode ``_xHHHH_`` escapes, which store characters that are invalid in XML as UTF-16 code units."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _read_shared_strings(archive: ZipFile, path: str | None) -> list[str]:
    return (
        [_parse_rich_text(item) for item in _iter_elements(archive, path, "si")]
        if path
        else []
    )


def _read_date_styles(archive: ZipFile, path: str | None) -> set[str]:
    if not path:
        return set()
    styles = fromstring(archive.read(path))
    date_format_ids = _DATE_FORMAT_IDS | {
        custom_format.get("numFmtId")
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[ymdhs]",
            _FORMAT_LITERALS.sub("", custom_format.get("formatCode")),
            re.IGNORECASE,
        )
    }
    cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if style.get("numFmtId") in date_format_ids
    }


def _get_epoch(workbook: Element) -> datetime:
    uses_1904_epoch = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.iterfind("{*}workbookPr")
    )
    return datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    return number
