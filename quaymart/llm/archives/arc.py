"""Read version 1 and version 2 ARC files.

Each record consists of a header line, a content block of the declared length, and a line feed. The
first record in a file is the version block, which defines the header fields.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from quaymart.llm.archives.files import (
    MAX_LINE_BYTES,
    MAX_RECORD_BYTES,
    read_records,
    split_response,
)

VERSION_BLOCK_PREFIX = "filedesc://"

RECORD_SCHEMA = (
    "offset bigint, version int, url string, ip_address string, archive_date string, content_type string,"
    " result_code string, checksum string, location string, head binary, payload binary"
)

# Header patterns by version. Legacy crawlers left spaces in URLs and content types, and wrote dates
# without seconds or with milliseconds. The version 2 fields end with the record's offset and file name.
_COMMON_FIELDS_PATTERN = r"(?P<url>\S.*?) (?P<ip_address>\S+) (?P<archive_date>\d{12,17}) (?P<content_type>\S.{0,255}?)"
_V2_FIELDS_PATTERN = (
    r"(?P<result_code>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
)
_LENGTH_PATTERN = r"(?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    2: re.compile(
        f"{_COMMON_FIELDS_PATTERN} {_V2_FIELDS_PATTERN} {_LENGTH_PATTERN}", re.ASCII
    ),
    1: re.compile(f"{_COMMON_FIELDS_PATTERN} {_LENGTH_PATTERN}", re.ASCII),
}


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per record under ``path``, including version blocks, with file, ``RECORD_SCHEMA`` and fault columns.

    ``offset`` is in uncompressed bytes. A corrupt section yields one row with a ``fault``. Parsing resumes
    at the next header line after ``bad_header`` or ``bad_length`` (the record does not match its declared
    length); ``bad_compression`` skips the rest of the file. An empty file yields no rows.
    """
    return read_records(spark, path, parse_arc, RECORD_SCHEMA)


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    """Yield records from one or more concatenated files. Without a version block, infer the version per header."""
    header_patterns = _HEADER_PATTERNS
    resyncing = False
    while line := stream.readline(MAX_LINE_BYTES):
        if line.isspace():
            continue
        block_offset = stream.tell()
        header_line = line.decode(errors="replace")
        is_version_block = header_line.startswith(VERSION_BLOCK_PREFIX)
        fields = _parse_header_fields(
            header_line, _HEADER_PATTERNS if is_version_block else header_patterns
        )
        block = (
            _read_block(stream, int(fields.pop("length")), is_version_block)
            if fields
            else None
        )
        if block is None:
            if not resyncing or fields:
                yield {
                    **fields,
                    "offset": block_offset - len(line),
                    "fault": "bad_length" if fields else "bad_header",
                }
            stream.seek(block_offset)
        else:
            if is_version_block:
                header_patterns = {
                    version: pattern
                    for version, pattern in _HEADER_PATTERNS.items()
                    if block.startswith(b"%d " % version)
                } or _HEADER_PATTERNS
            yield {
                **fields,
                "offset": block_offset - len(line),
                **split_response(block),
            }
        resyncing = block is None


def _parse_header_fields(line: str, header_patterns: dict[int, re.Pattern]) -> dict:
    for version, pattern in header_patterns.items():
        if match := pattern.fullmatch(line):
            return {"version": version, **match.groupdict()}
    return {}


def _read_block(stream: BinaryIO, length: int, is_version_block: bool) -> bytes | None:
    """Read ``length`` bytes, or return None if they are truncated or do not end at a record boundary.

    Version blocks skip the boundary check because some include the trailing line feed in their length.
    """
    block = stream.read(min(length, MAX_RECORD_BYTES))
    at_record_boundary = is_version_block or stream.readline(2) in (b"", b"\n", b"\r\n")
    return block if len(block) == length and at_record_boundary else None
