"""Read and write WARC 1.1 files (ISO 28500)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.llm.archives.files import (
    MAX_LINE_BYTES,
    MAX_RECORD_BYTES,
    read_records,
    split_response,
    write_records,
)
from quaymart.llm.frames import utf8_bytes

# Maps column names to WARC header fields. The last three preserve fields specific to ARC version 2.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
    "result_code": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}

_HEADER_TO_COLUMN = {
    name.lower().encode(): column
    for column, name in {**HEADER_FIELDS, "length": "Content-Length"}.items()
}
_RECORD_TERMINATOR = b"\r\n\r\n"


def labelled_digest(content: Column | str) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def write_warc(records: DataFrame, path: str, level: int = 1) -> None:
    """Append ``records`` to the archive at ``path`` as ``.warc.gz`` files with one gzip member per record.

    A record's block is its ``head`` plus ``payload``, with nulls treated as empty. Non-null columns
    listed in ``HEADER_FIELDS`` become header fields, with line breaks replaced by spaces. The block's
    length and digest are computed here, and other columns are ignored.
    """
    block = F.concat(utf8_bytes("head"), utf8_bytes("payload"))
    records = records.withColumn("block_digest", labelled_digest(block))
    header_lines = (
        F.concat(
            F.lit(f"{name}: "),
            F.replace(
                F.replace(column, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
            ),
        )
        for column, name in HEADER_FIELDS.items()
        if column in records.columns
    )
    length_line = F.concat(F.lit("Content-Length: "), F.octet_length(block))
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, length_line).cast(
        "binary"
    )
    serialized = F.concat(
        header, F.lit(_RECORD_TERMINATOR), block, F.lit(_RECORD_TERMINATOR)
    )
    write_records(records.select(serialized.alias("record")), path, ".warc.gz", level)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under ``path``, one row per record: file, the ``HEADER_FIELDS``, head, payload and fault.

    A corrupt segment produces one row whose ``fault`` is ``bad_header``, ``bad_length`` or
    ``bad_compression``. Parsing resumes at the next record where possible.
    """
    columns_ddl = ", ".join(f"{column} string" for column in HEADER_FIELDS)
    return read_records(
        spark, path, parse_warc, f"{columns_ddl}, head binary, payload binary"
    )


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    skipping = False
    while line := stream.readline(MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            record = _parse_record(stream)
            skipping = "fault" in record
            yield record
        elif not skipping and not line.isspace():
            skipping = True
            yield {"fault": "bad_header"}


def _parse_record(stream: BinaryIO) -> dict:
    fields = _parse_header_fields(stream)
    length = fields.pop("length", "")
    if not length.isdecimal() or len(length) > 18:
        return {**fields, "fault": "bad_header"}
    block_start = stream.tell()
    block = stream.read(min(int(length), MAX_RECORD_BYTES))
    if (
        len(block) != int(length)
        or stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR
    ):
        stream.seek(block_start)
        return {**fields, "fault": "bad_length"}
    is_http = fields.get("content_type", "").startswith("application/http")
    return {
        **fields,
        **(split_response(block) if is_http else {"head": b"", "payload": block}),
    }


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, column = {}, None
    while line := stream.readline().rstrip(b"\r\n"):
        if line.startswith((b" ", b"\t")):
            value = f"{fields.get(column, '')} {line.strip().decode(errors='replace')}".lstrip()
        else:
            name, _, raw_value = line.partition(b":")
            column = _HEADER_TO_COLUMN.get(name.lower())
            value = raw_value.strip().decode(errors="replace")
        if column:
            fields[column] = value
    return fields
