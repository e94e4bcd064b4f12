"""Read and write binary record files. All I/O goes through Spark, so any file system it supports works."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaymart.llm.batches import map_batches
from quaymart.storage.folders import Folder

Parser = Callable[[BinaryIO], Iterator[dict]]

# Spark's size limit for a single value in a row.
MAX_RECORD_BYTES = 2**31 - 1
MAX_LINE_BYTES = 1024 * 1024
RECORDS_PER_FILE = 25_000

_BATCH_BYTES = 2 * 1024 * 1024
_INFLATE_CHUNK_BYTES = 8192
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")


def read_records(
    spark: SparkSession, path: str, parse: Parser, columns_ddl: str
) -> DataFrame:
    """Parse the plain or gzipped files under ``path`` into rows of file, the ``columns_ddl`` columns and fault.

    Files are not splittable and must each be under 2 GB. They are decompressed incrementally during parsing.
    """
    schema = f"file string, {columns_ddl}, fault string"
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "path", "content"
    )
    return map_batches(
        files,
        partial(_parse_files, parse, to_arrow_schema(StructType.fromDDL(schema))),
        schema,
    )


def write_records(records: DataFrame, path: str, suffix: str, level: int = 1) -> None:
    """Write a column of binary records to the next numbered folder in ``path``, one gzip member per record.

    The folder is published atomically once all its files are complete.
    """
    members = map_batches(
        records, partial(_compress, level), "member binary"
    ).selectExpr("string(member)")
    target = Folder(records.sparkSession, path)
    with target.draft() as staging:
        members.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
            staging.path, "none", lineSep="\0"
        )
        staging.rename_files("part-", lambda name: name.removesuffix(".txt") + suffix)
        staging.publish_next(target, "batch-")


def split_response(block: bytes) -> dict[str, bytes]:
    """Split a block into its HTTP ``head`` (including the blank line) and ``payload``. Non-HTTP blocks are all payload."""
    header_end = 0
    if block.startswith(b"HTTP/"):
        blank_line = _HEADER_END_PATTERN.search(block)
        header_end = blank_line.end() if blank_line else len(block)
    return {"head": block[:header_end], "payload": block[header_end:]}


def _parse_files(
    parse: Parser, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record in _parse_file(parse, content.as_py()):
                rows.append({"file": path, **record})
                buffered_bytes += (
                    256 + len(record.get("head", b"")) + len(record.get("payload", b""))
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_file(parse: Parser, content: bytes) -> Iterator[dict]:
    stream = (
        io.BufferedReader(_MultiMemberGzipReader(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    try:
        yield from parse(stream)
    except (EOFError, zlib.error):
        yield {"fault": "bad_compression"}


class _MultiMemberGzipReader(io.RawIOBase):
    """Reader for concatenated gzip members. Avoids the standard reader's full buffer copy for every member."""

    def __init__(self, compressed: bytes):
        self._packed = compressed
        self._rewind()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def seek(self, position: int, whence: int = io.SEEK_SET) -> int:
        """Seek to an absolute position. ``whence`` is ignored."""
        if position < self._position - self._piece.tell():
            self._rewind()
        self._position -= self._piece.tell() - self._piece.seek(0)
        while self._position < position and self.read(
            min(position - self._position, _BATCH_BYTES)
        ):
            pass
        return self._position

    def readinto(self, buffer) -> int:
        while (
            not (bytes_read := self._piece.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._piece = io.BytesIO(chunk)
        self._position += bytes_read
        return bytes_read

    def _rewind(self) -> None:
        self._pieces, self._piece, self._position = (
            _inflate(self._packed),
            io.BytesIO(),
            0,
        )


def _inflate(compressed: bytes) -> Iterator[bytes]:
    offset = 0
    while offset < len(compressed):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while not decompressor.eof:
            if not (chunk := compressed[offset : offset + _INFLATE_CHUNK_BYTES]):
                raise EOFError
            yield decompressor.decompress(chunk)
            offset += len(chunk) - len(decompressor.unused_data)


def _compress(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = [
            _compress_unterminated_member(record, level)
            for record in batch[0].to_pylist()
        ]
        yield pa.record_batch([pa.array(members, pa.binary())], ["member"])


def _compress_unterminated_member(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark's text writer restores as the line separator.

    The last byte is the high byte of the record length. It is nonzero from 16 MiB, so an empty member is appended.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
