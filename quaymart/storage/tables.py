"""Parquet tables with atomic writes.

Every write goes to a hidden staging folder and is committed with a single rename. Readers therefore
never see a partial write, and committed data is never deleted. The file system must support atomic
folder renames, which Structured Streaming checkpoints also require.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaymart.storage.folders import Folder, OwnedFolder, zero_pad

PART = "part"
_VERSION_PREFIX = "version="


class RowCounter:
    """Counts ``rows`` during the write to avoid a second pass over the data."""

    def __init__(self, rows: DataFrame):
        self._observation = Observation()
        self.rows = rows.observe(self._observation, F.expr("count(*) AS rows"))

    @property
    def count(self) -> int:
        """The row count. Blocks until ``rows`` has been written."""
        return self._observation.get["rows"]


def write_rows(rows: DataFrame, folder: Folder, *partition_cols: str) -> int:
    """Write ``rows`` to a new folder as Parquet and return the row count."""
    counter = RowCounter(rows)
    counter.rows.write.parquet(folder.path, partitionBy=list(partition_cols) or None)
    return counter.count


class AppendTable:
    """A Parquet table with one ``part=<name>`` partition per write."""

    def __init__(self, folder: Folder, schema: str | None = None):
        self.folder = folder
        self.schema = schema

    def part_count(self) -> int:
        return self.folder.count(f"{PART}=")

    def next_part(self, prefix: str = "") -> str:
        """Return the next partition name for ``prefix`` by incrementing its last committed sequence number."""
        return prefix + zero_pad(self.folder.highest_number(f"{PART}={prefix}") + 1)

    def parts(self) -> list[str]:
        return self.folder.names(f"{PART}=")

    def parts_descending(self) -> Iterator[str]:
        return self.folder.names_descending(f"{PART}=")

    def has(self, partition: str) -> bool:
        return self._part_folder(partition).exists()

    def read(self, partition: str | None = None) -> DataFrame:
        """Read one partition, or all currently committed partitions if none is given."""
        folder = self._part_folder(partition) if partition else self.folder
        return folder.spark.read.load(
            folder.path, "parquet", self.schema, recursiveFileLookup=True
        )

    def read_parts(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions without listing the others."""
        paths = [self._part_folder(partition).path for partition in partitions]
        return self.folder.spark.read.load(
            paths, "parquet", self.schema, recursiveFileLookup=True
        )

    def append(self, rows: DataFrame, partition: str) -> int:
        """Append ``rows`` as a new partition and return the row count."""
        with self.new_part(partition) as staging_folder:
            return write_rows(rows, staging_folder)

    def append_empty(self, partition: str) -> None:
        """Mark ``partition`` as committed without adding rows."""
        self._part_folder(partition).create()

    def append_if_any(self, rows: DataFrame, partition: str) -> int:
        """Like ``append``, but skip an empty partition unless it is the table's first, to avoid empty files."""
        with self.folder.draft() as staging_folder:
            row_count = write_rows(rows, staging_folder)
            if row_count or not self.part_count():
                self.publish(staging_folder, partition)
            return row_count

    @contextmanager
    def new_part(self, partition: str) -> Iterator[Folder]:
        """Yield a staging folder that is committed as ``partition`` if the block succeeds."""
        with self.folder.draft() as staging_folder:
            yield staging_folder
            self.publish(staging_folder, partition)

    def publish(self, staging_folder: OwnedFolder, partition: str) -> None:
        """Commit a fully written staging folder as ``partition``."""
        if not staging_folder.publish_as(self._part_folder(partition)):
            raise FileExistsError(
                f"another job has written part {partition} of {self.folder.path}"
            )

    def _part_folder(self, partition: str) -> Folder:
        return self.folder / f"{PART}={partition}"


class UpsertTable:
    """A merge-on-read table with one current row per key, where an upsert writes only the changed rows.

    Each revision is a partition of changed rows. Reads return the latest row per key or, if ``combine``
    is given, merge a key's rows using the aggregate it returns for each column. After ``max_parts``
    revisions, the next is compacted into a full snapshot, which caps the number of partitions to merge.
    """

    _FULL = "-full"

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        max_parts: int = 64,
        combine: Callable[[str], Column] | None = None,
    ):
        self._table = AppendTable(folder)
        self._keys = list(keys)
        self._max_parts = max_parts
        self._combine = combine or (lambda column: F.max_by(column, PART))

    def last_revision(self) -> int:
        """Return the latest revision number, or -1 if there is none."""
        return int(next(self._table.parts_descending(), "-1").removesuffix(self._FULL))

    def upsert(self, rows: DataFrame, revision: int) -> None:
        """Upsert ``rows``, which must be unique by key. ``revision`` must be greater than the last revision."""
        if len(self._live_parts()) < self._max_parts:
            self._table.append(rows, zero_pad(revision))
        else:
            changes_df = rows.withColumn(PART, F.lit(zero_pad(revision)))
            self._table.append(
                self._merged(changes_df.unionByName(self._history())),
                zero_pad(revision) + self._FULL,
            )

    def read(self) -> DataFrame:
        active_partitions = self._live_parts()
        return (
            self._table.read(active_partitions[0])
            if len(active_partitions) == 1
            else self._merged(self._history())
        )

    def _live_parts(self) -> list[str]:
        """Return partition names, newest first, back to and including the latest full snapshot, if any."""
        active_partitions = []
        for partition in self._table.parts_descending():
            active_partitions.append(partition)
            if partition.endswith(self._FULL):
                break
        return active_partitions

    def _history(self) -> DataFrame:
        folder = self._table.folder
        active_partitions = self._live_parts()
        if not active_partitions:
            raise FileNotFoundError(f"nothing has been written to {folder.path} yet")
        schema = self._table.read(active_partitions[0]).schema.toDDL()
        reader = folder.spark.read.schema(f"{schema}, {PART} string").option(
            "basePath", folder.path
        )
        return reader.parquet(
            *(f"{folder.path}/{PART}={partition}" for partition in active_partitions)
        )

    def _merged(self, history_df: DataFrame) -> DataFrame:
        dtypes = {name: dtype for name, dtype in history_df.dtypes if name != PART}
        agg_exprs = (
            self._combine(name).cast(dtypes[name]).alias(name)
            for name in dtypes
            if name not in self._keys
        )
        return history_df.groupBy(*self._keys).agg(*agg_exprs).select(*dtypes)


def get_current_version(location: Folder) -> Folder | None:
    """Return the latest committed version under ``location``, or None if there is none."""
    latest_version = location.highest_number(_VERSION_PREFIX)
    return (
        location / f"{_VERSION_PREFIX}{zero_pad(latest_version)}"
        if latest_version
        else None
    )


def get_first_version(location: Folder) -> Folder:
    return location / f"{_VERSION_PREFIX}{zero_pad(1)}"


@contextmanager
def next_version(location: Folder) -> Iterator[Folder]:
    """Yield a staging folder that becomes the current version if the block succeeds.

    Earlier versions are retained for in-flight readers and for rollback.
    """
    with location.draft() as staging_folder:
        yield staging_folder
        staging_folder.publish_next(location, _VERSION_PREFIX)


def replace_table(location: Folder, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as the next version of a table and return a DataFrame that reads it back."""
    with next_version(location) as version_folder:
        rows.write.parquet(version_folder.path)
    return read_table(location, rows.schema)


def read_table(location: Folder, schema: StructType | None = None) -> DataFrame:
    """Read the current version of a table written by ``replace_table``."""
    version_folder = get_current_version(location)
    if version_folder is None:
        raise FileNotFoundError(f"nothing has been written to {location.path} yet")
    return location.spark.read.load(version_folder.path, "parquet", schema)
