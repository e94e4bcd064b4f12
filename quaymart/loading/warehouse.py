"""A versioned warehouse that supports incremental loads.

::

    <location>/version=<n>/                   a full reload starts the next version
        dim_vessel.parquet/part=<number>/     dimension members added by one load
        fact_port_operations.parquet/part=<load id>/arrival_month=<yyyymm>/
        quarantine.parquet/part=<load id>~<attempt>/      same layout for the other reject tables
        _turns/  _keys/                       write lock and key sequence high-water mark
    <location>/_progress/                     checkpoints for the warehouse's own stream

A load is committed if and only if its part of the fact table exists, even if that part is empty.
Its rejected records count only once it is committed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quaymart.concurrency import run_concurrently
from quaymart.model.rejects import REJECT_TABLES, RejectTable
from quaymart.model.star import CALL, DATE, FACT, TABLES, Table
from quaymart.operators.rows import conform_to_schema, union_all
from quaymart.session import wide_rows
from quaymart.sources.star import ATTEMPT_SEPARATOR, Star
from quaymart.storage.folders import Folder, zero_pad
from quaymart.storage.tables import get_current_version, get_first_version, next_version
from quaymart.storage.turns import take_turn

# Tables whose surrogate keys come from the warehouse's shared sequence.
SEQUENCED_TABLES = tuple(table for table in TABLES if table not in (CALL, DATE))

_MAX_KEY_PREFIX = "up-to-"
_LINEAGE_PREFIX = "_continues-"


class Warehouse(Star):
    """One version of a warehouse."""

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open the warehouse at ``location``, creating any missing tables."""
        root = Folder(spark, location)
        version = get_current_version(root)
        if version is None and root.table(FACT.name).exists():
            raise ValueError(
                f"{location} holds plain tables; copy them into a warehouse before loading"
            )
        return cls._with_tables(version or get_first_version(root))

    @classmethod
    @contextmanager
    def replacement(cls, spark: SparkSession, location: str) -> Iterator[Warehouse]:
        """Yield an empty warehouse that replaces the one at ``location`` if the block succeeds."""
        with next_version(Folder(spark, location)) as version:
            yield cls._with_tables(version)

    @classmethod
    def copy_of(
        cls, source: Star, location: str, tables: Sequence[Table] = TABLES
    ) -> Warehouse:
        """Copy ``tables`` from ``source`` into a new warehouse at ``location``, leaving the other tables empty."""
        with wide_rows(source.spark), cls.replacement(source.spark, location) as target:
            run_concurrently(
                source.spark,
                (partial(target._copy_table, source, table) for table in tables),
            )
        return cls(source.spark, location)

    @classmethod
    def _with_tables(cls, version: Folder) -> Warehouse:
        for table in (*TABLES, *REJECT_TABLES):
            version.table(table.name).create()
        return cls(version.spark, version.path)

    def _copy_table(self, source: Star, table: Table) -> None:
        self.table(table).append(source.read(table), zero_pad(1))

    def set_aside(self, table: RejectTable, df: DataFrame, load_id: str) -> int:
        """Write rejected rows, superseding those from earlier attempts at the load, and return the row count."""
        reject_table = self.table(table)
        return reject_table.append(
            conform_to_schema(df, table.schema),
            reject_table.next_part(load_id + ATTEMPT_SEPARATOR),
        )

    def continue_from(self, previous: Star) -> None:
        """Carry over the committed loads, key sequence and stream progress from the version being rewritten."""
        # Load ids have the form <origin>-<number>. Keep each origin's latest id so that a replay is detected.
        latest_load_ids = {
            load_id.rpartition("-")[0]: load_id
            for load_id in previous.table(FACT).parts()
        }
        for origin, load_id in latest_load_ids.items():
            if origin:
                self.table(FACT).append_empty(load_id)
        if max_key := (previous.folder / "_keys").highest_number(_MAX_KEY_PREFIX):
            (self.folder / "_keys" / f"{_MAX_KEY_PREFIX}{zero_pad(max_key)}").create()
        (
            self.folder / f"{_LINEAGE_PREFIX}{_get_root_version(previous.folder)}"
        ).create()

    def progress(self) -> Folder:
        """Return the stream checkpoint folder. It survives rewrites; a full reload or fresh copy gets a new one."""
        return (
            Folder(self.spark, self.folder.path.rpartition("/")[0])
            / "_progress"
            / _get_root_version(self.folder)
        )

    def stored(self, table: Table | RejectTable) -> DataFrame | None:
        """Return the current contents of ``table``, or None if it has never been written to."""
        return self.read(table) if self.table(table).part_count() else None

    def has_facts(self) -> bool:
        facts = self.stored(FACT)
        return facts is not None and not facts.isEmpty()

    def turn(self) -> AbstractContextManager[None]:
        """Hold the write lock for a ``with`` block, so other loads cannot add dimension members or reserve keys."""
        return take_turn(self.folder / "_turns")

    def reserve_keys(self, count: int) -> int:
        """Reserve ``count`` unused keys and return the first. Call inside ``turn()``; a failed load leaves a gap."""
        keys_folder = self.folder / "_keys"
        max_key = (
            keys_folder.highest_number(_MAX_KEY_PREFIX) or self._highest_stored_key()
        )
        (keys_folder / f"{_MAX_KEY_PREFIX}{zero_pad(max_key + count)}").create()
        return max_key + 1

    def _highest_stored_key(self) -> int:
        tables_by_key = {table.key: self.stored(table) for table in SEQUENCED_TABLES}
        key_dfs = [
            df.selectExpr(f"{key} AS key")
            for key, df in tables_by_key.items()
            if df is not None
        ]
        return max(0, get_max_key(union_all(key_dfs), "key")) if key_dfs else 0


def _get_root_version(version: Folder) -> str:
    """Return the name of the original version in this version's lineage of rewrites."""
    return next(
        version.names_descending(_LINEAGE_PREFIX), version.name.rpartition("=")[2]
    )


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum ``key`` in ``df``, or 0 if it is empty."""
    return df.selectExpr(f"coalesce(max({key}), 0)").first()[0]
