"""Reader for the nine warehouse tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.model.rejects import (
    DEAD_LETTERS,
    MERGED_MEMBERS,
    QUARANTINE,
    REJECT_KEY,
    REPLACED_REJECTS,
    RejectTable,
)
from quaymart.model.star import FACT, PORT, TABLES, VESSEL, Dimension, Table
from quaymart.storage.folders import Folder
from quaymart.storage.tables import AppendTable, get_current_version

# Separates the load ID from the attempt number in the name of a reject table part.
ATTEMPT_SEPARATOR = "~"


class Star:
    """The star schema at a location: a warehouse managed by the loaders, or a plain folder of the nine tables."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        folder = Folder(spark, location)
        self.folder = get_current_version(folder) or folder

    def table(self, table: Table | RejectTable) -> AppendTable:
        return AppendTable(self.folder.table(table.name), table.schema)

    def read(self, table: Table | RejectTable, *columns: str) -> DataFrame:
        """Read a table's current contents. If ``columns`` are given, select only its key and those columns."""
        if isinstance(table, RejectTable):
            return self._rejects(table)
        df = self.table(table).read()
        return df.selectExpr(table.key, *columns) if columns else df

    def known_names(self, dimension: Dimension) -> DataFrame:
        """Return each member's surrogate and natural key, plus merged natural keys mapped to the surviving member."""
        members = self.read(dimension, dimension.natural_key)
        if (
            dimension not in (VESSEL, PORT)
            or not self.table(MERGED_MEMBERS).part_count()
        ):
            return members
        merged = self.read(MERGED_MEMBERS).filter(F.col("dimension") == dimension.name)
        return members.union(merged.select("main_key", "natural_key"))

    def keys_by_natural_key(self, dimension: Dimension) -> DataFrame:
        """Map each natural key in ``known_names`` to its surrogate key. Duplicates resolve to the oldest member."""
        oldest_key = F.expr(f"min({dimension.key}) AS {dimension.key}")
        return (
            self.known_names(dimension).groupBy(dimension.natural_key).agg(oldest_key)
        )

    @cached_property
    def facts(self) -> DataFrame:
        """A snapshot of the fact table as of first access, so all parts of a report read consistent data."""
        return self.read(FACT)

    def register_views(self) -> None:
        """Register the nine tables as temporary views for ``spark.sql``."""
        for table in TABLES:
            self.read(table).createOrReplaceTempView(table.name)

    def _rejects(self, table: RejectTable) -> DataFrame:
        """Read the rejects from the last attempt of each completed load, excluding those replaced by a correction."""
        completed = set(self.table(FACT).parts())
        last_attempts = {
            part.partition(ATTEMPT_SEPARATOR)[0]: part
            for part in self.table(table).parts()
        }
        df = self.table(table).read_parts(
            [part for load_id, part in last_attempts.items() if load_id in completed]
        )
        if (
            table in (QUARANTINE, DEAD_LETTERS)
            and self.table(REPLACED_REJECTS).part_count()
        ):
            return df.join(self._rejects(REPLACED_REJECTS), REJECT_KEY, "anti").select(
                df.columns
            )
        return df
