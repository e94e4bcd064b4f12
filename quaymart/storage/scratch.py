"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are materialized there as Parquet. This truncates their lineage, protects
them from executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import logging
import tempfile

from pyspark.sql import DataFrame, SparkSession

from quaymart.storage.folders import Folder, OwnedFolder
from quaymart.storage.tables import RowCounter

log = logging.getLogger(__name__)

# Dictionary encoding and _SUCCESS markers are not worth the overhead for a table that is read only a few times.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quaymart-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def get_output_folder(
    spark: SparkSession, job_name: str, output: str | None = None
) -> Folder:
    """Return a job's output folder: ``output`` if given, otherwise a new subfolder of the shared folder."""
    folder = Folder(
        spark, output or OwnedFolder(get_shared_folder(spark), job_name).path
    )
    log.info("%s writes to %s", job_name, folder.path)
    return folder


class Scratch:
    """Stores intermediate tables until its ``with`` block exits or, with ``lasting``, until the application exits."""

    def __init__(self, spark: SparkSession):
        self._folder = OwnedFolder(get_shared_folder(spark), "scratch")

    @classmethod
    def lasting(cls, spark: SparkSession) -> Scratch:
        """Create application-scoped scratch space for tables that back a returned DataFrame."""
        scratch = cls(spark)
        scratch._folder.remove_at_exit()
        return scratch

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = OwnedFolder(self._folder, "table").path
        df.write.options(**_WRITE_OPTIONS).parquet(path)
        return self._folder.spark.read.schema(df.schema).parquet(path)

    def save_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like ``save``, but also return the row count."""
        counter = RowCounter(df)
        return self.save(counter.rows), counter.count


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep the result for the lifetime of the application."""
    return Scratch.lasting(df.sparkSession).save(df)
