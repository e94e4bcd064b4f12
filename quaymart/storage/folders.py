"""File system operations that Spark's writers do not provide, for any Hadoop-compatible store."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


def zero_pad(number: int) -> str:
    """Zero-pad ``number`` so that lexicographic order matches numeric order."""
    return f"{number:019d}"


def read_first_line(spark: SparkSession, uri: str, max_length: int) -> str:
    """Return a file's first non-empty line, truncated to ``max_length`` characters.

    The file is decompressed and decoded the same way as in Spark's text reader.
    """
    jvm = spark._jvm
    hadoop = jvm.org.apache.hadoop
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    path = hadoop.fs.Path(jvm.java.net.URI(uri))
    with closing(
        jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream(
            conf, path
        )
    ) as stream:
        reader, line, encoding = (
            hadoop.util.LineReader(stream),
            hadoop.io.Text(),
            "utf-8-sig",
        )
        # Each character takes at most four bytes, as does the byte order mark.
        while reader.readLine(line, 4 * (max_length + 1)):
            if text := line.copyBytes().decode(encoding, "replace"):
                return text[:max_length]
            encoding = "utf-8"
    return ""


class Folder:
    """A path that is accessible to the whole cluster. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def table(self, name: str) -> Folder:
        """Return the location of table ``name``, which is a Parquet file or a folder of Parquet files."""
        return self / f"{name}.parquet"

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def is_on_local_disk(self) -> bool:
        return self._file_system.getScheme() == "file"

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def count(self, prefix: str) -> int:
        """Count the entries whose name starts with ``prefix``."""
        return len(self._entries(prefix))

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names that start with ``prefix``, with the prefix removed.

        All names are fetched from the JVM in one call.
        """
        jvm = self.spark._jvm
        entries = self._entries(prefix)
        if not entries:
            return []
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined_paths = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return f",{joined_paths[1:-1]}".split(
            f",{paths[0].getParent().toString()}/{prefix}"
        )[1:]

    def names_descending(self, prefix: str) -> Iterator[str]:
        """Like ``names``, but fetch the names lazily in descending order."""
        return (
            entry.getPath().getName().removeprefix(prefix)
            for entry in reversed(self._entries(prefix))
        )

    def highest_number(self, prefix: str) -> int:
        """Return the highest zero-padded number that follows ``prefix`` in an entry name, or 0 if there is none."""
        return int(next(self.names_descending(prefix), 0))

    def change_times(self) -> dict[str, float]:
        """Return each entry's modification time in seconds since the epoch, keyed by name."""
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in self._entries("")
        }

    @contextmanager
    def draft(self) -> Iterator[OwnedFolder]:
        """Yield a staging subfolder that Spark's readers ignore. It is deleted on exit unless published."""
        staging_folder = OwnedFolder(self, "_draft")
        try:
            yield staging_folder
        finally:
            staging_folder.remove()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _entries(self, prefix: str) -> Sequence:
        """List the entries that start with ``prefix``, sorted by name.

        The listing stays in the JVM, so only the entries that are accessed incur a transfer cost.
        """
        return self._file_system.globStatus((self / f"{prefix}*")._hadoop_path) or ()


class OwnedFolder(Folder):
    """A randomly named folder owned by this run. No other folders are ever moved or deleted."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self.create()
        self._file_system.deleteOnExit(self._hadoop_path)

    def set_change_time(self, epoch_seconds: float) -> None:
        self._file_system.setTimes(self._hadoop_path, int(epoch_seconds * 1000), -1)

    def rename_files(self, prefix: str, name_fn: Callable[[str], str]) -> None:
        """Rename each file named ``prefix + suffix`` to ``name_fn(suffix)``."""
        for suffix in self.names(prefix):
            source = self / (prefix + suffix)
            target = self / name_fn(suffix)
            if not self._file_system.rename(source._hadoop_path, target._hadoop_path):
                raise OSError(f"could not rename {source.path} to {target.path}")

    def publish_as(self, target: Folder) -> bool:
        """Atomically rename the folder to ``target``. Return False if ``target`` already exists."""
        if target.exists():
            return False
        renamed = self._file_system.rename(self._hadoop_path, target._hadoop_path)
        if not target.exists():
            raise OSError(f"could not rename {self.path} to {target.path}")
        # If a concurrent writer created the target first, Hadoop has moved this folder inside it.
        nested_folder = target / self.name
        if nested_folder.exists():
            self._file_system.rename(nested_folder._hadoop_path, self._hadoop_path)
            return False
        return renamed

    def publish_next(self, parent: Folder, prefix: str) -> None:
        """Publish the folder in ``parent`` as ``prefix`` followed by the next available sequence number."""
        sequence_number = parent.highest_number(prefix) + 1
        while not self.publish_as(parent / f"{prefix}{zero_pad(sequence_number)}"):
            sequence_number += 1
