"""Directory operations on any Hadoop-compatible file system, such as HDFS or an object store."""

import re
import uuid
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from tallyhouse.plans.sizing import get_shuffle_partitions

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap partition discovery parallelism at the shuffle partition count, unless it is already configured.

    By default Spark starts one task per directory. For date-partitioned tables, that overhead exceeds the listing time.
    """
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_SETTING, get_shuffle_partitions(spark))


def parse_valid_dates(names: Iterable[str]) -> set[date]:
    """Parse names as yyyy-MM-dd dates, skipping invalid ones."""
    dates = set()
    for name in names:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", name):
            with suppress(ValueError):
                dates.add(date.fromisoformat(name))
    return dates


@dataclass(frozen=True)
class Folder:
    """A directory identified by path or URI. Reads only listings and small metadata files, never table data."""

    spark: SparkSession
    path: str

    def _resolve(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return hadoop_path.getFileSystem(hadoop_conf), hadoop_path

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def absolute_path(self) -> str:
        fs, hadoop_path = self._resolve()
        return fs.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        fs, hadoop_path = self._resolve()
        return fs.exists(hadoop_path)

    def make(self) -> None:
        fs, hadoop_path = self._resolve()
        fs.mkdirs(hadoop_path)

    def rename(self, target: "Folder") -> None:
        fs, hadoop_path = self._resolve()
        if target.exists() or not fs.rename(hadoop_path, target._resolve()[1]):
            raise OSError(f"Cannot rename {self.path} to {target.path}.")

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory does not exist."""
        fs, hadoop_path = self._resolve()
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def has_subfolder(self) -> bool:
        fs, hadoop_path = self._resolve()
        return any(status.isDirectory() for status in fs.listStatus(hadoop_path))

    def read_note(self, name: str) -> str:
        """Read a small text file in this directory. Return an empty string if it does not exist."""
        fs, hadoop_path = self.child(name)._resolve()
        if not fs.exists(hadoop_path):
            return ""
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        fs, hadoop_path = self.child(name)._resolve()
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A temporary directory owned by this application. This is the only ``Folder`` type that supports deletion."""

    @classmethod
    def make_in(cls, parent: Folder, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = cls(parent.spark, parent.child(f"{prefix}-{uuid.uuid4().hex}").path)
        fs, hadoop_path = folder._resolve()
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return folder

    def remove(self) -> None:
        fs, hadoop_path = self._resolve()
        fs.delete(hadoop_path, True)
