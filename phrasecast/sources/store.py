"""Versioned tables in a shared folder.

A job never overwrites or deletes a table in place.  Each write goes to a new
version folder ``<root>/<name>/v<time>-<id>``; Spark's commit protocol drops a
``_SUCCESS`` marker when the write completes, and readers take the newest
version that has one.  A job that stops half way therefore leaves the last
published table readable, and a rerun publishes exactly one new copy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from phrasecast.session import store_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def new_version_name() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_dir(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None) -> str:
        """Write ``df`` as a new version of table ``name``; returns its folder."""
        target = f"{self.path(name)}/{new_version_name()}"
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def latest(self, name: str) -> str | None:
        """Folder of the newest committed version, or None."""
        for version in reversed(list_dirs(self.spark, self.path(name))):
            folder = f"{self.path(name)}/{version}"
            if version.startswith("v") and is_committed(self.spark, folder):
                return folder
        return None

    def read(self, name: str) -> DataFrame:
        folder = self.latest(name)
        if folder is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return self.spark.read.parquet(folder)

    def publish(self, df: DataFrame, name: str, **kwargs) -> DataFrame:
        """Write a new version and return it read back from storage.

        Reading back cuts the lineage: later steps start from the stored files.
        """
        return self.spark.read.parquet(self.write(df, name, **kwargs))
