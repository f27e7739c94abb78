"""Versioned tables for atomic replacement on any Hadoop-compatible file system.

Each commit writes a complete new version folder ``v=<n>``; Spark's commit protocol writes the
``_SUCCESS`` marker only after every file is in place, and readers open the greatest version that
carries the marker. A reader therefore sees either the old table or the new one, never a partial
write, and a failed commit leaves the previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self) -> list[int]:
        root = self._path(self.root)
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                if self._fs.exists(self._path(status.getPath(), "_SUCCESS")):
                    found.append(int(name[2:]))
        return sorted(found)

    def current_path(self, before: int | None = None) -> str | None:
        """Path of the newest committed version (optionally the newest strictly below ``before``)."""
        versions = [v for v in self._versions() if before is None or v < before]
        return f"{self.root}/v={versions[-1]:08d}" if versions else None

    def read(self, before: int | None = None) -> DataFrame | None:
        path = self.current_path(before)
        return self.spark.read.parquet(path) if path else None

    def commit(self, df: DataFrame, version: int | None = None) -> str:
        """Write ``df`` as the next version (or an explicit one, rewritten idempotently)."""
        if version is None:
            versions = self._versions()
            version = (versions[-1] + 1) if versions else 1
        path = f"{self.root}/v={version:08d}"
        df.write.mode("overwrite").option("compression", "snappy").parquet(path)
        return path
