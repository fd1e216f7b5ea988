"""Listing folders of the storage that Spark writes to, whichever it is."""

from __future__ import annotations

from pyspark.sql import SparkSession


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path``, ascending; empty if there is no such folder.  Files inside them are not listed."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(hadoop):
        return []
    return sorted(status.getPath().getName() for status in store.listStatus(hadoop))


def complete_versions(spark: SparkSession, folder: str, marker: str = "version=") -> list[int]:
    """Numbers of the versions under ``folder`` whose writes finished, ascending."""
    return sorted(int(name.removeprefix(marker)) for name in folder_names(spark, folder)
                  if name.startswith(marker) and "_SUCCESS" in folder_names(spark, f"{folder}/{name}"))


class OwnFolders:
    """Folders that this process wrote; only these can be removed through it."""

    def __init__(self):
        self._written: set[str] = set()

    def written(self, path: str) -> None:
        self._written.add(path)

    def remove(self, spark: SparkSession, path: str) -> None:
        """Deletes a folder if this process wrote it; others are left."""
        if path in self._written:
            hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop, True)
            self._written.remove(path)
