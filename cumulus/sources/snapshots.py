"""Partitioned snapshot tables for incremental jobs.

An incremental job stores one partition per period (day, season, year).  A
run reads the partition(s) it depends on, computes the next one and writes it
as that partition's next version, so rerunning a period replaces it and never
duplicates rows.  A version counts once Spark has marked its write as finished:
a run that dies halfway leaves the version before it as it was.  The table
keeps no state of its own: what is stored is what the folder holds, so each
period can run as its own scheduled job.  ``SnapshotTable.at`` hands out one
handle per table and Spark application, which lists the folder once and then
tracks the partitions and schema it writes, so a loop over many periods does
not re-list the table or re-infer its schema on every run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, LongType, StructType

from cumulus.sources.files import OwnFolders, complete_versions, folder_names

_HANDLES: dict[tuple[str, str], "SnapshotTable"] = {}
_OWN = OwnFolders()


class MissingPeriod(RuntimeError):
    """A period cannot be built because the one before it was not loaded."""


class SnapshotTable:
    """A Parquet table partitioned by one column, written one partition at a time."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str, partition_type: DataType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_col = partition_col
        self.partition_type = partition_type
        self._schema: StructType | None = None
        self._versions: dict | None = None

    @classmethod
    def at(cls, spark: SparkSession, path: str, partition_col: str, partition_type: DataType) -> "SnapshotTable":
        """The handle of the table at ``path`` for this Spark application."""
        key = (spark.sparkContext.applicationId, path.rstrip("/"))
        if key not in _HANDLES:
            _HANDLES[key] = cls(spark, path, partition_col, partition_type)
        return _HANDLES[key]

    def _text(self, value) -> str:
        return value.isoformat() if isinstance(value, dt.date) else str(value)

    def _value(self, text: str):
        if isinstance(self.partition_type, DateType):
            return dt.date.fromisoformat(text)
        if isinstance(self.partition_type, (IntegerType, LongType)):
            return int(text)
        return text

    def _folder(self, value, version: int) -> str:
        return f"{self.path}/{self.partition_col}={self._text(value)}/version={version}"

    def write(self, df: DataFrame, value) -> None:
        """Replace the partition ``value`` by ``df`` (without the partition column) once that is written.

        The version before stays for whoever is still reading it; older ones
        are removed if this process wrote them.
        """
        data, version = df.drop(self.partition_col), self._known().get(value, 0) + 1
        data.write.mode("overwrite").parquet(self._folder(value, version))
        _OWN.written(self._folder(value, version))
        _OWN.remove(self.spark, self._folder(value, version - 2))
        self._schema = data.schema
        self._known()[value] = version

    def read(self, value) -> DataFrame | None:
        """One stored partition (without the partition column), or None if it was never written."""
        if value not in self._known():
            return None
        reader = self.spark.read if self._schema is None else self.spark.read.schema(self._schema)
        df = reader.parquet(self._folder(value, self._known()[value]))
        self._schema = self._schema or df.schema
        return df

    def read_previous(self, value, previous) -> DataFrame | None:
        """The partition ``previous`` that the run of ``value`` builds on; None for the table's first period.

        Starting from nothing although earlier periods are stored would lose
        their history, so a skipped period stops the run.
        """
        if previous not in self._known() and any(p < value for p in self._known()):
            raise MissingPeriod(f"{self.path}: {self.partition_col}={self._text(value)} builds on {self._text(previous)}, "
                                "which is not stored; load that first")
        return self.read(previous)

    def _known(self) -> dict:
        """The latest complete version of every partition."""
        if self._versions is None:
            marker = f"{self.partition_col}="
            folders = [name for name in folder_names(self.spark, self.path) if name.startswith(marker)]
            versions = {name: complete_versions(self.spark, f"{self.path}/{name}") for name in folders}
            self._versions = {self._value(name.removeprefix(marker)): found[-1] for name, found in versions.items() if found}
        return self._versions

    def partitions(self) -> list:
        """The stored partition values, ascending."""
        return sorted(self._known())

    def latest_before(self, value):
        """The last stored partition before ``value``, or None."""
        return max((p for p in self._known() if p < value), default=None)

    def read_all(self) -> DataFrame:
        """Every stored partition, with the partition column appended."""
        latest = [self._folder(value, version) for value, version in self._known().items()]
        df = self.spark.read.option("basePath", self.path).parquet(*latest).drop("version")
        return df.withColumn(self.partition_col, F.col(self.partition_col).cast(self.partition_type))


class UpsertedTable:
    """Monthly arrays with a slot per day, which daily runs fill: one row per key and month.

    A run writes only its own day's values.  Readers merge a month's days
    into its last packed version, and every so many runs the result becomes
    the next one.  Days and packed versions share one numbering, so it is
    plain which days came later, and a day that is written again counts only
    in its last version, also for keys that it no longer has.
    """

    #: Days that readers merge at most; with more, the run that wrote the last one packs the month.
    UNPACKED_DAYS = 10

    def __init__(self, spark: SparkSession, path: str, partition_col: str, schema: str):
        """``schema`` is that of the rows: the key, then arrays of bigint."""
        self.spark, self.path, self.partition_col, self.schema = spark, path.rstrip("/"), partition_col, schema
        self.key, *self.arrays = StructType.fromDDL(schema).names

    def _month(self, month: str) -> str:
        return f"{self.path}/{self.partition_col}={month}"

    def _state(self, month: str) -> tuple[int, dict[int, int]]:
        """Number of the last packed version, 0 if none, and of the last version of each day since."""
        folder = self._month(month)
        packed = max(complete_versions(self.spark, folder, "packed="), default=0)
        days = {int(name.removeprefix("day=")): complete_versions(self.spark, f"{folder}/{name}")
                for name in folder_names(self.spark, folder) if name.startswith("day=")}
        return packed, {day: found[-1] for day, found in days.items() if found and found[-1] > packed}

    def write_day(self, values: DataFrame, day: dt.date) -> None:
        """Replaces one day's slots by ``values``: one row per key, with a value under the name of each array."""
        month = day.replace(day=1).isoformat()
        packed, days = self._state(month)
        number = max([packed, *days.values()]) + 1
        self._store(values.select(self.key, *self.arrays), f"{self._month(month)}/day={day.day}/version={number}")
        days[day.day] = number
        if len(days) > self.UNPACKED_DAYS:
            self._store(self._merged(month, packed, days), f"{self._month(month)}/packed={number + 1}")
            for old, version in days.items():
                _OWN.remove(self.spark, f"{self._month(month)}/day={old}/version={version}")

    def _store(self, rows: DataFrame, folder: str) -> None:
        rows.write.mode("overwrite").parquet(folder)
        _OWN.written(folder)

    def _merged(self, month: str, packed: int, days: dict[int, int]) -> DataFrame:
        """A month's rows: slots of the given days come from there, all others from the packed version."""
        values = F.struct(*self.arrays)
        parts = []
        if packed:
            rows = self.spark.read.schema(self.schema).parquet(f"{self._month(month)}/packed={packed}")
            parts.append(rows.select(self.key, values.alias("before"), F.lit(None).alias("day"), F.lit(None).alias("now")))
        if days:
            folders = [f"{self._month(month)}/day={day}/version={version}" for day, version in days.items()]
            rows = self.spark.read.schema(self.schema.replace("array<bigint>", "bigint") + ", day int").option(
                "basePath", self._month(month)).parquet(*folders)
            parts.append(rows.select(self.key, F.lit(None).alias("before"), "day", values.alias("now")))
        rows = reduce(DataFrame.unionByName, parts).groupBy(self.key).agg(
            F.any_value("before", F.lit(True)).alias("before"), F.map_from_entries(F.collect_list(
                F.when(F.col("day").isNotNull(), F.struct("day", "now")))).alias("now"))
        written = F.array(*map(F.lit, days)).cast("array<int>")

        def slots(name: str):
            before = F.col(f"before.{name}") if packed else F.array().cast("array<bigint>")
            old = lambda i: F.try_element_at(before, i)
            new = lambda i: F.try_element_at("now", i)[name] if days else F.lit(None)
            last = F.greatest(F.coalesce(F.size(before), F.lit(0)), F.lit(max(days, default=0)))
            return F.transform(F.sequence(F.lit(1), last), lambda i: F.coalesce(
                F.when(F.array_contains(written, i), new(i)).otherwise(old(i)), F.lit(0)).cast("bigint"))

        return rows.select(self.key, *(slots(name).alias(name) for name in self.arrays))

    def read_all(self) -> DataFrame:
        """Every month's rows, with the partition column appended; arrays end with the last day written so far."""
        months = [name.split("=", 1)[1] for name in folder_names(self.spark, self.path) if name.startswith(f"{self.partition_col}=")]
        states = {month: self._state(month) for month in months}
        return reduce(DataFrame.unionByName, (
            self._merged(month, *state).withColumn(self.partition_col, F.lit(month).cast("date")) for month, state in states.items() if any(state)))
