"""Actor films: the yearly cumulative actor table and its type-2 history.

Actors are keyed by ``actorid`` (different actors can share a name); the
display name is the smallest name recorded for the id.  A year's quality
class comes from the mean rating of that year's films: star > 8, good > 7,
average > 6, else bad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from cumulus.functions.tiers import RATING_TIERS
from cumulus.operators import dimensions as dim
from cumulus.sources.sinks import table_load
from cumulus.sources.snapshots import SnapshotTable
from cumulus.sources.tables import read_table
from cumulus.workspace import new_work_dir

FILM_FIELDS = ["film", "votes", "rating", "filmid"]
SNAPSHOT_COLUMNS = ["actorid", "actor", "films", "quality_class", "is_active", "current_year"]


def actor_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "actor_films").filter(F.col("year").isNotNull())


def actor_names(films: DataFrame) -> DataFrame:
    """One display name per actorid: the smallest by code point."""
    return films.groupBy("actorid").agg(F.min("actor").alias("actor"))


def _year_bounds(films: DataFrame) -> tuple[int, int]:
    row = films.agg(F.min("year"), F.max("year")).first()
    return int(row[0]), int(row[1])


def load_actors_year(spark: SparkSession, films: DataFrame, names: DataFrame, table_path: str, year: int) -> None:
    """One yearly run: the snapshot of ``year`` from the stored snapshot of the year before and that
    year's films; rerunning a year replaces its partition."""
    table = SnapshotTable.at(spark, table_path, "current_year", IntegerType())
    prev = table.read_previous(year, year - 1)
    if prev is not None:
        prev = prev.drop("actor")
    snap = dim.cumulate_grouped_step(prev, films.filter(F.col("year") == year), ["actorid"], year, FILM_FIELDS,
                                     "rating", RATING_TIERS, history_col="films", tier_col="quality_class",
                                     period_col="current_year")
    table.write(snap.join(names, "actorid", "left").select(*SNAPSHOT_COLUMNS), year)


def actors_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly cumulative actor table, one partition per year built from the previous one."""
    work = new_work_dir(spark, "actors_cumulative")
    # The input is laid out by year, so each yearly run reads only its own year.
    films = table_load(actor_films(spark, data_dir), f"{work}/input", partition_by=["year"])
    first, last = _year_bounds(films)
    names = table_load(actor_names(films), f"{work}/names")
    for year in range(first, last + 1):
        load_actors_year(spark, films, names, f"{work}/actors", year)
    return SnapshotTable.at(spark, f"{work}/actors", "current_year", IntegerType()).read_all().select(
        *SNAPSHOT_COLUMNS)


def yearly_activity(films: DataFrame, end: int) -> DataFrame:
    """(actorid, current_year, quality_class, is_active) for every year from the first film to ``end``.

    One aggregation per (actor, year) for the mean rating, then the
    cumulative backfill carries the class through idle years.
    """
    per_year = films.groupBy("actorid", "year").agg(F.avg(F.col("rating").cast("double")).alias("mean_rating"))
    return dim.cumulate_backfill(per_year, ["actorid"], "year", end, [], ["year"], "mean_rating", RATING_TIERS,
                                 history_col="years", tier_col="quality_class", period_col="current_year",
                                 since_col=None, with_history=False)


def _scd_as_of(films: DataFrame, as_of: int) -> DataFrame:
    snaps = yearly_activity(films, as_of)
    scd = dim.scd2_backfill(snaps, ["actorid"], "current_year", ["quality_class", "is_active"], as_of=as_of,
                            as_of_col="current_year")
    return scd.join(actor_names(films), "actorid", "left").select(
        "actorid", "actor", "quality_class", "is_active", "start_date", "end_date", "current_year")


def actors_scd_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of (quality_class, is_active) as of the year before the latest."""
    films = actor_films(spark, data_dir)
    _, last = _year_bounds(films)
    return _scd_as_of(films, last - 1)


def actors_scd_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the stored history (as of Y-1) with the snapshot of the latest year Y."""
    work = new_work_dir(spark, "actors_scd_incremental")
    films = table_load(actor_films(spark, data_dir), f"{work}/input")
    _, last = _year_bounds(films)
    stored = table_load(_scd_as_of(films, last - 1), f"{work}/history_prev")
    snap = (yearly_activity(films, last).filter(F.col("current_year") == last)
            .join(actor_names(films), "actorid", "left"))
    out = dim.scd2_incremental(stored, snap, ["actorid"], last, ["quality_class", "is_active"], ["actor"],
                               as_of_col="current_year")
    return out.select("actorid", "actor", "quality_class", "is_active", "start_date", "end_date", "current_year")
