"""Player seasons: scoring tiers, the cumulative player table and its type-2 history.

Input is ``player_seasons`` (one row per player and season played).  Exact
repeated rows count once; two differing rows for one (player_name, season)
fail the job, because every later step assumes one row per player season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from cumulus.functions.tiers import POINTS_TIERS, classify_tiers
from cumulus.operators import dimensions as dim
from cumulus.operators.validate import require_unique
from cumulus.sources.snapshots import SnapshotTable
from cumulus.sources.sinks import table_load
from cumulus.sources.tables import read_table
from cumulus.workspace import new_work_dir

KEYS = ["player_name"]
STATIC = ["height", "college", "country", "draft_year", "draft_round", "draft_number"]
SEASON_FIELDS = ["season", "pts", "ast", "reb", "weight"]
SNAPSHOT_COLUMNS = ["player_name", *STATIC, "seasons", "scoring_class", "years_since_last_active",
                    "is_active", "current_season"]


def validated_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """player_seasons with exact repeats collapsed and one row per (player_name, season) checked."""
    ps = read_table(spark, data_dir, "player_seasons")
    return require_unique(ps, ["player_name", "season"], "player_seasons")


def _season_bounds(ps: DataFrame) -> tuple[int, int]:
    row = ps.agg(F.min("season"), F.max("season")).first()
    return int(row[0]), int(row[1])


def _backfill(ps: DataFrame, end: int, only_end: bool = False, with_history: bool = True) -> DataFrame:
    out = dim.cumulate_backfill(
        ps, KEYS, "season", end, STATIC, SEASON_FIELDS, "pts", POINTS_TIERS,
        history_col="seasons", tier_col="scoring_class", period_col="current_season",
        only_end=only_end, with_history=with_history)
    return out.select(*[c for c in SNAPSHOT_COLUMNS if c in out.columns])


def player_scoring_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player season with its scoring class: star > 20, good > 15, average > 10, else bad."""
    ps = validated_seasons(spark, data_dir)
    return ps.select("player_name", "season", "pts", classify_tiers("pts", POINTS_TIERS).alias("scoring_class"))


def load_players_season(spark: SparkSession, seasons: DataFrame, table_path: str, season: int) -> None:
    """One yearly run: the snapshot of ``season`` from the stored snapshot of the season before and
    that season's rows of the validated ``seasons``; rerunning a season replaces its partition."""
    table = SnapshotTable.at(spark, table_path, "current_season", IntegerType())
    prev = table.read_previous(season, season - 1)
    cur = seasons.filter(F.col("season") == season)
    snap = dim.cumulate_step(prev, cur, KEYS, season, STATIC, SEASON_FIELDS, classify_tiers("pts", POINTS_TIERS),
                             history_col="seasons", tier_col="scoring_class", period_col="current_season")
    table.write(snap.select(*SNAPSHOT_COLUMNS), season)


def players_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly cumulative player table, built one season at a time.

    Each season's snapshot is written as its own partition from the previous
    season's partition and that season's rows; every snapshot is returned.
    """
    work = new_work_dir(spark, "players_cumulative")
    # The input is laid out by season, so each yearly run reads only its own season.
    ps = table_load(validated_seasons(spark, data_dir), f"{work}/input", partition_by=["season"])
    first, last = _season_bounds(ps)
    for season in range(first, last + 1):
        load_players_season(spark, ps, f"{work}/players", season)
    return SnapshotTable.at(spark, f"{work}/players", "current_season", IntegerType()).read_all().select(
        *SNAPSHOT_COLUMNS)


def players_cumulative_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All yearly snapshots in one pass, written partitioned by current_season."""
    work = new_work_dir(spark, "players_cumulative_backfill")
    ps = validated_seasons(spark, data_dir)
    _, last = _season_bounds(ps)
    return table_load(_backfill(ps, last), f"{work}/players", partition_by=["current_season"])


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    ps = validated_seasons(spark, data_dir)
    _, last = _season_bounds(ps)
    return _backfill(ps, last, only_end=True)


def player_seasons_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest snapshot's season history expanded to one row per player and season."""
    return dim.history_unnest(latest_snapshot(spark, data_dir), KEYS, "seasons")


def player_points_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per game of the latest played season over the first (a first 0 counts as 1)."""
    return dim.history_ratio(latest_snapshot(spark, data_dir), KEYS, "seasons", "pts")


def players_scoring_class_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of the scoring class over the cumulative snapshots, written as a table."""
    work = new_work_dir(spark, "players_scoring_class_scd")
    ps = validated_seasons(spark, data_dir)
    _, last = _season_bounds(ps)
    snaps = _backfill(ps, last, with_history=False)
    scd = dim.scd2_backfill(snaps, KEYS, "current_season", ["scoring_class"])
    return table_load(scd.select("player_name", "scoring_class", F.col("start_date").cast("int"),
                                 F.col("end_date").cast("int")), f"{work}/history")


def _scd_as_of(ps: DataFrame, as_of: int) -> DataFrame:
    snaps = _backfill(ps, as_of, with_history=False)
    return dim.scd2_backfill(snaps, KEYS, "current_season", ["scoring_class", "is_active"], as_of=as_of,
                             start_col="start_season", end_col="end_season", as_of_col="current_season")


def players_scd_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of (scoring_class, is_active) as of the season before the latest."""
    ps = validated_seasons(spark, data_dir)
    _, last = _season_bounds(ps)
    return _scd_as_of(ps, last - 1)


def players_scd_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the stored history (as of L-1) with the snapshot of the latest season L."""
    work = new_work_dir(spark, "players_scd_incremental")
    ps = table_load(validated_seasons(spark, data_dir), f"{work}/input")
    _, last = _season_bounds(ps)
    stored = table_load(_scd_as_of(ps, last - 1), f"{work}/history_prev")
    snap = _backfill(ps, last, only_end=True, with_history=False)
    return dim.scd2_incremental(stored, snap, KEYS, last, ["scoring_class", "is_active"],
                                start_col="start_season", end_col="end_season", as_of_col="current_season")


def player_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New / Retired / Continued Playing / Returned from Retirement / Stayed Retired per season."""
    ps = validated_seasons(spark, data_dir)
    _, last = _season_bounds(ps)
    snaps = _backfill(ps, last, with_history=False)
    return dim.state_transitions(snaps, KEYS, "current_season")
