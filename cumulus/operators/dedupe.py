"""Deduplication: whole-row and keyed with a deterministic choice of row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_columns(df: DataFrame, first: Sequence[Column], exclude: Sequence[str]) -> list[Column]:
    """``first`` then every other column ascending with NULLs last, as tie-breakers."""
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in set(exclude)]
    return list(first) + rest


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one whole row per key: the first by ``order_by``.

    ``order_by`` must make the choice deterministic; ``order_columns`` appends
    the remaining columns as tie-breakers.  Catalyst plans the row_number
    filter as a per-key top-1 (WindowGroupLimit), so only one row per key
    survives the map side of the sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedupe_box_scores(details: DataFrame) -> DataFrame:
    """One box-score row per (game_id, team_id, player_id).

    Exact repeats collapse; among differing rows the greatest ``pts`` (NULLs
    last) wins, then the other columns ascending with NULLs last.
    """
    keys = ["game_id", "team_id", "player_id"]
    order = order_columns(details, [F.col("pts").desc_nulls_last()], keys + ["pts"])
    return dedupe_by_key(details, keys, order)


def dedupe_games(games: DataFrame) -> DataFrame:
    """One row per game_id: a row with a known result first, then the smallest by its columns."""
    order = [F.col("home_team_wins").isNull().asc()] + [F.col(c).asc_nulls_last() for c in games.columns
                                                         if c != "game_id"]
    return dedupe_by_key(games, ["game_id"], order)


def dedupe_teams(teams: DataFrame) -> DataFrame:
    """One row per team_id: the smallest by (nickname, abbreviation, city, arena, yearfounded)."""
    order = [F.col(c).asc_nulls_last() for c in ("nickname", "abbreviation", "city", "arena", "yearfounded")]
    return dedupe_by_key(teams, ["team_id"], order)


def dedupe_match_details(details: DataFrame) -> DataFrame:
    """One row per (match_id, player_gamertag): the greatest total_xp, then the smallest other columns."""
    keys = ["match_id", "player_gamertag"]
    order = order_columns(details, [F.col("total_xp").desc_nulls_last()], keys + ["total_xp"])
    return dedupe_by_key(details, keys, order)
