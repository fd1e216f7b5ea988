"""Basketball box scores and games: dedupe, graph tables, grouping sets, streaks.

``game_details`` is deduplicated to one row per (game, team, player) and
``games`` to one row per game before any aggregation, so that game-level
measures are not inflated by repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.text import number_text
from cumulus.operators import graph, patterns
from cumulus.operators.dedupe import dedupe_box_scores, dedupe_by_key, dedupe_games, dedupe_teams
from cumulus.operators.joins import broadcast_star_join
from cumulus.operators.validate import constraint_checks
from cumulus.sources.sinks import table_load
from cumulus.sources.tables import read_table
from cumulus.workspace import new_work_dir

POSITIONS = ("F", "C", "G")


def box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_box_scores(read_table(spark, data_dir, "game_details"))


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_games(read_table(spark, data_dir, "games"))


def game_details_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated box scores, written as a table."""
    work = new_work_dir(spark, "game_details_dedupe")
    return table_load(box_scores(spark, data_dir), f"{work}/game_details")


def team_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 'team' vertex per team_id with its attributes as strings, written as a table."""
    work = new_work_dir(spark, "team_vertices")
    t = dedupe_teams(read_table(spark, data_dir, "teams"))
    v = graph.graph_vertices(t, "team_id", "team", [
        ("abbreviation", F.col("abbreviation")), ("nickname", F.col("nickname")), ("city", F.col("city")),
        ("arena", F.col("arena")), ("year_founded", F.col("yearfounded").cast("string"))])
    return table_load(v, f"{work}/vertices")


def player_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 'player' vertex per player: name, games, total points and teams."""
    per = (box_scores(spark, data_dir).groupBy("player_id")
           .agg(F.min("player_name").alias("player_name"),
                F.count_distinct("game_id").alias("number_of_games"),
                F.coalesce(F.sum(F.col("pts").cast("double")), F.lit(0.0)).alias("total_points"),
                F.array_join(F.transform(F.array_sort(F.collect_set("team_id")), lambda t: t.cast("string")), ",")
                .alias("teams")))
    return graph.graph_vertices(per, "player_id", "player", [
        ("player_name", F.col("player_name")), ("number_of_games", F.col("number_of_games")),
        ("total_points", number_text("total_points")), ("teams", F.col("teams"))])


def game_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 'game' vertex per game: points of both sides, season and winning team."""
    g = games(spark, data_dir)
    winner = (F.when(F.col("home_team_wins") == 1, F.col("home_team_id"))
              .when(F.col("home_team_wins") == 0, F.col("visitor_team_id")))
    return graph.graph_vertices(g, "game_id", "game", [
        ("pts_home", number_text("pts_home")), ("pts_away", number_text("pts_away")),
        ("season", F.col("season")), ("winning_team", winner)])


def player_game_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 'plays_in' edge per (player, game); a player listed for two teams keeps the smaller team."""
    d = dedupe_by_key(box_scores(spark, data_dir), ["player_id", "game_id"], [F.col("team_id").asc()])
    return graph.graph_edges(d, "player_id", "player", "game_id", "game", "plays_in", [
        ("start_position", F.col("start_position")), ("pts", number_text("pts")),
        ("team_id", F.col("team_id")), ("team_abbreviation", F.col("team_abbreviation"))])


def player_player_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teammate and opponent edges between players who met in a game."""
    e = graph.cooccurrence_edges(box_scores(spark, data_dir), "player_id", "game_id", "team_id", "pts")
    return e.withColumnRenamed("num_game_ids", "num_games")


def _details_with_games(spark: SparkSession, data_dir: str) -> DataFrame:
    d = box_scores(spark, data_dir)
    g = games(spark, data_dir).select("game_id", "season", "home_team_id", "visitor_team_id",
                                      "home_team_wins", "game_date_est")
    j = d.join(g, "game_id", "inner")
    won = (((F.col("team_id") == F.col("home_team_id")) & (F.col("home_team_wins") == 1))
           | ((F.col("team_id") == F.col("visitor_team_id")) & (F.col("home_team_wins") == 0)))
    return j.withColumn("won", F.coalesce(won, F.lit(False)))


PERFORMANCE_SETS = {
    "player_team": ["player_id", "team_id"],
    "player_season": ["player_id", "season"],
    "team": ["team_id"],
}


def game_performance_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, games and wins by (player, team), (player, season) and team in one table.

    Rows are first summed per group and game, so games are then counted as
    rows, without distinct counts that would copy every row once more each.
    """
    per_game = patterns.grouping_sets(_details_with_games(spark, data_dir), {k: [*v, "game_id"] for k, v in PERFORMANCE_SETS.items()},
                                      [F.sum(F.col("pts").cast("double")).alias("pts"), F.max("won").alias("won")])
    return per_game.groupBy("aggregation_level", "player_id", "team_id", "season").agg(
        F.coalesce(F.sum("pts"), F.lit(0.0)).alias("total_points"), F.count("*").alias("games_played"),
        F.count_if("won").alias("wins"))


def grouping_set_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leader of each level: most points (player/team and player/season) and most team wins."""
    g = game_performance_grouping_sets(spark, data_dir)
    measure = F.when(F.col("aggregation_level") == "team", F.lit("wins")).otherwise(F.lit("total_points"))
    value = F.when(F.col("aggregation_level") == "team", F.col("wins").cast("double")).otherwise(F.col("total_points"))
    m = g.select("aggregation_level", "player_id", "team_id", "season", measure.alias("measure_name"),
                 value.alias("measure_value"))
    best = patterns.top_per_level(m, "aggregation_level", "measure_value", ["player_id", "team_id", "season"])
    return best.select("aggregation_level", "player_id", "team_id", "season", "measure_name", "measure_value")


def _game_order() -> list[Column]:
    return [F.col("game_date_est").asc_nulls_last(), F.col("game_id").asc()]


def _game_year() -> Column:
    """Calendar year of a game; those without a date come last, as in the order of games."""
    return F.coalesce(F.year("game_date_est"), F.lit(9999))


def team_best_90_game_stretch(spark: SparkSession, data_dir: str, n: int = 90) -> DataFrame:
    """For every team, the most wins in any run of ``n`` consecutive games."""
    g = games(spark, data_dir).filter(F.col("home_team_wins").isNotNull())
    sides = g.select("game_id", "game_date_est", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), (F.col("home_team_wins") == 1).alias("win")),
        F.struct(F.col("visitor_team_id").alias("team_id"), (F.col("home_team_wins") == 0).alias("win")))))
    return patterns.best_rolling_stretch(sides.where("team_id IS NOT NULL"), ["team_id"], _game_order(), F.col("win"), n, chunk=_game_year())


def player_longest_scoring_streak(spark: SparkSession, data_dir: str, min_points: float = 10.0) -> DataFrame:
    """For every player, the longest run of consecutive games with more than ``min_points``."""
    j = _details_with_games(spark, data_dir)
    # A player listed for two teams in one game has two rows there; team_id orders them.  Runs are
    # measured per calendar year (undated games last) and joined up per player.
    order = [*_game_order(), F.col("team_id").asc()]
    return patterns.longest_streak(j, ["player_id"], order, F.col("pts") > F.lit(min_points), chunk=_game_year())


def game_details_team_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated box scores with the team's nickname, arena and founding year."""
    t = dedupe_teams(read_table(spark, data_dir, "teams")).select(
        "team_id", F.col("nickname").alias("team_nickname"), "arena", "yearfounded")
    d = box_scores(spark, data_dir).select("game_id", "team_id", "player_id", "pts")
    return broadcast_star_join(d, [(t, ["team_id"], "left")]).select(
        "game_id", "team_id", "player_id", "pts", "team_nickname", "arena", "yearfounded")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate keys, NULLs in required columns and out-of-domain values per raw table."""
    checks = [
        constraint_checks(read_table(spark, data_dir, "devices"), "devices", key=["device_id"],
                          not_null=["browser_type", "device_type", "os_type"]),
        constraint_checks(read_table(spark, data_dir, "player_seasons"), "player_seasons",
                          key=["player_name", "season"], not_null=["pts", "gp"]),
        constraint_checks(read_table(spark, data_dir, "games"), "games", key=["game_id"],
                          not_null=["pts_home", "pts_away", "home_team_wins"]),
        constraint_checks(read_table(spark, data_dir, "game_details"), "game_details",
                          key=["game_id", "team_id", "player_id"], domains={"start_position": POSITIONS}),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def player_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teammate links between each player and the one with the most games, and each player's number of teammates."""
    details, team = read_table(spark, data_dir, "game_details").select("player_id", "game_id", "team_id"), ["game_id", "team_id"]
    details = details.where("player_id IS NOT NULL")
    most = details.groupBy("player_id").agg(F.count_distinct("game_id").alias("n")).orderBy(F.desc("n"), "player_id").first()
    far = graph.separation(details, "player_id", team, most["player_id"] if most else -1)
    return far.join(graph.partners(details, "player_id", team), "player_id", "left").select(
        "player_id", "distance", F.coalesce("partners", F.lit(0)).cast("long").alias("teammates"))
