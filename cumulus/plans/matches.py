"""Online matches: bucketed joins and leaderboards.

``match_details`` is reduced to one row per (match, player) and
``medal_awards`` loses exact repeats before any measure is taken, so per-match
measures are not inflated by repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import utc_date
from cumulus.operators import joins, patterns
from cumulus.operators.dedupe import dedupe_match_details
from cumulus.sources.sinks import bucketed_write
from cumulus.sources.tables import read_table
from cumulus.workspace import new_work_dir

BUCKETS = 16


def match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_match_details(read_table(spark, data_dir, "match_details"))


def medal_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, data_dir, "medal_awards").distinct()
    return m.withColumn("count", F.coalesce(F.col("count"), F.lit(0)))


def matches_bucketed_join(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Bucket the three tables on match_id, then join them per (match, player) without a shuffle.

    Matches are also partitioned by a completion *date* derived from the
    timestamp.  Medal counts are summed per (match, player) inside each
    bucket, and both joins read matching buckets side by side.
    """
    work = new_work_dir(spark, "matches_bucketed_join")
    tag = work.rsplit("-", 1)[-1]
    m = read_table(spark, data_dir, "matches").withColumn("completion_day", utc_date("completion_date"))
    bm = bucketed_write(m.select("match_id", "mapid", "playlist_id", "completion_date", "completion_day"),
                        f"matches_{tag}", f"{work}/matches", "match_id", buckets, partition_by=["completion_day"])
    bd = bucketed_write(match_details(spark, data_dir), f"match_details_{tag}", f"{work}/match_details",
                        "match_id", buckets)
    ba = bucketed_write(medal_awards(spark, data_dir), f"medal_awards_{tag}", f"{work}/medal_awards",
                        "match_id", buckets)
    # Medals are summed per (match, player) and folded into one small map per match inside each
    # bucket; every join is then on match_id alone, so bucketed sides meet without an Exchange.
    medals = (ba.groupBy("match_id", "player_gamertag").agg(F.sum("count").alias("_n"))
              .groupBy("match_id").agg(F.map_from_entries(F.collect_list(F.struct("player_gamertag", "_n")))
                                       .alias("_medals")))
    d = bd.select("match_id", "player_gamertag", "player_total_kills", "player_total_deaths")
    with_medals = (joins.bucket_join(d, medals, "match_id", "left")
                   .withColumn("medals_earned", F.try_element_at("_medals", F.col("player_gamertag")))
                   .drop("_medals"))
    joined = joins.bucket_join(with_medals, bm.select("match_id", "mapid", "playlist_id", "completion_date"),
                               "match_id", "inner")
    return joined.select("match_id", "player_gamertag", "mapid", "playlist_id", "completion_date",
                         "player_total_kills", "player_total_deaths",
                         F.coalesce("medals_earned", F.lit(0)).cast("bigint").alias("medals_earned"))


def top_kills_per_game_players(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Players with the highest average kills per match."""
    per = (match_details(spark, data_dir).groupBy("player_gamertag")
           .agg(F.avg(F.col("player_total_kills").cast("double")).alias("avg_kills"),
                F.count(F.lit(1)).alias("matches")))
    out = patterns.top_k(per, [F.col("avg_kills").desc_nulls_last(), F.col("player_gamertag").asc()], k)
    return out.select("rank", "player_gamertag", "avg_kills", "matches")


def _most_played(spark: SparkSession, data_dir: str, dim: str, k: int) -> DataFrame:
    m = read_table(spark, data_dir, "matches").filter(F.col(dim).isNotNull())
    per = m.groupBy(dim).agg(F.count_distinct("match_id").alias("matches_played"))
    out = patterns.top_k(per, [F.col("matches_played").desc(), F.col(dim).asc()], k)
    return out.select("rank", dim, "matches_played")


def most_played_playlists(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Playlists by distinct matches played."""
    return _most_played(spark, data_dir, "playlist_id", k)


def most_played_maps(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Maps by distinct matches played."""
    return _most_played(spark, data_dir, "mapid", k)


def top_medal_maps(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Maps on which the most-awarded medal is earned most often."""
    awards = medal_awards(spark, data_dir)
    top_medal = (awards.groupBy("medal_id").agg(F.sum("count").alias("total"))
                 .orderBy(F.col("total").desc(), F.col("medal_id").asc()).limit(1).select("medal_id"))
    chosen = awards.join(F.broadcast(top_medal), "medal_id", "inner")
    maps = read_table(spark, data_dir, "matches").filter(F.col("mapid").isNotNull()).select("match_id", "mapid")
    per = (chosen.join(maps, "match_id", "inner")
           .groupBy("mapid", "medal_id").agg(F.sum("count").cast("bigint").alias("medals_earned")))
    out = patterns.top_k(per, [F.col("medals_earned").desc(), F.col("mapid").asc()], k)
    return out.select("rank", "mapid", "medal_id", "medals_earned")
