"""Properties: incremental jobs equal their backfills, approximate jobs stay within bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from cumulus.plans import actors, players, raw_hits, expected_sql, web_analytics
from tests.compare import duckdb_rows, norm
from tests.conftest import data_dir


def rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def test_player_steps_equal_backfill(spark):
    d = data_dir("sf0.001")
    assert rows(players.players_cumulative(spark, d)) == rows(players.players_cumulative_backfill(spark, d))


def test_actor_incremental_history_equals_backfill_as_of_latest(spark):
    d = data_dir("sf0.01")
    films = actors.actor_films(spark, d)
    _, last = actors._year_bounds(films)
    assert rows(actors.actors_scd_incremental(spark, d)) == rows(actors._scd_as_of(films, last))


def test_actor_snapshots_carry_idle_years(spark):
    snaps = actors.actors_cumulative(spark, data_dir("sf0.01"))
    bad = snaps.filter(~F.col("is_active") & F.col("quality_class").isNull()).count()
    assert bad == 0
    per_actor = snaps.groupBy("actorid").agg(F.min("current_year").alias("lo"), F.max("current_year").alias("hi"),
                                             F.count(F.lit(1)).alias("n"))
    assert per_actor.filter(F.col("n") != F.col("hi") - F.col("lo") + 1).count() == 0


def test_approximate_visitors_within_tolerance(spark):
    d = data_dir("sf0.01")
    approx = {(r.host, r.event_date): r.approx_visitors for r in
              web_analytics.host_daily_visitors_approx(spark, d).collect()}
    _, exact = duckdb_rows(d, expected_sql()["host_daily_visitors_exact"])
    assert len(approx) == len(exact)
    for host, day, _, n in exact:
        est = approx[(host, day)]
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n), (host, day, est, n)


def test_session_quantiles_within_rank_tolerance(spark):
    d = data_dir("sf0.01")
    sessions = raw_hits.hit_sessions(spark, d)
    q = {r.host: r for r in raw_hits.session_length_quantiles_approx(spark, d).collect()}
    by_host: dict = {}
    for r in sessions.collect():
        by_host.setdefault(r.host, []).append(r.num_events)
    for host, values in by_host.items():
        values.sort()
        n = len(values)
        assert q[host].sessions == n
        for p, got in ((0.5, q[host].approx_p50), (0.9, q[host].approx_p90)):
            rank = -(-int(p * n * 1000) // 1000)  # ceil(p * n)
            tol = max(1, int(0.01 * n))
            lo, hi = max(1, rank - tol), min(n, rank + tol)
            assert values[lo - 1] <= got <= values[hi - 1], (host, p)


def test_scd_versions_do_not_overlap_and_cover_every_season(spark):
    hist = players.players_scd_backfill(spark, data_dir("sf0.01")).collect()
    by_player: dict = {}
    for r in hist:
        by_player.setdefault(r.player_name, []).append((r.start_season, r.end_season))
    for versions in by_player.values():
        versions.sort()
        for (s1, e1), (s2, _) in zip(versions, versions[1:]):
            assert e1 + 1 == s2
        assert all(s <= e for s, e in versions)


def test_results_do_not_depend_on_input_partitioning(spark):
    from cumulus.operators import patterns
    from cumulus.operators.sessions import sessionize
    from cumulus.sources.raw_hits import valid_hits

    raw = spark.read.parquet(data_dir("sf0.01") + "/raw_hits.parquet")
    a = sessionize(valid_hits(raw), ["ip", "host"], "event_time")
    b = sessionize(valid_hits(raw.repartition(7, "payload")), ["ip", "host"], "event_time")
    assert rows(a) == rows(b)
    ev = spark.read.parquet(data_dir("sf0.01") + "/web_events.parquet")
    f1 = patterns.funnel_conversion(ev, "user_id", "event_time", "url", "/api/v1/user", min_hits=0)
    f2 = patterns.funnel_conversion(ev.repartition(5, "url"), "user_id", "event_time", "url", "/api/v1/user", min_hits=0)
    assert rows(f1) == rows(f2)
