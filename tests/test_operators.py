"""Operators on small hand-built inputs, including edge rows, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cumulus.operators import activity as act
from cumulus.operators import growth as gr
from cumulus.operators import patterns
from cumulus.operators.dimensions import scd2_incremental
from cumulus.operators.geo import geo_enrich
from cumulus.operators.lookup import lookup_enrich
from cumulus.operators.sessions import sessionize
from cumulus.operators.validate import constraint_checks
from cumulus.plans import games
from cumulus.sources.sinks import keyed_upsert
from pyspark.sql.types import StringType, StructField, StructType

UTC = dt.timezone.utc
D0 = dt.date(2023, 1, 1)


def ts(minutes: float) -> dt.datetime:
    return dt.datetime(2023, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=minutes)


def test_growth_states_for_each_gap(spark):
    # One user active on day 0 and then after gaps of 1, 2, 7, 8 and 9 days.
    active = [0, 1, 3, 10, 18, 27]
    days = spark.createDataFrame([(1, D0 + dt.timedelta(days=d)) for d in active], "user_id int, d date")
    end = D0 + dt.timedelta(days=40)
    rows = {r.date: r for r in gr.growth_accounting_backfill(days, "user_id", "d", end).collect()}
    day = lambda n: rows[D0 + dt.timedelta(days=n)]
    assert (day(0).daily_active_state, day(0).weekly_active_state) == ("New", "New")
    assert (day(1).daily_active_state, day(1).weekly_active_state) == ("Retained", "Retained")
    assert (day(2).daily_active_state, day(2).weekly_active_state) == ("Churned", "Retained")
    assert (day(3).daily_active_state, day(3).weekly_active_state) == ("Resurrected", "Retained")
    assert (day(10).daily_active_state, day(10).weekly_active_state) == ("Resurrected", "Retained")
    assert (day(18).daily_active_state, day(18).weekly_active_state) == ("Resurrected", "Resurrected")
    assert (day(26).daily_active_state, day(26).weekly_active_state) == ("Stale", "Churned")
    assert (day(27).daily_active_state, day(27).weekly_active_state) == ("Resurrected", "Resurrected")
    assert (day(36).daily_active_state, day(36).weekly_active_state) == ("Stale", "Stale")
    assert len(rows) == 41


def test_growth_step_equals_backfill_day_by_day(spark):
    rng = random.Random(7)
    facts = [(u, D0 + dt.timedelta(days=d)) for u in range(6) for d in range(20) if rng.random() < 0.3]
    events = spark.createDataFrame(facts, "user_id int, d date")
    prev = None
    for n in range(20):
        day = D0 + dt.timedelta(days=n)
        prev = gr.growth_accounting_step(prev, events.filter(F.col("d") == day), "user_id", day).checkpoint()
    last = D0 + dt.timedelta(days=19)
    back = gr.growth_accounting_backfill(events, "user_id", "d", last).filter(F.col("date") == last)
    assert sorted(map(tuple, prev.collect())) == sorted(map(tuple, back.select(prev.columns).collect()))


def test_datelist_step_rerun_changes_nothing(spark):
    events = spark.createDataFrame([(1, D0), (2, D0), (None, D0)], "user_id int, d date")
    first = act.datelist_step(None, events, ["user_id"], D0).cache()
    again = act.datelist_step(first, events, ["user_id"], D0)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect())) == [(1, [D0]), (2, [D0])]


def test_slot_arrays_step_rerun_rewrites_one_slot(spark):
    prev = spark.createDataFrame([(1, [1, 2, 3])], "user_id int, a array<bigint>")
    today = spark.createDataFrame([(1, 9), (2, 4)], "user_id int, v bigint")
    out = act.slot_arrays_step(prev, today, ["user_id"], dt.date(2023, 1, 2), {"a": "v"}, fill=0)
    assert sorted(map(tuple, out.collect())) == [(1, [1, 9, 3]), (2, [0, 4])]
    nulls = act.slot_arrays_step(None, today, ["user_id"], dt.date(2023, 1, 3), {"a": "v"}, fill=None)
    assert sorted(map(tuple, nulls.collect())) == [(1, [None, None, 9]), (2, [None, None, 4])]


def test_funnel_edges(spark):
    # Made-up hits: same-instant target, next-day target, single-hit user and a converting user.
    rows = [
        (1, ts(0), "/a"), (1, ts(0), "/api/v1/user"),               # target at the same instant
        (2, ts(0), "/a"), (2, ts(60 * 24 + 1), "/api/v1/user"),     # target the next day
        (3, ts(5), "/a"),                                           # one hit only
        (4, ts(0), "/a"), (4, ts(1), "/b"), (4, ts(2), "/api/v1/user"),
    ]
    df = spark.createDataFrame(rows, "user_id int, event_time timestamp, url string")
    out = {r.url: (r.hits, r.conversion_rate) for r in
           patterns.funnel_conversion(df, "user_id", "event_time", "url", "/api/v1/user", min_hits=0).collect()}
    assert out == {"/a": (1, 1.0), "/b": (1, 1.0)}
    out2 = {r.url: r.hits for r in
            patterns.funnel_conversion(df, "user_id", "event_time", "url", "/api/v1/user", min_hits=1).collect()}
    assert out2 == {}


def test_sessionize_gap_edges_and_brute_force(spark):
    exact = [(1, "h", ts(0)), (1, "h", ts(5)), (1, "h", ts(10) + dt.timedelta(microseconds=1)), (2, "h", ts(0))]
    df = spark.createDataFrame(exact, "ip int, host string, t timestamp")
    got = sorted((r.ip, r.session_start, r.num_events) for r in sessionize(df, ["ip", "host"], "t", 300).collect())
    assert got == [(1, ts(0).replace(tzinfo=None), 2), (1, (ts(10) + dt.timedelta(microseconds=1)).replace(tzinfo=None), 1),
                   (2, ts(0).replace(tzinfo=None), 1)]
    rng = random.Random(3)
    rows = [(rng.randint(0, 3), "h", ts(rng.uniform(0, 600))) for _ in range(400)]
    rows += [(9, "h", ts(m * 4.9)) for m in range(100)]   # a hot key with one long session
    df = spark.createDataFrame(rows, "ip int, host string, t timestamp")
    got = sorted((r.ip, r.session_start, r.session_end, r.num_events)
                 for r in sessionize(df, ["ip", "host"], "t", 300).collect())
    want = []
    for ip in sorted({r[0] for r in rows}):
        times = sorted(r[2] for r in rows if r[0] == ip)
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last > dt.timedelta(minutes=5):
                want.append((ip, start, last + dt.timedelta(minutes=5), n))
                start, n = t, 0
            last, n = t, n + 1
        want.append((ip, start, last + dt.timedelta(minutes=5), n))
    want = sorted((a, b.replace(tzinfo=None), c.replace(tzinfo=None), d) for a, b, c, d in want)
    assert got == want


def test_geo_range_join_against_brute_force(spark):
    rng = random.Random(5)
    starts = sorted(rng.sample(range(0, 2 ** 32 - 2 ** 20, 2 ** 18), 40))
    ranges = [(s, s + rng.randint(0, 2 ** 18 - 1), f"C{i}", None if i % 3 == 0 else f"S{i}", f"Y{i}")
              for i, s in enumerate(starts)]
    rdf = spark.createDataFrame(ranges, "ip_from bigint, ip_to bigint, country string, state string, city string")
    ips = []
    for _ in range(300):
        n = rng.choice([rng.randrange(2 ** 32), rng.choice(ranges)[0], rng.choice(ranges)[1]])
        ips.append(".".join(str((n >> s) & 255) for s in (24, 16, 8, 0)))
    ips += ["fd00::1", "999.1.1.1", "unknown"]
    df = spark.createDataFrame([(i,) for i in ips], "ip string")
    got = {r.ip: r.geodata for r in geo_enrich(df, "ip", rdf).collect()}
    for ip in ips:
        parts = ip.split(".")
        want = "{}"
        if len(parts) == 4 and all(p.isdigit() and int(p) <= 255 for p in parts):
            n = sum(int(p) << s for p, s in zip(parts, (24, 16, 8, 0)))
            hit = [r for r in ranges if r[0] <= n <= r[1]]
            if hit:
                r = max(hit)
                want = f'{{"country":"{r[2]}","state":"{r[3] or ""}","city":"{r[4]}"}}'
        assert got[ip] == want, ip


def test_scd2_incremental_cases(spark):
    hist = spark.createDataFrame([
        ("closed", "a", True, 1, 3, 4), ("closed", "b", True, 4, 5, 5),     # changed at 4, open b
        ("same", "a", True, 1, 5, 5), ("gone", "a", False, 2, 5, 5), ("nulls", None, True, 3, 5, 5)],
        "k string, c string, active boolean, start_season int, end_season int, current_season int")
    snap = spark.createDataFrame([("closed", "c", True), ("same", "a", True), ("nulls", None, True), ("new", "x", True)],
                                 "k string, c string, active boolean")
    out = scd2_incremental(hist, snap, ["k"], 6, ["c", "active"], start_col="start_season", end_col="end_season",
                           as_of_col="current_season")
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([
        ("closed", "a", True, 1, 3, 6), ("closed", "b", True, 4, 5, 6), ("closed", "c", True, 6, 6, 6),
        ("same", "a", True, 1, 6, 6), ("gone", "a", False, 2, 5, 6), ("nulls", None, True, 3, 6, 6),
        ("new", "x", True, 6, 6, 6)], key=repr)


def test_keyed_upsert(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    assert sorted(map(tuple, keyed_upsert(target, updates, ["k"]).collect())) == [(1, "a"), (2, "B"), (3, "C")]


def test_constraint_checks_count_null_keys_as_values(spark):
    df = spark.createDataFrame([(1, "F"), (1, "F"), (None, "X"), (None, None)], "id int, pos string")
    rows = {(r.check_name, r.column_name): r.violations for r in
            constraint_checks(df, "t", key=["id"], not_null=["pos"], domains={"pos": ["F"]}).collect()}
    assert rows == {("duplicate_key", "id"): 2, ("null", "pos"): 1, ("out_of_domain", "pos"): 1}


def test_top_per_level_breaks_ties_on_smallest_ids(spark):
    df = spark.createDataFrame([("a", 2, 10.0), ("a", 1, 10.0), ("a", 3, 5.0), ("b", 7, 1.0)],
                               "lvl string, id int, m double")
    got = sorted(map(tuple, patterns.top_per_level(df, "lvl", "m", ["id"]).select("lvl", "id", "m").collect()))
    assert got == [("a", 1, 10.0), ("b", 7, 1.0)]


def test_longest_streak_null_breaks_run(spark):
    df = spark.createDataFrame([(1, i, p) for i, p in enumerate([11, 12, None, 13, 14, 15, 5, 20])],
                               "k int, o int, pts int")
    r = patterns.longest_streak(df, ["k"], [F.col("o")], F.col("pts") > 10).first()
    assert (r.longest_streak, r.games) == (3, 8)


def test_lookup_enrich_falls_back_when_resolver_fails(spark):
    def resolver(keys):
        if "boom" in keys:
            raise RuntimeError("resolver down")
        return {k: {"kind": k.upper()} for k in keys if k != "missing"}

    schema = StructType([StructField("kind", StringType())])
    df = spark.createDataFrame([("a",), ("missing",), (None,)], "k string")
    got = {r.k: (r.kind, r.lookup_ok) for r in lookup_enrich(df, "k", resolver, schema, {"kind": "?"}).collect()}
    assert got == {"a": ("A", True), "missing": ("?", False), None: (None, None)}
    bad = spark.createDataFrame([("boom",)], "k string")
    assert lookup_enrich(bad, "k", resolver, schema, {"kind": "?"}).first().lookup_ok is False


def test_schema_contract_flags_bad_casts_and_missing_fields(spark):
    from pyspark.sql.types import LongType, StructType, TimestampType
    from cumulus.operators.validate import schema_contract

    df = spark.createDataFrame([("1", "2023-01-01 00:00:00"), ("x", None), (None, "not a time")], "uid string, t string")
    schema = StructType([StructField("uid", LongType()), StructField("t", TimestampType()),
                         StructField("host", StringType())])
    got = [(r.uid, r.is_valid, r.reasons) for r in schema_contract(df, schema, required=["uid", "host"]).collect()]
    assert got == [(1, False, ["missing_host"]), (None, False, ["bad_uid", "missing_host"]),
                   (None, False, ["bad_t", "missing_host", "missing_uid"])]


def test_rolling_metrics_row_and_day_frames(spark):
    days = [D0 + dt.timedelta(days=d) for d in (0, 1, 5, 8, 9, 20)]
    df = spark.createDataFrame([("r", "/", d, 1) for d in days], "referrer string, url string, event_date date, count bigint")
    rows = {r.event_date: r for r in patterns.rolling_metrics(df, ["referrer", "url"], "event_date", min_total=0).collect()}
    assert rows[days[-1]].weekly_rolling_count == 6 and rows[days[-1]].rolling_cumulative_sum == 6
    assert rows[days[0]].previous_weekly_rolling_count is None
    cal = {r.event_date: r for r in
           patterns.rolling_metrics(df, ["referrer", "url"], "event_date", min_total=0, frame="days").collect()}
    assert cal[days[3]].weekly_rolling_count == 2          # day 8 looks at days 2..8: days 5 and 8
    assert cal[days[-1]].weekly_rolling_count == 1
    assert cal[days[3]].previous_weekly_rolling_count == 2  # days -5..1 -> days 0 and 1


def test_longest_streak_chunked_equals_single_pass(spark):
    rng = random.Random(9)
    rows = [(k, i, rng.choice([3, 11, 12, None, 15])) for k in range(4) for i in range(rng.randint(0, 60))]
    df = spark.createDataFrame(rows, "k int, o int, pts int")
    plain = patterns.longest_streak(df, ["k"], [F.col("o")], F.col("pts") > 10)
    chunked = patterns.longest_streak(df, ["k"], [F.col("o")], F.col("pts") > 10, chunk=F.floor(F.col("o") / 7))
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, chunked.collect()))
    for k in range(4):
        best = cur = 0
        for _, _, p in sorted(r for r in rows if r[0] == k):
            cur = cur + 1 if p is not None and p > 10 else 0
            best = max(best, cur)
        got = [r for r in chunked.collect() if r.k == k]
        assert (got[0].longest_streak if got else 0) == best


def test_monthly_arrays_from_a_mid_month_start_equal_the_backfill(spark):
    start = dt.date(2023, 1, 15)
    facts = [(u, start + dt.timedelta(days=d), n) for u, d, n in
             [(1, 0, 2), (1, 3, 1), (2, 2, 5), (1, 17, 4), (3, 20, 1)]]   # crosses into February
    daily = spark.createDataFrame(facts, "user_id int, d date, hits bigint")
    last = start + dt.timedelta(days=20)
    back = {(r.user_id, r.month_start): r.a for r in
            act.slot_arrays_backfill(daily, ["user_id"], "d", {"a": "hits"}, last, fill=0).collect()}
    state = None
    month_rows = {}
    for n in range(21):
        day = start + dt.timedelta(days=n)
        if day.day == 1:
            state = None
        today = daily.filter(F.col("d") == day).select("user_id", "hits")
        state = act.slot_arrays_step(state, today, ["user_id"], day, {"a": "hits"}, fill=0).checkpoint()
        month_rows[day.replace(day=1)] = {r.user_id: r.a for r in state.collect()}
    stepped = {(u, m): a for m, rows in month_rows.items() for u, a in rows.items()}
    assert stepped == back
    assert back[(1, dt.date(2023, 1, 1))][:14] == [0] * 14 and len(back[(1, dt.date(2023, 1, 1))]) == 31
    assert len(back[(3, dt.date(2023, 2, 1))]) == 4


def test_weighted_assignment_is_stable_and_follows_shares(spark):
    from cumulus.operators.experiments import experiment_assign

    units = spark.range(2000).withColumnRenamed("id", "u")
    weights = [("a", 2000), ("b", 3000), ("c", 5000)]
    one = experiment_assign(units, "u", "exp", weights, {"color": {"a": "red", "b": "blue", "c": "green"}})
    two = experiment_assign(units.repartition(7), "u", "exp", weights)
    assert sorted((r.u, r.variant) for r in one.collect()) == sorted((r.u, r.variant) for r in two.collect())
    counts = {r.variant: r["count"] for r in one.groupBy("variant").count().collect()}
    assert abs(counts["a"] / 2000 - 0.2) < 0.05 and abs(counts["c"] / 2000 - 0.5) < 0.05
    assert {(r.variant, r.color) for r in one.select("variant", "color").distinct().collect()} == {
        ("a", "red"), ("b", "blue"), ("c", "green")}


def test_star_join_broadcasts_small_dimensions_and_keeps_facts(spark):
    from cumulus.operators.joins import broadcast_star_join, enrich_inner

    facts = spark.createDataFrame([(1, 10, None), (2, 20, "r"), (None, 10, "s")], "k int, d int, ref string")
    dim_k = spark.createDataFrame([(1, "one"), (2, "two")], "k int, name string")
    dim_d = spark.createDataFrame([(10, "ten")], "d int, label string")
    out = broadcast_star_join(facts, [(dim_k, ["k"], "left"), (dim_d, ["d"], "left")])
    assert sorted(map(tuple, out.select("k", "name", "label").collect()), key=repr) == sorted(
        [(1, "one", "ten"), (2, "two", None), (None, None, "ten")], key=repr)
    strict = enrich_inner(facts, dim_k, "k", ["k"], defaults={"ref": "unknown"},
                          transforms={"name": F.upper("name")})
    assert sorted((r.k, r.name, r.ref) for r in strict.collect()) == [(1, "ONE", "unknown"), (2, "TWO", "r")]


def test_players_without_a_game_or_team_have_no_teammates(spark, tmp_path):
    rows = [(1, 10, 5), (1, 11, 5), (2, 10, 5), (2, 10, 5), (3, None, 5), (4, 10, None), (5, 10, None), (6, 12, 5)]
    spark.createDataFrame(rows, "player_id long, game_id long, team_id long").write.parquet(f"{tmp_path}/game_details.parquet")
    found = games.player_separation(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 1), (2, 1, 1), (3, None, 0), (4, None, 0), (5, None, 0), (6, None, 0)]


def test_best_stretch_over_pieces_matches_brute_force(spark):
    rng = random.Random(4)
    rows = [(team, i, rng.random() < 0.5) for team, size in (("a", 230), ("b", 3), ("c", 21), ("d", 20)) for i in range(size)]
    expected = {t: max(sum(w for _, _, w in own[max(0, i - 6):i + 1]) for i in range(len(own)))
                for t in "abcd" for own in [[r for r in rows if r[0] == t]]}
    rng.shuffle(rows)
    games_played = spark.createDataFrame([*rows, (None, 1, True)], "team string, nth int, win boolean")
    for piece in (7, 10, 10_000):
        found = patterns.best_rolling_stretch(games_played, ["team"], [F.col("nth")], F.col("win"), 7, chunk=F.floor(F.col("nth") / 13), piece=piece)
        assert {r.team: r.max_wins_90 for r in found.collect()} == expected
        assert {r.team: r.games for r in found.collect()} == {"a": 230, "b": 3, "c": 21, "d": 20}
