"""Stream jobs: exact watermarks, late drops, restarts and end-of-input closing."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import shutil
from pathlib import Path

from cumulus.plans import hit_stream
from cumulus.plans.hit_stream import window_counts_cycle
from cumulus.sources.raw_hits import parse_hits
from cumulus.streaming import pipeline
from cumulus.streaming.lateness import arrival_watermarks, flag_late
from cumulus.streaming.pipeline import HitStreamPipeline
from cumulus.streaming.source import RAW_SCHEMA, read_hits_files
from cumulus.workspace import new_work_dir

UTC = dt.timezone.utc
T0 = dt.datetime(2023, 1, 1, tzinfo=UTC)


def fmt(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


def message(i: int, arrival: dt.datetime, event: dt.datetime, host: str = "h", ip: str = "10.0.0.1"):
    payload = json.dumps({"url": "/", "referrer": None, "user_agent": "ua", "host": host, "ip": ip,
                          "headers": "{}", "event_time": fmt(event)})
    return (0, i, arrival, ip, payload)


def random_messages(n: int, seed: int):
    rng = random.Random(seed)
    out, t = [], T0
    for i in range(n):
        t = t + dt.timedelta(seconds=rng.randint(0, 20))
        lag = rng.choice([0, 0, 0, 1, 5, 16, 60, 400])
        event = t - dt.timedelta(seconds=lag, milliseconds=rng.randint(0, 999))
        out.append(message(i, t, event, host=rng.choice(["a", "b"])))
    return out


def brute_force_late(msgs, delay=15, size=300):
    late, best = {}, None
    for m in sorted(msgs, key=lambda m: (m[2], m[0], m[1])):
        event = dt.datetime.strptime(json.loads(m[4])["event_time"], "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=UTC)
        wm = best - dt.timedelta(seconds=delay) if best else None
        start = T0 + dt.timedelta(seconds=((event - T0).total_seconds() // size) * size)
        late[m[1]] = (wm is not None and start + dt.timedelta(seconds=size) <= wm, start, event)
        best = event if best is None or event > best else best
    return late


def test_arrival_watermarks_match_brute_force(spark):
    msgs = random_messages(500, 11)
    raw = spark.createDataFrame(msgs, RAW_SCHEMA)
    valid = parse_hits(raw).filter("is_valid")
    got = {r.msg_offset: r.late for r in flag_late(arrival_watermarks(valid)).collect()}
    want = {k: v[0] for k, v in brute_force_late(msgs).items()}
    assert got == want
    assert any(want.values()) and not all(want.values())


def test_window_end_equal_to_watermark_is_late(spark):
    msgs = [message(0, T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(minutes=5, seconds=15)),
            message(1, T0 + dt.timedelta(minutes=11), T0 + dt.timedelta(minutes=4, seconds=59)),   # window ends 05:00 = wm
            message(2, T0 + dt.timedelta(minutes=12), T0 + dt.timedelta(minutes=5, seconds=1))]    # disorder within delay
    raw = spark.createDataFrame(msgs, RAW_SCHEMA)
    got = {r.msg_offset: r.late for r in flag_late(arrival_watermarks(parse_hits(raw).filter("is_valid"))).collect()}
    assert got == {0: False, 1: True, 2: False}


def test_invalid_messages_go_to_dead_letter(spark):
    # Made-up broken payloads for the test: truncated JSON, a JSON array, a bad time and a missing ip.
    msgs = [(0, 0, T0, None, '{"url": "/", "host": "h", "ip": "1.2.3.4", "event_time": "2023-01-01T00:00:00.000Z"'),
            (0, 1, T0, None, "[1, 2]"),
            (0, 2, T0, None, '{"url": "/", "host": "h", "ip": "1.2.3.4", "event_time": "2023-01-01 00:00:00"}'),
            (0, 3, T0, None, '{"url": "/", "host": "h", "event_time": "2023-01-01T00:00:00.000Z"}'),
            (0, 4, T0, None, '{"url": "/", "host": "h", "ip": "1.2.3.4", "event_time": "2023-01-01T00:00:00.000Z"}')]
    reasons = {r.msg_offset: (r.is_valid, r.reasons) for r in parse_hits(spark.createDataFrame(msgs, RAW_SCHEMA)).collect()}
    assert reasons == {0: (False, ["malformed_json"]), 1: (False, ["malformed_json"]),
                       2: (False, ["bad_event_time"]), 3: (False, ["missing_ip"]), 4: (True, [])}


def test_payloads_must_be_json_objects_with_string_fields(spark):
    # Made-up payloads for the test: each differs from a valid one in a single way.
    good = '{"url": "/", "host": "h", "ip": "1.2.3.4", "event_time": "2023-01-01T00:00:00.000Z"}'
    payloads = [good, f" {good} ", good + " and more", good + good, good + "," + good, good + "],[" + good, good.replace('"', "'"), "null", "",
                good.replace('"/"', "7"), good.replace('"h"', "null"), good.replace('"2023-01-01T00:00:00.000Z"', "2023"),
                good.replace("00Z", "00Z\\n"), good[:-1] + ', "referrer": 5}']
    raw = spark.createDataFrame([(0, i, T0, None, p) for i, p in enumerate(payloads)], RAW_SCHEMA)
    bad = ["malformed_json"]
    assert [r.reasons for r in parse_hits(raw).orderBy("msg_offset").collect()] == [
        [], [], bad, bad, bad, bad, bad, bad, bad, ["missing_url"], ["missing_host"], ["bad_event_time"], ["bad_event_time"], []]


def test_restarts_match_one_run_and_write_each_window_once(spark):
    msgs = random_messages(300, 21)
    root = new_work_dir(spark, "test_restart")
    landing = f"{root}/landing"
    pieces = [msgs[:80], msgs[80:200], msgs[200:]]
    result = None
    for i, piece in enumerate(pieces):
        spark.createDataFrame(piece, RAW_SCHEMA).coalesce(1).write.parquet(f"{landing}/piece-{i}")
        result = window_counts_cycle(spark, landing, f"{root}/job", end_of_input=i == len(pieces) - 1)
    got = sorted((r.window_start, r.host, r.num_hits) for r in result.collect())
    late = brute_force_late(msgs)
    want: dict = {}
    for m in msgs:
        is_late, start, _ = late[m[1]]
        if not is_late:
            host = json.loads(m[4])["host"]
            want[(start, host)] = want.get((start, host), 0) + 1
    assert got == sorted((s.replace(tzinfo=None), h, n) for (s, h), n in want.items())
    assert len({(w, h) for w, h, _ in got}) == len(got)


def test_stream_writes_windows_itself(spark):
    root = new_work_dir(spark, "test_windows")
    spark.createDataFrame(random_messages(300, 8), RAW_SCHEMA).coalesce(1).write.parquet(f"{root}/landing")
    pipe = HitStreamPipeline(spark, f"{root}/job")
    pipe.run_ingest(read_hits_files(spark, f"{root}/landing"))
    pipe.run_window_counts("counts", ["host"])
    written = {tuple(r) for r in spark.read.parquet(f"{root}/job/tables/counts").collect()}
    every = {tuple(r) for r in pipe.close_windows("counts", ["host"]).collect()}
    assert written < every and len(every - written) <= 4  # only the windows at the end of the input were open


def brute_force_sessions(msgs, gap=300):
    times = {}
    for m in msgs:
        p = json.loads(m[4])
        times.setdefault((p["ip"], p["host"]), []).append(dt.datetime.strptime(p["event_time"], "%Y-%m-%dT%H:%M:%S.%fZ"))
    out = []
    for key, own in times.items():
        own.sort()
        starts = [i for i, t in enumerate(own) if i == 0 or (t - own[i - 1]).total_seconds() > gap]
        out += [(*key, own[a], own[b - 1] + dt.timedelta(seconds=gap), b - a) for a, b in zip(starts, [*starts[1:], len(own)])]
    return sorted(out)


def test_late_messages_correct_stored_sessions(spark):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    first = random_messages(100, 5) + [message(200, at(600), at(300)), message(201, at(600), at(308)), message(202, at(601), at(600))]
    late = [message(300, at(900), at(304)), message(301, at(900), at(2)), message(302, at(901), at(450), host="new")]  # hours late
    root = new_work_dir(spark, "test_sessions")
    pipe = HitStreamPipeline(spark, f"{root}/job")
    for i, piece in enumerate((first, late)):
        spark.createDataFrame(piece, RAW_SCHEMA).coalesce(1).write.parquet(f"{root}/landing/piece-{i}")
        pipe.run_ingest(read_hits_files(spark, f"{root}/landing"))
        pipe.run_sessions()
        expected = brute_force_sessions(first + late * i)
        assert sorted(tuple(r) for r in pipe.sessions().collect()) == expected
        stats = {r.host: (r.sessions, r.events) for r in pipe.host_session_stats().collect()}
        hosts = {s[1] for s in expected}
        assert stats == {h: (sum(s[1] == h for s in expected), sum(s[4] for s in expected if s[1] == h)) for h in hosts}
    pipe.run_sessions()  # nothing new
    assert sorted(tuple(r) for r in pipe.sessions().collect()) == expected


def test_a_backlog_in_many_batches_gives_the_same_rows(spark, tmp_path):
    msgs = random_messages(400, 31)
    random.Random(1).shuffle(msgs)
    table = f"{tmp_path}/hits"
    spark.createDataFrame(msgs + [(0, 900, T0, None, "[broken")], RAW_SCHEMA).repartition(5).write.parquet(table)
    results = []
    for limit in (10_000, 60):
        pipe = HitStreamPipeline(spark, f"{tmp_path}/job-{limit}")
        pipe.ingest_backlog(table, limit)
        pipe.ingest_backlog(table, limit)  # nothing new
        pipe.run_window_fanout("fine", ["host", "ip"], {"coarse": ["host"]})
        pipe.run_sessions()
        tables = [pipe.processed_events(), pipe.late_messages(), pipe.dead_letters(), pipe.sessions(), pipe.host_session_stats(),
                  pipe.close_windows("fine", ["host", "ip"]), pipe.close_windows("coarse", ["host"])]
        results.append([sorted(map(tuple, t.collect()), key=str) for t in tables])
    assert len(os.listdir(f"{tmp_path}/job-60/landing")) == 7
    assert results[0] == results[1] and all(results[0])
    late = {offset for offset, (is_late, *_) in brute_force_late(msgs).items() if is_late}
    assert {r[1] for r in results[1][1]} == late


def test_a_batch_stores_only_the_sessions_that_it_changed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pipeline, "PACK_SESSIONS", 4)
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    pipe, every = HitStreamPipeline(spark, f"{tmp_path}/job"), []
    pieces = [[message(i, at(i), at(i), ip=f"10.0.0.{i % 50}") for i in range(100)], [message(200, at(1439), at(1439)), message(201, at(1442), at(1442))],
              *([message(300 + i, at(2000 + i), at(3 + 300 * i), ip="10.0.0.3")] for i in range(4))]
    for i, piece in enumerate(pieces):
        every += piece
        spark.createDataFrame(piece, RAW_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/landing/piece-{i}")
        pipe.run_ingest(read_hits_files(spark, f"{tmp_path}/landing"))
        pipe.run_sessions()
        assert sorted(tuple(r) for r in pipe.sessions().collect()) == brute_force_sessions(every)
    stored = spark.read.parquet(f"{tmp_path}/job/tables/sessions").groupBy("day", "batch").count().collect()
    assert sorted((str(r.day), r.batch, r["count"]) for r in stored) == [
        ("2023-01-01", 0, 50), ("2023-01-01", 1, 1), ("2023-01-01", 2, 1), ("2023-01-01", 3, 1), ("2023-01-01", 4, 50), ("2023-01-01", 5, 1),
        ("2023-01-02", 1, 1)]


def test_streams_read_a_table_of_one_or_several_files(spark, tmp_path):
    msgs = random_messages(150, 9)
    table = spark.createDataFrame(msgs, RAW_SCHEMA)
    ranges = spark.createDataFrame([(0, 2 ** 32 - 1, "X", None, "Y")], "ip_from bigint, ip_to bigint, country string, state string, city string")
    table.coalesce(1).write.parquet(f"{tmp_path}/file")
    os.makedirs(f"{tmp_path}/one")
    shutil.copy(next(Path(f"{tmp_path}/file").glob("part-*")), f"{tmp_path}/one/raw_hits.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/several/raw_hits.parquet")
    for d in ("one", "several"):
        ranges.write.parquet(f"{tmp_path}/{d}/ip_ranges.parquet")
    for job in (hit_stream.hits_stream_processing, hit_stream.host_window_counts_stream, hit_stream.host_referrer_window_counts_stream,
                hit_stream.late_hits_audit, hit_stream.ip_host_sessions_stream, hit_stream.host_session_stats_stream,
                hit_stream.processed_hits_publish):
        one, several = (sorted(map(tuple, job(spark, f"{tmp_path}/{d}").collect()), key=str) for d in ("one", "several"))
        assert one and one == several, job.__name__
