"""Column expressions: tiers, channels, bit masks, number text, IPv4 and hashing."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from cumulus.functions.bits import active_days, datelist_bitmask
from cumulus.functions.channels import classify_by_pattern
from cumulus.functions.dates import utc_date
from cumulus.functions.hashing import stable_bucket
from cumulus.functions.ip import ipv4_to_long
from cumulus.functions.text import number_text
from cumulus.functions.tiers import POINTS_TIERS, RATING_TIERS, classify_tiers


def test_tiers_are_strict_and_null_is_bad(spark):
    df = spark.createDataFrame([(20.0,), (20.5,), (15.0,), (10.01,), (10.0,), (None,)], "pts double")
    got = [r.t for r in df.select(classify_tiers("pts", POINTS_TIERS).alias("t")).collect()]
    assert got == ["good", "star", "average", "average", "bad", "bad"]
    df = spark.createDataFrame([(8.0,), (8.1,), (6.0,)], "r double")
    assert [r.t for r in df.select(classify_tiers("r", RATING_TIERS).alias("t")).collect()] == ["good", "star", "bad"]


def test_channels_first_match_wins_and_unmatched_pass_through(spark):
    df = spark.createDataFrame([("https://lnkd.example/t.co",), ("https://blog.t.com/x",), ("https://chirp.example/",),
                                ("https://www.seekwise.example/",), ("https://app.orbitcourse.example/",),
                                ("https://other.example/",), (None,), ("HTTPS://LNKD.EXAMPLE",)], "r string")
    got = [r.c for r in df.select(classify_by_pattern("r").alias("c")).collect()]
    assert got == ["Lnkd", "Chirp", "Chirp", "Seekwise", "On Site", "https://other.example/", None,
                   "HTTPS://LNKD.EXAMPLE"]


def test_bitmask_bits_and_window_edges(spark):
    as_of = dt.date(2023, 3, 31)
    days_ago = [0, 6, 7, 13, 14, 31, 32, -1]
    dates = [as_of - dt.timedelta(days=d) for d in days_ago]
    df = spark.createDataFrame([(dates,)], "d array<date>")
    row = df.select(datelist_bitmask("d", F.lit(as_of), 32).alias("m")).first()
    expected = sum(1 << (31 - d) for d in days_ago if 0 <= d <= 31)
    assert row.m == expected
    flags = df.select(datelist_bitmask("d", F.lit(as_of), 32).alias("m")).select(
        active_days("m", 31, 0).alias("l32"), active_days("m", 31, 25).alias("l7"),
        active_days("m", 24, 18).alias("prev")).first()
    assert (flags.l32, flags.l7, flags.prev) == (6, 2, 2)


def test_bitmask_without_today_shifts_one_day(spark):
    as_of = dt.date(2023, 3, 31)
    df = spark.createDataFrame([([as_of, as_of - dt.timedelta(days=1), as_of - dt.timedelta(days=31)],)],
                               "d array<date>")
    row = df.select(datelist_bitmask("d", F.lit(as_of), 32, include_today=False).alias("m")).first()
    assert row.m == (1 << 31) | (1 << 1)


def test_number_text(spark):
    df = spark.createDataFrame([(110.0,), (12.5,), (None,), (0.0,), (-3.0,)], "x double")
    assert [r.t for r in df.select(number_text("x").alias("t")).collect()] == ["110", "12.5", None, "0", "-3"]
    f = spark.createDataFrame([(13.3,)], "x float")
    assert f.select(number_text("x").alias("t")).first().t == "13.3"


def test_ipv4_to_long(spark):
    cases = [("10.0.0.1", 167772161), ("255.255.255.255", 4294967295), ("0.0.0.0", 0), ("256.1.1.1", None),
             ("1.2.3", None), ("fd00::1", None), ("", None), (None, None), ("unknown", None), ("01.2.3.4", 16909060)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "ip string")
    assert [r.n for r in df.select(ipv4_to_long("ip").alias("n")).collect()] == [n for _, n in cases]


def test_stable_bucket_matches_md5(spark):
    ids = [0, 1, 123, -5, 9223372036854775807]
    df = spark.createDataFrame([(i,) for i in ids], "u bigint")
    got = [r.b for r in df.select(stable_bucket("exp", "u").alias("b")).collect()]
    want = [int(hashlib.md5(f"exp:{i}".encode()).hexdigest()[:8], 16) % 10000 for i in ids]
    assert got == want


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2023, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t").alias("d")).first().d == dt.date(2023, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
