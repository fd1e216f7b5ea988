"""Versioned histories, slot totals and vertices on small tables made up for the tests."""

from __future__ import annotations

import random
from itertools import groupby

from pyspark.sql import functions as F

from cumulus.functions.text import string_map
from cumulus.operators.activity import array_slot_sums
from cumulus.operators.dedupe import dedupe_by_key
from cumulus.operators.dimensions import scd2_backfill
from cumulus.operators.graph import graph_vertices


def test_versions_are_the_runs_of_equal_values(spark):
    pick = random.Random(6)
    history = {f"actor{i}": [pick.choice(["star", "average", None]) for _ in range(pick.randrange(1, 12))] for i in range(30)}
    rows = [(who, 1990 + i, tier) for who, tiers in history.items() for i, tier in enumerate(tiers)]
    pick.shuffle(rows)
    found = scd2_backfill(spark.createDataFrame(rows, "who string, year int, tier string"), ["who"], "year", ["tier"])
    expected = set()
    for who, tiers in history.items():
        year = 1990
        for tier, run in groupby(tiers):
            length = len(list(run))
            expected.add((who, year, year + length - 1, tier))
            year += length
    assert {(r.who, r.start_date, r.end_date, r.tier) for r in found.collect()} == expected


def test_slot_totals_count_missing_slots_as_nothing(spark):
    visits = [("north", [4, None, 9]), ("north", [6]), ("south", None), ("south", [None, 2, 0, 8])]
    df = spark.createDataFrame(visits, "region string, daily array<bigint>")
    totals = array_slot_sums(df, ["region"], "daily", [1, 3, 4], ["first", "third", "fourth"])
    assert {tuple(r) for r in totals.collect()} == {("north", 10, 9, 0), ("south", 0, 0, 8)}


def test_vertices_of_deduplicated_rows(spark):
    ships = spark.createDataFrame([(7, "Aurora", 3), (7, "Aurora II", 1), (8, None, 2)], "ship bigint, name string, seen int")
    latest = dedupe_by_key(ships, ["ship"], [F.col("seen").desc()])
    vertices = graph_vertices(latest, "ship", "ship", [("name", F.col("name")), ("seen", F.col("seen"))])
    assert {(r.identifier, r.type, tuple(sorted(r.properties.items()))) for r in vertices.collect()} == {
        (7, "ship", (("name", "Aurora"), ("seen", "3"))), (8, "ship", (("name", None), ("seen", "2")))}


def test_string_map_writes_numbers_as_text(spark):
    row = spark.range(1).select(string_map([("n", F.lit(12)), ("none", F.lit(None).cast("string"))]).alias("m")).first()
    assert row.m == {"n": "12", "none": None}
