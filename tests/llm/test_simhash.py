from __future__ import annotations

import itertools
import random

import xxhash
from pyspark.sql import functions as F

from cumulus.llm.components import connected_components
from cumulus.llm.simhash import covering_masks, fingerprint, near_duplicates, near_pairs
from tests.llm.texts import documents, prose


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def plain_fingerprint(text):
    words = text.lower().split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprint_counts_every_shingle():
    for text in ("", "one", "One TWO", "a b c", prose(1, 40), prose(2, 900), "same " * 700):
        assert fingerprint(text.encode(), 3) == plain_fingerprint(text)


def test_masks_leave_out_any_two_bits():
    masks = covering_masks()
    for i, j in itertools.combinations_with_replacement(range(64), 2):
        assert any(not m >> i & 1 and not m >> j & 1 for m in masks)


def test_links_join_what_all_pairs_join(spark):
    pick = random.Random(3)
    prints = {pick.getrandbits(64) for _ in range(40)}
    for start in list(prints)[:3]:  # a crowded neighbourhood, a chain and a single pair
        prints |= {start ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(12) if i != j}
    chain = pick.getrandbits(64)
    for i in range(0, 60, 2):
        prints.add(chain := chain ^ 3 << i)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    expected = components(signed, [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2])
    edges = near_pairs(spark.createDataFrame([(p,) for p in signed], "print long"))
    assert edges.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 2).count() == 0
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert {p: found.get(p, p) for p in signed} == expected


def test_components_of_long_chains(spark):
    pick = random.Random(5)
    order = pick.sample(range(1000), 300)
    edges = list(zip(order, order[1:])) + [(2000, 2001), (2001, 2000), (3000, 3000)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(order, min(order)) | {2000: 2000, 2001: 2000}


def test_groups_of_documents(spark):
    text = prose(7, 3000)
    docs = documents(spark, {5: text, 3: text.upper(), 9: text + " end", 4: prose(8, 300), 8: None, 7: "", 6: " \n"})
    found = {r.doc_id: r for r in near_duplicates(docs.withColumn("component_id", F.lit("x")).unionByName(
        docs.where("doc_id = 4").withColumn("component_id", F.lit("y")))).collect()}
    assert found[9].fingerprint.__xor__(found[5].fingerprint).bit_count() <= 2
    assert {i: r.component_id for i, r in found.items()} == {5: 3, 3: 3, 9: 3, 4: 4, 8: 6, 7: 6, 6: 6}
    assert near_duplicates(docs.limit(0)).collect() == []
