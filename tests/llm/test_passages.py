from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm.passages import CHUNK_WORDS, GEAR, chunks, gear_hash, repeated_passages
from tests.llm.texts import documents, prose


def test_gear_hash_rolls():
    text = np.frombuffer(prose(1, 60).encode(), dtype=np.uint8)
    rolled, h = [], 0
    for byte in text:
        h = (2 * h + int(GEAR[byte])) & 0xFFFF
        rolled.append(h)
    assert gear_hash(text).tolist() == rolled


def test_chunks_are_whole_words_and_survive_insertions():
    text = "é ".join(prose(i, 40) for i in range(20)) + "\n"
    found = [*chunks(text.encode())]
    assert " ".join(" ".join(text[a:b].split()) for a, b, _, _ in found) == " ".join(text.split())
    assert [w for *_, w, _ in found] == [len(text[a:b].split()) for a, b, *_ in found]
    assert 0.5 < len(text.split()) / len(found) / CHUNK_WORDS < 2
    digests = {d for *_, d in found}
    moved = {d for *_, d in chunks(("some words first " + text[:700] + " inserted " + text[700:]).encode())}
    assert len(digests - moved) <= 5
    assert [*chunks(b"")] == [*chunks(b" \n ")] == []
    assert len([*chunks(b"x" * 100_000)]) == 1


def test_finds_planted_passages_only(spark):
    passages = [prose(1000 + i, 55, vocabulary=5000) for i in range(40)]
    texts = {i: prose(i, 200, vocabulary=5000) for i in range(200)}
    holders = {}
    for i in range(0, 160, 2):  # every passage stands in two documents, at different places
        passage = passages[i // 2 % 40]
        holders.setdefault(passage, []).append(i)
        texts[i] = f"{texts[i][:i * 5]} {passage} {texts[i][i * 5:]}"
    texts |= {200: texts[1], 201: None, 202: ""}
    docs = documents(spark, texts).withColumn("start", F.lit("clash"))
    docs = docs.unionByName(docs.where("doc_id = 5"))
    found = repeated_passages(docs).collect()
    assert {(r.first_id, r.doc_id) for r in found} == {tuple(h) for h in holders.values()} | {(1, 200)}
    for r in found:
        own = texts[r.doc_id][r.start:r.end]
        assert own in texts[r.first_id] and len(own.split()) == r.n_words >= 15
    assert repeated_passages(docs.limit(0)).collect() == []


def test_keeps_both_sources_of_passages_side_by_side(spark):
    one, two, three = (prose(i, 60, vocabulary=5000) for i in (1, 2, 3))
    found = repeated_passages(documents(spark, {1: one, 2: two, 3: f"{one} {two}", 4: f"{three} {three}"})).collect()
    assert sorted((r.doc_id, r.first_id) for r in found) == [(3, 1), (3, 2), (4, 4)]
    assert all(r.n_words >= 40 for r in found)


def test_rows_without_an_id_come_first(spark):
    text = prose(1, 60, vocabulary=5000)
    docs = documents(spark, {None: text, 1: text}).unionByName(documents(spark, {None: text}))
    assert sorted(repeated_passages(docs).select("doc_id", "first_id").collect(), key=str) == [(1, None), (None, None)]
    with pytest.raises(TypeError):
        repeated_passages(docs.withColumn("doc_id", F.lit("a")))


def test_against_comparing_all_runs_of_words(spark):
    """Texts made up of few words and shared phrases: what is marked repeats word for word, and long repeats are marked."""
    pick, least, sure = random.Random(5), 6, 45
    phrases = [prose(100 + i, pick.choice([3, 5, 8, 60]), vocabulary=3000) for i in range(60)]
    texts = {i: " ".join(pick.choice(phrases) if pick.random() < 0.4 else prose(pick.random(), 9, vocabulary=3000) for _ in range(12))
             for i in range(60)}
    words = {i: t.split() for i, t in texts.items()}
    marked = {i: set() for i in texts}
    for r in repeated_passages(documents(spark, texts), min_words=least).collect():
        first = len(texts[r.doc_id][:r.start].split())
        marked[r.doc_id].update(range(first, first + r.n_words))

    def repeats(n):
        seen, found = set(), {i: set() for i in texts}
        for i, own in words.items():
            for k in range(len(own) - n + 1):
                run = tuple(own[k:k + n])
                if run in seen:
                    found[i].update(range(k, k + n))
                seen.add(run)
        return found

    short, long = repeats(least), repeats(sure)
    assert all(marked[i] <= short[i] for i in texts)
    # Each end of a repeat loses about seven words, of 60 here.
    assert sum(len(marked[i] & long[i]) for i in texts) > 0.7 * sum(map(len, long.values())) > 0
