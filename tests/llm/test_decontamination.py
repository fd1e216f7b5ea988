from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cumulus.llm import decontamination
from cumulus.llm.decontamination import find_benchmark_passages
from cumulus.llm.fm_index import FMIndex, suffix_order
from tests.llm.texts import documents


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        size = min(window, len(theirs))
        for i in range(len(theirs) - size + 1 if theirs else 0):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == theirs[i:i + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(own), sorted(hit), sorted(found)


def test_index_finds_every_occurrence():
    pick = np.random.default_rng(1)
    codes = np.append(pick.integers(0, 4, 500) * (pick.random(500) < 0.95), 0).astype(np.int32)
    order = suffix_order(codes)
    assert sorted(order) == list(range(len(codes)))
    index = FMIndex(codes)
    phrases = np.array([(0, 1, 2), (1, 1, 1), (3, 2, 1), (0, 0, 3), (0, 0, 9)], dtype=np.int32)
    low, high = index.search(phrases, (phrases > 0).sum(axis=1))
    for phrase, a, b in zip(phrases, low, high):
        phrase = list(phrase[phrase > 0])
        assert sorted(index.locate(np.arange(a, b))) == [i for i in range(len(codes)) if list(codes[i:i + len(phrase)]) == phrase]


@pytest.mark.parametrize("block", [4_000_000, 100])
def test_same_as_comparing_all_windows(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    pick = random.Random(2)
    text = lambda n: " ".join(pick.choice(["A", "b,", "ça", "7", "d-e", "f\n"]) for _ in range(n))
    items = [(i, text(pick.randrange(3, 12))) for i in range(12)] + [(20, None), (21, ""), (22, "only"), (10, "?!")]
    texts = [text(pick.randrange(80)) for _ in range(60)] + [None, "", "...", "Only\x00ONLY", items[3][1] * 50]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(documents(spark, texts), benchmark, window=5).collect()
    assert len(found) == len(texts)
    for row in found:
        hit = [i for span in row.hits for i in range(span.start, span.end)]
        assert (row.n_words, hit, row["items"]) == expected(texts[row.doc_id], items, 5)


def test_empty_benchmark_marks_nothing(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(documents(spark, ["a b c"]), benchmark).first().hits == []
