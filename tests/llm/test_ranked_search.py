from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from cumulus.llm import ranked_search
from cumulus.llm.block_index import Best, BlockIndex
from cumulus.llm.ranked_search import rank_documents
from tests.llm.texts import documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def brute_force(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    having = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in {*items}:
        scored = []
        for doc, own in counts:
            m = 25 + (75 * own.total() * n_docs // n_words if n_words else 0)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[w] + 1))) * (10 ** 9 * own[w] // (1000 * own[w] + 8 * m))
                        for w in terms(text))
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def result(found) -> list[tuple]:
    return sorted(map(tuple, found.collect()), key=str)


def test_best_documents_match_brute_force(spark, monkeypatch):
    texts = {i: prose(i, 5 + i % 90, 300) for i in range(300)}
    texts |= {300: None, 301: "", 302: "?! -- .", 303: "ÜBER über Straße_7 NAÏVE", 304: "word " * 5000, 305: texts[3], 306: texts[3]}
    rows = [*texts.items(), (7, texts[7]), (None, texts[8]), (None, "a1 b1 c2")]
    items = [(i, prose(i + (0 if i % 3 else 1000), 30, 300)) for i in range(30)] + [
        (30, None), (31, ""), (32, "Über naïve ÜBER word"), (33, texts[3]), (33, texts[3]), (34, "nowhere"), (35, texts[8] + " " + texts[8])]
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, terms string, n int, query int").repartition(3)
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int")
    expected = brute_force(rows, items, 5)
    assert result(rank_documents(docs, asked, k=5)) == expected
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 500)  # several blocks of queries
    assert result(rank_documents(docs, asked, k=5)) == expected


def test_empty_tables(spark):
    docs, none = documents(spark, ["one two", "two"]), spark.createDataFrame([], "item_id string, text string")
    assert result(rank_documents(docs, none)) == []
    assert result(rank_documents(docs.limit(0), spark.createDataFrame([("a", "two")], none.schema))) == []
    found = rank_documents(docs, spark.createDataFrame([("a", "one")], none.schema))
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and [r.doc_id for r in found.collect()] == [0]


@pytest.mark.parametrize("seed", range(3))
def test_blocks_are_skipped_and_nothing_is_missed(seed):
    rng = np.random.default_rng(seed)
    n_docs, n_terms = 3000, 400
    topic = rng.integers(0, 20, n_docs)
    rows = np.repeat(np.arange(n_docs), 30)
    picked = (rng.integers(0, 40, len(rows)) + topic[rows] * 20 * (rng.random(len(rows)) < 0.9)).astype(np.int64) % n_terms
    index = BlockIndex(rows, picked, rng.integers(1, 1000, len(rows)), n_docs, n_terms)
    scored = []
    sums = index.documents.sums
    index.documents.sums = lambda docs, *query: scored.append(len(docs)) or sums(docs, *query)
    for _ in range(20):
        query, times = rng.choice(n_terms, 12, replace=False), rng.integers(1, 3, 12)
        every = sums(np.arange(n_docs), query, times)
        expected = sorted(zip(-every, range(n_docs)))[:10]
        best = Best(10)
        index.search(query, times, best, np.arange(n_docs))
        assert [*zip(-best.scores, best.names)] == expected
    assert sum(scored) < 20 * n_docs * 0.7
