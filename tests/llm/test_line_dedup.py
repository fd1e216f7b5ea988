from __future__ import annotations

import random

from pyspark.sql import functions as F

from cumulus.llm import line_dedup
from cumulus.llm.cuckoo import CuckooFilter
from cumulus.llm.line_dedup import LineIndex, drop_repeated_lines
from tests.llm.texts import documents

BLANK = " \t\n\r\x0b\x0c"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANK))


def expected(texts, min_docs, min_chars):
    holders = {}
    for i, text in texts.items():
        for line in {key(x) for x in (text or "").split("\n")}:
            holders.setdefault(line, []).append(i)
    gone = lambda i, x: len(key(x)) >= min_chars and len(holders[key(x)]) >= min_docs and i != max(holders[key(x)])
    return {i: None if t is None else "\n".join(x for x in t.split("\n") if not gone(i, x)) for i, t in texts.items()}


def some_texts(seed, first=0):
    pick = random.Random(seed)
    lines = [f"Shared line {i} é" for i in range(30)] + ["short", "", "  "]
    frame = lambda x: pick.choice(["", " ", "\t"]) + pick.choice([x, x.upper(), x]) + pick.choice(["", "\r"])
    return {i: "\n".join(frame(pick.choice(lines)) for _ in range(pick.randrange(1, 9))) for i in range(first, first + 40)}


def test_filter_deletes_what_it_inserted():
    pick = random.Random(1)
    digests = [pick.randbytes(16) for _ in range(3000)]
    cuckoo = CuckooFilter.for_keys(3000)
    cuckoo.insert(digests)
    assert cuckoo.contains(digests).all()
    cuckoo.delete(digests[:2000])
    assert cuckoo.contains(digests[2000:]).all() and cuckoo.contains(digests[:2000]).mean() < 0.01
    cuckoo.delete(digests[2000:])
    assert not cuckoo.table.any()


def test_filter_takes_nine_tenths_of_its_slots():
    pick = random.Random(2)
    cuckoo = CuckooFilter.for_keys(8192)
    digests = [pick.randbytes(16) for _ in range(cuckoo.table.size * 9 // 10)]
    cuckoo.insert(digests)
    assert cuckoo.contains(digests).all()


def test_index_outgrows_its_first_filter(spark):
    texts = lambda first, n: {first + i: "\n".join(f"line number {first + k}" for k in range(n)) for i in range(2)}
    index = LineIndex.build(documents(spark, texts(0, 10)), min_docs=2, min_chars=5)
    slots = lambda index: index.filters.select(F.length("buckets") / 2).first()[0]
    size = int(slots(index))
    grown = index.updated(added=documents(spark, texts(100, 2 * size)))
    assert slots(grown) > size
    assert {r.doc_id: len(r.lines) for r in grown.dropped().collect()} == {0: 10, 100: 2 * size}


def test_same_as_comparing_all_lines(spark):
    texts = some_texts(2) | {50: None, 51: "", 52: "shared line 1 é\n" * 3}
    docs = documents(spark, texts)
    cut = drop_repeated_lines(docs, min_docs=5, min_chars=14, count_col="n")
    assert cut.columns == docs.columns + ["n"]
    rows = {r.doc_id: r for r in cut.collect()}
    assert {i: r.text for i, r in rows.items()} == expected(texts, 5, 14)
    assert rows[52].n in (0, 3) and rows[50].n == 0
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_withdrawn_documents_leave_no_trace(spark):
    old, new = some_texts(3), some_texts(4, first=100)
    lines = lambda index: {r.doc_id: set(map(bytes, r.lines)) for r in index.dropped().collect()}
    built = LineIndex.build(documents(spark, old), 5, 14)
    grown = built.updated(added=documents(spark, new))
    assert lines(grown) == lines(LineIndex.build(documents(spark, old | new), 5, 14))
    back = grown.updated(removed=documents(spark, new))
    assert lines(back) == lines(built)
    assert lines(back.compacted()) == lines(built)
    assert built.updated() is built


def test_many_shards_and_a_line_in_every_document(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 5)
    monkeypatch.setattr(line_dedup, "LINES_TOGETHER", 20)
    texts = {i: f"{t}\nstands everywhere" for i, t in some_texts(6).items()}
    built = LineIndex.build(documents(spark, texts), 5, 14)
    assert built.shards > 2
    rows = drop_repeated_lines(documents(spark, texts), min_docs=5, min_chars=14).collect()
    assert {r.doc_id: r.text for r in rows} == expected(texts, 5, 14)


def test_update_leaves_other_lines_alone(spark):
    built = LineIndex.build(documents(spark, some_texts(7)), 5, 14)
    grown = built.updated(added=documents(spark, {500: "Shared line 3 é"}))
    counts = lambda index: {bytes(r.line): r.n_docs for r in index.repeated.collect()}
    old, new = counts(built), counts(grown)
    assert {k for k in new if new[k] != old.get(k)} == {line_dedup.line_key("Shared line 3 é".encode(), 14)}
