"""Passages of benchmark items in documents, found with one full-text index per shard of documents.

The benchmark's texts are cut into windows of consecutive words.  Each task
indexes its documents shard by shard and searches all windows in each index;
nothing is shuffled.  A benchmark too large for one broadcast is searched in
blocks, one pass over the documents each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.fm_index import FMIndex

#: Lower-cases A-Z and blanks every ASCII character that is neither letter nor digit; other bytes belong to words.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Benchmark characters in one broadcast, and words in one index.
BLOCK_CHARS = 4_000_000
SHARD_WORDS = 1_000_000

FOUND = "n_words long, hits array<struct<start:int,end:int>>, items array<string>"


class Phrases(NamedTuple):
    """The distinct windows of some benchmark items, as rows of word codes."""

    vocabulary: dict[bytes, int]
    codes: np.ndarray  # a row for each window, right-aligned, 0 before it
    lengths: np.ndarray
    owner_from: np.ndarray  # owners[owner_from[w]:owner_from[w + 1]] are the items that have window w
    owners: np.ndarray
    items: list[str | None]


def phrases_of(items: list[tuple[str | None, bytes | None]], window: int) -> Phrases:
    vocabulary: dict[bytes, int] = {}
    owners_of: dict[tuple[int, ...], set[int]] = {}
    for i, (_, text) in enumerate(items):
        codes = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in (text or b"").translate(FOLD).split()]
        for start in range(max(1, len(codes) - window + 1) if codes else 0):
            owners_of.setdefault(tuple(codes[start:start + window]), set()).add(i)
    rows = np.array([(0,) * (window - len(w)) + w for w in owners_of], dtype=np.int32).reshape(-1, window)
    return Phrases(vocabulary, rows, (rows > 0).sum(axis=1),
                   np.concatenate(([0], np.cumsum([len(o) for o in owners_of.values()], dtype=np.int64))),
                   np.array(list(chain.from_iterable(owners_of.values())), dtype=np.int64), [i for i, _ in items])


def search_shard(codes: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words any window covers, and the (position, item) of every occurrence.

    ``codes`` has 0 for words that no item has and between documents.  Runs
    shorter than the shortest window cannot hold one and are not indexed.
    """
    edges = np.diff(np.concatenate(([False], codes > 0, [False])).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    fits = ends - starts >= phrases.lengths.min(initial=len(codes) + 1)
    sizes = ends[fits] - starts[fits] + 1  # with a break after each run
    at = np.arange(sizes.sum()) + np.repeat(starts[fits] - np.cumsum(sizes) + sizes, sizes)
    covered, none = np.zeros(len(codes), dtype=bool), np.zeros(0, dtype=np.int64)
    if not len(at):
        return covered, none, none
    index = FMIndex(np.append(codes, 0)[at])
    low, high = index.search(phrases.codes, phrases.lengths)
    counts = high - low
    window = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
    position = at[index.locate(rows)]
    change = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(change, position, 1)
    np.add.at(change, position + phrases.lengths[window], -1)
    covered = np.cumsum(change[:-1]) > 0
    owned = np.diff(phrases.owner_from)[window]
    owner = np.arange(owned.sum()) + np.repeat(phrases.owner_from[window] - np.cumsum(owned) + owned, owned)
    return covered, np.repeat(position, owned), phrases.owners[owner]


def _search_documents(words: list[np.ndarray], phrases: Phrases) -> Iterator[tuple[list[dict], list[str]]]:
    """For each document its merged spans of covered words and the items found in it."""
    offsets = np.concatenate(([0], np.cumsum([len(w) + 1 for w in words], dtype=np.int64)))
    codes = np.zeros(offsets[-1], dtype=np.int32)
    for w, start in zip(words, offsets):
        codes[start:start + len(w)] = w
    covered, position, item = search_shard(codes, phrases)
    edges = np.diff(np.concatenate(([0], covered, [0])).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    pairs = np.unique(np.stack((np.searchsorted(offsets, position, "right") - 1, item)), axis=1)
    spans_from, items_from = np.searchsorted(starts, offsets), np.searchsorted(pairs[0], np.arange(len(offsets)))
    for d, start in enumerate(offsets[:-1]):
        spans = slice(spans_from[d], spans_from[d + 1])
        yield ([{"start": int(s - start), "end": int(e - start)} for s, e in zip(starts[spans], ends[spans])],
               [phrases.items[i] for i in pairs[1][items_from[d]:items_from[d + 1]]])


def _merged(spans: list[dict]) -> list[dict]:
    merged: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(dict(span))
    return merged


def _search_batches(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Fills n_words, hits and items of each row from its text, adding to what earlier blocks found."""
    phrases: Phrases = shared.value
    code = phrases.vocabulary.get
    for batch in batches:
        texts, begin = batch.column("text"), 0
        while begin < len(batch):
            words, size, end = [], 0, begin
            while end < len(batch) and size < SHARD_WORDS:
                split = (texts[end].as_py() or b"").translate(FOLD).split()
                words.append(np.fromiter(map(code, split, repeat(0)), dtype=np.int32, count=len(split)))
                size, end = size + len(split), end + 1
            part = batch.slice(begin, end - begin)
            before = zip(part.column("hits").to_pylist(), part.column("items").to_pylist())
            found = [(_merged(old_hits + hits), sorted({*old_items, *(i for i in items if i is not None)}))
                     for (old_hits, old_items), (hits, items) in zip(before, _search_documents(words, phrases))]
            new = {"n_words": [len(w) for w in words], "hits": [h for h, _ in found], "items": [i for _, i in found]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else part.column(f.name) for f in part.schema],
                schema=part.schema)
            begin = end


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Every document with the benchmark passages in it: (id_col, n_words, hits, items).

    ``hits`` are merged spans of word positions (end exclusive) covered by any
    occurrence of ``window`` consecutive words of an item, or of a whole item
    that has fewer; ``items`` the sorted ids, as text, of the items whose
    windows occur.  Null and empty texts have no words.  An item without an id
    marks words but is not listed.  Repeated rows each come back; other
    columns are ignored; an empty benchmark marks nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_blocks = 1 + size // BLOCK_CHARS
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<struct<start:int,end:int>>").alias("hits"), F.array().cast("array<string>").alias("items"))
    kind = docs.schema[id_col].dataType.simpleString()
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block)
        shared = spark.sparkContext.broadcast(phrases_of([(r["item"], r["text"]) for r in part.collect()], window))
        found = found.mapInArrow(lambda batches, shared=shared: _search_batches(batches, shared), f"id {kind}, text binary, {FOUND}")
    return found.select(F.col("id").alias(id_col), "n_words", "hits", "items")
