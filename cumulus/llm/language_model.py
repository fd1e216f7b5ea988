"""Scores of texts under a language model that is trained on part of the same corpus.

A text is read from left to right, and each word's probability depends on the
word before it.  A pair of words that training texts have is an arc of the
automaton; where there is none, it fails to the state without a last word, and
from there, for words never seen, to their letters.

Texts are coded in blocks: a block has its distinct words once, and its texts
as places in that list.  So counts and scores travel per word or pair and
block, not per text, and no task needs the whole vocabulary or all pairs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.backoff_automaton import DISCOUNT, LENGTH_BITS, ROOT, START_GRAM, TEXT_END, BackoffAutomaton, count_grams
from cumulus.llm.steps import free_shuffles, stored
from cumulus.workspace import new_work_dir

#: Bytes of text in a block.
BLOCK_BYTES = 20 << 20
#: Words that are counted together, and words that are spelled together, with the n-grams that they need.
WORDS_TOGETHER = 500_000
SHARD_WORDS = 50_000
#: Words of text whose pairs are counted in one task.
SHARD_PAIRS = 4_000_000
#: How many occurrences of the word before the word's own frequency weighs as much as.
PRIOR = 200

BLOCK = "words array<binary>, trained array<long>, doc_ids array<{}>, held_out array<boolean>, sizes array<int>, places binary, digests binary"


def _code_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: distinct words, their counts in training texts, and each text as places among the words."""
    def start():
        return defaultdict(count().__next__), [], [], [], []

    def block(place, places, sizes, ids, held):
        codes = np.concatenate(places)
        learns = np.repeat(~np.array(held), sizes)
        columns = {"words": pa.array([[*place]], pa.list_(pa.binary())),
                   "trained": pa.array([np.bincount(codes[learns], minlength=len(place))], pa.list_(pa.int64())),
                   "doc_ids": pa.array([ids], pa.list_(id_type)), "held_out": pa.array([held], pa.list_(pa.bool_())),
                   "sizes": pa.array([sizes], pa.list_(pa.int32())),
                   "places": pa.array([zstandard.compress(codes.tobytes(), 1)], pa.binary()),
                   "digests": pa.array([b"".join(map(xxhash.xxh3_64_digest, place))], pa.binary())}
        return pa.RecordBatch.from_pydict(columns)

    (place, places, sizes, ids, held), size = start(), 0
    for batch in batches:
        id_type = batch.schema.field("id").type
        for doc_id, text, out in zip(*(batch.column(c) for c in ("id", "text", "held_out"))):
            text = text.as_py() or b""
            words = [*text.lower().split(), TEXT_END]
            places.append(np.fromiter(map(place.__getitem__, words), dtype=np.int32, count=len(words)))
            sizes.append(len(words))
            ids.append(doc_id.as_py())
            held.append(out.as_py())
            size += len(text)
            if size >= BLOCK_BYTES:
                yield block(place, places, sizes, ids, held)
                (place, places, sizes, ids, held), size = start(), 0
    if places:
        yield block(place, places, sizes, ids, held)


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches put together to a size at which array operations pay."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= WORDS_TOGETHER:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def letter_grams(words: DataFrame) -> DataFrame:
    """All n-grams of a table's words, each word counted once: (gram, n, followers), with the empty one and the start mark."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _in_parts(batches):
            found, sums = count_grams(part.column("word").to_pylist(), np.ones(len(part), dtype=np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums)], ["gram", "n"])

    counted = words.select("word").mapInArrow(grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    code = F.col("gram").bitwiseAND((1 << LENGTH_BITS) - 1)
    context = F.shiftleft(F.shiftright("gram", LENGTH_BITS) - 1, LENGTH_BITS) + F.shiftright(code, 8)
    contexts = counted.groupBy(context.alias("gram")).agg(F.sum("n").alias("total"), F.count("*").alias("followers"))
    return counted.join(contexts, "gram", "full").select(
        "gram", F.coalesce("n", "total").alias("n"), F.coalesce("followers", F.lit(0)).alias("followers"))


def _needed_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, words in zip(batch.column("shard").to_pylist(), batch.column("words")):
            grams = np.concatenate(([ROOT, START_GRAM], count_grams(words.as_py(), np.ones(len(words), dtype=np.int64))[0]))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), shard)), pa.array(grams)], ["needed_by", "gram"])


def _spell(shard: pd.DataFrame, grams: pd.DataFrame) -> pd.DataFrame:
    columns = [grams[c].to_numpy() for c in ("gram", "n", "followers")]
    model = BackoffAutomaton(*columns[:None if len(grams) else 2])
    parts = [pd.DataFrame({"word": s.words, "n": s.counts, "spelled": model.score(list(s.words))}) for s in shard.itertuples()]
    return pd.concat(parts)


def spell(counts: DataFrame, grams: DataFrame, shards: int) -> DataFrame:
    """Words (word, n) with the log10 probability of their spelling: each shard of words gets the n-grams it has."""
    shard = F.pmod(F.xxhash64("word"), F.lit(shards)).alias("shard")
    sharded = counts.groupBy(shard).agg(F.collect_list(F.struct("word", "n")).alias("w")).select(
        "shard", F.col("w.word").alias("words"), F.col("w.n").alias("counts"))
    needed = sharded.select("shard", "words").mapInArrow(_needed_grams, "needed_by long, gram long").join(grams, "gram")
    return sharded.groupBy("shard").cogroup(needed.groupBy("needed_by")).applyInPandas(_spell, "word binary, n long, spelled double")


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with all first bytes together, then all second ones, and so on."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _pairs(places: np.ndarray, digests: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Digests of a block's distinct word pairs in order, and which of them each word makes with the one before.

    Before a text's first word stands the end of another text.
    """
    words = np.frombuffer(digests, dtype="<u8")
    before = words * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(before[np.roll(places, 1)] + words[places], return_inverse=True)


def _places(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), dtype=np.int32)


def count_pairs(blocks: DataFrame, shards: int) -> DataFrame:
    """How often training texts have the word pairs of each block: (block, shard, counts), in the order of ``_pairs``.

    A block has rows only for shards with some of its pairs, so there are never more rows than pairs.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            pairs, which = _pairs(_places(block["places"]), block["digests"])
            learns = np.repeat(~np.array(block["held_out"]), block["sizes"])
            trained = np.bincount(which[learns], minlength=len(pairs))
            own_shards, starts = np.unique((pairs >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), return_index=True)
            parts = [*zip(np.split(pairs, starts[1:]), np.split(trained, starts[1:]))]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block["block"]] * len(parts), pa.int64()), "shard": pa.array(own_shards.astype(np.int32)),
                "pairs": pa.array([_pack(np.diff(own, prepend=np.uint64(0))) for own, _ in parts], pa.binary()),
                "trained": pa.array([_pack(n) for _, n in parts], pa.binary())})

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = [np.cumsum(_unpack(p), dtype=np.uint64) for p in rows.pairs]
        _, which = np.unique(np.concatenate(pairs), return_inverse=True)
        sums = np.bincount(which, np.concatenate([_unpack(n) for n in rows.trained]))[which]
        counts = np.split(sums, np.cumsum([len(p) for p in pairs])[:-1])
        return pd.DataFrame({"block": rows.block, "shard": rows.shard, "counts": [_pack(n) for n in counts]})

    return blocks.select("block", "held_out", "sizes", "places", "digests").mapInArrow(
        found, "block long, shard int, pairs binary, trained binary").groupBy("shard").applyInPandas(
            total, "block long, shard int, counts binary")


def _per_document(rows: pd.DataFrame, words: pd.DataFrame, unseen: float) -> pd.DataFrame:
    """Sums of the words' values over each document of a block, which comes with the counts of its pairs."""
    words = words.sort_values("place")
    n, alone = words.n.to_numpy(), words.score.to_numpy()
    block = next(rows[rows.shard.isna()].itertuples())
    places = _places(block.places)
    counts = np.concatenate([_unpack(c) for c in rows[rows.shard.notna()].sort_values("shard").counts])
    together = counts[_pairs(places, block.digests)[1]]
    before = n[np.roll(places, 1)] + PRIOR
    fails = np.log10(PRIOR / before)
    seen = np.log10(together / before + 10 ** (fails + alone[places]), where=together > 0, out=fails + alone[places])
    known = n[places] > 0
    values = {"n_known": known.astype("int64"), "count_score": np.log10(n + 1)[places], "score": seen,
              "unspelled_score": np.where(known, seen, fails + unseen)}
    starts = np.cumsum(block.sizes) - block.sizes
    return pd.DataFrame({"id": block.doc_ids, "held_out": block.held_out, "n_tokens": block.sizes}
                        | {name: np.add.reduceat(value, starts) for name, value in values.items()})


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its log10 probability: (id_col, held_out, n_tokens, n_known, train_tokens, base_score, score, unspelled_score).

    Trains on the documents for which ``held_out`` is false or null.  Tokens
    are words (white space apart, A-Z in lower case) and one end per text;
    ``n_known`` of them occur in training texts.  ``base_score`` is that of
    single-word counts plus one, to which any unseen word is the same event.
    ``score`` is the model's and also has which unseen word it is, which tells
    names from noise; ``unspelled_score`` leaves that out, to compare with
    ``base_score``.  Null and empty texts have their end only; repeated rows
    each count and come back; other columns are ignored.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    folder = new_work_dir(spark, "language-model")

    blocks = stored(rows.mapInArrow(_code_blocks, BLOCK.format(kind)).withColumn("block", F.monotonically_increasing_id()), f"{folder}/blocks")
    counts = stored(blocks.select(F.inline(F.arrays_zip("words", "trained"))).groupBy(F.col("words").alias("word")).agg(
        F.sum("trained").alias("n")), f"{folder}/counts")
    grams = stored(letter_grams(counts.where("n > 0")), f"{folder}/letter-grams")
    vocabulary = stored(spell(counts, grams, 1 + counts.count() // SHARD_WORDS), f"{folder}/vocabulary")
    tokens, distinct, spelled_known = vocabulary.where("n > 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.pow(F.lit(10.0), "spelled")), F.lit(0.0))).first()
    left = DISCOUNT * distinct / tokens if tokens else 1.0
    unseen = math.log10(left * max(1 - spelled_known, 1e-9))
    score = F.when(F.col("n") == 0, F.col("spelled") + math.log10(left)).otherwise(
        F.log10((F.col("n") - DISCOUNT) / max(tokens, 1) + left * F.pow(F.lit(10.0), "spelled")))

    # The parts of the vocabulary that each block needs, by their place in its list.
    needed = blocks.select("block", F.posexplode("words").alias("place", "word")).join(
        vocabulary.select("word", "n", score.alias("score")), "word").select(F.col("block").alias("needed_by"), "place", "n", "score")
    read = blocks.agg(F.sum(F.expr("aggregate(sizes, 0L, (n, size) -> n + size)"))).first()[0] or 0
    pairs = stored(count_pairs(blocks, 1 + read // SHARD_PAIRS), f"{folder}/pairs")
    free_shuffles(spark)
    sums = blocks.drop("words", "trained").unionByName(pairs, allowMissingColumns=True).groupBy("block").cogroup(
        needed.groupBy("needed_by")).applyInPandas(
            lambda own, words: _per_document(own, words, unseen),
            f"id {kind}, held_out boolean, n_tokens long, n_known long, count_score double, score double, unspelled_score double")
    base = F.col("count_score") - F.col("n_tokens") * math.log10(tokens + distinct + 1)
    return sums.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                       base.alias("base_score"), "score", "unspelled_score")
