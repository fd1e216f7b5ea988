from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm.backoff_automaton import DISCOUNT, ORDER, SYMBOLS, BackoffAutomaton, count_grams
from cumulus.llm.language_model import PRIOR, letter_grams, score_texts, spell
from tests.llm.texts import documents, prose


def chance(symbol, context, followers):
    """Probability by the definition: discounted counts of the longest context, the rest by the next shorter one."""
    lower = chance(symbol, context[1:], followers) if context else 1 / SYMBOLS
    after = followers.get(context)
    if not after:
        return lower
    total = after.total()
    return max(after[symbol] - DISCOUNT, 0) / total + DISCOUNT * len(after) / total * lower


def followers_of(words):
    followers = {}
    for word, n in words.items():
        spelled = b"\t" + word + (b"" if word == b"\n" else b" ")
        for at in range(1, len(spelled)):
            for size in range(min(at, ORDER - 1) + 1):
                followers.setdefault(spelled[at - size:at], Counter())[spelled[at]] += n
    return followers


def test_automaton_gives_the_smoothed_probabilities():
    words = {b"the": 50, b"then": 7, b"thesis": 2, b"that": 9, "été".encode(): 3, b"\n": 4, b"a": 30, b"banana": 1}
    followers = followers_of(words)
    model = BackoffAutomaton(*count_grams([*words], np.array([*words.values()])))
    tried = [*words, b"hen", b"banabanana", b"zz", b"thethe" * 30]
    expected = []
    for word in tried:
        spelled = b"\t" + word + (b"" if word == b"\n" else b" ")
        expected.append(sum(math.log10(chance(spelled[i], spelled[max(0, i - ORDER + 1):i], followers)) for i in range(1, len(spelled))))
    assert model.score(tried) == pytest.approx(expected)
    symbols = [s for s in range(256) if s not in b"\t\x0b\x0c\r"]
    for context in (b"", b"\t", b"th", b"anana"):
        assert sum(chance(s, context, followers) for s in symbols) == pytest.approx(1)


def test_rare_letter_grams_count_in_a_large_vocabulary(spark):
    words = spark.range(150_000).select(F.encode(F.format_string("w%07d", F.col("id") * 7919 % 9999991), "utf-8").alias("word"), F.lit(1).cast("long").alias("n"))
    words = words.unionByName(spark.createDataFrame([(b"qxjzkv", 1), (b"qxjzkvv", 0)], "word binary, n long"))
    trained = [bytes(r.word) for r in words.where("n > 0").collect()]
    model = BackoffAutomaton(*count_grams(trained, np.ones(len(trained), dtype=np.int64)))
    grams = letter_grams(words.where("n > 0"))
    assert grams.count() == len(model.grams)
    found = spell(words, grams, 7).where("word like 'qx%' or word like '%77%'").collect()
    assert [r.spelled for r in found] == pytest.approx(model.score([bytes(r.word) for r in found]))


def test_scores_of_documents(spark):
    texts = {i: prose(i, 60, vocabulary=80) + f" Only{i}" for i in range(60)} | {60: None, 61: "", 62: "ZEBRA zebra\x0bzebra"}
    held = F.col("doc_id") % 4 == 1
    docs = documents(spark, texts).repartition(3).withColumn("score", F.lit("clash"))
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in texts.items()}
    counts = Counter(w for i, own in tokens.items() if i % 4 != 1 for w in own)
    pairs = Counter(p for i, own in tokens.items() if i % 4 != 1 for p in zip([b"\n", *own], own))
    size = counts.total() + len(counts) + 1
    found = {r.doc_id: r for r in score_texts(docs, held).collect()}
    assert found.keys() == texts.keys()
    model = BackoffAutomaton(*count_grams([*counts], np.ones(len(counts), dtype=np.int64)))
    left = DISCOUNT * len(counts) / counts.total()
    spelled = lambda w: left * 10 ** model.score([w])[0]
    unseen = left - sum(map(spelled, counts))
    alone = lambda w: (counts[w] - DISCOUNT) / counts.total() + spelled(w) if w in counts else spelled(w)
    after = lambda v, w, chance: math.log10((pairs[v, w] + PRIOR * chance) / (counts[v] + PRIOR))
    for i, own in tokens.items():
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            i % 4 == 1, len(own), sum(w in counts for w in own), counts.total())
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / size) for w in own))
        steps = [*zip([b"\n", *own], own)]
        assert row.score == pytest.approx(sum(after(v, w, alone(w)) for v, w in steps))
        assert row.unspelled_score == pytest.approx(sum(after(v, w, alone(w) if w in counts else unseen) for v, w in steps))


def test_order_of_words_counts(spark):
    texts = {i: "the old dog sleeps under a tall tree" for i in range(50)} | {98: "tree tall a under sleeps dog old the", 99: "the old dog sleeps under a tall tree"}
    found = {r.doc_id: r for r in score_texts(documents(spark, texts).repartition(4), F.col("doc_id") > 90).collect()}
    assert found[99].base_score == pytest.approx(found[98].base_score)
    assert found[99].score > found[98].score + 1


def test_predicts_held_out_texts_better_than_word_counts(spark):
    pick = random.Random(4)
    parts = ["the", "ion", "ed", "er", "st", "an", "re", "on", "ing", "ea"]
    word = lambda: "".join(pick.choice(parts) for _ in range(min(5, 1 + int(pick.expovariate(0.6)))))
    docs = documents(spark, [" ".join(word() for _ in range(100)) for _ in range(80)])
    scores = score_texts(docs, F.col("doc_id") % 7 == 2).where("held_out").agg(F.sum("unspelled_score"), F.sum("base_score")).first()
    assert scores[0] > scores[1]


def test_nothing_to_learn_from(spark):
    assert score_texts(documents(spark, ["x"]).limit(0), F.lit(False)).collect() == []
    row = score_texts(documents(spark, ["x"]), F.lit(True)).first()
    assert (row.train_tokens, row.n_known, row.base_score) == (0, 0, 0)
    assert row.unspelled_score == pytest.approx(0, abs=1e-6) and row.score == pytest.approx(-3 * math.log10(SYMBOLS))
