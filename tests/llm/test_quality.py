from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cumulus.llm.quality import chi_square_quantile, judge_quality
from tests.llm.texts import documents, prose


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts_of_odd_texts(spark):
    pick = random.Random(1)
    texts = [None, "", " \n\t", "one", "a b c d e " * 3, "x\n" * 40, "a\x0bb\x1fc d e f g", "é😀 | <b>\n\nq\n q\nq",
             *(" ".join(pick.choice("ab") for _ in range(n)) for n in (5, 9, 40)),
             *("".join(pick.choice(["ab", " ", "\n", "#", "é "]) for _ in range(300)) for _ in range(10))]
    found = {r.doc_id: r for r in judge_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        own = statistics(text)
        assert tuple(found[i][1:6]) == own, repr(text)
        assert found[i].base_failed == (own[0] < 10 or 100 * own[4] > 20 * own[0])


def test_rejects_what_is_unlike_its_group(spark):
    texts = [prose(i, random.Random(i).randrange(30, 400), vocabulary=900) for i in range(400)]
    for i in range(0, 400, 10):
        texts[i] = re.sub(r"(\w+)", r"\1***", texts[i])
    docs = documents(spark, texts)
    odd = docs.where("doc_id = 1").select(F.lit(1000).cast("long").alias("doc_id"), "text", F.lit(None).cast("string").alias("lang"), "source")
    found = judge_quality(docs.unionByName(odd).withColumn("distance", F.lit("clash"))).collect()
    assert {r.doc_id for r in found if not r.kept} == set(range(0, 400, 10))
    assert judge_quality(docs.limit(0)).collect() == []


def test_chi_square_quantiles():
    assert chi_square_quantile(0.95, 4) == pytest.approx(9.4877, abs=1e-3)
    assert chi_square_quantile(0.99, 6) == pytest.approx(16.8119, abs=1e-3)
