"""Small document tables, made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string"


def documents(spark: SparkSession, texts: list[str | None] | dict[int | None, str | None]) -> DataFrame:
    rows = list(texts.items()) if isinstance(texts, dict) else list(enumerate(texts))
    return spark.createDataFrame([(i, t, "en", f"site{(i or 0) % 3}") for i, t in rows], SCHEMA)


def prose(seed: int, n_words: int, vocabulary: int = 500) -> str:
    pick = random.Random(seed)
    return " ".join(f"{'abcdefghij'[w % 10]}{w}" for w in (pick.randrange(vocabulary) for _ in range(n_words)))
