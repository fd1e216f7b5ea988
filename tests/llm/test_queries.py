"""The corpus jobs over a small folder of tables, compared with plain versions of what they return."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cumulus.llm import queries
from tests.llm.texts import documents, prose

LINE = "A long line that stands in many of the documents of this test."


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i * 3: f"{prose(i, 20 + i, 200)}\n{LINE.upper() if i % 2 else LINE}  \n{'x' * (i % 3)}" for i in range(12)}
    texts |= {50: None, 51: "", 52: "Mail a.b@c.de, é +49 (30) 1234567, 10.0.0.1 or 4111 1111 1111 1111", 53: "Ünï  code\r\n\t 😀" * 40}
    documents(spark, texts).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, {i: t or "" for i, t in texts.items()}


def rows(found) -> dict[int, tuple]:
    return {r[0]: tuple(r)[1:] for r in found.collect()}


def test_repeated_lines(spark, corpus):
    folder, texts = corpus
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = {}
    for i, text in texts.items():
        for line in {key(own) for own in text.split("\n")}:
            holders.setdefault(line, []).append(i)
    gone = {line: max(own) for line, own in holders.items() if len(line) >= 40 and len(own) >= 5}
    expected = {}
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [own for own in lines if gone.get(key(own), i) == i]
        expected[i] = len(lines), len(lines) - len(kept), sha("\n".join(kept))
    assert gone and rows(queries.repeated_lines(spark, folder)) == expected


def test_token_files_and_round_trip(spark, corpus):
    folder, texts = corpus
    tokenizer = Tokenizer.from_str(queries.tokenizer_definition())
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    code = lambda own: np.array(own, dtype="<u4").tobytes()
    start, files = 0, {}
    for i in sorted(ids):
        files[i] = start, len(ids[i]) + 1, zlib.crc32(code([*ids[i], 0]))
        start += len(ids[i]) + 1
    assert rows(queries.token_files(spark, folder)) == files
    assert rows(queries.byte_pair_round_trip(spark, folder)) == {
        i: (len(own), sha(code(own)), sha(tokenizer.decode(own, skip_special_tokens=False))) for i, own in ids.items()}


def test_language_model_counts(spark, corpus):
    folder, texts = corpus
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t)), "\n"] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, own in words.items() if not held[i] for w in own)
    total = counts.total()
    for i, (out, n, known, trained, base, score, *_) in rows(queries.language_model_scores(spark, folder)).items():
        assert (out, n, known, trained) == (held[i], len(words[i]), sum(w in counts for w in words[i]), total)
        assert base == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[i]))
        assert score < 0
