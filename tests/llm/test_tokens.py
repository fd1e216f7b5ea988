from __future__ import annotations

import io
import os
import random
from pathlib import Path

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from cumulus.llm.bpe import encode_and_decode
from cumulus.llm.token_files import SEEKABLE_MAGIC, TokenFile, pack, read_tokens, write_tokens
from tests.llm.texts import documents

DEFINITION = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = [" ", "  ", "\n", "a", "B", "é", "'s", "'", "1", "½", "<|endoftext|>", "-", "_", "\xa0", "\t", "世", "😀", "́",
         "​", "the", "\x1e", "ǅ", "Ⅷ", ",", ".", "word", "\x00"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(1)
    odd = [None, "", " ", "  a  b ", " \n x", "it's DON'T we'll, (ok). Yes?!..", "a\n\nb\nc", "１２ ½ ²③ अ१", "ab" * 20_000, "word " * 9000]
    return odd + ["".join(pick.choice(PARTS) for _ in range(40)) for _ in range(1500)]


@pytest.fixture(scope="module")
def expected(texts):
    tokenizer = Tokenizer.from_file(str(DEFINITION))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_same_ids_and_text_as_the_tokenizers_library(spark, texts, expected):
    tokenizer = Tokenizer.from_file(str(DEFINITION))
    found = encode_and_decode(documents(spark, texts), DEFINITION.read_text()).collect()
    assert len(found) == len(texts)
    for row in found:
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == expected[row.doc_id]
        assert row.decoded == tokenizer.decode(expected[row.doc_id], skip_special_tokens=False)


def test_files_hold_all_documents_in_order(spark, texts, expected, tmp_path):
    docs = documents(spark, texts).repartition(5)
    path = f"{tmp_path}/tokens"
    write_tokens(docs.unionByName(docs.selectExpr("NULL AS doc_id", "text", "lang", "source").where("text = ''")),
                 DEFINITION.read_text(), path, end_id=7)
    rows = read_tokens(spark, path).orderBy("file", "start").collect()
    assert [r.doc_id for r in rows] == [None, *range(len(texts))]
    assert [np.frombuffer(r.ids, dtype="<u4").tolist() for r in rows] == [[7], *([*e, 7] for e in expected)]
    few = read_tokens(spark, path, doc_ids=[3, 1000]).collect()
    assert sorted((r.doc_id, r.ids) for r in few) == sorted((r.doc_id, r.ids) for r in rows if r.doc_id in (3, 1000))


def test_any_zstandard_reader_can_unpack_a_file():
    parts = [np.arange(n, dtype="<u4").tobytes() for n in (3, 0, 5000)]
    content = pack(zip((5, 6, 9), parts)) + SEEKABLE_MAGIC
    assert zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read() == b"".join(parts)
    file = TokenFile(io.BytesIO(content))
    assert [file.doc_ids.tolist(), file.read(2), file.read(1)] == [[5, 6, 9], parts[2], b""]
    with pytest.raises(Exception):
        TokenFile(io.BytesIO(content[:8] + b"\xff" + content[9:])).read(0)


def test_no_documents(spark, tmp_path):
    docs = documents(spark, ["x"]).limit(0)
    assert encode_and_decode(docs, DEFINITION.read_text()).collect() == []
    write_tokens(docs, DEFINITION.read_text(), f"{tmp_path}/none")
    assert read_tokens(spark, f"{tmp_path}/none").collect() == []
