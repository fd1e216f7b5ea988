from __future__ import annotations

import hashlib
import zlib

import pytest

from cumulus.llm.merkle import fold, manifest
from cumulus.llm.queries import dataset_manifest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text: str | None) -> str:
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf its siblings to the left and right, level by level."""
    proofs, at, nodes = [[] for _ in leaves], [*range(len(leaves))], leaves
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            start = i // 8 * 8
            proof.append((nodes[start:i], nodes[i + 1:start + 8]))
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], proofs


def expected(rows) -> list[tuple]:
    first = lambda v: (v is not None, v)
    if not rows:
        return []
    groups = {}
    for row in sorted(rows, key=lambda r: (first(r.doc_id), leaf(r, r.text))):
        groups.setdefault(row.lang, []).append(row)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf(r, r.text) for r in groups[g]]) for g in langs}
    root, upper = tree([trees[g][0] for g in langs])
    out = []
    for g, above in zip(langs, upper):
        for row, own in zip(groups[g], trees[g][1]):
            text = row.text
            if row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 0 and text:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf(row, text)
            for left, right in own + above:
                folded = digest(*left, folded, *right)
            siblings = digest(*(s for left, right in own + above for s in left + right))
            out.append((row.doc_id, leaf(row, row.text), trees[g][0], root, siblings, folded, folded == root))
    return out


@pytest.mark.parametrize("sizes", [{"en": 150, "de": 9, None: 3, "ü": 1, "fr": 8}, {"en": 1}, {"en": 70}, {f"l{i:02}": 1 + i % 3 for i in range(20)}, {}])
def test_manifest_matches_trees_built_one_by_one(spark, tmp_path, sizes):
    rows = [(i if i % 50 else None, None if i % 11 == 0 else f"Text {i % 40} of ÄBC", lang, f"site{i % 3}" if i % 7 else None, i % 5, "clash")
            for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    rows += rows[:2]  # repeated rows
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = dataset_manifest(spark, str(tmp_path)).collect()
    key = lambda r: [str(v) for v in r]
    assert sorted(map(tuple, got), key=key) == sorted(expected(docs.collect()), key=key)


def test_columns_are_kept_and_proofs_lead_to_the_root(spark):
    rows = spark.createDataFrame([(i, "g", digest(str(i)), "mine", i) for i in range(20)], "id long, tree string, digest string, root_note string, width long")
    found = manifest(rows, "digest", "tree", "id")
    assert found.columns == [*rows.columns, "subroot", "root", "proof"]
    assert found.where(fold(F.col("digest"), F.col("proof")) == F.col("root")).count() == 20
    assert found.where(fold(F.sha2("digest", 256), F.col("proof")) == F.col("root")).count() == 0
