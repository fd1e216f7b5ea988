from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm import nearest
from cumulus.llm.nearest import nearest_neighbours
from cumulus.llm.vector_tree import VectorTree, unit

SCHEMA = "vec_id long, embedding array<float>, leaf string, score double"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "clash", 0.5) for i, v in rows], SCHEMA)


def brute_force(rows, k: int, every: int) -> dict[int, list[tuple[int, float]]]:
    usable = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows
              if i is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    ids = np.array(sorted(usable))
    vectors = np.array([usable[i] for i in ids])
    out = {}
    for i in ids[ids % every == 0]:
        own = usable[i]
        cosine = (vectors * own).sum(axis=1) / np.sqrt((vectors ** 2).sum(axis=1) * (own ** 2).sum())
        out[int(i)] = [(int(ids[j]), float(cosine[j])) for j in np.lexsort((ids, -cosine.round(12))) if ids[j] != i][:k]
    return out


def result(found) -> dict[int, list[tuple[int, float]]]:
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def clustered(n: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.standard_normal((20, 16))[rng.integers(0, 20, n)] + 0.4 * rng.standard_normal((n, 16))


def test_small_tables_match_brute_force(spark):
    rows = [*enumerate(clustered(150).tolist())]
    rows += [(200 + i, rows[3][1]) for i in range(20)]  # copies: ties go to the smallest ids
    rows += [(300, None), (301, [0.0] * 16), (302, [None] + [1.0] * 15), (303, [float("nan")] * 16), (304, [float("inf")] * 16), (None, rows[4][1]), rows[10]]
    got, expected = result(nearest_neighbours(table(spark, rows).repartition(3), F.col("vec_id") % 10 == 0)), brute_force(rows, 5, 10)
    assert got.keys() == expected.keys()
    for i, own in expected.items():
        assert [n for n, _ in got[i]] == [n for n, _ in own]
        assert np.allclose([s for _, s in got[i]], [s for _, s in own], atol=1e-12)


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0, 2.0])], [(0, [1.0, 2.0]), (50, [2.0, 1.0]), (7, [1.0, 2.0])]])
def test_few_rows(spark, rows):
    found = nearest_neighbours(table(spark, rows), F.col("vec_id") % 50 == 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {i: [n for n, _ in own] for i, own in result(found).items()} == {i: [n for n, _ in own] for i, own in brute_force(rows, 5, 50).items() if own}


def test_large_leaves_are_compared_in_pieces(spark, monkeypatch):
    rows = [*enumerate(clustered(400, 3).tolist())]
    whole = result(nearest_neighbours(table(spark, rows), F.col("vec_id") % 4 == 0))
    monkeypatch.setattr(nearest, "PIECE", 10)
    assert result(nearest_neighbours(table(spark, rows), F.col("vec_id") % 4 == 0)) == whole


def test_recall_on_vectors_without_clear_clusters(spark):
    rows = [*enumerate(np.random.default_rng(5).standard_normal((6000, 16)).tolist())]
    got, expected = result(nearest_neighbours(table(spark, rows), F.col("vec_id") % 50 == 0)), brute_force(rows, 5, 50)
    found = sum(len({n for n, _ in got[i]} & {n for n, _ in own}) for i, own in expected.items())
    assert found >= 0.9 * 5 * len(expected)


def test_tree_opens_the_nearest_leaves_first():
    points = unit(clustered(3000))
    tree = VectorTree(points, 50)
    leaves = tree.leaves_of(points)
    orders = [[*order] for order in tree.leaves_near(points[:200])]
    assert all(sorted(order) == sorted({*leaves.tolist()}) for order in orders)
    assert np.mean([order.index(leaf) for order, leaf in zip(orders, leaves)]) < 1
