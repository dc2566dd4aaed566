import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfold.llm import nearest
from shopfold.llm.common import prepare
from shopfold.llm.nearest import Tree, chi_square, nearest_vectors


def brute_force(rows, k, step):
    usable = {}
    for i, v in rows:
        if v is not None and None not in v and np.all(np.isfinite(v)) and np.any(np.array(v) != 0):
            usable[i] = np.array(v, dtype=float) / np.linalg.norm(v)
    ids = np.array(sorted(usable))
    matrix = np.array([usable[i] for i in ids])
    found = {}
    for i in ids[ids % step == 0].tolist():
        scores = np.round(np.einsum("ij,j->i", matrix, usable[i]), 12)
        order = [j for j in np.lexsort([ids, -scores]).tolist() if ids[j] != i][:k]
        found[i] = [(int(ids[j]), float(scores[j])) for j in order]
    return found


@pytest.mark.parametrize("tree", [8192, 300])
def test_neighbours_match_brute_force(spark, monkeypatch, tree):
    monkeypatch.setattr(nearest, "TREE", tree)  # the smaller size gives several regions and trees
    monkeypatch.setattr(nearest, "BLOCK", 20)
    prepare(spark)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 24))
    vectors = centres[rng.integers(0, 40, 2000)] + rng.normal(size=(2000, 24)) * 0.8
    vectors[rng.choice(2000, 300, replace=False)] = vectors[0]  # many equal vectors
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(-50, None), (2000, [0.0] * 24), (2050, [float("nan")] * 24), (2001, [None] * 24), (2100, [1.0, 2.0]), (2101, [1e-200, 2e-200])]
    table = spark.createDataFrame([(*row, 3) for row in rows], "vec_id long, embedding array<double>, rank int")
    expected = brute_force([(i, v and v + [0.0] * (24 - len(v))) if i != 2101 else (i, [1.0, 2.0] + [0.0] * 22) for i, v in rows], 5, 50)
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
        assert r.rank == len(found[r.query_id])
    assert found.keys() == expected.keys()
    hits = sum(len(set(found[q]) & set(expected[q])) for q in expected)
    assert hits >= 0.95 * sum(map(len, expected.values()))
    for q, own in found.items():
        assert own == sorted(own, key=lambda x: (-x[1], x[0])) and len(own) == 5
        if q < 2000 and np.array_equal(vectors[q], vectors[0]):
            assert own == expected[q]  # of equal vectors the smallest ids


def test_fewer_rows_than_neighbours_and_empty_tables(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (50, [2.0, 0.0])], "vec_id long, embedding array<double>")
    found = [(r.query_id, r["rank"], r.vec_id, round(r.score, 9)) for r in nearest_vectors(rows, F.col("vec_id") % 50 == 0).collect()]
    assert sorted(found) == [(0, 1, 50, 1.0), (0, 2, 1, 0.707106781), (50, 1, 0, 1.0), (50, 2, 1, 0.707106781)]
    assert nearest_vectors(rows.limit(0), F.col("vec_id") % 50 == 0).collect() == []
    assert nearest_vectors(rows, F.lit(False)).collect() == []


def test_search_stops_before_all_vectors_are_verified():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 24)) * 0.05 + np.repeat(rng.normal(size=(40, 24)), 100, axis=0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = Tree(vectors, [[k] for k in range(4000)])
    seen = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            seen.append(np.size(key))
            return np.asarray(self)[key]

    tree.vectors = tree.vectors.view(Watched)
    scores, ids = tree.nearest(vectors[7], 6, 4.0, 29.6)
    assert ids[0] == 7 and set(ids.tolist()) <= set(range(100)) and sum(seen) < 1500
    assert abs(chi_square(26.296) - 0.95) < 1e-4  # of the usual tables, for 16 degrees of freedom


def test_vectors_are_verified_in_few_steps():
    vectors = np.random.default_rng(3).normal(size=(8000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = Tree(vectors, [[k, k + 8000] for k in range(8000)])
    steps = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            steps.append(np.size(key))
            return np.asarray(self)[key]

    tree.vectors = tree.vectors.view(Watched)
    for query in range(0, 8000, 1000):
        steps.clear()
        scores, ids = tree.nearest(vectors[query], 5, 4.0, 29.6)
        assert len(steps) <= 6  # each takes twice as many as the one before
        best = np.argsort(-(vectors @ vectors[query]))[:3]
        assert ids.tolist() == [k for near in best.tolist() for k in (near, near + 8000)][:5] and scores[0] == scores[1] > scores[2]
