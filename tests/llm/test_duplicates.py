import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfold.llm import cover_tree, simhash
from shopfold.llm.common import prepare
from shopfold.llm.components import connected_components
from shopfold.llm.cover_tree import embedding_links
from shopfold.llm.exact_dedup import exact_duplicates
from shopfold.llm.nearest import nearest_vectors
from shopfold.llm.simhash import fingerprint, golay_keys, near_duplicates


def components(nodes, links):
    """Smallest reachable node of each node, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == components({x for pair in links for x in pair}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_exact_duplicates_match_plain_grouping(spark, documents):
    rows = {r.doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in documents.collect()}
    found = exact_duplicates(documents).collect()
    assert sorted(r.doc_id for r in found) == sorted(rows)
    for r in found:
        same = [k for k, text in rows.items() if text == rows[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert r.text_sha256 == hashlib.sha256(rows[r.doc_id].encode()).hexdigest()
    assert exact_duplicates(documents.limit(0)).collect() == []


def test_exact_duplicates_of_null_ids_are_never_kept(spark):
    rows = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(rows).collect()}
    assert found == {(None, 3, 3, False), (3, 3, 3, True), (None, None, 1, False)}


def test_golay_keys_bridge_every_four_bits():
    rng = np.random.default_rng(1)
    fps = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    close = fps.copy()
    for k in range(len(fps)):
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            close[k] ^= np.uint64(1) << np.uint64(bit)
    sets = []
    for side in (fps, close):
        own = [set() for _ in side]
        for key, row in zip(*golay_keys(side)):
            own[row].add(key)
        sets.append(own)
    assert all(a & b for a, b in zip(*sets))


def test_large_keys_are_dealt_into_pairs_of_blocks(spark, monkeypatch):
    prepare(spark)
    monkeypatch.setattr(simhash, "BLOCK", 100)
    rng = np.random.default_rng(2)
    fps = rng.integers(0, 2**21, 800, dtype=np.int64) << 43  # all share the keys of the lower two segments
    fps = np.unique(np.r_[fps, fps ^ (1 << rng.integers(43, 63, 800))])
    groups, own = {}, {}
    for r in simhash._dealt_keys(spark.createDataFrame([(int(x),) for x in fps], "fp long")).collect():
        groups.setdefault(r.key, set()).add(r.fp)
        own.setdefault(r.fp, set()).add(r.key)
    assert max(map(len, groups.values())) < 400 < len(fps)
    close = np.argwhere(np.triu(np.bitwise_count(fps[:, None] ^ fps) <= 4, 1))
    assert len(close) > 800
    assert all(own[int(fps[a])] & own[int(fps[b])] for a, b in close)


def test_near_duplicates_match_all_pairs(spark, documents):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    texts = {}
    for k in range(60):
        base = [rng.choice(words) for _ in range(400)]
        for copy in range(4):  # near copies: one word changed
            own = list(base)
            own[rng.randrange(400)] = "new"
            texts[100 + 4 * k + copy] = " ".join(own if copy else base)
    more = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(more)
    fps = {r.doc_id: fingerprint(r.text, 4) for r in docs.collect()}
    links = [(a, b) for a in fps for b in fps if a < b and (fps[a] ^ fps[b]).bit_count() <= 4]
    wanted = components(fps, links)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {k: (f"{fp:016x}", wanted[k]) for k, fp in fps.items()}
    assert len(set(wanted.values())) < len(fps) - 60
    assert near_duplicates(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        near_duplicates(docs, max_bits=5)


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    rows = [(k, (centres[k % 40] + rng.normal(size=16) * 0.12 * (k % 5)).tolist(), k) for k in range(600)]
    rows += [(600 + k, rows[0][1], k) for k in range(30)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)]
    unit = np.array([r[1] for r in rows[:630]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    ids = [r[0] for r in rows]
    wanted = components(ids, [(int(a), int(b)) for a, b in zip(*np.nonzero(near))])
    links = [*near.sum(axis=1).tolist(), *[0] * len(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_links(vectors).collect()}
    assert found == {k: (n, wanted[k], wanted[k] == k) for k, n in zip(ids, links)}
    assert embedding_links(vectors.limit(0)).collect() == []


def test_cover_compares_vectors_in_blocks():
    vectors = np.random.default_rng(4).normal(size=(1000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    products = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            products.append(len(self))
            return np.asarray(self) @ np.asarray(other)

    for radius in (0.5, 0.9, 1.2):
        expected = np.full(1000, -1)
        for k in range(1000):
            if expected[k] < 0:
                expected[(expected < 0) & (np.einsum("ij,j->i", vectors, vectors[k]) >= 1 - radius**2 / 2)] = k
        products.clear()
        assert np.array_equal(cover_tree.cover(vectors.view(Counted), radius), expected)
        assert len(products) <= 16


def test_vectors_that_differ_in_the_sign_of_zero_are_equal(spark):
    rows = [(1, [0.0, 1.0]), (2, [-0.0, 1.0]), (3, [-0.0, 1.0]), (4, [1.0, -0.0]), (5, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links(vectors).collect()}
    assert found == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4), 5: (0, 5)}
    near = nearest_vectors(vectors, F.col("vec_id") == 3, k=2).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in near] == [(1, 1.0), (2, 1.0)]


def test_equal_vectors_are_sorted_by_their_hash_first(spark, capsys):
    vectors = spark.createDataFrame([(k, [k % 7 + 1.0, 1.0]) for k in range(50)], "vec_id long, embedding array<double>")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        embedding_links(vectors).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in capsys.readouterr().out.splitlines() if "SortMergeJoin" in line and "vector" in line]
    assert joins and all("SortMergeJoin [hash#" in line for line in joins)
