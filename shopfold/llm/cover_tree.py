"""Embedding near-duplicates by a dual traversal of cover trees.

On the unit sphere a cosine of at least c is a distance of at most sqrt(2 - 2c).
Levels of nodes with halving radii nest in each other. A pair of nodes whose
centres are further apart than that distance and both covering radii together
holds no link; if they are closer by as much, all their vectors are linked. Only
the pairs between are taken apart.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfold.llm.common import hashed, staged
from shopfold.llm.components import connected_components

#: Vectors in a tree; each is built in one task and compared with others as a whole.
TREE = 4096
#: Covering radii of the levels inside a tree, from the root's children down to near copies.
RADII = (1.0, 0.5, 0.25, 0.125)
#: Vectors from which the top level's centres are chosen.
SAMPLE = 4096
_SLACK = 1e-9


def cover(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Greedy cover: for each vector, the position of a centre within ``radius`` of it."""
    centre = np.full(len(vectors), -1)
    nearest = 1 - radius * radius / 2
    for at in range(0, len(vectors), 64):
        open_, rest = at + np.flatnonzero(centre[at : at + 64] < 0), centre[at:]
        for k, near in zip(open_.tolist(), vectors[open_] @ vectors[at:].T >= nearest):
            if centre[k] < 0:
                rest[near & (rest < 0)] = k
                centre[k] = k
    return centre


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, level): every node is a run of the ordered vectors that starts with its centre.

    ``level`` is the first level on which the vector is a centre; len(RADII) for those
    that are only ever leaves.
    """
    keys, level = [], np.full(len(vectors), len(RADII))
    groups = [np.arange(len(vectors))]
    for k, radius in enumerate(RADII):
        node, smaller = np.empty(len(vectors), dtype=np.int64), []
        for group in groups:
            node[group] = group[cover(vectors[group], radius)] if len(group) > 1 else group
            if len(group) > 1:
                order = np.argsort(node[group], kind="stable")
                smaller += np.split(group[order], np.flatnonzero(np.diff(node[group][order])) + 1)
            else:
                smaller.append(group)
        # a group lists its centre first, so the next level keeps it as a centre
        groups = smaller
        level[(node == np.arange(len(vectors))) & (level == len(RADII))] = k
        keys.append(node)
    order = np.lexsort([level, *reversed(keys)])
    return order, level[order]


class Tree:
    """One tree's vectors in order, with the nodes of each level."""

    def __init__(self, vectors: np.ndarray, level: np.ndarray, weight: np.ndarray):
        self.vectors, self.total = vectors, np.r_[0, np.cumsum(weight)]
        self.starts, self.ends, self.radii = [], [], []
        for k in range(len(RADII) + 1):
            start = np.flatnonzero(level <= k)
            end = np.r_[start[1:], len(vectors)]
            apart = np.einsum("ij,ij->i", vectors, np.repeat(vectors[start], end - start, axis=0))
            apart = np.sqrt(np.maximum(2 - 2 * apart, 0))
            apart[start] = 0
            self.starts.append(start)
            self.ends.append(end)
            self.radii.append(np.maximum.reduceat(apart, start))

    def children(self, k: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First child on the next level of each node of level ``k``, and the number of children."""
        first = np.searchsorted(self.starts[k + 1], self.starts[k][nodes])
        return first, np.searchsorted(self.starts[k + 1], self.ends[k][nodes]) - first


class Links:
    """Collects linked ranges of two trees: weights per vector, and what they join."""

    def __init__(self, left: Tree, right: Tree):
        self.left, self.right = left, right
        self.shift = len(left.vectors)
        self.change = np.zeros(self.shift + len(right.vectors) + 1, dtype=np.int64)
        self.runs = np.zeros_like(self.change)
        self.label = np.arange(self.shift + len(right.vectors))

    def add(self, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> None:
        """Every vector of a..a_end on the left is linked with every one of b..b_end on the right."""
        for start, end, weight in (
            (a, a_end, self.right.total[b_end] - self.right.total[b]),
            (b + self.shift, b_end + self.shift, self.left.total[a_end] - self.left.total[a]),
        ):
            np.add.at(self.change, start, weight)
            np.add.at(self.change, end, -weight)
            np.add.at(self.runs, start, 1)
            np.add.at(self.runs, end - 1, -1)
        self._join(a, b + self.shift)

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Give joined vectors the smallest label among them."""
        while True:
            low = np.minimum(self.label[a], self.label[b])
            changed = (self.label[a] != low) | (self.label[b] != low)
            if not changed.any():
                return
            a, b, low = a[changed], b[changed], low[changed]
            for side in (self.label[a], self.label[b], a, b):
                np.minimum.at(self.label, side, low)
            while not np.array_equal(further := self.label[self.label], self.label):
                self.label = further

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        inside = np.flatnonzero(np.cumsum(self.runs)[:-1] > 0)
        self._join(inside, inside + 1)
        return np.cumsum(self.change)[:-1], self.label


def traverse(left: Tree, right: Tree, limit: float) -> Links:
    """All links between two trees, level by level."""
    links = Links(left, right)
    # x and y, with radii r and s, are near if xy >= 1 - (limit + r + s)^2 / 2. With r for limit + r,
    # that is xy + rs + (r^2 / 2 - 1) + s^2 / 2 >= 0, a single product of longer vectors.
    r, s = limit + 1e-3 + left.radii[0], right.radii[0]
    longer = np.c_[left.vectors[left.starts[0]], r, r * r / 2 - 1, np.ones_like(r)].astype(np.float32)
    others = np.c_[right.vectors[right.starts[0]], s, np.ones_like(s), s * s / 2].astype(np.float32).T
    for at in range(0, len(longer), 512):
        near = np.flatnonzero(longer[at : at + 512] @ others >= 0)
        _descend(left, right, limit, links, 0, at + near // len(s), near % len(s))
    return links


def _descend(left: Tree, right: Tree, limit: float, links: Links, k: int, a: np.ndarray, b: np.ndarray) -> None:
    for at in range(0, len(a), 50_000):
        i, j = a[at : at + 50_000], b[at : at + 50_000]
        start, end = (left.starts[k][i], right.starts[k][j]), (left.ends[k][i], right.ends[k][j])
        cosine = np.einsum("ij,ij->i", left.vectors[start[0]], right.vectors[start[1]])
        apart, radii = np.sqrt(np.maximum(2 - 2 * cosine, 0)), left.radii[k][i] + right.radii[k][j]
        leaves = (end[0] - start[0] == 1) & (end[1] - start[1] == 1)
        inside = np.where(leaves, cosine >= 1 - limit * limit / 2, apart + radii <= limit - _SLACK)
        links.add(start[0][inside], end[0][inside], start[1][inside], end[1][inside])
        open_ = ~inside & ~leaves & (apart <= limit + radii + _SLACK)
        i, j = i[open_], j[open_]
        if not len(i):
            continue
        (first, n), (second, m) = left.children(k, i), right.children(k, j)
        ends = np.cumsum(n * m)
        cuts = np.r_[0, np.searchsorted(ends, np.arange(1_000_000, ends[-1], 1_000_000)), len(i)]
        for low, high in zip(cuts[:-1], cuts[1:]):
            if low < high:
                _expand(left, right, limit, links, k + 1, first[low:high], n[low:high], second[low:high], m[low:high])


def _expand(left: Tree, right: Tree, limit: float, links: Links, k: int, first, n, second, m) -> None:
    """Pair every child of the one node with every child of the other."""
    size = n * m
    pair = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
    _descend(left, right, limit, links, k, first[pair] + place // m[pair], second[pair] + place % m[pair])


def _top_level(rows: DataFrame, trees: int) -> np.ndarray:
    """Centres of the finest level, with radii 2, 1, 1/2, ..., that has no more nodes than there will be trees."""
    drawn = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    sample = _unit(np.array(drawn.tolist(), dtype=np.float64))
    centres = sample[:1]
    for radius in (1.0, 0.5, 0.25):
        found = np.unique(cover(sample, radius))
        if len(found) > trees:
            break
        centres = sample[found]
    return centres


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest  # squares of very small or large components would leave the range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pack_tree(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("id", ignore_index=True)
    vectors = _unit(np.array(frame["vector"].tolist(), dtype=np.float64))
    order, level = build_tree(vectors)
    vectors = vectors[order]
    middle = vectors.mean(axis=0)
    radius = np.linalg.norm(vectors - middle, axis=1).max()
    packed = [x.tobytes() for x in (frame["id"].to_numpy()[order], frame["size"].to_numpy()[order], level, vectors)]
    return pd.DataFrame([[frame["tree"].iloc[0], middle.tolist(), radius, *packed]], columns=["tree", "middle", "radius", "ids", "sizes", "levels", "vectors"])


def _compare(limit: float):
    def load(row: pd.Series, side: str) -> tuple[np.ndarray, Tree]:
        ids, sizes, level = (np.frombuffer(row[f"{name}{side}"], dtype=np.int64) for name in ("ids", "sizes", "levels"))
        return ids, Tree(np.frombuffer(row[f"vectors{side}"]).reshape(len(ids), -1), level, sizes)

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        row = frame.iloc[0]
        (ids, left), (others, right) = load(row, ""), load(row, "2")
        weight, label = traverse(left, right, limit).result()
        every = np.concatenate([ids, others])
        lowest = np.full(len(every), np.iinfo(np.int64).max)
        np.minimum.at(lowest, label, every)
        if row["tree"] == row["tree2"]:  # each link was found from both ends
            weight[len(ids) :] = 0
        found = pd.DataFrame({"id": every, "links": weight, "other": lowest[label]})
        return found[(found["links"] > 0) | (found["id"] != found["other"])]

    return run


def embedding_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is at least ``threshold``.

    Returns one row per input row: ``id_col``, n_links (other rows linked directly),
    component_id (smallest id that links reach) and kept (id equals component_id).
    Vectors that are null, zero or hold null or non-finite components link with
    nothing; shorter vectors count as filled up with zeros; rows with equal vectors
    are linked with each other and are compared with others once. Other columns are
    ignored; an empty table gives an empty result. Ids are expected to be unique.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    good = rows.where(usable)
    longest = good.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector")))
    good = good.withColumn("vector", filled)
    classes = staged(good.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("size")), "vectors")
    count = classes.count()
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if count:
        found = staged(_pairs(classes, count, math.sqrt(2 - 2 * threshold)), "vector-links")
        direct = found.groupBy("id").agg(F.sum("links").alias("links"))
        groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
        named = classes.join(direct, "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
        # a class is linked with itself too, so its own row is taken off
        named = named.select("vector", (F.col("links") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        alone = alone.union(hashed(good).join(hashed(named), ["hash", "vector"]).select("id", "n_links", "component_id"))
    return alone.select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def _pairs(classes: DataFrame, count: int, limit: float) -> DataFrame:
    """Links within and between trees: (id, links, other) with ``other`` the smallest id joined with it there."""
    centres = _top_level(classes, -(-count // TREE))

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        return pd.Series((_unit(np.array(vectors.tolist(), dtype=np.float64)) @ centres.T).argmax(axis=1))

    dealt = staged(classes.withColumn("cell", nearest("vector")), "cells")
    trees, first = [[0, 1]] * len(centres), 0
    for cell, n in sorted(dealt.groupBy("cell").count().collect()):
        trees[cell] = [first, -(-n // TREE)]
        first += trees[cell][1]
    share = F.element_at(F.array(*[F.array(*map(F.lit, x)) for x in trees]), F.col("cell") + 1)
    tree = share[0] + F.pmod(F.xxhash64("id"), share[1])
    schema = "tree long, middle array<double>, radius double, ids binary, sizes binary, levels binary, vectors binary"
    packed = staged(dealt.withColumn("tree", tree.cast("long")).groupBy("tree").applyInPandas(_pack_tree, schema), "trees")
    roots = packed.select("tree", "middle", "radius")
    pairs = roots.withColumn("tree2", F.explode(F.sequence(F.col("tree"), F.lit(first - 1).cast("long"))))
    other = roots.select(*[F.col(c).alias(f"{c}2") for c in roots.columns])
    squares = F.zip_with("middle", "middle2", lambda x, y: (x - y) * (x - y))
    apart = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    near = pairs.join(other, "tree2").where(apart <= F.col("radius") + F.col("radius2") + limit + _SLACK).select("tree", "tree2")
    body = packed.drop("middle", "radius")
    both = near.join(body, "tree").join(body.select(*[F.col(c).alias(f"{c}2") for c in body.columns]), "tree2")
    return both.groupBy("tree", "tree2").applyInPandas(_compare(limit), "id long, links long, other long")
