"""Nearest vectors by cosine, found through stable projections to a few dimensions.

Projecting a difference of two unit vectors onto DIMENSIONS random Gaussian
directions gives a squared length that is the true one times a chi-square variable.
A kd-tree over the projections hands out neighbours from near to far; each is
verified with its whole vector, until it is improbable that a vector further out in
the projection still belongs to the best.

The top of the kd-tree deals vectors to tasks, the rest is built inside them. Every
query first searches the tree of its own region, and with the distance found there
only those regions that the same test leaves open.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import cache
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfold.llm.common import hashed, staged

#: Directions of the projection; even, which gives the chi-square distribution a closed form.
DIMENSIONS = 16
#: The search stops when a vector among the best would project nearer with this probability.
CONFIDENCE = 0.98
#: Vectors in a tree, in one of its buckets, and queries compared with a tree at once.
TREE, BUCKET, BLOCK = 8192, 256, 8192
#: Vectors that the top splits are chosen from, at least 64 for each region.
SAMPLE = 65_536
_SLACK = 1e-12
_FOUND = "query long, id long, score double"


def chi_square(x: float) -> float:
    """Probability that a chi-square variable with DIMENSIONS degrees of freedom is at most ``x``."""
    return 1 - exp(-x / 2) * sum((x / 2) ** k / factorial(k) for k in range(DIMENSIONS // 2))


def _limit() -> float:
    """The value that a chi-square variable exceeds with probability 1 - CONFIDENCE."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < CONFIDENCE else (low, middle)
    return high


@cache
def directions(length: int) -> np.ndarray:
    return np.random.default_rng(11).normal(size=(length, DIMENSIONS))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very small or large components would leave the range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Regions:
    """The top of the kd-tree: splits at medians of a sample, and the box of each region."""

    def __init__(self, sample: np.ndarray, regions: int):
        self.depth = max(0, (regions - 1).bit_length())
        self.splits: list[list[tuple[int, float]]] = []
        parts, boxes = [sample], [(np.full(DIMENSIONS, -np.inf), np.full(DIMENSIONS, np.inf))]
        for _ in range(self.depth):
            splits, halves, smaller = [], [], []
            for part, (low, high) in zip(parts, boxes):
                axis = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
                at = float(np.median(part[:, axis])) if len(part) else 0.0
                splits.append((axis, at))
                left, right = high.copy(), low.copy()
                left[axis] = right[axis] = at
                halves += [part[part[:, axis] <= at], part[part[:, axis] > at]]
                smaller += [(low, left), (right, high)]
            self.splits.append(splits)
            parts, boxes = halves, smaller
        self.low, self.high = (np.array(side) for side in zip(*boxes))

    def of(self, points: np.ndarray) -> np.ndarray:
        region = np.zeros(len(points), dtype=np.int64)
        for splits in self.splits:
            axis, at = (np.array(side) for side in zip(*splits))
            region = 2 * region + (points[np.arange(len(points)), axis[region]] > at[region])
        return region

    def apart(self, point: np.ndarray) -> np.ndarray:
        """Squared distance of a point from each region."""
        return (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1)


class Tree:
    """The kd-tree over one task's vectors; each may stand for several ids."""

    def __init__(self, vectors: np.ndarray, ids: list[list[int]]):
        points = vectors @ directions(vectors.shape[1])
        buckets, order = [np.arange(len(points))], []
        while buckets:
            own = buckets.pop()
            if len(own) <= BUCKET:
                order.append(own)
                continue
            axis = np.ptp(points[own], axis=0).argmax()
            own = own[np.argpartition(points[own, axis], len(own) // 2)]
            buckets += [own[: len(own) // 2], own[len(own) // 2 :]]
        self.ends = np.cumsum([0, *map(len, order)])
        self.low = np.array([points[own].min(axis=0) for own in order])
        self.high = np.array([points[own].max(axis=0) for own in order])
        places = np.concatenate(order)
        self.points, self.vectors, self.ids = points[places], vectors[places], [np.array(ids[k]) for k in places]

    def nearest(self, vector: np.ndarray, most: int, apart: float, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of the ``most`` ids nearest to a unit vector, best first, ties by id.

        ``apart`` is a squared distance within which that many are known already.
        """
        point = vector @ directions(len(vector))
        edges = (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1)
        order = np.argsort(edges)
        far = ((self.points - point) ** 2).sum(axis=1)
        # A vector's turn comes with the last bucket that is opened before all that are still closed lie further away.
        opened = np.empty_like(order)
        opened[order] = np.arange(len(order))
        left = np.flatnonzero(far <= limit * apart + _SLACK)
        turn = np.searchsorted(edges[order[1:]], far[left])
        turn = np.maximum(turn, np.repeat(opened, np.diff(self.ends))[left])
        by_turn = np.argsort(turn, kind="stable")
        left, turn = left[by_turn], turn[by_turn]
        scores, ids, size = np.zeros(0), np.zeros(0, dtype=np.int64), BUCKET
        while len(left):
            end = np.searchsorted(turn, turn[min(size, len(turn)) - 1], "right")
            found = np.einsum("ij,j->i", self.vectors[left[:end]], vector)
            better = np.flatnonzero(2 - 2 * found <= apart + _SLACK)
            for own in np.split(better, np.flatnonzero(np.diff(turn[better])) + 1):
                # Earlier turns may have brought the best nearer.
                own = own[(far[left[own]] <= limit * apart + _SLACK) & (2 - 2 * found[own] <= apart + _SLACK)]
                if not len(own):
                    continue
                if len(own) > most:  # the best of this turn, and those that are as good as the last of them
                    own = own[found[own] >= np.partition(found[own], -most)[-most]]
                own_ids = [self.ids[place] for place in left[own]]
                scores = np.r_[scores, np.repeat(found[own], [len(x) for x in own_ids])]
                ids = np.concatenate([ids, *own_ids])
                best = np.lexsort([ids, -scores])[:most]
                scores, ids = scores[best], ids[best]
                if len(ids) == most:
                    apart = min(apart, max(0.0, 2 - 2 * scores[-1]))
            left, turn, size = left[end:], turn[end:], 2 * size
            near = far[left] <= limit * apart + _SLACK
            left, turn = left[near], turn[near]
        return scores, ids


def _search(most: int, limit: float):
    """Finds for a block of queries the nearest vectors of one tree."""

    def run(queries: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query": np.zeros(0, dtype=np.int64), "id": np.zeros(0, dtype=np.int64), "score": np.zeros(0)})]
        if len(queries) and len(trees):
            tree: Tree = pickle.loads(trees["packed"].iloc[0])
            for query, vector, apart in zip(queries["query"], _unit(queries["vector"]), queries["apart"]):
                scores, ids = tree.nearest(vector, most, apart, limit)
                parts.append(pd.DataFrame({"query": query, "id": ids, "score": scores}))
        return pd.concat(parts)

    return run


def _pack(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("query")
    packed = pickle.dumps(Tree(_unit(frame["vector"]), frame["ids"].tolist()))
    return pd.DataFrame({"tree": frame["tree"].iloc[:1], "packed": [packed]})


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the vectors that have a direction, filled up with zeros to one length."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    good = rows.where(finite & F.exists("vector", lambda x: x != 0))
    longest = good.agg(F.max(F.size("vector"))).first()[0] or 0
    return good.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))))


def _first(rows: DataFrame, key: str | list[str], order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each key, with their rank; tasks cut their own rows before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= most)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows, by cosine, of each row for which ``is_query`` holds.

    Returns (query_id, rank, id, score), nearest first, ties by smaller id; the cosine
    is computed on the whole vectors. All rows are indexed. The search is probabilistic:
    it misses about one neighbour in fifty at most, and none of equal vectors. Vectors
    that are null, zero or hold null or non-finite components take no part; shorter
    vectors count as filled up with zeros; with fewer other rows all are returned. Other
    columns are ignored; an empty table gives an empty result. Ids are expected to be unique.
    """
    good = staged(_usable(vectors, id_col, vector_col), "vectors")
    asked = vectors.where(is_query).select(F.col(id_col).cast("long").alias("id"))
    # Equal vectors are indexed once, with as many ids as an answer can hold.
    few = _first(hashed(good), ["hash", "vector"], [F.col("id")], k + 1)
    classes = few.groupBy("vector").agg(F.min("id").alias("query"), F.array_sort(F.collect_list("id")).alias("ids"))
    classes = staged(classes, "distinct-vectors")
    queries = staged(hashed(good.join(asked, "id", "left_semi")).join(hashed(classes.drop("ids")), ["hash", "vector"]).select("id", "query"), "queries")
    found = _nearest_of_classes(classes, classes.join(queries.select("query"), "query", "left_semi").drop("ids"), k + 1)
    answers = queries.join(found, "query").where(queries["id"] != found["found"])
    answers = answers.select(queries["id"].alias("query_id"), "found", "score")
    ranked = _first(answers, "query_id", [F.desc("score"), F.col("found")], k)
    return ranked.select("query_id", "rank", F.col("found").alias(id_col), "score")


def _nearest_of_classes(classes: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    """(query, found, score): the ``most`` ids nearest to each query, its own among them."""
    count = classes.count()
    limit = _limit()

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        rows = _unit(vectors)
        return pd.Series(list(rows @ directions(rows.shape[1])))

    drawn = classes.orderBy(F.xxhash64("query")).limit(min(SAMPLE, 64 * -(-count // TREE))).select(project("vector").alias("point"))
    sample = np.array([r.point for r in drawn.collect()]).reshape(-1, DIMENSIONS)
    regions = Regions(sample, min(-(-count // TREE), SAMPLE // 64))

    @F.pandas_udf("long")
    def region(vectors: pd.Series) -> pd.Series:
        rows = _unit(vectors)
        return pd.Series(regions.of(rows @ directions(rows.shape[1])))

    dealt = staged(classes.withColumn("region", region("vector")), "regions")
    # A region that the sample's splits leave too large is dealt to several trees.
    sizes = {r["region"]: -(-r["count"] // TREE) for r in dealt.groupBy("region").count().collect()}
    first = np.cumsum([0, *[sizes.get(k, 0) for k in range(len(regions.low))]]).tolist()
    starts, trees = F.array(*map(F.lit, first)), F.array(*[F.lit(max(1, sizes.get(k, 0))) for k in range(len(regions.low))])
    place = F.col("region").cast("int") + 1
    tree = F.element_at(starts, place) + F.pmod(F.xxhash64("query"), F.element_at(trees, place))
    dealt = dealt.withColumn("tree", tree.cast("long"))
    packed = staged(dealt.groupBy("tree").applyInPandas(_pack, "tree long, packed binary"), "trees")

    asked = dealt.join(queries.select("query"), "query", "left_semi").select("query", "vector", "tree", F.lit(4.0).alias("apart"))
    search = _search(most, limit)
    near = asked.groupBy("tree").cogroup(packed.groupBy("tree")).applyInPandas(search, _FOUND)
    near = staged(near, "nearest-own")

    @F.pandas_udf("array<long>")
    def open_trees(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for vectors, own, apart in batches:
            rows = _unit(vectors)
            reach = limit * apart.to_numpy() + _SLACK
            near = [np.flatnonzero(regions.apart(point) <= far) for point, far in zip(rows @ directions(rows.shape[1]), reach)]
            yield pd.Series([[t for r in found.tolist() for t in range(first[r], first[r + 1]) if t != tree] for found, tree in zip(near, own)])

    known = near.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("worst"))
    apart = F.when(F.col("n") == most, F.greatest(F.lit(0.0), 2 - 2 * F.col("worst"))).otherwise(4.0)
    further = asked.drop("apart").join(known, "query").select("query", "vector", "tree", apart.alias("apart"))
    blocks = -(-further.count() // BLOCK) or 1
    visits = further.select("query", "vector", "apart", F.explode(open_trees("vector", "tree", "apart")).alias("tree"))
    visits = visits.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)))
    copies = packed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    far = visits.groupBy("tree", "block").cogroup(copies.groupBy("tree", "block")).applyInPandas(search, _FOUND)
    best = _first(near.union(far), "query", [F.desc("score"), F.col("id")], most)
    return best.select("query", F.col("id").alias("found"), "score")
