"""Connected components of a large link table, each named by its smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfold.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b long).

    Alternates two star steps: each node's larger neighbours, then its smaller
    ones, are hung onto the smallest node it knows, until only stars remain. The
    number of rounds grows with the logarithm of the longest chain. Smallest
    neighbours are combined before they are shuffled, and every round is written
    to the shared folder. Links with a null end and self-links are ignored; an
    empty table gives an empty result.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = staged(edges.where("a > b").distinct(), "links")
    seen = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        if not state[0]:
            break
        edges = staged(_hang_smaller(_hang_larger(edges)), "stars")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    larger = both.where("b > a").join(low, "a")
    return larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
    return moved.union(low).distinct()
