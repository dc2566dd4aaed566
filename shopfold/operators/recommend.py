"""Product recommendations: explicit ALS on weighted interactions, with a popularity
fallback for users the model has not seen.

A predicted rating is at most the product of the two factors' norms. Products are
therefore ranked by norm and scored in blocks, the largest norms first: once a
user's k-th rating beats what a block could give, that block and all after it are
skipped. The lists are exact; ties in predicted rating go to the lower product id.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfold import config
from shopfold.functions.weights import event_weight
from shopfold.operators.daily import rows_in_days, user_clicks
from shopfold.operators.numbering import number_rows
from shopfold.session import stored

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
# Users, and products, in a block; a pair of blocks is scored in memory at once.
BLOCK_ROWS = 2048
# Each round of the search covers this many times the blocks of all rounds before it.
GROWTH = 8
# Norms are rounded, so a block counts as out of reach only below this share of a rating.
_MARGIN = 1 - 1e-9


def drop_incomplete(clicks: DataFrame, required=("user_id", "product_id", "event_type")) -> DataFrame:
    """Rows that have every required field."""
    return clicks.dropna(subset=list(required))


def interaction_ratings(clicks: DataFrame, start, end) -> DataFrame:
    """Per user and product: uncapped sum of 1 / 3 / 5 for views, carts and purchases
    (0 for other types, which still create the pair)."""
    rows = drop_incomplete(rows_in_days(clicks, start, end))
    weight = event_weight(F.col("event_type"), config.RATING_WEIGHTS)
    return rows.groupBy("user_id", "product_id").agg(F.sum(weight).cast("double").alias("rating"))


def active_users(clicks: DataFrame, day) -> DataFrame:
    """Distinct users with clicks on ``day``."""
    return user_clicks(clicks, day, day).select("user_id").distinct()


def popular_products(clicks: DataFrame, day, k: int = config.RECOMMENDATIONS) -> DataFrame:
    """The k products with most events on ``day`` (ties by lower id), ranked from 1."""
    counts = (
        rows_in_days(clicks, day, day).where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    top = counts.orderBy(F.desc("events"), "product_id").limit(k)
    ranked = top.agg(
        F.sort_array(F.collect_list(F.struct((-F.col("events")).alias("neg"), "product_id", "events"))).alias("r")
    )
    return ranked.select(F.posexplode("r").alias("pos", "p")).select(
        (F.col("pos") + 1).cast("int").alias("product_rank"), F.col("p.product_id"), F.col("p.events")
    )


def cold_start_users(active: DataFrame, known: DataFrame) -> DataFrame:
    """Active users the model does not know."""
    return active.where(F.col("user_id").isNotNull()).join(known.select("user_id"), "user_id", "left_anti")


def fallback_recommendations(users: DataFrame, popular: DataFrame) -> DataFrame:
    """Every given user gets the popular list (k ids, so it travels as a literal)."""
    ids = [r["product_id"] for r in popular.orderBy("product_rank").collect()]
    return users.select("user_id", F.array(*[F.lit(i).cast("bigint") for i in ids]).cast("array<bigint>")
                        .alias("recommendations"))


def _has_int32_ids(ratings: DataFrame) -> bool:
    """False for no ratings at all; raises ValueError for ids beyond 32 bits."""
    ids = ("user_id", "product_id")
    bounds = ratings.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ids for f in (F.min, F.max)]).first()
    for name in ids:
        low, high = bounds[f"min_{name}"], bounds[f"max_{name}"]
        if low is not None and (low < INT32_MIN or high > INT32_MAX):
            raise ValueError(f"{name} values must fit 32-bit integers for the recommender (found {low}..{high})")
    return bounds["min_user_id"] is not None


def train_recommender(
    ratings: DataFrame,
    rank: int = config.ALS_RANK,
    max_iter: int = config.ALS_MAX_ITER,
    reg_param: float = config.ALS_REG_PARAM,
    seed: int = config.ALS_SEED,
    blocks: int | None = None,
) -> ALSModel | None:
    """Explicit-feedback, non-negative ALS; None when there is nothing to train on.

    ``blocks`` (user and item blocks, ALS's unit of parallelism) defaults to the
    session's default parallelism. Iterations checkpoint into the shared
    checkpoint folder, so a lost executor does not replay the whole lineage. The
    ratings are written there first, so they are computed once.
    """
    spark = ratings.sparkSession
    ratings = stored(ratings, "ratings")
    if not _has_int32_ids(ratings):
        return None
    blocks = blocks or max(1, spark.sparkContext.defaultParallelism)
    data = ratings.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("product_id").cast("int").alias("product_id"),
        F.col("rating").cast("float").alias("rating"),
    )
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        nonnegative=True,
        implicitPrefs=False,
        coldStartStrategy="drop",
        seed=seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        checkpointInterval=5,
        userCol="user_id",
        itemCol="product_id",
        ratingCol="rating",
    )
    return als.fit(data)


def save_model(model: ALSModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> ALSModel:
    return ALSModel.load(path)


def user_factors(model: ALSModel) -> DataFrame:
    """(user_id, features) of every user the model knows."""
    return model.userFactors.select(F.col("id").cast("bigint").alias("user_id"), "features")


def product_factors(model: ALSModel) -> DataFrame:
    return model.itemFactors.select(F.col("id").cast("bigint").alias("product_id"), "features")


def _best_of_blocks(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Scores a block of users with a block of products and keeps each user's k best."""

    def run(users: pd.DataFrame, products: pd.DataFrame) -> pd.DataFrame:
        if users.empty or products.empty:
            return pd.DataFrame({"user_id": [], "product_id": [], "score": []})
        products = products.sort_values("product_id")
        left, right = (np.vstack(x["features"].to_numpy()).astype(np.float64) for x in (users, products))
        scores = left @ right.T
        keep = min(k, len(products))
        least = np.partition(scores, -keep, axis=1)[:, [-keep]]
        above, level = scores > least, scores == least
        # Of the products level with the last place, those with the lowest ids fill the places left.
        places = keep - above.sum(axis=1, keepdims=True)
        best = above | level & (level.cumsum(axis=1, dtype=np.int32) <= places)
        user, product = np.nonzero(best & (scores >= users["least"].to_numpy()[:, None] * _MARGIN))
        return pd.DataFrame({
            "user_id": users["user_id"].to_numpy()[user],
            "product_id": products["product_id"].to_numpy()[product],
            "score": scores[user, product],
        })

    return run


def _norm(features: Column) -> Column:
    return F.sqrt(F.aggregate(features, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def reachable_blocks(users: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every user paired with the product blocks that may still hold one of their best.

    ``users`` has norm and least, the k-th rating found so far (0 before there are k);
    ``blocks`` has product_block and largest, the largest norm in it.
    """
    return users.join(blocks, F.col("norm") * F.col("largest") >= F.col("least") * _MARGIN)


def recommend_known_users(model: ALSModel, k: int = config.RECOMMENDATIONS, users: DataFrame | None = None) -> DataFrame:
    """Per known user, the k product ids of highest predicted rating (ties by lower id).

    With ``users`` (a table with user_id), only those of them whom the model knows.
    """
    wanted, users = users, user_factors(model)
    if wanted is not None:
        users = users.join(wanted.select("user_id"), "user_id", "left_semi")
    users = users.withColumn("norm", _norm(F.col("features")))
    products = product_factors(model).withColumn("norm", _norm(F.col("features")))
    products = number_rows(products, F.desc("norm"), F.col("product_id"))
    products = products.withColumn("product_block", F.floor(F.col("position") / BLOCK_ROWS))
    blocks = products.where(F.col("position") % BLOCK_ROWS == 0).select("product_block", F.col("norm").alias("largest"))
    # One norm per BLOCK_ROWS products; as a local table its size is known, which decides the join.
    norms = sorted(tuple(row) for row in blocks.collect())
    blocks = products.sparkSession.createDataFrame(norms, "product_block bigint, largest double")
    open_, best, first, end = users.withColumn("least", F.lit(0.0)), None, 0, 1
    while True:
        covered = F.col("product_block").between(first, end - 1)
        scored = _score_blocks(open_, products.where(covered), blocks.where(covered), k)
        best = _top(scored if best is None else best.union(scored), k)
        if end >= len(norms):
            break
        best = stored(best, "best-products")
        kth = best.groupBy("user_id").agg(F.when(F.count("*") == k, F.min("score")).otherwise(0.0).alias("least"))
        open_ = users.join(kth, "user_id", "left").fillna(0.0, "least")
        open_ = stored(reachable_blocks(open_, blocks.where(F.col("product_block") == end)).select(open_.columns), "open-users")
        if open_.isEmpty():
            break
        first, end = end, end * (GROWTH + 1)
    order = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "product_id")))
    ranked = best.groupBy("user_id").agg(order.alias("r"))
    return ranked.select("user_id", F.transform("r", lambda x: x["product_id"]).alias("recommendations"))


def _score_blocks(users: DataFrame, products: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The k best (user_id, product_id, score) of every user in each product block within reach."""
    user_blocks = -(-users.count() // BLOCK_ROWS) or 1
    dealt = F.pmod(F.xxhash64("user_id"), F.lit(user_blocks)).cast("int")
    left = reachable_blocks(users, blocks).select("user_id", "features", "least", "product_block", dealt.alias("user_block"))
    right = products.withColumn("user_block", F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))))
    right = right.select("product_id", "features", "product_block", "user_block")
    key = ["user_block", "product_block"]
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(
        _best_of_blocks(k), "user_id bigint, product_id bigint, score double"
    )


def _top(scored: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id"))
    return scored.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")


def all_recommendations(model: ALSModel, clicks: DataFrame, day, k: int = config.RECOMMENDATIONS) -> DataFrame:
    """Model lists for every known user plus the day's popular list for new active users."""
    known = recommend_known_users(model, k)
    cold = cold_start_users(active_users(clicks, day), user_factors(model))
    fallback = fallback_recommendations(cold, popular_products(clicks, day, k))
    return known.unionByName(fallback)


def purchased_pairs(clicks: DataFrame, start, end) -> DataFrame:
    """Distinct (user_id, product_id) of the purchases from ``start`` to ``end``."""
    bought = rows_in_days(clicks, start, end).where(F.col("event_type") == config.PURCHASE)
    return bought.select("user_id", "product_id").dropna().distinct()


def evaluate(lists: DataFrame, truth: DataFrame, popular: DataFrame) -> DataFrame:
    """How many of the pairs in ``truth`` the recommendation ``lists`` and the ``popular``
    list foresaw.

    Two rows, also when they are empty: ``known``, users who have a list, and ``new``,
    all others, who have no model figures.
    """
    best = [r["product_id"] for r in popular.collect()]
    found = truth.join(lists.withColumn("known", F.lit(True)), "user_id", "left")
    per_user = found.groupBy("user_id", F.coalesce("known", F.lit(False)).alias("known")).agg(
        F.count(F.lit(1)).alias("purchased"),
        F.count_if(F.col("product_id").isin(best)).alias("popular_hits"),
        F.count_if(F.array_contains("recommendations", F.col("product_id"))).alias("model_hits"),
    )

    def audience(name: str, chosen: Column, scored: bool) -> Column:
        def total(column: str) -> Column:
            return F.coalesce(F.sum(F.when(chosen, F.col(column))), F.lit(0).cast("bigint"))

        hits = total("model_hits") if scored else F.lit(None).cast("bigint")
        return F.struct(
            F.lit(name).alias("audience"),
            F.count_if(chosen).alias("users"),
            total("purchased").alias("purchased"),
            total("popular_hits").alias("popular_hits"),
            F.try_divide(total("popular_hits"), total("purchased")).alias("popular_recall"),
            hits.alias("model_hits"),
            F.try_divide(hits, total("purchased")).alias("model_recall"),
        )

    both = F.array(audience("known", F.col("known"), True), audience("new", ~F.col("known"), False))
    return per_user.agg(both.alias("rows")).select(F.inline("rows"))
