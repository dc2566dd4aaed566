"""Recommender invariants: factors, reload, training fit, exact top-k and the fallback."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfold import tables
from shopfold.operators import recommend
from shopfold.plans import recommend_jobs


@pytest.fixture(scope="module")
def trained(spark, tables_dir, tmp_path_factory):
    clicks = tables.clicks(spark, tables_dir)
    ratings = recommend.interaction_ratings(clicks, "2023-10-01", "2023-10-31")
    model = recommend.train_recommender(ratings)
    path = str(tmp_path_factory.mktemp("model") / "als")
    recommend.save_model(model, path)
    return clicks, ratings, model, recommend.load_model(path)


def test_factors(trained):
    _, ratings, model, reloaded = trained
    users = recommend.user_factors(model).collect()
    assert len(users) == len({u.user_id for u in users}) == ratings.select("user_id").distinct().count()
    for u in users:
        assert len(u.features) == 10 and all(np.isfinite(x) and x >= 0 for x in u.features)
    again = {u.user_id: list(u.features) for u in recommend.user_factors(reloaded).collect()}
    assert again == {u.user_id: list(u.features) for u in users}


def test_fit_beats_the_global_mean(trained):
    _, ratings, model, _ = trained
    data = ratings.select(F.col("user_id").cast("int").alias("user_id"),
                          F.col("product_id").cast("int").alias("product_id"), "rating")
    scored = model.transform(data)
    mean = ratings.agg(F.avg("rating")).first()[0]
    err = scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)).alias("mean"),
    ).first()
    assert err.model < err.mean


def test_top_k_is_exact_with_ties_to_lower_ids(trained):
    _, _, _, model = trained
    got = {r.user_id: r.recommendations for r in recommend.recommend_known_users(model, 5).collect()}
    users = recommend.user_factors(model).toPandas()
    items = recommend.product_factors(model).toPandas()
    ids = items["product_id"].to_numpy()
    mat = np.vstack(items["features"].to_numpy()).astype(np.float64)
    assert set(got) == set(users["user_id"])
    for uid, f in zip(users["user_id"], users["features"]):
        scores = mat @ np.asarray(f, dtype=np.float64)
        order = np.lexsort((ids, -scores))[:5]
        assert got[uid] == [int(i) for i in ids[order]]


def test_scoring_in_many_blocks_equals_one_block(trained, monkeypatch):
    _, _, _, model = trained
    whole = {r.user_id: r.recommendations for r in recommend.recommend_known_users(model, 5).collect()}
    monkeypatch.setattr(recommend, "BLOCK_ROWS", 20)
    tried, score = [], recommend._score_blocks

    def counted(users, products, blocks, k):
        tried.append(recommend.reachable_blocks(users, blocks).count())
        return score(users, products, blocks, k)

    monkeypatch.setattr(recommend, "_score_blocks", counted)
    blocks = {r.user_id: r.recommendations for r in recommend.recommend_known_users(model, 5).collect()}
    assert blocks == whole
    every = len(whole) * -(-recommend.product_factors(model).count() // 20)
    assert sum(tried) < 0.6 * every  # the other pairs of a user and a block are skipped


def test_ties_and_missing_ratings_survive_the_bounds(spark, monkeypatch):
    """Products of one rating everywhere, users without any factor, and fewer products than places."""
    users = [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, [0.5, 2.0])]
    products = [(k, [1.0, 0.0]) for k in range(9, 0, -1)] + [(k, [0.0, 0.0]) for k in range(10, 20)] + [(0, [0.0, 1.0])]

    class Model:
        userFactors = spark.createDataFrame(users, "id int, features array<float>")
        itemFactors = spark.createDataFrame(products, "id int, features array<float>")

    monkeypatch.setattr(recommend, "BLOCK_ROWS", 3)
    found = {r.user_id: r.recommendations for r in recommend.recommend_known_users(Model, 4).collect()}
    assert found == {1: [1, 2, 3, 4], 2: [0, 1, 2, 3], 3: [0, 1, 2, 3]}
    assert {len(r.recommendations) for r in recommend.recommend_known_users(Model, 50).collect()} == {20}


def test_all_recommendations_cover_known_and_new_users_once(trained):
    clicks, _, _, model = trained
    recs = recommend.all_recommendations(model, clicks, "2023-11-01").collect()
    ids = [r.user_id for r in recs]
    assert len(ids) == len(set(ids))
    known = {r.user_id for r in recommend.user_factors(model).collect()}
    active = {r.user_id for r in recommend.active_users(clicks, "2023-11-01").collect()}
    assert set(ids) == known | active
    popular = [r.product_id for r in recommend.popular_products(clicks, "2023-11-01").orderBy("product_rank").collect()]
    for r in recs:
        assert len(r.recommendations) == len(set(r.recommendations)) <= 5
        if r.user_id not in known:
            assert r.recommendations == popular


def test_ids_beyond_32_bits_are_rejected(spark):
    ratings = spark.createDataFrame([(2**40, 1, 1.0)], "user_id bigint, product_id bigint, rating double")
    with pytest.raises(ValueError, match="32-bit"):
        recommend.train_recommender(ratings)


def test_empty_ratings_train_nothing(spark):
    empty = spark.createDataFrame([], "user_id bigint, product_id bigint, rating double")
    assert recommend.train_recommender(empty) is None


def test_evaluation_counts_foreseen_purchases(spark):
    lists = spark.createDataFrame([(1, [10, 11]), (2, [12, 13]), (9, [10, 11])], "user_id long, recommendations array<long>")
    truth = spark.createDataFrame([(1, 10), (1, 11), (1, 50), (2, 50), (3, 50), (3, 10), (4, 7)], "user_id long, product_id long")
    popular = spark.createDataFrame([(1, 50, 9)], "product_rank int, product_id long, events long")
    found = {r["audience"]: tuple(r)[1:] for r in recommend.evaluate(lists, truth, popular).collect()}
    assert found == {"known": (2, 4, 2, 0.5, 2, 0.5), "new": (2, 3, 1, 1 / 3, None, None)}
    nobody = {r["audience"]: tuple(r)[1:] for r in recommend.evaluate(lists, truth.limit(0), popular.limit(0)).collect()}
    assert nobody == {"known": (0, 0, 0, None, 0, None), "new": (0, 0, 0, None, None, None)}


def test_lists_for_chosen_users_equal_those_of_everyone(spark, trained):
    model = trained[3]
    every = {r["user_id"]: r["recommendations"] for r in recommend.recommend_known_users(model).collect()}
    chosen = sorted(every)[::7]
    asked = spark.createDataFrame([(u,) for u in [*chosen, -1]], "user_id long")
    assert {r["user_id"]: r["recommendations"] for r in recommend.recommend_known_users(model, users=asked).collect()} == {u: every[u] for u in chosen}


def test_ids_beyond_32_bits_train_and_come_back(spark, tmp_path):
    shift = 2**40
    rows = [(dt.datetime(2023, 10, 2), "purchase" if (u + p) % 3 else "view", shift + p, -shift + u)
            for u in range(12) for p in range(8) if (u * p) % 5]
    clicks = spark.createDataFrame(rows, "event_time timestamp_ntz, event_type string, product_id bigint, user_id bigint")
    path = str(tmp_path / "large-ids")
    model = recommend_jobs.train_any_ids(clicks, "2023-10-01", "2023-10-31", path)
    found = {r.user_id: r.recommendations for r in recommend_jobs.recommend_any_ids(spark, path, 3).collect()}
    users, products = (sorted({row[i] for row in rows}) for i in (3, 2))
    direct = {users[r.user_id]: [products[p] for p in r.recommendations]
              for r in recommend.recommend_known_users(model, 3).collect()}
    assert found == direct and set(found) == set(users)
