"""Recommender jobs: train on a month of ratings, then predict and publish for a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfold import config
from shopfold.operators import recommend as rec
from shopfold.operators.numbering import number_rows
from shopfold.session import stored
from shopfold.sources import files


def train(clicks: DataFrame, start, end, model_path: str):
    """Fits the model on the ratings of ``start`` .. ``end`` and saves it (overwriting).
    Returns the model, or None when there were no ratings (nothing is saved)."""
    ratings = rec.interaction_ratings(clicks, start, end)
    model = rec.train_recommender(ratings)
    if model is not None:
        rec.save_model(model, model_path)
    return model


def predict(clicks: DataFrame, day, model_path: str, target: str, k: int = config.RECOMMENDATIONS) -> DataFrame:
    """Reloads the model and publishes one document per user, replacing the collection."""
    spark = clicks.sparkSession
    model = rec.load_model(model_path)
    recs = rec.all_recommendations(model, clicks, day, k)
    files.publish_documents(recs, target)
    return files.read_documents(spark, target, recs.schema)


def train_any_ids(clicks: DataFrame, start, end, path: str):
    """Like ``train``, for user and product ids of any size; ``path`` names a new folder.

    The trainer takes 32-bit ids only. So the ids are numbered in their order, and the
    dictionaries are saved beside the model, where ``recommend_any_ids`` finds them.
    Numbers keep the order of the ids, so ties still go to the lower product id.
    """
    ratings = stored(rec.interaction_ratings(clicks, start, end), "ratings")
    for name in ("user_id", "product_id"):
        ids = number_rows(ratings.select(name).distinct(), name, name="number")
        ids.write.parquet(f"{path}/{name}")
        numbers = clicks.sparkSession.read.schema(ids.schema).parquet(f"{path}/{name}")
        ratings = ratings.join(numbers, name).drop(name).withColumnRenamed("number", name)
    model = rec.train_recommender(ratings)
    if model is not None:
        rec.save_model(model, f"{path}/model")
    return model


def recommend_any_ids(spark: SparkSession, path: str, k: int = config.RECOMMENDATIONS) -> DataFrame:
    """The k best products of every user known to the model that ``train_any_ids`` saved, with their original ids."""
    users, products = (spark.read.parquet(f"{path}/{name}") for name in ("user_id", "product_id"))
    lists = rec.recommend_known_users(rec.load_model(f"{path}/model"), k).withColumnRenamed("user_id", "user")
    named = lists.select("user", F.posexplode("recommendations").alias("place", "number")).join(products, "number")
    ordered = named.groupBy("user").agg(F.sort_array(F.collect_list(F.struct("place", "product_id"))).alias("best"))
    return ordered.join(users, ordered["user"] == users["number"]).select("user_id", F.col("best.product_id").alias("recommendations"))
