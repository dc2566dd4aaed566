"""Products left in the cart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfold import config
from shopfold.functions.cleaning import finite_or_null


def _latest(chosen: Column) -> Column:
    """Time and lowest price of the latest ``chosen`` row, as a struct; the price is negated,
    so that one maximum finds both, and a missing price loses against any other."""
    return F.max(F.when(chosen, F.struct("event_time", (-F.col("price")).alias("minus_price"))))


def open_carts(clicks: DataFrame) -> DataFrame:
    """Per user and product whose latest cart event no purchase or removal follows: when it
    was put there, at what price, and the product's price now.

    A purchase or removal at the very time of the cart event closes it. Prices that are
    not finite or not above 0 are ignored; of several at one time the lowest counts.
    """
    price = finite_or_null(F.col("price"))
    rows = clicks.where(F.col("product_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "user_id", "product_id", "event_time", "event_type", F.when(price > 0, price).alias("price")
    )
    kind = F.col("event_type")
    carts = (
        rows.where(F.col("user_id").isNotNull() & kind.isin(config.CART, config.PURCHASE, config.REMOVE))
        .groupBy("user_id", "product_id")
        .agg(
            _latest(kind == config.CART).alias("cart"),
            F.max(F.when(kind != config.CART, F.col("event_time"))).alias("closed_at"),
        )
        .where(F.col("cart").isNotNull() & (F.col("closed_at").isNull() | (F.col("closed_at") < F.col("cart.event_time"))))
    )
    prices = rows.groupBy("product_id").agg(_latest(F.col("price").isNotNull()).alias("now"))
    return carts.join(prices, "product_id", "left").select(
        "user_id",
        "product_id",
        F.col("cart.event_time").alias("carted_at"),
        (-F.col("cart.minus_price")).alias("carted_price"),
        (-F.col("now.minus_price")).alias("current_price"),
    )
