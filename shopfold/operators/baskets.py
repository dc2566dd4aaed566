"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfold.session import stored


def baskets(profiles: DataFrame) -> DataFrame:
    """The distinct ``products`` of every stored order, sorted, and the number of ``orders`` with exactly these."""
    products = F.array_sort(F.array_distinct(F.filter(F.col("o.items.product_id"), lambda x: x.isNotNull())))
    orders = profiles.select(F.explode("purchase_history").alias("o")).select(products.alias("products"))
    return orders.where(F.size("products") > 0).groupBy("products").agg(F.count("*").alias("orders"))


def bought_together(profiles: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with the orders of both, of each, and the
    lift: how much more often than chance they meet.

    Equal baskets are counted first and paired once. Pairs are then made one product at a
    time, so no task ever holds all pairs of a large order.
    """
    groups = stored(baskets(profiles), "baskets")
    total = groups.agg(F.sum("orders")).first()[0] or 0
    single = groups.select(F.explode("products").alias("product"), "orders").groupBy("product").agg(F.sum("orders").alias("n"))
    pairs = (
        groups.where(F.size("products") > 1)
        .select("products", "orders", F.posexplode("products").alias("place", "product_a"))
        .select("product_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("product_b"), "orders")
        .groupBy("product_a", "product_b")
        .agg(F.sum("orders").alias("orders_both"))
    )
    of_a = single.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a"))
    of_b = single.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b"))
    lift = F.col("orders_both").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(of_a, "product_a").join(of_b, "product_b").select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift")
    )
