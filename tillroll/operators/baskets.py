"""What is bought together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(sales: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Ordered pairs of products found together in at least ``min_support`` of all orders.

    Support, confidence and lift as in association rules.  Both products of such a
    pair are in that many orders themselves, so only those are paired; an order's
    number of pairs is bounded by them, not by how long the order is.
    """
    items = sales.select("invoice", "stockcode").where("invoice IS NOT NULL AND stockcode IS NOT NULL").distinct()
    baskets = sales.agg(F.countDistinct("invoice")).scalar()
    enough = F.lit(float(min_support)) * baskets - 1e-9
    counts = items.groupBy("stockcode").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= enough)
    frequent = items.join(counts.select("stockcode"), "stockcode", "left_semi")
    other = frequent.withColumnRenamed("stockcode", "companion")
    together = (
        frequent.join(other, "invoice")
        .where("stockcode != companion")
        .groupBy("stockcode", "companion")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= enough)
    )
    confidence = F.col("orders_together") / F.col("orders")
    return (
        together.join(counts, "stockcode")
        .join(counts.select(F.col("stockcode").alias("companion"), F.col("orders").alias("companion_orders")), "companion")
        .select(
            "stockcode",
            "companion",
            "orders_together",
            (F.col("orders_together") / baskets).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("companion_orders") / baskets)).alias("lift"),
        )
    )
