"""Products to recommend to each customer, from what customers like them have bought.

Customers and products get factors by matrix factorisation (ALS on who bought what). A
product's score for a customer is their affinity, cubed, times the product's number of
buyers. Buyers alone would show everyone the same list; the cube keeps a best-seller of
another crowd behind a modest product of the customer's own.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.blocks import best_columns, in_blocks
from tillroll.functions.calendar import latest_time, wall_clock
from tillroll.functions.ranking import with_position

CUSTOMERS_PER_BLOCK, PRODUCTS_PER_BLOCK = 1 << 13, 1 << 15
_TILE = 1 << 21  # scores in memory at once
_FOUND = pa.schema([("user", pa.int64()), ("item", pa.int64()), ("score", pa.float64())])


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def recommend_products(sales: DataFrame, at: datetime, k: int = 10, rank: int = 4) -> DataFrame:
    """The ``k`` products each customer is likeliest to buy for the first time after ``at``.

    Only lines up to ``at`` count. Every product sold by then that the customer hasn't bought is
    scored. Returns customer_id, rank (1 the likeliest), stockcode.
    """
    known = sales.where(F.col("invoicedate") <= wall_clock(at)).select("customer_id", "stockcode").distinct()
    buyers = known.groupBy("stockcode").agg(F.count(F.lit(1)).alias("buyers"))
    users = with_position(known.select("customer_id").distinct(), [F.col("customer_id")], "user")
    items = with_position(buyers, [F.col("stockcode")], "item")
    bought = known.join(users, "customer_id").join(items, "stockcode").select("user", "item", F.lit(1.0).alias("rating")).checkpoint()
    counts = bought.agg(F.max("user"), F.max("item")).first()
    if counts[0] is None:
        return known.select("customer_id", F.lit(0).alias("rank"), "stockcode")

    ids = [F.col(name).cast("int").alias(name) for name in ("user", "item")]
    als = ALS(rank=rank, regParam=0.1, alpha=40.0, implicitPrefs=True, userCol="user", itemCol="item", ratingCol="rating", seed=1)
    model = als.fit(bought.select(*ids, "rating"))
    tastes = model.userFactors.withColumnRenamed("id", "user").join(bought.groupBy("user").agg(F.collect_list("item").alias("has")), "user")
    offers = model.itemFactors.withColumnRenamed("id", "item").join(items.select("item", "buyers"), "item")

    def find(customers: pa.Table, products: pa.Table) -> pa.Table:
        products = products.sort_by("item")
        item, crowd, factors = products["item"].to_numpy(), products["buyers"].to_numpy(), _matrix(products["features"])
        few, found = max(1, _TILE // max(len(item), 1)), [_FOUND.empty_table()]
        for start in range(0, customers.num_rows if len(item) else 0, few):
            part = customers.slice(start, few)
            # Rounded, so that the order of additions doesn't decide between products.
            affinity = np.round(_matrix(part["features"]).astype(np.float64) @ factors.T, 4)
            scores = np.maximum(affinity, 0) ** 3 * crowd
            for row, has in enumerate(part["has"]):
                has = has.values.to_numpy()
                place = np.minimum(np.searchsorted(item, has), len(item) - 1)
                scores[row, place[item[place] == has]] = -np.inf
            kept = scores.copy()
            for row, column in best_columns(scores, k):
                user = part["user"].to_numpy()[row].astype(np.int64)
                found.append(pa.table([user, item[column].astype(np.int64), kept[row, column]], schema=_FOUND))
        return pa.concat_tables(found)

    sizes = (CUSTOMERS_PER_BLOCK, PRODUCTS_PER_BLOCK)
    liked = in_blocks(tastes, offers, (counts[0], counts[1]), sizes, find, "user long, item long, score double")
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    best = liked.withColumn("rank", place).where(F.col("rank") <= k)
    return best.join(users, "user").join(items, "item").select("customer_id", "rank", "stockcode")


def recommendation_backtest(sales: DataFrame, days: int = 90, k: int = 10) -> DataFrame:
    """What would have been recommended ``days`` days before the latest line, seeing no line of those days."""
    return recommend_products(sales, latest_time(sales) - timedelta(days=days), k)


def first_purchases(recommended: DataFrame, sales: DataFrame, at: datetime) -> DataFrame:
    """The recommendations that came true: whose customer bought the product after ``at``."""
    later = sales.where(F.col("invoicedate") > wall_clock(at))
    return recommended.join(later, ["customer_id", "stockcode"], "left_semi")
