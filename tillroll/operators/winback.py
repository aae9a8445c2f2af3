"""Winning customers back: who lapsed lately, and which products to show them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import whole_days
from tillroll.functions.ranking import with_position
from tillroll.operators.customers import snapshot_time
from tillroll.schema import MONEY_SUM


def best_sellers(sales: DataFrame, prefix_len: int, k: int) -> DataFrame:
    """Per stock-code prefix, the ``k`` codes with most revenue, highest first."""
    codes = sales.groupBy("stockcode").agg(F.sum("revenue").alias("rev"))
    codes = codes.withColumn("category", F.substring("stockcode", 1, prefix_len))
    place = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("rev"), "stockcode"))
    top = codes.withColumn("place", place).where(F.col("place") <= k)
    listed = F.array_sort(F.collect_list(F.struct("place", "stockcode")))
    return top.groupBy("category").agg(listed["stockcode"].alias("highlights"))


def winback_mailing(sales: DataFrame, since: int = 90, until: int = 180, prefix_len: int = 2, k: int = 3) -> DataFrame:
    """Customers whose last purchase lies ``since`` to ``until`` days before the
    latest line, with the category they bought most of and its best sellers.

    A category is a stock-code prefix. The favourite is the one with most units,
    then most revenue from the customer, then the smaller text.
    """
    bought = sales.groupBy("customer_id", F.substring("stockcode", 1, prefix_len).alias("category")).agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("rev"), F.max("invoicedate").alias("last")
    )
    liked = F.min(F.struct((-F.col("units")).alias("units"), (-F.col("rev")).alias("rev"), "category"))
    lapsed = (
        bought.groupBy("customer_id")
        .agg(F.max("last").alias("last"), F.sum("rev").alias("value"), liked["category"].alias("category"))
        .withColumn("days_inactive", whole_days(F.col("last"), snapshot_time(sales, 0)))
        .where(F.col("days_inactive").between(since, until))
    )
    return lapsed.join(best_sellers(sales, prefix_len, k), "category").select(
        "customer_id",
        F.col("last").cast("date").alias("last_purchase_date"),
        "days_inactive",
        F.col("value").cast(MONEY_SUM).alias("lifetime_value"),
        F.col("category").alias("favourite_category"),
        "highlights",
    )


ARMS = ("Discount voucher", "Free shipping")


def winback_experiment(customers: DataFrame, seed: int = 42, arms: tuple[str, str] = ARMS) -> DataFrame:
    """Assigns each customer to one of two offers at random, with equal numbers and like values in both.

    Takes unique ``customer_id`` and ``lifetime_value``. Customers are paired by falling value, ties by id, and
    a coin decides per pair who gets which offer. The coin depends on ``seed`` and the pair's number alone, so
    reruns give the same arms however the table is stored.
    """
    order = [F.desc("lifetime_value"), F.asc("customer_id")]
    placed = with_position(customers.select("customer_id", "lifetime_value"), order, "place")
    second = F.col("place") % 2 == 0
    pair = F.ceil(F.col("place") / 2).cast("string")
    coin = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), pair), 256), 1, 1) < "8"
    return placed.select("customer_id", "lifetime_value", F.when(coin != second, arms[0]).otherwise(arms[1]).alias("arm"))


WINBACK_MAILING_SQL = """
WITH snap AS (SELECT max(invoicedate) AS latest FROM retail_sales),
c AS (SELECT customer_id, max(invoicedate) AS last, sum(revenue) AS value FROM retail_sales GROUP BY customer_id),
lapsed AS (SELECT c.*, CAST(floor(epoch(latest - last) / 86400) AS INTEGER) AS days FROM c, snap),
liked AS (
  SELECT customer_id, left(stockcode, 2) AS category FROM retail_sales GROUP BY customer_id, left(stockcode, 2)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, sum(revenue) DESC, left(stockcode, 2)) = 1
), best AS (
  SELECT stockcode, left(stockcode, 2) AS category, sum(revenue) AS rev FROM retail_sales GROUP BY stockcode
  QUALIFY row_number() OVER (PARTITION BY left(stockcode, 2) ORDER BY sum(revenue) DESC, stockcode) <= 3
), shown AS (SELECT category, list(stockcode ORDER BY rev DESC, stockcode) AS highlights FROM best GROUP BY category)
SELECT customer_id, CAST(last AS DATE) AS last_purchase_date, days AS days_inactive, CAST(value AS DECIMAL(38,2)) AS lifetime_value,
       category AS favourite_category, highlights
FROM lapsed JOIN liked USING (customer_id) JOIN shown USING (category) WHERE days BETWEEN 90 AND 180
"""
