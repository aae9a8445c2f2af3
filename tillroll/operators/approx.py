"""Approximate counterparts of the exact distinct counts and quantiles.

Exact distinct counts shuffle every distinct key; HyperLogLog++ sketches
(``approx_count_distinct``) are merged map-side in fixed-size buffers, and
``percentile_approx`` keeps a bounded summary per partition.  Money stays
exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import MONEY_SUM

# Relative standard deviation of the HyperLogLog++ sketches: 0.01 for the few
# monthly groups; 0.02 (a quarter of the buffer) for the many product groups,
# where two standard errors stay under 5%.
RSD = 0.01
PRODUCT_RSD = 0.02
# percentile_approx accuracy: rank error at most n / ACCURACY.
ACCURACY = 100_000


def approx_monthly_active_customers(sales: DataFrame, rsd: float = RSD) -> DataFrame:
    """Estimated distinct customers and orders per month, exact revenue."""
    return (
        sales.groupBy("year", "month")
        .agg(
            F.approx_count_distinct("customer_id", rsd).alias("customers_est"),
            F.approx_count_distinct("invoice", rsd).alias("orders_est"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        )
        .orderBy("year", "month")
    )


def approx_product_reach(sales: DataFrame, rsd: float = PRODUCT_RSD) -> DataFrame:
    """Estimated distinct buyers and orders per stock code, exact units and revenue."""
    return sales.groupBy("stockcode").agg(
        F.approx_count_distinct("customer_id", rsd).alias("buyers_est"),
        F.approx_count_distinct("invoice", rsd).alias("orders_est"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )


def approx_customer_quantiles(
    cust: DataFrame, probabilities: Sequence[float] = (0.2, 0.4, 0.6, 0.8, 0.995), accuracy: int = ACCURACY
) -> DataFrame:
    """Approximate quantiles of revenue, orders and recency, one row per p."""
    ps = [float(p) for p in probabilities]
    q = cust.agg(
        F.percentile_approx(F.col("total_revenue").cast("double"), ps, accuracy).alias("r"),
        F.percentile_approx(F.col("total_orders").cast("double"), ps, accuracy).alias("o"),
        F.percentile_approx(F.col("recency_days").cast("double"), ps, accuracy).alias("d"),
    )
    rows = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("r"), F.col("o"), F.col("d"))
    return q.select(F.inline(rows)).select(
        F.col("p").alias("p"),
        F.col("r").alias("revenue_q"),
        F.col("o").alias("orders_q"),
        F.col("d").alias("recency_q"),
    ).orderBy("p")
