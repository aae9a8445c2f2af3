"""Dashboard and planning figures: the KPI cube and the trading-window uplift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import rounded_ratio, safe_ratio
from tillroll.functions.money import sql_rounded_ratio as R
from tillroll.schema import MONEY_SUM

SLICERS = ["year", "quarter", "country_clean"]


def kpi_cube(sales: DataFrame) -> DataFrame:
    """Revenue, orders, customers and order value for every combination of
    year, quarter and country, each either a value or rolled up.

    Lines are first reduced to one row per (slicers, invoice, customer), a
    partial aggregate that shrinks the data about twentyfold before the
    eight grouping sets are expanded.  Distinct counts are taken within each
    cell, never summed from finer cells.
    """
    orders = sales.groupBy(*SLICERS, "invoice", "customer_id").agg(F.sum("revenue").alias("rev"))
    cube = orders.cube(*SLICERS).agg(
        F.sum("rev").alias("rev"),
        F.countDistinct("invoice").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        *[F.grouping(c).alias(f"all_{c}") for c in SLICERS],
    )
    return cube.select(
        *SLICERS,
        F.col("all_year").cast("boolean").alias("all_year"),
        F.col("all_quarter").cast("boolean").alias("all_quarter"),
        F.col("all_country_clean").cast("boolean").alias("all_country"),
        F.col("rev").cast(MONEY_SUM).alias("revenue"),
        "orders",
        "customers",
        rounded_ratio(F.col("rev"), F.col("orders"), 2).alias("aov"),
    )


def peak_window_uplift(sales: DataFrame, day: int = 3, start_hour: int = 10, end_hour: int = 14) -> DataFrame:
    """Order value inside a weekday trading window against the whole weekday.

    An invoice straddling the window counts in it only for its lines inside.
    """
    on_day = F.col("day_of_week") == day
    inside = on_day & (F.col("hour") >= start_hour) & (F.col("hour") < end_hour)
    g = sales.where(on_day).agg(
        F.countDistinct(F.when(inside, F.col("invoice"))).alias("window_orders"),
        F.coalesce(F.sum(F.when(inside, F.col("revenue"))), F.lit(0)).cast(MONEY_SUM).alias("window_revenue"),
        F.countDistinct("invoice").alias("day_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("day_revenue"),
    )
    w_aov = safe_ratio(F.col("window_revenue"), F.col("window_orders"))
    d_aov = safe_ratio(F.col("day_revenue"), F.col("day_orders"))
    return g.select(
        "window_orders",
        "window_revenue",
        "day_orders",
        "day_revenue",
        w_aov.alias("window_aov"),
        d_aov.alias("day_aov"),
        (F.lit(100.0) * (F.try_divide(w_aov, d_aov) - F.lit(1.0))).alias("uplift_pct"),
    )


KPI_CUBE_SQL = f"""
WITH o AS (SELECT year, quarter, country_clean, invoice, customer_id, sum(revenue) AS rev
           FROM retail_sales GROUP BY ALL)
SELECT year, quarter, country_clean, grouping(year) = 1 AS all_year, grouping(quarter) = 1 AS all_quarter,
       grouping(country_clean) = 1 AS all_country, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue,
       CAST(count(DISTINCT invoice) AS BIGINT) AS orders, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       {R('sum(rev)', 'count(DISTINCT invoice)', 2)} AS aov
FROM o GROUP BY CUBE (year, quarter, country_clean)
"""

PEAK_WINDOW_UPLIFT_SQL = """
WITH g AS (
  SELECT CAST(count(DISTINCT CASE WHEN hour >= 10 AND hour < 14 THEN invoice END) AS BIGINT) AS window_orders,
         CAST(coalesce(sum(CASE WHEN hour >= 10 AND hour < 14 THEN revenue END), 0) AS DECIMAL(38,2)) AS window_revenue,
         CAST(count(DISTINCT invoice) AS BIGINT) AS day_orders,
         CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS day_revenue
  FROM retail_sales WHERE day_of_week = 3)
SELECT *, CASE WHEN window_orders = 0 THEN NULL ELSE CAST(window_revenue AS DOUBLE) / CAST(window_orders AS DOUBLE) END AS window_aov,
       CASE WHEN day_orders = 0 THEN NULL ELSE CAST(day_revenue AS DOUBLE) / CAST(day_orders AS DOUBLE) END AS day_aov,
       100.0 * ((CAST(window_revenue AS DOUBLE) / CAST(window_orders AS DOUBLE)) / (CAST(day_revenue AS DOUBLE) / CAST(day_orders AS DOUBLE)) - 1.0) AS uplift_pct
FROM g
"""
