"""Country markets: performance, share, growth and best sellers.

Country is a low-cardinality key with one dominant value (the home market
holds most lines).  Grouping by it is safe because Spark combines partial
sums map-side before the shuffle; windows run only on the grouped result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import rounded_ratio, safe_ratio
from tillroll.functions.money import sql_rounded_ratio as R
from tillroll.schema import MONEY_SUM


def country_performance(sales: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` countries with most revenue: customers, orders, units, share,
    revenue per customer and order value."""
    g = sales.groupBy("country_clean").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("invoice").alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("revenue").alias("rev"),
    )
    total = sales.agg(F.sum("revenue")).scalar()
    top = g.orderBy(F.col("rev").desc(), F.col("country_clean").asc_nulls_last()).limit(n)
    return top.select(
        "country_clean",
        F.col("customers").alias("customer_count"),
        F.col("orders").alias("total_orders"),
        F.col("units").alias("units_sold"),
        F.col("rev").cast(MONEY_SUM).alias("total_revenue"),
        rounded_ratio(F.col("rev"), total, 2, times=100, den_scale=2, precision=9).alias("revenue_share_pct"),
        rounded_ratio(F.col("rev"), F.col("customers"), 2).alias("revenue_per_customer"),
        rounded_ratio(F.col("rev"), F.col("orders"), 2).alias("avg_order_value"),
    ).orderBy(F.col("total_revenue").desc(), F.col("country_clean").asc_nulls_last())


def country_share(sales: DataFrame, n: int = 12, home: str = "United Kingdom") -> DataFrame:
    """Top ``n`` countries with share of all revenue, a home flag and the home share."""
    g = sales.groupBy("country_clean").agg(F.sum("revenue").alias("rev"))
    totals = sales.agg(
        F.struct(
            F.sum("revenue").alias("all"),
            F.coalesce(F.sum(F.when(F.col("country_clean") == home, F.col("revenue"))), F.lit(0)).alias("home"),
        )
    ).scalar()
    top = g.orderBy(F.col("rev").desc(), F.col("country_clean").asc_nulls_last()).limit(n)
    return top.select(
        "country_clean",
        F.col("rev").cast(MONEY_SUM).alias("revenue"),
        (F.lit(100.0) * F.col("rev").cast("double") / totals["all"].cast("double")).alias("share_pct"),
        F.coalesce(F.col("country_clean") == home, F.lit(False)).alias("is_home"),
        F.coalesce(F.lit(100.0) * totals["home"].cast("double") / totals["all"].cast("double"), F.lit(0.0)).alias(
            "home_share_pct"
        ),
    ).orderBy(F.col("revenue").desc(), F.col("country_clean").asc_nulls_last())


def country_yoy_growth(sales: DataFrame, base: int = 2010, target: int = 2011) -> DataFrame:
    """Revenue growth per country from ``base`` to ``target`` year, for
    countries with lines in both years."""
    y = F.col("year")
    g = sales.where(y.isin(base, target)).groupBy("country_clean").agg(
        F.sum(F.when(y == base, F.col("revenue"))).alias("b"),
        F.sum(F.when(y == target, F.col("revenue"))).alias("t"),
        F.count_if(y == base).alias("nb"),
        F.count_if(y == target).alias("nt"),
    )
    both = g.where((F.col("nb") > 0) & (F.col("nt") > 0))
    return both.select(
        "country_clean",
        F.col("b").cast(MONEY_SUM).alias(f"revenue_{base}"),
        F.col("t").cast(MONEY_SUM).alias(f"revenue_{target}"),
        rounded_ratio(F.col("t") - F.col("b"), F.col("b"), 1, times=100, den_scale=2, precision=12).alias("yoy_growth_pct"),
    ).orderBy(F.col("yoy_growth_pct").desc_nulls_last(), F.col("country_clean").asc_nulls_last())


def top_product_per_country(sales: DataFrame) -> DataFrame:
    """The best-selling description by revenue in each country.

    The per-country ranking runs on (country, description) totals and keeps
    one row per country, which Spark plans as a group limit.
    """
    g = sales.groupBy("country_clean", "description").agg(
        F.sum("revenue").alias("rev"), F.sum("quantity").cast("long").alias("units")
    )
    w = Window.partitionBy("country_clean").orderBy(F.col("rev").desc(), F.col("description").asc_nulls_last())
    best = g.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return best.select(
        "country_clean",
        F.col("description").alias("top_product"),
        F.round(F.col("rev"), 2).cast(MONEY_SUM).alias("product_revenue"),
        F.col("units").alias("units_sold"),
    ).orderBy(F.col("product_revenue").desc(), F.col("country_clean").asc_nulls_last())


# ---------------------------------------------------------------- DuckDB SQL twins
COUNTRY_PERFORMANCE_SQL = f"""
WITH g AS (SELECT country_clean, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice) AS orders,
                  sum(quantity) AS units, sum(revenue) AS rev FROM retail_sales GROUP BY country_clean),
t AS (SELECT *, (SELECT sum(revenue) FROM retail_sales) AS all_rev FROM g
      ORDER BY rev DESC, country_clean ASC NULLS LAST LIMIT 15)
SELECT country_clean, CAST(customers AS BIGINT) AS customer_count, CAST(orders AS BIGINT) AS total_orders,
       CAST(units AS BIGINT) AS units_sold, CAST(rev AS DECIMAL(38,2)) AS total_revenue,
       {R('rev', 'all_rev', 2, times=100, den_scale=2, precision=9)} AS revenue_share_pct,
       {R('rev', 'customers', 2)} AS revenue_per_customer,
       {R('rev', 'orders', 2)} AS avg_order_value
FROM t ORDER BY total_revenue DESC, country_clean
"""

COUNTRY_SHARE_SQL = """
WITH g AS (SELECT country_clean, sum(revenue) AS rev FROM retail_sales GROUP BY country_clean),
a AS (SELECT sum(revenue) AS all_rev, coalesce(sum(CASE WHEN country_clean = 'United Kingdom' THEN revenue END), 0) AS home FROM retail_sales)
SELECT country_clean, CAST(rev AS DECIMAL(38,2)) AS revenue,
       100.0 * CAST(rev AS DOUBLE) / CAST(all_rev AS DOUBLE) AS share_pct,
       coalesce(country_clean = 'United Kingdom', false) AS is_home,
       coalesce(100.0 * CAST(home AS DOUBLE) / CAST(all_rev AS DOUBLE), 0.0) AS home_share_pct
FROM g, a ORDER BY rev DESC, country_clean ASC NULLS LAST LIMIT 12
"""

COUNTRY_YOY_GROWTH_SQL = f"""
WITH g AS (SELECT country_clean, sum(CASE WHEN year = 2010 THEN revenue END) AS b, sum(CASE WHEN year = 2011 THEN revenue END) AS t,
                  count_if(year = 2010) AS nb, count_if(year = 2011) AS nt
           FROM retail_sales WHERE year IN (2010, 2011) GROUP BY country_clean)
SELECT country_clean, CAST(b AS DECIMAL(38,2)) AS revenue_2010, CAST(t AS DECIMAL(38,2)) AS revenue_2011,
       {R('t - b', 'b', 1, times=100, den_scale=2, precision=12)} AS yoy_growth_pct
FROM g WHERE nb > 0 AND nt > 0
ORDER BY yoy_growth_pct DESC NULLS LAST, country_clean
"""

TOP_PRODUCT_PER_COUNTRY_SQL = """
WITH g AS (SELECT country_clean, description, sum(revenue) AS rev, sum(quantity) AS units
           FROM retail_sales GROUP BY country_clean, description),
r AS (SELECT *, row_number() OVER (PARTITION BY country_clean ORDER BY rev DESC, description ASC NULLS LAST) AS rn FROM g)
SELECT country_clean, description AS top_product, CAST(round(rev, 2) AS DECIMAL(38,2)) AS product_revenue,
       CAST(units AS BIGINT) AS units_sold
FROM r WHERE rn = 1 ORDER BY product_revenue DESC, country_clean
"""
