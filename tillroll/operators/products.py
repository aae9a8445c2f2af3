"""Product rankings, basket sizes, slow movers and stock planning.

A product is a (stockcode, description) pair unless stated otherwise.  The
product table can be large, so ranks over it never use an unpartitioned
window: top-k reports use ``orderBy().limit()`` (a per-partition top-k and a
small merge) and ranks are taken over the k rows kept.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import seconds_between
from tillroll.functions.money import rounded_ratio
from tillroll.functions.money import sql_rounded_ratio as R
from tillroll.schema import MONEY_SUM
from tillroll.session import checkpoint_root

PRODUCT = ["stockcode", "description"]


def _by_product():
    return [F.col("stockcode").asc_nulls_last(), F.col("description").asc_nulls_last()]


def product_totals(sales: DataFrame) -> DataFrame:
    """Per (stockcode, description): orders, units, revenue and price sums."""
    return sales.groupBy(*PRODUCT).agg(
        F.countDistinct("invoice").alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("revenue").alias("rev"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
    )


def _mean_price():
    return rounded_ratio(F.col("price_sum"), F.col("price_n"), 2, num_scale=3)


def top_products_by_revenue(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most revenue, with orders, units, mean price,
    share of all revenue and revenue rank."""
    total = sales.agg(F.sum("revenue")).scalar()
    top = product_totals(sales).orderBy(F.col("rev").desc(), *_by_product()).limit(n)
    return top.select(
        *PRODUCT,
        F.col("orders").alias("order_count"),
        F.col("units").alias("units_sold"),
        F.col("rev").cast(MONEY_SUM).alias("total_revenue"),
        _mean_price().alias("avg_unit_price"),
        rounded_ratio(F.col("rev"), total, 2, times=100, den_scale=2, precision=9).alias("revenue_share_pct"),
        F.rank().over(Window.orderBy(F.col("rev").desc())).alias("revenue_rank"),
    ).orderBy(F.col("total_revenue").desc(), *_by_product())


def top_products_by_volume(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most units, their volume rank and their revenue
    rank among all products (1 + products with strictly more revenue).

    The revenue rank compares every product with the ``n`` kept ones only, a
    broadcast of ``n`` rows, so it stays linear in the product count. Products are
    totalled once and kept in a checkpoint, which both steps read.
    """
    checkpoint_root(sales.sparkSession)
    products = product_totals(sales).checkpoint()
    top = products.orderBy(F.col("units").desc(), *_by_product()).limit(n).withColumn(
        "_k", F.monotonically_increasing_id()
    )
    above = (
        products.select(F.col("rev").alias("_other"))
        .join(F.broadcast(top.select("_k", "rev")), F.col("_other") > F.col("rev"))
        .groupBy("_k")
        .agg(F.count(F.lit(1)).alias("_above"))
    )
    ranked = top.join(above, "_k", "left")
    return ranked.select(
        *PRODUCT,
        F.col("units").alias("units_sold"),
        F.col("orders").alias("order_count"),
        _mean_price().alias("avg_unit_price"),
        F.col("rev").cast(MONEY_SUM).alias("total_revenue"),
        F.rank().over(Window.orderBy(F.col("units").desc())).alias("volume_rank"),
        (F.coalesce(F.col("_above"), F.lit(0)) + 1).cast("int").alias("revenue_rank"),
    ).orderBy(F.col("units_sold").desc(), *_by_product())


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Orders grouped by their number of distinct stock codes."""
    orders = sales.groupBy("invoice").agg(
        F.countDistinct("stockcode").alias("unique_skus"),
        F.sum("revenue").alias("rev"),
        F.sum("quantity").alias("units"),
    )
    g = orders.groupBy("unique_skus").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rev").alias("rev"), F.sum("units").alias("units")
    ).withColumn("all", F.sum("n").over(Window.partitionBy()))
    return g.select(
        "unique_skus",
        F.col("n").alias("order_count"),
        rounded_ratio(F.col("n"), F.col("all"), 2, num_scale=0, times=100, precision=9).alias("pct_of_orders"),
        rounded_ratio(F.col("rev"), F.col("n"), 2).alias("avg_order_value"),
        rounded_ratio(F.col("units"), F.col("n"), 1, num_scale=0).alias("avg_total_units"),
    ).orderBy("unique_skus")


def top_products_per_category(sales: DataFrame, prefix_len: int = 2, k: int = 3, n: int = 30) -> DataFrame:
    """Top ``k`` products by dense revenue rank within each stock-code prefix,
    then the ``n`` largest of those overall."""
    g = sales.withColumn("category_prefix", F.substring("stockcode", 1, prefix_len)).groupBy(
        "category_prefix", *PRODUCT
    ).agg(F.sum("revenue").alias("rev"), F.sum("quantity").cast("long").alias("units"))
    w = Window.partitionBy("category_prefix").orderBy(F.col("rev").desc())
    kept = g.withColumn("rank_in_category", F.dense_rank().over(w)).where(F.col("rank_in_category") <= k)
    order = [F.col("rev").desc(), F.col("category_prefix").asc_nulls_last(), *_by_product()]
    top = kept.orderBy(*order).limit(n)
    return top.select(
        "category_prefix",
        *PRODUCT,
        F.round(F.col("rev"), 2).cast(MONEY_SUM).alias("product_revenue"),
        F.col("units").alias("units_sold"),
        F.col("rank_in_category").cast("int"),
        "rev",
    ).orderBy(*order).drop("rev")


def _no_repeat_products(sales: DataFrame) -> DataFrame:
    """Products whose stock code no customer bought on two different invoices.

    Hardly two lines share code, customer and invoice, so counting while scanning would hold
    most lines of a scan task in memory. They are dealt out first, into tasks of bounded size,
    and only lines of codes without a repeat buyer are counted per product. A repeat buyer's
    first and last invoice numbers differ, which needs no list of distinct invoices.
    """
    repeat_codes = (
        sales.where(F.col("invoice").isNotNull())
        .select("stockcode", "customer_id", "invoice")
        .repartition("stockcode", "customer_id")
        .groupBy("stockcode", "customer_id")
        .agg(F.min("invoice").alias("first"), F.max("invoice").alias("last"))
        .where(F.col("first") < F.col("last"))
        .select("stockcode")
        .distinct()
    )
    lines = sales.select(*PRODUCT, "customer_id", "invoice", "quantity", "revenue").join(repeat_codes, "stockcode", "left_anti")
    return lines.repartition(*PRODUCT, "customer_id", "invoice").groupBy(*PRODUCT).agg(
        F.countDistinct("customer_id").alias("buyers"),
        F.countDistinct("invoice").alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("revenue").alias("rev"),
    )


def zero_repeat_skus(sales: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` lowest-revenue products with no repeat buyer of their code."""
    low = _no_repeat_products(sales).orderBy(F.col("rev").asc(), *_by_product()).limit(n)
    return low.select(
        *PRODUCT,
        F.col("buyers").alias("unique_buyers"),
        F.lit(0).cast("long").alias("repeat_buyers"),
        F.col("orders").alias("order_count"),
        F.col("units").alias("total_units"),
        F.col("rev").cast(MONEY_SUM).alias("total_revenue"),
    ).orderBy(F.col("total_revenue").asc(), *_by_product())


def sku_sunset(sales: DataFrame, max_units: int = 5, max_revenue: float = 100) -> DataFrame:
    """Every product with no repeat buyer, under ``max_units`` units and under
    ``max_revenue`` revenue: candidates to discontinue."""
    cap = F.lit(Decimal(str(max_revenue)))
    keep = _no_repeat_products(sales).where((F.col("units") < max_units) & (F.col("rev") < cap))
    return keep.select(
        *PRODUCT,
        F.col("buyers").alias("unique_buyers"),
        F.col("orders").alias("order_count"),
        F.col("units").alias("total_units"),
        F.col("rev").cast(MONEY_SUM).alias("total_revenue"),
    ).orderBy(F.col("total_revenue").asc(), *_by_product())


def revenue_concentration(sales: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` highest-revenue products with share of products and the
    running sum of their (rounded) revenue shares."""
    products = sales.groupBy(*PRODUCT).agg(F.sum("revenue").alias("rev"))
    totals = products.agg(F.struct(F.count(F.lit(1)).alias("skus"), F.sum("rev").alias("all"))).scalar()
    order = [F.col("rev").desc(), *_by_product()]
    top = products.orderBy(*order).limit(n).withColumn("revenue_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    share = rounded_ratio(F.col("rev"), totals["all"], 3, times=100, den_scale=2, precision=9)
    top = top.withColumn("revenue_share_pct", share)
    running = F.sum("revenue_share_pct").over(Window.orderBy("revenue_rank").rowsBetween(Window.unboundedPreceding, 0))
    return top.select(
        "revenue_rank",
        totals["skus"].alias("total_skus"),
        rounded_ratio(F.col("revenue_rank"), totals["skus"], 1, num_scale=0, times=100, precision=9).alias("pct_of_skus"),
        *PRODUCT,
        F.col("rev").cast(MONEY_SUM).alias("sku_revenue"),
        "revenue_share_pct",
        F.round(running, 1).cast("decimal(9,1)").alias("cumulative_revenue_pct"),
    ).orderBy("revenue_rank")


def top_descriptions(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue product names (description alone)."""
    total = sales.agg(F.sum("revenue")).scalar()
    g = sales.where(F.col("description").isNotNull()).groupBy("description").agg(
        F.sum("revenue").alias("rev"), F.sum("quantity").cast("long").alias("units"), F.countDistinct("order_id").alias("orders")
    )
    order = [F.col("rev").desc(), F.col("description").asc()]
    top = g.orderBy(*order).limit(n)
    kept = F.sum("rev").over(Window.partitionBy())
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "description",
        F.col("rev").cast(MONEY_SUM).alias("revenue"),
        "units",
        "orders",
        (F.lit(100.0) * F.col("rev").cast("double") / total.cast("double")).alias("revenue_share_pct"),
        (F.lit(100.0) * kept.cast("double") / total.cast("double")).alias("top_share_pct"),
    ).orderBy("rank")


def safety_stock(sales: DataFrame, n: int = 10, weeks: int = 3) -> DataFrame:
    """Safety stock of ``weeks`` x mean weekly units for the ``n`` top-revenue codes.

    Weekly demand divides by the span of the whole table in weeks (days with
    fractions, plus one), the same for every product.
    """
    span = sales.agg(
        (seconds_between(F.min("invoicedate"), F.max("invoicedate")).cast("double") / 86400.0 + 1.0)
        / 7.0
    ).scalar()
    g = sales.groupBy("stockcode").agg(F.sum("revenue").alias("rev"), F.sum("quantity").cast("long").alias("units"))
    order = [F.col("rev").desc(), F.col("stockcode").asc_nulls_last()]
    top = g.orderBy(*order).limit(n)
    weekly = F.col("units").cast("double") / span
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "stockcode",
        F.col("rev").cast(MONEY_SUM).alias("revenue"),
        "units",
        span.alias("span_weeks"),
        weekly.alias("mean_weekly_units"),
        (F.lit(float(weeks)) * weekly).alias("safety_stock_units"),
    ).orderBy("rank")


def monthly_product_trend(sales: DataFrame) -> DataFrame:
    """Per product and calendar month with sales: revenue, units and orders,
    and the change against the product's previous calendar month (null when
    the product sold nothing that month).

    Lines are aggregated to one row per product and month before the window,
    so a window partition holds at most one row per month of the calendar,
    however many lines a product has.
    """
    g = sales.groupBy(*PRODUCT, "year", "month").agg(
        F.sum("revenue").alias("rev"),
        F.sum("quantity").cast("long").alias("units"),
        F.countDistinct("invoice").alias("orders"),
    )
    index = F.col("year") * 12 + F.col("month")
    earlier = F.lag(F.struct(index.alias("i"), F.col("rev").alias("r"))).over(
        Window.partitionBy(*PRODUCT).orderBy("year", "month")
    )
    g = g.withColumn("_prev", earlier)
    prev = F.when(F.col("_prev.i") == index - 1, F.col("_prev.r"))
    return g.select(
        *PRODUCT,
        "year",
        "month",
        F.col("rev").cast(MONEY_SUM).alias("revenue"),
        "units",
        "orders",
        prev.cast(MONEY_SUM).alias("prev_month_revenue"),
        (F.col("rev") - prev).cast(MONEY_SUM).alias("mom_change"),
        rounded_ratio(F.col("rev") - prev, prev, 1, den_scale=2, times=100, precision=12).alias("mom_pct_change"),
    ).orderBy(*_by_product(), "year", "month")


# ---------------------------------------------------------------- DuckDB SQL twins
_SQL_PRODUCTS = """
  SELECT stockcode, description, count(DISTINCT invoice) AS orders, sum(quantity) AS units, sum(revenue) AS rev,
         sum(price) AS price_sum, count(price) AS price_n
  FROM retail_sales GROUP BY stockcode, description
"""
_SQL_BY_PRODUCT = "stockcode ASC NULLS LAST, description ASC NULLS LAST"

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH t AS (SELECT * FROM ({_SQL_PRODUCTS}) p ORDER BY rev DESC, {_SQL_BY_PRODUCT} LIMIT 10)
SELECT stockcode, description, CAST(orders AS BIGINT) AS order_count, CAST(units AS BIGINT) AS units_sold,
       CAST(rev AS DECIMAL(38,2)) AS total_revenue, {R('price_sum', 'price_n', 2, num_scale=3)} AS avg_unit_price,
       {R('rev', '(SELECT sum(revenue) FROM retail_sales)', 2, times=100, den_scale=2, precision=9)} AS revenue_share_pct,
       CAST(rank() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_rank
FROM t ORDER BY total_revenue DESC, {_SQL_BY_PRODUCT}
"""

TOP_PRODUCTS_BY_VOLUME_SQL = f"""
WITH p AS ({_SQL_PRODUCTS}),
t AS (SELECT * FROM p ORDER BY units DESC, {_SQL_BY_PRODUCT} LIMIT 10)
SELECT stockcode, description, CAST(units AS BIGINT) AS units_sold, CAST(orders AS BIGINT) AS order_count,
       {R('price_sum', 'price_n', 2, num_scale=3)} AS avg_unit_price, CAST(rev AS DECIMAL(38,2)) AS total_revenue,
       CAST(rank() OVER (ORDER BY units DESC) AS INTEGER) AS volume_rank,
       CAST(1 + (SELECT count(*) FROM p o WHERE o.rev > t.rev) AS INTEGER) AS revenue_rank
FROM t ORDER BY units_sold DESC, {_SQL_BY_PRODUCT}
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH o AS (SELECT invoice, count(DISTINCT stockcode) AS unique_skus, sum(revenue) AS rev, sum(quantity) AS units
           FROM retail_sales GROUP BY invoice),
g AS (SELECT unique_skus, count(*) AS n, sum(rev) AS rev, sum(units) AS units FROM o GROUP BY unique_skus),
a AS (SELECT *, sum(n) OVER () AS all_n FROM g)
SELECT CAST(unique_skus AS BIGINT) AS unique_skus, CAST(n AS BIGINT) AS order_count,
       {R('n', 'all_n', 2, num_scale=0, times=100, precision=9)} AS pct_of_orders,
       {R('rev', 'n', 2)} AS avg_order_value,
       {R('units', 'n', 1, num_scale=0)} AS avg_total_units
FROM a ORDER BY unique_skus
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH g AS (SELECT substring(stockcode, 1, 2) AS category_prefix, stockcode, description, sum(revenue) AS rev, sum(quantity) AS units
           FROM retail_sales GROUP BY 1, 2, 3),
r AS (SELECT *, dense_rank() OVER (PARTITION BY category_prefix ORDER BY rev DESC) AS rk FROM g)
SELECT category_prefix, stockcode, description, CAST(round(rev, 2) AS DECIMAL(38,2)) AS product_revenue,
       CAST(units AS BIGINT) AS units_sold, CAST(rk AS INTEGER) AS rank_in_category
FROM r WHERE rk <= 3
ORDER BY rev DESC, category_prefix ASC NULLS LAST, stockcode ASC NULLS LAST, description ASC NULLS LAST LIMIT 30
"""

_SQL_NO_REPEAT = """
  SELECT p.* FROM (
    SELECT stockcode, description, count(DISTINCT customer_id) AS buyers, count(DISTINCT invoice) AS orders,
           sum(quantity) AS units, sum(revenue) AS rev
    FROM retail_sales GROUP BY stockcode, description) p
  WHERE p.stockcode NOT IN (
    SELECT stockcode FROM retail_sales WHERE stockcode IS NOT NULL GROUP BY stockcode, customer_id
    HAVING count(DISTINCT invoice) >= 2)
"""

ZERO_REPEAT_SKUS_SQL = f"""
SELECT stockcode, description, CAST(buyers AS BIGINT) AS unique_buyers, CAST(0 AS BIGINT) AS repeat_buyers,
       CAST(orders AS BIGINT) AS order_count, CAST(units AS BIGINT) AS total_units, CAST(rev AS DECIMAL(38,2)) AS total_revenue
FROM ({_SQL_NO_REPEAT}) q ORDER BY rev ASC, {_SQL_BY_PRODUCT} LIMIT 20
"""

SKU_SUNSET_SQL = f"""
SELECT stockcode, description, CAST(buyers AS BIGINT) AS unique_buyers, CAST(orders AS BIGINT) AS order_count,
       CAST(units AS BIGINT) AS total_units, CAST(rev AS DECIMAL(38,2)) AS total_revenue
FROM ({_SQL_NO_REPEAT}) q WHERE units < 5 AND rev < 100 ORDER BY rev ASC, {_SQL_BY_PRODUCT}
"""

REVENUE_CONCENTRATION_SQL = f"""
WITH p AS (SELECT stockcode, description, sum(revenue) AS rev FROM retail_sales GROUP BY stockcode, description),
a AS (SELECT count(*) AS skus, sum(rev) AS all_rev FROM p),
t AS (SELECT p.*, a.skus, a.all_rev, row_number() OVER (ORDER BY rev DESC, {_SQL_BY_PRODUCT}) AS rk FROM p, a),
s AS (SELECT *, {R('rev', 'all_rev', 3, times=100, den_scale=2, precision=9)} AS share FROM t WHERE rk <= 50)
SELECT CAST(rk AS INTEGER) AS revenue_rank, CAST(skus AS BIGINT) AS total_skus,
       {R('rk', 'skus', 1, num_scale=0, times=100, precision=9)} AS pct_of_skus,
       stockcode, description, CAST(rev AS DECIMAL(38,2)) AS sku_revenue, share AS revenue_share_pct,
       CAST(round(sum(share) OVER (ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1) AS DECIMAL(9,1)) AS cumulative_revenue_pct
FROM s ORDER BY rk
"""

TOP_DESCRIPTIONS_SQL = """
WITH g AS (SELECT description, sum(revenue) AS rev, sum(quantity) AS units, count(DISTINCT order_id) AS orders
           FROM retail_sales WHERE description IS NOT NULL GROUP BY description
           ORDER BY rev DESC, description ASC LIMIT 10),
a AS (SELECT sum(revenue) AS all_rev FROM retail_sales)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, description) AS INTEGER) AS rank, description,
       CAST(rev AS DECIMAL(38,2)) AS revenue, CAST(units AS BIGINT) AS units, CAST(orders AS BIGINT) AS orders,
       100.0 * CAST(rev AS DOUBLE) / CAST(all_rev AS DOUBLE) AS revenue_share_pct,
       100.0 * CAST(sum(rev) OVER () AS DOUBLE) / CAST(all_rev AS DOUBLE) AS top_share_pct
FROM g, a ORDER BY rank
"""

SAFETY_STOCK_SQL = """
WITH s AS (SELECT ((epoch(max(invoicedate)) - epoch(min(invoicedate))) / 86400.0 + 1.0) / 7.0 AS span FROM retail_sales),
g AS (SELECT stockcode, sum(revenue) AS rev, sum(quantity) AS units FROM retail_sales GROUP BY stockcode
      ORDER BY rev DESC, stockcode ASC NULLS LAST LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, stockcode ASC NULLS LAST) AS INTEGER) AS rank, stockcode,
       CAST(rev AS DECIMAL(38,2)) AS revenue, CAST(units AS BIGINT) AS units, span AS span_weeks,
       CAST(units AS DOUBLE) / span AS mean_weekly_units, 3.0 * (CAST(units AS DOUBLE) / span) AS safety_stock_units
FROM g, s ORDER BY rank
"""

MONTHLY_PRODUCT_TREND_SQL = f"""
WITH g AS (SELECT stockcode, description, year, month, sum(revenue) AS rev, sum(quantity) AS units,
                  count(DISTINCT invoice) AS orders
           FROM retail_sales GROUP BY stockcode, description, year, month),
l AS (SELECT *, lag(year * 12 + month) OVER w AS prev_i, lag(rev) OVER w AS prev_r FROM g
      WINDOW w AS (PARTITION BY stockcode, description ORDER BY year, month)),
p AS (SELECT *, CASE WHEN prev_i = year * 12 + month - 1 THEN prev_r END AS prev FROM l)
SELECT stockcode, description, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(rev AS DECIMAL(38,2)) AS revenue, CAST(units AS BIGINT) AS units, CAST(orders AS BIGINT) AS orders,
       CAST(prev AS DECIMAL(38,2)) AS prev_month_revenue, CAST(rev - prev AS DECIMAL(38,2)) AS mom_change,
       {R('rev - prev', 'prev', 1, den_scale=2, times=100, precision=12)} AS mom_pct_change
FROM p ORDER BY {_SQL_BY_PRODUCT}, year, month
"""
