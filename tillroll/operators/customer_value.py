"""Customer value reports: Pareto tiles, top customers, churn, win-back,
purchase frequency and NTILE-based RFM profiles.

Several reports work at the grain of (customer, country) pairs, because a
customer can buy from two countries.  Pair totals are aggregated through the
order level first, so one account holding a large share of all lines is
combined map-side.  NTILE scores over all pairs use exact distributed
positions instead of an unpartitioned window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import whole_days
from tillroll.functions.money import rounded_ratio
from tillroll.functions.money import sql_rounded_ratio as R
from tillroll.functions.ranking import ntile, with_position
from tillroll.operators.customers import _SQL_SEGMENT, segment_of, snapshot_time
from tillroll.schema import MONEY_SUM

PAIR = ["customer_id", "country_clean"]


def pair_totals(sales: DataFrame, keys=PAIR) -> DataFrame:
    """Per customer key: lifetime value, orders, units, first and last time."""
    per_order = sales.groupBy(*keys, "invoice").agg(
        F.sum("revenue").alias("rev"),
        F.sum("quantity").alias("qty"),
        F.min("invoicedate").alias("first"),
        F.max("invoicedate").alias("last"),
    )
    return per_order.groupBy(*keys).agg(
        F.sum("rev").alias("lifetime_value"),
        F.count("invoice").alias("total_orders"),
        F.sum("qty").cast("long").alias("total_units"),
        F.min("first").alias("first_ts"),
        F.max("last").alias("last_ts"),
    )


def _aov() -> Column:
    return rounded_ratio(F.col("lifetime_value"), F.col("total_orders"), 2)


def customer_pareto(sales: DataFrame, tiles: int = 5) -> DataFrame:
    """Customers cut into ``tiles`` equal-count tiles by lifetime value
    (tile 1 highest), with each tile's revenue share, mean value and orders."""
    per = pair_totals(sales, ["customer_id"])
    ranked = with_position(per, [F.col("lifetime_value").desc(), F.col("customer_id").asc()], "_pos", total="_n")
    tiled = ranked.withColumn("revenue_quintile", ntile(F.col("_pos"), F.col("_n"), tiles))
    g = tiled.groupBy("revenue_quintile").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lifetime_value").alias("rev"), F.sum("total_orders").alias("orders")
    ).withColumn("all", F.sum("rev").over(Window.partitionBy()))
    return g.select(
        "revenue_quintile",
        F.col("n").alias("customer_count"),
        F.col("rev").cast(MONEY_SUM).alias("segment_revenue"),
        rounded_ratio(F.col("rev"), F.col("all"), 2, times=100, den_scale=2, precision=9).alias("pct_of_total_revenue"),
        rounded_ratio(F.col("rev"), F.col("n"), 2).alias("avg_clv"),
        rounded_ratio(F.col("orders"), F.col("n"), 1, num_scale=0, precision=12).alias("avg_orders"),
    ).orderBy("revenue_quintile")


def top_customers(sales: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-value (customer, country) pairs.

    The value rank is the rank among all pairs; for the top ``n`` it equals
    the rank inside the kept rows, since every pair with more value is kept.
    """
    order = [F.col("lifetime_value").desc(), F.col("customer_id").asc_nulls_last(), F.col("country_clean").asc_nulls_last()]
    top = pair_totals(sales).orderBy(*order).limit(n)
    return top.select(
        *PAIR,
        "total_orders",
        "total_units",
        F.col("lifetime_value").cast(MONEY_SUM).alias("lifetime_value"),
        _aov().alias("avg_order_value"),
        F.col("first_ts").cast("date").alias("first_purchase"),
        F.col("last_ts").cast("date").alias("last_purchase"),
        F.call_function("div", whole_days(F.col("first_ts"), F.col("last_ts")), F.lit(30)).cast("int").alias("tenure_months"),
        F.rank().over(Window.orderBy(F.col("lifetime_value").desc())).alias("clv_rank"),
    ).orderBy(*order)


def churn_risk(sales: DataFrame, at_risk: int = 90, churned: int = 180) -> DataFrame:
    """Pairs inactive ``at_risk`` days or more before the latest line, banded
    'At Risk' up to ``churned`` days and 'Likely Churned' beyond."""
    snap = snapshot_time(sales, 0)
    per = pair_totals(sales).withColumn("days_inactive", whole_days(F.col("last_ts"), snap))
    order = [F.col("lifetime_value").desc(), F.col("customer_id").asc_nulls_last(), F.col("country_clean").asc_nulls_last()]
    return (
        per.where(F.col("days_inactive") >= at_risk)
        .select(
            *PAIR,
            F.col("last_ts").cast("date").alias("last_purchase_date"),
            "days_inactive",
            F.col("lifetime_value").cast(MONEY_SUM).alias("lifetime_value"),
            "total_orders",
            _aov().alias("avg_order_value"),
            F.when(F.col("days_inactive") <= churned, "At Risk").otherwise("Likely Churned").alias("churn_status"),
        )
        .orderBy(*order)
    )


def winback_value(sales: DataFrame, rate: float = 0.2) -> DataFrame:
    """Count and value of 'At Risk' pairs and the value recoverable at ``rate``."""
    risk = churn_risk(sales).where(F.col("churn_status") == "At Risk")
    value = F.coalesce(F.sum("lifetime_value"), F.lit(0)).cast(MONEY_SUM)
    return risk.agg(
        F.count(F.lit(1)).alias("at_risk_customers"),
        value.alias("at_risk_value"),
        F.lit(float(rate)).alias("reactivation_rate"),
        F.round(value * F.lit(Decimal(str(rate))), 2).cast(MONEY_SUM).alias("recoverable_value"),
    )


def purchase_frequency(sales: DataFrame, n: int = 20) -> DataFrame:
    """Customers per order count, with share and cumulative share of all
    customers, for the ``n`` smallest order counts."""
    per = sales.groupBy("customer_id").agg(F.countDistinct("invoice").alias("order_count"))
    g = per.groupBy("order_count").agg(F.count(F.lit(1)).alias("n"))
    g = g.withColumns(
        {
            "all": F.sum("n").over(Window.partitionBy()),
            "upto": F.sum("n").over(Window.orderBy("order_count").rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    return (
        g.orderBy("order_count")
        .limit(n)
        .select(
            "order_count",
            F.col("n").alias("customer_count"),
            rounded_ratio(F.col("n"), F.col("all"), 1, num_scale=0, times=100, precision=5).alias("pct_of_customers"),
            rounded_ratio(F.col("upto"), F.col("all"), 1, num_scale=0, times=100, precision=5).alias("cumulative_pct"),
        )
        .orderBy("order_count")
    )


def ntile_scored_pairs(sales: DataFrame, recent_is_best: bool = False, tiles: int = 5) -> DataFrame:
    """(customer, country) pairs with recency and three NTILE scores.

    Scores are ascending NTILEs of recency, orders and value (ties by
    customer id then country), so by default the most recent pairs get
    r = 1; ``recent_is_best`` orders recency descending instead.
    """
    snap = snapshot_time(sales, 1)
    per = pair_totals(sales).withColumn("recency_days", whole_days(F.col("last_ts"), snap))
    ties = [F.col("customer_id").asc(), F.col("country_clean").asc()]
    rec = F.col("recency_days").desc() if recent_is_best else F.col("recency_days").asc()
    for name, order in (("r_score", rec), ("f_score", F.col("total_orders").asc()), ("m_score", F.col("lifetime_value").asc())):
        per = with_position(per, [order, *ties], "_pos", total="_n")
        per = per.withColumn(name, ntile(F.col("_pos"), F.col("_n"), tiles)).drop("_pos", "_n")
    score = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return per.withColumn("rfm_score", score.cast("int")).withColumn("segment", segment_of(F.col("rfm_score")))


def rfm_ntile_summary(sales: DataFrame, recent_is_best: bool = False) -> DataFrame:
    """Per NTILE segment: pairs, mean value, mean recency, mean orders,
    revenue and share of all revenue."""
    scored = ntile_scored_pairs(sales, recent_is_best)
    g = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("lifetime_value").alias("rev"),
        F.sum("recency_days").alias("rec"),
        F.sum("total_orders").alias("orders"),
    ).withColumn("all", F.sum("rev").over(Window.partitionBy()))
    return g.select(
        "segment",
        F.col("n").alias("customer_count"),
        rounded_ratio(F.col("rev"), F.col("n"), 2).alias("avg_lifetime_value"),
        rounded_ratio(F.col("rec"), F.col("n"), 0, num_scale=0, precision=12).alias("avg_recency_days"),
        rounded_ratio(F.col("orders"), F.col("n"), 1, num_scale=0, precision=12).alias("avg_orders"),
        F.col("rev").cast(MONEY_SUM).alias("total_segment_revenue"),
        rounded_ratio(F.col("rev"), F.col("all"), 1, times=100, den_scale=2, precision=5).alias("pct_of_total_revenue"),
    ).orderBy(F.col("avg_lifetime_value").desc(), F.col("segment").asc())


def customer_360(sales: DataFrame, recent_is_best: bool = False) -> DataFrame:
    """One profile per (customer, country): totals, dates, recency, tenure,
    NTILE scores, segment and churn status."""
    scored = ntile_scored_pairs(sales, recent_is_best)
    rec = F.col("recency_days")
    status = F.when(rec < 90, "Active").when(rec <= 180, "At Risk").otherwise("Likely Churned")
    order = [F.col("lifetime_value").desc(), F.col("customer_id").asc_nulls_last(), F.col("country").asc_nulls_last()]
    return scored.select(
        "customer_id",
        F.col("country_clean").alias("country"),
        "total_orders",
        "total_units",
        F.col("lifetime_value").cast(MONEY_SUM).alias("lifetime_value"),
        _aov().alias("avg_order_value"),
        F.col("first_ts").cast("date").alias("first_purchase_date"),
        F.col("last_ts").cast("date").alias("last_purchase_date"),
        "recency_days",
        whole_days(F.col("first_ts"), F.col("last_ts")).alias("tenure_days"),
        "r_score",
        "f_score",
        "m_score",
        "rfm_score",
        "segment",
        status.alias("churn_status"),
    ).orderBy(*order)


# ---------------------------------------------------------------- DuckDB SQL twins
_SQL_PAIRS = """
  SELECT customer_id, country_clean, sum(revenue) AS lv, count(DISTINCT invoice) AS orders, sum(quantity) AS units,
         min(invoicedate) AS first_ts, max(invoicedate) AS last_ts
  FROM retail_sales GROUP BY customer_id, country_clean
"""

CUSTOMER_PARETO_SQL = f"""
WITH c AS (SELECT customer_id, sum(revenue) AS lv, count(DISTINCT invoice) AS orders FROM retail_sales GROUP BY customer_id),
t AS (SELECT *, ntile(5) OVER (ORDER BY lv DESC, customer_id ASC) AS tile FROM c),
g AS (SELECT tile, count(*) AS n, sum(lv) AS rev, sum(orders) AS orders FROM t GROUP BY tile),
a AS (SELECT *, sum(rev) OVER () AS all_rev FROM g)
SELECT CAST(tile AS INTEGER) AS revenue_quintile, CAST(n AS BIGINT) AS customer_count, CAST(rev AS DECIMAL(38,2)) AS segment_revenue,
       {R('rev', 'all_rev', 2, times=100, den_scale=2, precision=9)} AS pct_of_total_revenue,
       {R('rev', 'n', 2)} AS avg_clv, {R('orders', 'n', 1, num_scale=0, precision=12)} AS avg_orders
FROM a ORDER BY revenue_quintile
"""

TOP_CUSTOMERS_SQL = f"""
WITH p AS ({_SQL_PAIRS}),
t AS (SELECT * FROM p ORDER BY lv DESC, customer_id ASC NULLS LAST, country_clean ASC NULLS LAST LIMIT 20)
SELECT customer_id, country_clean, CAST(orders AS BIGINT) AS total_orders, CAST(units AS BIGINT) AS total_units,
       CAST(lv AS DECIMAL(38,2)) AS lifetime_value, {R('lv', 'orders', 2)} AS avg_order_value,
       CAST(first_ts AS DATE) AS first_purchase, CAST(last_ts AS DATE) AS last_purchase,
       CAST(date_sub('day', first_ts, last_ts) // 30 AS INTEGER) AS tenure_months,
       CAST(rank() OVER (ORDER BY lv DESC) AS INTEGER) AS clv_rank
FROM t ORDER BY lv DESC, customer_id ASC NULLS LAST, country_clean ASC NULLS LAST
"""

_SQL_CHURN = f"""
  SELECT customer_id, country_clean, CAST(last_ts AS DATE) AS last_purchase_date,
         CAST(date_sub('day', last_ts, (SELECT max(invoicedate) FROM retail_sales)) AS INTEGER) AS days_inactive,
         CAST(lv AS DECIMAL(38,2)) AS lifetime_value, CAST(orders AS BIGINT) AS total_orders, {R('lv', 'orders', 2)} AS avg_order_value
  FROM ({_SQL_PAIRS}) p
"""

CHURN_RISK_SQL = f"""
SELECT *, CASE WHEN days_inactive <= 180 THEN 'At Risk' ELSE 'Likely Churned' END AS churn_status
FROM ({_SQL_CHURN}) c WHERE days_inactive >= 90
ORDER BY lifetime_value DESC, customer_id ASC NULLS LAST, country_clean ASC NULLS LAST
"""

WINBACK_VALUE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS at_risk_customers, CAST(coalesce(sum(lifetime_value), 0) AS DECIMAL(38,2)) AS at_risk_value,
       0.2 AS reactivation_rate, CAST(round(coalesce(sum(lifetime_value), 0) * 0.2, 2) AS DECIMAL(38,2)) AS recoverable_value
FROM ({_SQL_CHURN}) c WHERE days_inactive BETWEEN 90 AND 180
"""

PURCHASE_FREQUENCY_SQL = f"""
WITH c AS (SELECT customer_id, count(DISTINCT invoice) AS order_count FROM retail_sales GROUP BY customer_id),
g AS (SELECT order_count, count(*) AS n FROM c GROUP BY order_count),
w AS (SELECT *, sum(n) OVER () AS all_n, sum(n) OVER (ORDER BY order_count ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto FROM g)
SELECT CAST(order_count AS BIGINT) AS order_count, CAST(n AS BIGINT) AS customer_count,
       {R('n', 'all_n', 1, num_scale=0, times=100, precision=5)} AS pct_of_customers,
       {R('upto', 'all_n', 1, num_scale=0, times=100, precision=5)} AS cumulative_pct
FROM w ORDER BY order_count LIMIT 20
"""

_SQL_SCORED = f"""
  SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
         {_SQL_SEGMENT.format(s='(r_score + f_score + m_score)')} AS segment
  FROM (
    SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days, customer_id, country_clean) AS INTEGER) AS r_score,
              CAST(ntile(5) OVER (ORDER BY orders, customer_id, country_clean) AS INTEGER) AS f_score,
              CAST(ntile(5) OVER (ORDER BY lv, customer_id, country_clean) AS INTEGER) AS m_score
    FROM (SELECT p.*, CAST(date_sub('day', last_ts, (SELECT max(invoicedate) + INTERVAL 1 DAY FROM retail_sales)) AS INTEGER) AS recency_days
          FROM ({_SQL_PAIRS}) p) b) s
"""

RFM_NTILE_SUMMARY_SQL = f"""
WITH g AS (SELECT segment, count(*) AS n, sum(lv) AS rev, sum(recency_days) AS rec, sum(orders) AS orders FROM ({_SQL_SCORED}) x GROUP BY segment),
a AS (SELECT *, sum(rev) OVER () AS all_rev FROM g)
SELECT segment, CAST(n AS BIGINT) AS customer_count, {R('rev', 'n', 2)} AS avg_lifetime_value,
       {R('rec', 'n', 0, num_scale=0, precision=12)} AS avg_recency_days, {R('orders', 'n', 1, num_scale=0, precision=12)} AS avg_orders,
       CAST(rev AS DECIMAL(38,2)) AS total_segment_revenue, {R('rev', 'all_rev', 1, times=100, den_scale=2, precision=5)} AS pct_of_total_revenue
FROM a ORDER BY avg_lifetime_value DESC, segment
"""

CUSTOMER_360_SQL = f"""
SELECT customer_id, country_clean AS country, CAST(orders AS BIGINT) AS total_orders, CAST(units AS BIGINT) AS total_units,
       CAST(lv AS DECIMAL(38,2)) AS lifetime_value, {R('lv', 'orders', 2)} AS avg_order_value,
       CAST(first_ts AS DATE) AS first_purchase_date, CAST(last_ts AS DATE) AS last_purchase_date, recency_days,
       CAST(date_sub('day', first_ts, last_ts) AS INTEGER) AS tenure_days, r_score, f_score, m_score, rfm_score, segment,
       CASE WHEN recency_days < 90 THEN 'Active' WHEN recency_days <= 180 THEN 'At Risk' ELSE 'Likely Churned' END AS churn_status
FROM ({_SQL_SCORED}) s ORDER BY lv DESC, customer_id ASC NULLS LAST, country ASC NULLS LAST
"""
