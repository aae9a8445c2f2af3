"""Acquisition cohorts, new against repeat customers, and retention.

All of these start from one row per (customer, month with a purchase): the
fact is reduced to that grain first (a partial aggregate, so a heavy account
shrinks to one row per month before any shuffle), and a customer's first
month is a window over that customer's few month rows.  Nothing joins the
line-level fact back to a customer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, whole_days
from tillroll.functions.money import rounded_ratio
from tillroll.functions.money import sql_rounded_ratio as R
from tillroll.schema import MONEY_SUM


def customer_months(sales: DataFrame) -> DataFrame:
    """One row per (customer, month start) with that month's revenue and the
    customer's first month."""
    cm = sales.groupBy("customer_id", month_start(F.col("invoicedate")).alias("order_month")).agg(
        F.sum("revenue").alias("rev")
    )
    return cm.withColumn("first_month", F.min("order_month").over(Window.partitionBy("customer_id")))


def new_vs_repeat(sales: DataFrame) -> DataFrame:
    """Per month: customers and revenue of first-month customers against
    returning ones; an empty side has revenue null."""
    cm = customer_months(sales)
    new = F.col("order_month") == F.col("first_month")
    return (
        cm.groupBy("order_month")
        .agg(
            F.count_if(new).alias("new_customers"),
            F.count_if(~new).alias("repeat_customers"),
            F.sum(F.when(new, F.col("rev"))).cast(MONEY_SUM).alias("new_revenue"),
            F.sum(F.when(~new, F.col("rev"))).cast(MONEY_SUM).alias("repeat_revenue"),
        )
        .orderBy("order_month")
    )


def customer_type_counts(sales: DataFrame) -> DataFrame:
    """New and repeat customer counts per 'yyyy-MM' month, 0 where none."""
    counts = new_vs_repeat(sales)
    return counts.select(
        F.date_format("order_month", "yyyy-MM").alias("month"), "new_customers", "repeat_customers"
    ).orderBy("month")


def cohort_cells(sales: DataFrame, max_offset: int = 11) -> DataFrame:
    """Active customers per (cohort month, month offset 0..max_offset) and
    the cohort's size; cells without activity have no row."""
    cm = customer_months(sales).withColumn(
        "month_number", F.months_between("order_month", "first_month").cast("int")
    )
    cells = cm.where(F.col("month_number") <= max_offset).groupBy(
        F.col("first_month").alias("cohort_month"), "month_number"
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_customers", size)


def cohort_retention(sales: DataFrame, max_offset: int = 11) -> DataFrame:
    """Cohort size, active customers and retention % for offsets 0..11."""
    cells = cohort_cells(sales, max_offset)
    return cells.select(
        "cohort_month",
        "cohort_customers",
        "month_number",
        "active_customers",
        rounded_ratio(F.col("active_customers"), F.col("cohort_customers"), 1, num_scale=0, times=100, precision=12).alias(
            "retention_rate_pct"
        ),
    ).orderBy("cohort_month", "month_number")


def retention_matrix(sales: DataFrame, max_offset: int = 11) -> DataFrame:
    """Cohort x offset grid of unrounded retention fractions; empty cells null."""
    cells = cohort_cells(sales, max_offset).withColumn(
        "frac", F.col("active_customers").cast("double") / F.col("cohort_customers").cast("double")
    )
    cols = [F.max(F.when(F.col("month_number") == i, F.col("frac"))).alias(f"m{i}") for i in range(max_offset + 1)]
    return (
        cells.groupBy(F.date_format("cohort_month", "yyyy-MM").alias("cohort_month"))
        .agg(*cols)
        .orderBy("cohort_month")
    )


def retention_curve(sales: DataFrame, max_offset: int = 11) -> DataFrame:
    """Mean retention fraction per offset over the cohorts that have the cell."""
    cells = cohort_cells(sales, max_offset).withColumn(
        "frac", F.col("active_customers").cast("double") / F.col("cohort_customers").cast("double")
    )
    return (
        cells.groupBy(F.col("month_number").alias("month_offset"))
        .agg(F.avg("frac").alias("mean_retention"), F.count(F.lit(1)).alias("cohorts"))
        .orderBy("month_offset")
    )


# ---------------------------------------------------------------- DuckDB SQL twins
_SQL_CM = """
  SELECT customer_id, order_month, rev, min(order_month) OVER (PARTITION BY customer_id) AS first_month
  FROM (SELECT customer_id, CAST(date_trunc('month', invoicedate) AS DATE) AS order_month, sum(revenue) AS rev
        FROM retail_sales GROUP BY 1, 2) m
"""


def second_purchase_curve(sales: DataFrame) -> DataFrame:
    """Share of new customers who have ordered again within so many days, counting fairly those who haven't yet.

    One row per number of days after which someone's second order came. Customers still waiting
    count as at risk until the latest line (Kaplan-Meier). Grouped by day, so the running figures
    cover as many rows as the calendar has days.
    """
    orders = sales.groupBy("customer_id", "invoice").agg(F.min("invoicedate").alias("at"))
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("at", "invoice"))
    first = orders.withColumn("place", place).where(F.col("place") <= 2).groupBy("customer_id")
    waits = first.agg(F.min("at").alias("start"), F.max("at").alias("end"), (F.count(F.lit(1)) == 2).alias("back"))
    until = F.when(F.col("back"), F.col("end")).otherwise(sales.agg(F.max("invoicedate")).scalar())
    days = waits.groupBy(whole_days(F.col("start"), until).alias("day")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("back").alias("returned")
    )
    left = days.withColumn("at_risk", F.sum("customers").over(Window.orderBy(F.desc("day")))).where("returned > 0")
    still_waiting = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("day"))
    return left.select("day", "at_risk", "returned", (1 - still_waiting).alias("returned_share")).orderBy("day")


SECOND_PURCHASE_CURVE_SQL = """
WITH o AS (SELECT customer_id, invoice, min(invoicedate) AS t FROM retail_sales GROUP BY customer_id, invoice),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY t, invoice) AS k FROM o),
w AS (SELECT customer_id, min(t) AS a, max(t) AS b, count(*) = 2 AS back FROM r WHERE k <= 2 GROUP BY customer_id),
d AS (SELECT back, CAST(floor(epoch(CASE WHEN back THEN b ELSE (SELECT max(invoicedate) FROM retail_sales) END - a) / 86400) AS INTEGER) AS day FROM w),
n AS (SELECT e.day, (SELECT count(*) FROM d WHERE d.day >= e.day) AS at_risk, count(*) AS returned FROM d e WHERE back GROUP BY e.day)
SELECT day, at_risk, returned, 1 - product(1 - returned / at_risk) OVER (ORDER BY day) AS returned_share FROM n ORDER BY day
"""

NEW_VS_REPEAT_SQL = f"""
SELECT order_month, CAST(count_if(order_month = first_month) AS BIGINT) AS new_customers,
       CAST(count_if(order_month <> first_month) AS BIGINT) AS repeat_customers,
       CAST(sum(CASE WHEN order_month = first_month THEN rev END) AS DECIMAL(38,2)) AS new_revenue,
       CAST(sum(CASE WHEN order_month <> first_month THEN rev END) AS DECIMAL(38,2)) AS repeat_revenue
FROM ({_SQL_CM}) c GROUP BY order_month ORDER BY order_month
"""

CUSTOMER_TYPE_COUNTS_SQL = f"""
SELECT strftime(order_month, '%Y-%m') AS month, CAST(count_if(order_month = first_month) AS BIGINT) AS new_customers,
       CAST(count_if(order_month <> first_month) AS BIGINT) AS repeat_customers
FROM ({_SQL_CM}) c GROUP BY order_month ORDER BY month
"""

_SQL_CELLS = f"""
  SELECT cohort_month, month_number, active_customers,
         max(CASE WHEN month_number = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_customers
  FROM (SELECT first_month AS cohort_month,
               CAST((year(order_month) - year(first_month)) * 12 + month(order_month) - month(first_month) AS INTEGER) AS month_number,
               count(*) AS active_customers
        FROM ({_SQL_CM}) c GROUP BY 1, 2) g
  WHERE month_number <= 11
"""

COHORT_RETENTION_SQL = f"""
SELECT cohort_month, CAST(cohort_customers AS BIGINT) AS cohort_customers, month_number, CAST(active_customers AS BIGINT) AS active_customers,
       {R('active_customers', 'cohort_customers', 1, num_scale=0, times=100, precision=12)} AS retention_rate_pct
FROM ({_SQL_CELLS}) x ORDER BY cohort_month, month_number
"""

RETENTION_MATRIX_SQL = "SELECT strftime(cohort_month, '%Y-%m') AS cohort_month, " + ", ".join(
    f"max(CASE WHEN month_number = {i} THEN CAST(active_customers AS DOUBLE) / CAST(cohort_customers AS DOUBLE) END) AS m{i}"
    for i in range(12)
) + f" FROM ({_SQL_CELLS}) x GROUP BY 1 ORDER BY 1"

RETENTION_CURVE_SQL = f"""
SELECT month_number AS month_offset, avg(CAST(active_customers AS DOUBLE) / CAST(cohort_customers AS DOUBLE)) AS mean_retention,
       CAST(count(*) AS BIGINT) AS cohorts
FROM ({_SQL_CELLS}) x GROUP BY month_number ORDER BY month_offset
"""
