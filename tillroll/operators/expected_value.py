"""Orders and revenue to expect from each customer.

A customer's repeat orders in a year are taken as Poisson with a rate of their own, and the
rates of all customers as gamma distributed, so someone with a short history is expected
to be partly like everyone else. The first order says nothing about the rate: everyone has
one. The season comes from the same days a year earlier.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import latest_time, seconds_between, wall_clock
from tillroll.schema import MONEY_SUM

YEAR = 365


def _orders(sales: DataFrame) -> DataFrame:
    """One row per customer and invoice, dated by its first line."""
    return sales.groupBy("customer_id", "invoice").agg(F.min("invoicedate").alias("at"), F.sum("revenue").alias("rev"))


def expected_purchases(sales: DataFrame, at: datetime, days: int = 90) -> DataFrame:
    """Per customer with a line up to ``at``: the orders and revenue to expect in the ``days`` days after it.

    Only lines up to ``at`` count. Rates use the last year, or the time since the first order if
    that is shorter. Revenue is the expected orders times the customer's mean order value, with one
    order of the overall mean added to their own.
    """
    clock = wall_clock(at)
    orders = _orders(sales.where(F.col("invoicedate") <= clock))
    recent = F.col("at") > wall_clock(at - timedelta(days=YEAR))
    season = recent & (F.col("at") <= wall_clock(at - timedelta(days=YEAR - days)))
    per = orders.groupBy("customer_id").agg(
        F.count_if(recent).alias("n"),
        F.count_if(season).alias("in_season"),
        F.coalesce(F.sum(F.when(recent, F.col("rev").cast("double"))), F.lit(0.0)).alias("value"),
        F.min("at").alias("first"),
    )
    known = seconds_between(F.col("first"), clock) / 86_400
    per = per.withColumn("exposure", F.least(F.greatest(known, F.lit(1.0)), F.lit(float(YEAR))))

    n, t = F.col("n"), F.col("exposure")
    repeats = n - (F.col("first") > wall_clock(at - timedelta(days=YEAR))).cast("int")
    per = per.withColumn("repeats", repeats)
    x = F.col("repeats")
    sums = per.agg(
        F.sum(x).alias("x"), F.sum(t).alias("t"), F.sum(x * x).alias("xx"), F.sum(x * t).alias("xt"), F.sum(t * t).alias("tt"),
        F.sum(n).alias("n"), F.sum("value").alias("value"), F.sum("in_season").alias("in_season"), F.max(t).alias("longest"),
    ).first()
    if not sums["x"]:
        return per.select("customer_id", F.lit(0.0).alias("expected_orders"), F.lit(0.0).alias("expected_revenue"))
    mean = sums["x"] / sums["t"]
    # How much the rates differ: the spread of the counts beyond what chance gives equal customers.
    spread = (sums["xx"] - 2 * mean * sums["xt"] + mean * mean * sums["tt"] - sums["x"]) / sums["tt"]
    most = 10.0 * YEAR
    weight = min(mean / spread, most) if spread > 0 else most  # days of average behaviour added to each customer's own
    season_share = sums["in_season"] / (sums["n"] * days / YEAR)
    factor = min(max(season_share, 0.5), 2.0) if sums["longest"] >= YEAR else 1.0
    expected = (x + mean * weight) / (t + weight) * days * factor
    order_value = F.greatest(F.col("value") + sums["value"] / sums["n"], F.lit(0.0)) / (n + 1)
    return per.select("customer_id", expected.alias("expected_orders"), (expected * order_value).alias("expected_revenue"))


def customer_value_backtest(sales: DataFrame, days: int = 90) -> DataFrame:
    """What would have been expected ``days`` days before the latest line, beside what was bought since."""
    cut = latest_time(sales) - timedelta(days=days)
    since = sales.where(F.col("invoicedate") > wall_clock(cut)).groupBy("customer_id", "invoice").agg(F.sum("revenue").alias("rev"))
    since = since.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("rev").alias("revenue"))
    return expected_purchases(sales, cut, days).join(since, "customer_id", "left").select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        "expected_orders",
        "expected_revenue",
    )


def customer_value_forecast(sales: DataFrame, days: int = 90) -> DataFrame:
    """Every customer's expected orders and revenue in the ``days`` days after the latest line."""
    latest = latest_time(sales)
    return expected_purchases(sales, latest, days).withColumn("expected_from", wall_clock(latest))
