"""Predicting which customers will stop buying.

A customer has churned if they buy nothing for ``days`` days. The model learns
from the purchases known at one time and what followed in the next ``days``, and
then scores customers by what is known at a later time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import latest_time, seconds_between, wall_clock

FEATURES = ["orders_log", "revenue_log", "silence_log", "tenure_log", "overdue"]


@dataclass
class ChurnModel:
    fitted: PipelineModel | None  # None: the history shows no churn to learn from, or nothing else


def purchase_habits(sales: DataFrame, at: datetime) -> DataFrame:
    """One row per customer with a line up to ``at``: orders and features, from those lines alone."""
    known = sales.where(F.col("invoicedate") <= wall_clock(at))
    orders = known.groupBy("customer_id", "invoice").agg(
        F.sum("revenue").alias("rev"), F.min("invoicedate").alias("first"), F.max("invoicedate").alias("last")
    )
    per = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("rev").alias("rev"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    silence = seconds_between(F.col("last"), wall_clock(at)) / 86_400
    tenure = seconds_between(F.col("first"), wall_clock(at)) / 86_400
    return per.select(
        "customer_id",
        "orders",
        F.log1p("orders").alias("orders_log"),
        F.log1p(F.greatest(F.col("rev").cast("double"), F.lit(0.0))).alias("revenue_log"),
        F.log1p(silence).alias("silence_log"),
        F.log1p(tenure).alias("tenure_log"),
        # How long the silence is against the customer's usual time between orders.
        F.log1p(silence * F.col("orders") / (tenure + 1)).alias("overdue"),
    )


def with_churned(habits: DataFrame, sales: DataFrame, at: datetime, until: datetime) -> DataFrame:
    """Adds whether the customer has no line after ``at``, up to ``until``."""
    time = F.col("invoicedate")
    later = sales.where((time > wall_clock(at)) & (time <= wall_clock(until)))
    back = later.select("customer_id").distinct().withColumn("_back", F.lit(True))
    return habits.join(back, "customer_id", "left").withColumn("churned", F.col("_back").isNull()).drop("_back")


def learn_churn(sales: DataFrame, until: datetime, days: int = 90) -> ChurnModel:
    """Learns from lines up to ``until`` which customers bought nothing in its last ``days`` days."""
    at = until - timedelta(days=days)
    rows = with_churned(purchase_habits(sales, at), sales, at, until).withColumn("label", F.col("churned").cast("double"))
    if rows.select("label").distinct().count() < 2:
        return ChurnModel(None)
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.001)]
    return ChurnModel(Pipeline(stages=steps).fit(rows))


def churn_probability(habits: DataFrame, model: ChurnModel) -> DataFrame:
    """Adds the chance of no purchase in the next days. Without a fitted model, fewer orders mean a higher chance."""
    if model.fitted is None:
        return habits.withColumn("churn_probability", 1 / (1 + F.col("orders").cast("double")))
    return model.fitted.transform(habits).withColumn("churn_probability", vector_to_array("probability")[1])


def churn_backtest(sales: DataFrame, days: int = 90) -> DataFrame:
    """What the model would have said ``days`` days before the latest line, and who did churn since.

    Neither the model nor its features see a line of those days.
    """
    latest = latest_time(sales)
    cut = latest - timedelta(days=days)
    known = with_churned(purchase_habits(sales, cut), sales, cut, latest)
    return churn_probability(known, learn_churn(sales, cut, days)).select("customer_id", "churned", "churn_probability")


def churn_scores(sales: DataFrame, days: int = 90) -> DataFrame:
    """Every customer's chance of buying nothing in the ``days`` days after the latest line."""
    latest = latest_time(sales)
    scored = churn_probability(purchase_habits(sales, latest), learn_churn(sales, latest, days))
    return scored.select("customer_id", wall_clock(latest).alias("scored_at"), "churn_probability")
