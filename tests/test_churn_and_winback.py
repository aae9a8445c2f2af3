"""Churn model, win-back list and forecast back-test on small tables and against brute force."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from tillroll.operators import churn
from tillroll.operators.forecast import forecast_backtest, revenue_forecast
from tillroll.operators.winback import winback_mailing
from tillroll.plans import runs


def _line(invoice, code, qty, when, customer, price=1.0):
    return (invoice, code, "Mug", qty, f"{when} 10:00:00", price, customer, "UK")


def test_backtest_equals_forecasts_of_the_past(spark, sf0001):
    sales = runs.sales(spark, sf0001)
    tested = forecast_backtest(sales).collect()
    months = [(r.year, r.month) for r in sales.select("year", "month").distinct().orderBy("year", "month").collect()]
    assert len(tested) == sum(min(3, len(months) - 1 - origin) for origin in range(4, len(months)))
    for origin in (4, len(months) - 2):
        year, month = months[origin]
        past = sales.where(F.struct("year", "month") <= F.struct(F.lit(year), F.lit(month)))
        then = {r.step: (r.forecast, r.lower, r.upper) for r in revenue_forecast(past).collect()}
        for row in (r for r in tested if r.origin_idx == origin):
            assert (row.forecast, row.lower, row.upper) == pytest.approx(then[row.step])
            assert (row.year, row.month) == months[origin + row.step]
    assert forecast_backtest(sales.limit(0)).count() == 0


def _auc(rows):
    stayed, gone = ([score for churned, score in rows if churned is c] for c in (False, True))
    return sum((g > s) + (g == s) / 2 for g in gone for s in stayed) / (len(gone) * len(stayed))


def test_churn_model_ranks_as_well_as_order_counts(spark, sf001):
    sales = runs.sales(spark, sf001)
    cut = churn.latest_time(sales) - timedelta(days=90)
    tried = {r.customer_id: r for r in churn.churn_backtest(sales).collect()}
    orders = sales.where(F.col("invoicedate") <= F.lit(cut)).groupBy("customer_id").agg(F.countDistinct("invoice").alias("n"))
    plain = {r.customer_id: -r.n for r in orders.collect()}
    assert plain.keys() == tried.keys()
    model = _auc([(r.churned, r.churn_probability) for r in tried.values()])
    assert model > 0.8 and model > _auc([(tried[c].churned, n) for c, n in plain.items()]) - 0.01


def test_later_lines_leave_the_prediction_alone(spark, sf0001):
    sales = runs.sales(spark, sf0001)
    cut = churn.latest_time(sales) - timedelta(days=90)
    changed = sales.where((F.col("invoicedate") <= F.lit(cut)) | (F.col("invoicedate") == F.lit(cut + timedelta(days=90))))
    before, after = ({r.customer_id: r.churn_probability for r in churn.churn_backtest(s).collect()} for s in (sales, changed))
    assert before == pytest.approx(after)
