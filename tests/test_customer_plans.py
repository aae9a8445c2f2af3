"""What customers will do next: small cases worked out by hand, brute force, and held-out purchases."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.functions.calendar import latest_time, wall_clock
from tillroll.operators import cohorts, expected_value, forecast, product_names, sequences, winback
from tillroll.plans import runs

LINES = "customer_id string, invoice string, stockcode string, at string, quantity int, revenue double"


def _sales(spark, rows):
    """Lines (customer, invoice, stock code, time, quantity, revenue)."""
    frame = spark.createDataFrame(rows, LINES)
    time = F.col("at").cast("timestamp_ntz")
    money = F.col("revenue").cast("decimal(18,2)")
    return frame.withColumns({"invoicedate": time, "year": F.year(time), "month": F.month(time), "revenue": money}).drop("at")


# ---------------------------------------------------------------- second purchase
def test_second_purchase_curve_counts_those_still_waiting(spark):
    def order(customer, invoice, when):
        return (customer, invoice, "1", when, 1, 1.0)

    sales = _sales(spark, [
        order("a", "1", "2011-01-01 10:00"), order("a", "2", "2011-01-03 09:00"),  # back after 1 whole day
        order("b", "3", "2011-01-01 10:00"), order("b", "3", "2011-01-01 12:00"),  # one order of two lines: waits 9 days until the latest line
        order("c", "4", "2011-01-06 10:00"), order("c", "5", "2011-01-10 10:00"), order("c", "6", "2011-01-10 10:00"),  # back after 4
        order("d", "7", "2011-01-08 10:00"),  # waits 2 days
        order("e", "8", "2011-01-02 10:00"), order("e", "9", "2011-01-02 10:00"),  # two orders at once: 0
    ])
    got = [(r.day, r.at_risk, r.returned, round(r.returned_share, 6)) for r in cohorts.second_purchase_curve(sales).collect()]
    # 1/5 back; then 1 of 4 left; then, with d gone from sight, 1 of 2: 1 - 4/5 * 3/4 * 1/2.
    assert got == [(0, 5, 1, 0.2), (1, 4, 1, 0.4), (4, 2, 1, 0.7)]
    everyone = cohorts.second_purchase_curve(sales.where("customer_id IN ('a', 'e')")).collect()
    assert [r.returned_share for r in everyone] == [0.5, 1.0]
    assert cohorts.second_purchase_curve(sales.limit(0)).count() == 0


# ---------------------------------------------------------------- sequences
def _shown(histories, needed):
    """Brute force: every sequence within a history, and how many customers show it."""
    seen = Counter()
    for history in histories:
        seen.update({tuple(history[i] for i in places) for n in range(1, len(history) + 1) for places in combinations(range(len(history)), n)})
    return {sequence: n for sequence, n in seen.items() if n >= needed}


def test_sequences_match_brute_force(spark):
    draw = np.random.default_rng(1)
    histories = [["".join(draw.choice(["10", "20", "30"])) for _ in range(draw.integers(1, 8))] for _ in range(40)]
    rows = [(f"{c}", f"{c}-{i}", f"{code}x", f"2011-01-{i + 1:02d}", 2, 1.0) for c, history in enumerate(histories) for i, code in enumerate(history)]
    rows += [(c, i, "99", when, 1, 50.0) for c, i, _, when, *_ in rows]  # fewer units of another category change nothing
    got = {tuple(r.sequence): (r.customers, r.confidence, r.lift) for r in sequences.purchase_sequences(_sales(spark, rows), 0.15, 5).collect()}
    shown = _shown(histories, 6)
    assert got == {
        s: (n, pytest.approx(n / shown[s[:-1]]), pytest.approx(n / shown[s[:-1]] / (shown[s[-1:]] / 40))) for s, n in shown.items() if len(s) > 1
    }
    assert len(got) > 20 and all(s[:i] + s[i + 1 :] in got for s in got if len(s) > 2 for i in range(len(s)))


def test_no_sequences_among_few_customers(spark):
    sales = _sales(spark, [("1", "1", "10", "2011-01-01", 1, 1.0), ("1", "2", "10", "2011-01-02", 1, 1.0)])
    assert sequences.purchase_sequences(sales).count() == 0
    assert sequences.purchase_sequences(sales.limit(0)).count() == 0
    assert [r.sequence for r in sequences.purchase_sequences(sales, 0.1, 1).collect()] == [["10", "10"]]


# ---------------------------------------------------------------- expected value
def test_customer_value_beats_the_past_average(spark, data_root):
    sales = runs.sales(spark, f"{data_root}/sf0.1")
    cut = latest_time(sales) - timedelta(days=90)
    got = expected_value.customer_value_backtest(sales).toPandas().set_index("customer_id")
    known = sales.where(F.col("invoicedate") <= wall_clock(cut)).groupBy("customer_id").agg(
        F.countDistinct("invoice").alias("n"), F.sum("revenue").cast("double").alias("rev"), F.min("invoicedate").alias("first")
    ).toPandas().set_index("customer_id")
    days = ((cut - known["first"]).dt.total_seconds() / 86_400).clip(lower=1)
    assert sorted(got.index) == sorted(known.index) and (got[["expected_orders", "expected_revenue"]] >= 0).all(axis=None)
    for bought, expected, past in (("orders", "expected_orders", known.n), ("revenue", "expected_revenue", known.rev)):
        actual = got[bought].astype(float)
        assert (got[expected] - actual).abs().mean() < 0.95 * (past / days * 90 - actual).abs().mean()


def test_value_forecast_of_few_customers(spark):
    sales = _sales(spark, [("1", "1", "A", "2011-01-01", 1, 10.0), ("1", "2", "A", "2011-01-11", 1, 10.0), ("2", "3", "A", "2011-01-11", 1, 0.0)])
    got = {r.customer_id: r for r in expected_value.customer_value_forecast(sales).collect()}
    assert got["1"].expected_orders > got["2"].expected_orders > 0 and got["1"].expected_revenue > got["2"].expected_revenue > 0
    assert expected_value.customer_value_backtest(sales).count() == 0
    assert expected_value.customer_value_forecast(sales.limit(0)).count() == 0


# ---------------------------------------------------------------- seasonal forecast
def _months(spark, revenues, start=2009 * 12 + 11):
    days = [f"{(start + i) // 12}-{(start + i) % 12 + 1:02d}-28" for i in range(len(revenues))]
    return _sales(spark, [("1", str(i), "A", day, 1, float(revenue)) for i, (day, revenue) in enumerate(zip(days, revenues))])


def test_a_year_like_the_last_is_forecast_as_it_was(spark):
    year = [100, 20, 30, 40, 90, 10, 70, 60, 50, 300, 200, 5]
    rows = forecast.seasonal_backtest(_months(spark, year * 2 + [100])).collect()
    assert len(rows) == 3 * 12 - 3 and all(r.seasonal_forecast == pytest.approx(float(r.actual)) for r in rows)
    ahead = forecast.seasonal_forecast(_months(spark, year * 2)).collect()
    assert [(r.step, r.year, r.month, r.seasonal_forecast) for r in ahead] == [(1, 2011, 12, 100.0), (2, 2012, 1, 20.0), (3, 2012, 2, 30.0)]


def test_growth_carries_over_and_gaps_are_filled(spark):
    year = [100, 20, 30, 40, 90, 10, 70, 60, 50, 300, 200, 5]
    rows = forecast.seasonal_backtest(_months(spark, year + [2 * r for r in year])).collect()
    assert all(r.seasonal_forecast == pytest.approx(float(r.actual)) for r in rows)
    sparse = _months(spark, year + year).where("NOT (year = 2010 AND month = 2)")
    rows = forecast.seasonal_backtest(sparse).collect()
    assert {(r.year, r.month) for r in rows} >= {(2011, 2)} and all(r.seasonal_forecast is not None for r in rows)
    assert forecast.seasonal_forecast(sparse.limit(0)).count() == 0


def test_seasonal_forecast_beats_the_straight_line(spark, sf001):
    sales = runs.sales(spark, sf001)
    tried = forecast.seasonal_backtest(sales).toPandas()
    errors = [(tried[c] - tried.actual.astype(float)).abs().mean() for c in ("seasonal_forecast", "line_forecast")]
    assert errors[0] < 0.8 * errors[1]
    last = latest_time(sales)
    shorter = forecast.seasonal_backtest(sales.where((F.col("year") != last.year) | (F.col("month") != last.month))).toPandas()
    merged = shorter.merge(tried, on=["origin_idx", "step"])
    assert len(merged) == len(shorter) == len(tried) - 3 and np.allclose(merged.seasonal_forecast_x, merged.seasonal_forecast_y)


# ---------------------------------------------------------------- win-back experiment
def test_arms_are_balanced_random_and_repeatable(spark):
    rows = [(f"{i:04d}", float(i // 3)) for i in range(801)]
    lapsed = spark.createDataFrame(rows, "customer_id string, lifetime_value double")
    got = {r.customer_id: r.arm for r in winback.winback_experiment(lapsed).collect()}
    order = [c for c, v in sorted(rows, key=lambda r: (-r[1], r[0]))]
    vouchers = np.cumsum([got[c] == winback.ARMS[0] for c in order])
    assert all(abs(2 * v - n) <= 1 for n, v in enumerate(vouchers, 1))
    first = np.mean([got[c] == winback.ARMS[0] for c in order[0:800:2]])
    assert abs(first - 0.5) <= 2 / 400**0.5
    again = winback.winback_experiment(lapsed.repartition(7).orderBy(F.rand(3))).collect()
    assert {r.customer_id: r.arm for r in again} == got
    other = winback.winback_experiment(lapsed, seed=43).collect()
    assert 0.3 < np.mean([got[r.customer_id] == r.arm for r in other]) < 0.7


# ---------------------------------------------------------------- product names
def test_names_one_slip_apart(spark):
    lines = {
        ("Red Mug", "1"): 5, ("Red Mgu", "1"): 2, ("Redd Mug", "2"): 5, ("Rad Mug", "1"): 1, ("Rad Mug", "3"): 1,
        ("Set Of 3 Jars", "4"): 3, ("Set Of 6 Jars", "5"): 3, ("Set Of 3 Jar", "4"): 9, ("Jars Set Of 3", "4"): 1,
        ("Ab", "6"): 1, ("Ba", "6"): 2, ("A", "7"): 1, ("Abcdef", "8"): 1, ("Abdcef", "8"): 1, (None, "9"): 4,
    }
    fact = spark.createDataFrame([key for key, n in lines.items() for _ in range(n)], "description string, stockcode string")
    got = sorted(map(tuple, product_names.misspelt_product_names(fact).collect()))
    assert got == sorted([
        ("Red Mgu", "Red Mug", 2, 5, 1),  # swapped
        ("Redd Mug", "Red Mug", 5, 5, 0),  # added; as many lines, so the smaller text is likelier
        ("Rad Mug", "Red Mug", 2, 5, 1),  # changed, sold under two codes
        ("Set Of 3 Jars", "Set Of 3 Jar", 3, 9, 1),
        ("Ab", "Ba", 1, 2, 1), ("A", "Ba", 1, 2, 0), ("Ab", "A", 1, 1, 0),
        ("Abdcef", "Abcdef", 1, 1, 1),
    ])
    assert product_names.misspelt_product_names(fact.limit(0)).count() == 0
