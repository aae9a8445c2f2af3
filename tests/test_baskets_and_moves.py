"""Baskets, cancellation matching, segment moves, CSV exchange and wall-clock spans on small tables."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import raw_frame, ts
from tillroll.functions.calendar import parse_invoice_time
from tillroll.operators.baskets import products_bought_together
from tillroll.operators.cancellations import match_cancellations
from tillroll.operators.products import safety_stock
from tillroll.plans import runs


def _line(invoice, code, qty=1, when="2011-01-01 10:00:00", price=1.0, customer="1"):
    return (invoice, code, "Mug", qty, when, price, customer, "UK")


def test_cancellations_match_the_latest_earlier_sale(spark):
    raw = raw_frame(spark, [
        _line("10", "a1", 5, "2011-01-01 10:00:00"),
        _line("12", "A1", 5, "2011-01-03 10:00:00"),
        _line("11", "A1 ", 5, "2011-01-03 10:00:00"),
        _line("13", "A1", 5, "2011-01-09 10:00:00"),
        _line("C1", "A1", -5, "2011-01-05 09:59:00"),
        _line("C1", "A1", -5, "2011-01-05 09:59:00"),
        _line("C2", "A1", -5, "2011-01-03 10:00:00"),
        _line("C3", "A1", -5, "not a time"),
        _line("C4", "A1", -5, "2011-01-05 10:00:00", customer=None),
    ])
    got = {r.invoice: (r.sale_invoice, r.days_to_cancel) for r in match_cancellations(raw).collect()}
    assert got == {"C1": ("11", 1), "C2": ("11", 0), "C3": (None, None), "C4": (None, None)}
    assert match_cancellations(raw).count() == 4


def test_csv_exchange_loses_nothing(spark, sf0001, tmp_path):
    odd = ['a, "b"\\', " x\t", "line\nbreak", "", None, "Größe 漢字", '"', "\\"]
    sales = runs.sales(spark, sf0001).limit(len(odd)).toPandas()
    sales["description"] = odd  # made-up descriptions that CSV readers trip over
    table = spark.createDataFrame(sales, runs.sales(spark, sf0001).schema)
    table.write.parquet(f"{tmp_path}/retail_sales.parquet")
    runs.customer_table(spark, sf0001).write.parquet(f"{tmp_path}/customer_summary.parquet")
    back = runs.sales_csv_exchange(spark, str(tmp_path))
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_a_time_with_a_line_break_is_no_time(spark):
    times = spark.createDataFrame([("2011-01-01 10:00:00",), ("2011-01-01 10:00:00\n",)], "t string")
    assert [r[0] for r in times.select(parse_invoice_time(F.col("t"))).collect()] == [ts("2011-01-01 10:00:00"), None]
