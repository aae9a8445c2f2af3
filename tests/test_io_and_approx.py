import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from tillroll.operators.approx import approx_customer_quantiles, approx_monthly_active_customers, approx_product_reach
from tillroll.schema import CUSTOMER_SCHEMA, SALES_SCHEMA
from tillroll.sources.extracts import (
    extract_line_counts,
    extract_paths,
    ingest_extracts,
    read_customers,
    read_sales,
    register_sales,
    scan_csv,
    table_path,
)
from tillroll.sources.sinks import export_tables


def test_ingest_keeps_every_line(spark, sf0001):
    stacked = ingest_extracts(spark, extract_paths(sf0001), report=False)
    counts = {r.extract: r.lines for r in extract_line_counts(stacked).collect()}
    y1 = spark.read.parquet(table_path(sf0001, "extract_lines_y1")).count()
    y2 = spark.read.parquet(table_path(sf0001, "extract_lines_y2")).count()
    assert counts == {"extract_lines_y1": y1, "extract_lines_y2": y2}
    assert stacked.schema["customer_id"].dataType.simpleString() == "string"
    assert stacked.schema["invoicedate"].dataType.simpleString() == "string"


def test_ingest_fails_on_missing_input(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="tillroll-io-")
    with pytest.raises(FileNotFoundError):
        ingest_extracts(spark, {"gone": f"{scratch}/nothing.parquet"})
    spark.read.parquet(table_path(sf0001, "extract_lines_y1")).drop("price").write.parquet(f"{scratch}/short")
    with pytest.raises(ValueError, match="price"):
        ingest_extracts(spark, {"short": f"{scratch}/short"})


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_exports_round_trip(spark, sf0001, fmt):
    scratch = tempfile.mkdtemp(prefix="tillroll-sink-")
    sales = read_sales(spark, table_path(sf0001, "retail_sales"))
    cust = read_customers(spark, table_path(sf0001, "customer_summary"))
    paths = export_tables({"sales": sales, "customers": cust}, scratch, fmt=fmt)
    if fmt == "csv":
        back_sales, back_cust = scan_csv(spark, paths["sales"], SALES_SCHEMA), scan_csv(spark, paths["customers"], CUSTOMER_SCHEMA)
    else:
        back_sales, back_cust = spark.read.parquet(paths["sales"]), spark.read.parquet(paths["customers"])
    assert rows_of(back_sales.collect()) == rows_of(sales.collect())
    assert rows_of(back_cust.collect()) == rows_of(cust.collect())
    assert os.path.isdir(paths["sales"])


def test_approximate_counts_within_tolerance(spark, sf001):
    sales = read_sales(spark, table_path(sf001, "retail_sales"))
    exact = sales.groupBy("year", "month").agg(F.countDistinct("customer_id").alias("c"), F.countDistinct("invoice").alias("o"))
    joined = approx_monthly_active_customers(sales).join(exact, ["year", "month"]).collect()
    for r in joined:
        assert abs(r.customers_est - r.c) <= 0.10 * r.c and abs(r.orders_est - r.o) <= 0.10 * r.o
    share_close = sum(abs(r.customers_est - r.c) <= 0.05 * r.c for r in joined) / len(joined)
    assert share_close >= 0.95
    reach = approx_product_reach(sales).join(
        sales.groupBy("stockcode").agg(F.countDistinct("customer_id").alias("b")), "stockcode"
    ).collect()
    assert all(abs(r.buyers_est - r.b) <= max(2, 0.10 * r.b) for r in reach)


def test_approximate_quantiles_rank_error(spark, sf001):
    cust = read_customers(spark, table_path(sf001, "customer_summary"))
    values = sorted(float(r.total_revenue) for r in cust.select("total_revenue").collect())
    n = len(values)
    for r in approx_customer_quantiles(cust).collect():
        target = -(-int(r.p * n * 1000) // 1000)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.revenue_q]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_registered_sales_view_answers_sql(spark, sf0001):
    sales = read_sales(spark, table_path(sf0001, "retail_sales"))
    view = register_sales(sales, "sales_view_under_test")
    by_sql = spark.sql("SELECT year, count(*) AS n, sum(revenue) AS rev FROM sales_view_under_test GROUP BY year")
    by_df = sales.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("rev"))
    assert view.columns == sales.columns
    assert sorted(map(tuple, by_sql.collect())) == sorted(map(tuple, by_df.collect()))


def test_csv_files_stay_small_enough_for_one_task(spark, tmp_path, monkeypatch):
    from tillroll.sources import sinks

    monkeypatch.setattr(sinks, "CSV_LINES_PER_FILE", 2)
    rows = spark.createDataFrame([(str(i), "line\nbreak") for i in range(5)], "id string, text string").coalesce(1)
    path = sinks.write_table(rows, str(tmp_path / "rows"), fmt="csv")
    assert len(list((tmp_path / "rows").glob("*.csv"))) == 3
    assert sorted(map(tuple, scan_csv(spark, path, rows.schema).collect())) == sorted(map(tuple, rows.collect()))
