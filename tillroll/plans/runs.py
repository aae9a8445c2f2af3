"""Every query as a function of (spark, data_dir).

``data_dir`` is a folder holding the input tables as ``<name>.parquet``:
``extract_lines_y1`` and ``extract_lines_y2`` (raw yearly extracts),
``retail_sales`` (the sales fact) and ``customer_summary`` (the customer
table).  Jobs that write tables put them under the session's output folder
(see :mod:`tillroll.session`), in a sub-folder named after ``data_dir``.
"""

from __future__ import annotations

import os
import zlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll import session
from tillroll.functions.calendar import latest_time
from tillroll.operators import (
    approx,
    baskets,
    cancellations,
    churn,
    cleaning,
    clustering,
    cohorts,
    customer_value,
    customers,
    expected_value,
    forecast,
    markets,
    planning,
    product_names,
    products,
    profiling,
    recommendations,
    sequences,
    trends,
    validation,
    winback,
)
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.features import sales_fact
from tillroll.plans import jobs, refresh
from tillroll.schema import CUSTOMER_COLUMNS, SALES_COLUMNS, SALES_SCHEMA
from tillroll.sources import extracts as src
from tillroll.sources.sinks import export_audit, export_tables, write_table
from tillroll.streaming import jobs as streams


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_sales(spark, src.table_path(data_dir, "retail_sales"))


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_customers(spark, src.table_path(data_dir, "customer_summary")).select(*CUSTOMER_COLUMNS)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.raw_lines(spark, data_dir)


def out_root(spark: SparkSession, data_dir: str) -> str:
    """Where jobs over a data folder write; folders of the same name elsewhere get another place."""
    folder = data_dir.rstrip("/")
    return f"{session.output_root(spark)}/{os.path.basename(folder) or 'data'}-{zlib.crc32(folder.encode()):08x}"


# ------------------------------------------------------------ ingest, profile, clean
def ingest_extracts(spark, data_dir):
    return src.ingest_extracts(spark, src.extract_paths(data_dir), report=True)


def profile_overview(spark, data_dir):
    return profiling.profile_overview(raw(spark, data_dir))


def profile_missing(spark, data_dir):
    return profiling.profile_missing(raw(spark, data_dir))


def profile_anomalies(spark, data_dir):
    return profiling.profile_anomalies(raw(spark, data_dir))


def cleaning_audit(spark, data_dir):
    started = datetime.now()
    audit = cleaning.cleaning_audit(raw(spark, data_dir))
    path = export_audit(audit, f"{out_root(spark, data_dir)}/cleaning_audit", started)
    return spark.read.parquet(path).drop("generated_at").orderBy("step_no")


def clean_sales_fact(spark, data_dir):
    out = jobs.build_sales_fact(spark, src.extract_paths(data_dir), out_root(spark, data_dir))
    return jobs.read_fact(spark, out.tables["sales_fact"])


def validate_sales(spark, data_dir):
    """The six-check report, written and returned whether or not checks fail."""
    report = validation.validate_sales(sales(spark, data_dir))
    path = write_table(report.coalesce(1), f"{out_root(spark, data_dir)}/validation_report")
    return spark.read.parquet(path)


# ------------------------------------------------------------ customers
def customer_totals(spark, data_dir):
    return customers.customer_totals(sales(spark, data_dir))


def customer_rfm_table(spark, data_dir):
    out = jobs.build_customer_table(sales(spark, data_dir), out_root(spark, data_dir))
    return src.read_customers(spark, out.tables["customer_summary"]).select(*CUSTOMER_COLUMNS)


def extract_customer_rfm(spark, data_dir):
    out = jobs.first_stage(spark, src.extract_paths(data_dir), out_root(spark, data_dir) + "/first_stage")
    return src.read_customers(spark, out.tables["customer_summary"]).select(*CUSTOMER_COLUMNS)


def segment_distribution(spark, data_dir):
    return customers.segment_distribution(customer_table(spark, data_dir))


def segment_profile(spark, data_dir):
    return customers.segment_profile(customer_table(spark, data_dir))


def trim_customer_outliers(spark, data_dir):
    return customers.trim_customer_outliers(customer_table(spark, data_dir))


# ------------------------------------------------------------ business reports
def monthly_revenue(spark, data_dir):
    return trends.monthly_revenue(sales(spark, data_dir))


def quarterly_revenue(spark, data_dir):
    return trends.quarterly_revenue(sales(spark, data_dir))


def aov_trend(spark, data_dir):
    return trends.aov_trend(sales(spark, data_dir))


def running_revenue(spark, data_dir):
    return trends.running_revenue(sales(spark, data_dir))


def monthly_active_customers(spark, data_dir):
    return trends.monthly_active_customers(sales(spark, data_dir))


def weekday_revenue(spark, data_dir):
    return trends.weekday_revenue(sales(spark, data_dir))


def hourly_revenue(spark, data_dir):
    return trends.hourly_revenue(sales(spark, data_dir))


def weekend_vs_weekday(spark, data_dir):
    return trends.weekend_vs_weekday(sales(spark, data_dir))


def quarterly_yoy(spark, data_dir):
    return trends.quarterly_yoy(sales(spark, data_dir))


def monthly_trend_peak(spark, data_dir):
    return trends.monthly_trend_peak(sales(spark, data_dir))


def quarter_year_matrix(spark, data_dir):
    return trends.quarter_year_matrix(sales(spark, data_dir))


def weekly_pattern(spark, data_dir):
    return trends.weekly_pattern(sales(spark, data_dir))


def weekday_hour_matrix(spark, data_dir):
    return trends.weekday_hour_matrix(sales(spark, data_dir))


def country_performance(spark, data_dir):
    return markets.country_performance(sales(spark, data_dir))


def country_share(spark, data_dir):
    return markets.country_share(sales(spark, data_dir))


def country_yoy_growth(spark, data_dir):
    return markets.country_yoy_growth(sales(spark, data_dir))


def top_product_per_country(spark, data_dir):
    return markets.top_product_per_country(sales(spark, data_dir))


def top_products_by_revenue(spark, data_dir):
    return products.top_products_by_revenue(sales(spark, data_dir))


def top_products_by_volume(spark, data_dir):
    return products.top_products_by_volume(sales(spark, data_dir))


def basket_size_distribution(spark, data_dir):
    return products.basket_size_distribution(sales(spark, data_dir))


def top_products_per_category(spark, data_dir):
    return products.top_products_per_category(sales(spark, data_dir))


def zero_repeat_skus(spark, data_dir):
    return products.zero_repeat_skus(sales(spark, data_dir))


def sku_sunset(spark, data_dir):
    return products.sku_sunset(sales(spark, data_dir))


def revenue_concentration(spark, data_dir):
    return products.revenue_concentration(sales(spark, data_dir))


def top_descriptions(spark, data_dir):
    return products.top_descriptions(sales(spark, data_dir))


def safety_stock(spark, data_dir):
    return products.safety_stock(sales(spark, data_dir))


def monthly_product_trend(spark, data_dir):
    return products.monthly_product_trend(sales(spark, data_dir))


def cancellation_rate(spark, data_dir):
    return cancellations.cancellation_rate(raw(spark, data_dir))


def product_cancellation_rate(spark, data_dir):
    return cancellations.product_cancellation_rate(raw(spark, data_dir))


def customer_pareto(spark, data_dir):
    return customer_value.customer_pareto(sales(spark, data_dir))


def top_customers(spark, data_dir):
    return customer_value.top_customers(sales(spark, data_dir))


def churn_risk(spark, data_dir):
    return customer_value.churn_risk(sales(spark, data_dir))


def winback_value(spark, data_dir):
    return customer_value.winback_value(sales(spark, data_dir))


def purchase_frequency(spark, data_dir):
    return customer_value.purchase_frequency(sales(spark, data_dir))


def rfm_ntile_summary(spark, data_dir):
    return customer_value.rfm_ntile_summary(sales(spark, data_dir))


def customer_360(spark, data_dir):
    return customer_value.customer_360(sales(spark, data_dir))


def new_vs_repeat(spark, data_dir):
    return cohorts.new_vs_repeat(sales(spark, data_dir))


def customer_type_counts(spark, data_dir):
    return cohorts.customer_type_counts(sales(spark, data_dir))


def cohort_retention(spark, data_dir):
    return cohorts.cohort_retention(sales(spark, data_dir))


def retention_matrix(spark, data_dir):
    return cohorts.retention_matrix(sales(spark, data_dir))


def retention_curve(spark, data_dir):
    return cohorts.retention_curve(sales(spark, data_dir))


def kpi_cube(spark, data_dir):
    return planning.kpi_cube(sales(spark, data_dir))


def peak_window_uplift(spark, data_dir):
    return planning.peak_window_uplift(sales(spark, data_dir))


def sql_report_suite(spark, data_dir):
    return jobs.sql_report_suite(spark, src.table_path(data_dir, "retail_sales"), out_root(spark, data_dir))


# ------------------------------------------------------------ forecast, clusters
def smoothed_revenue(spark, data_dir):
    return forecast.smoothed_revenue(sales(spark, data_dir))


def revenue_trend(spark, data_dir):
    return forecast.revenue_trend(sales(spark, data_dir))


def revenue_forecast(spark, data_dir):
    return forecast.revenue_forecast(sales(spark, data_dir))


def scale_features(spark, data_dir):
    return clustering.scale_features(customer_table(spark, data_dir))


def kmeans_sweep(spark, data_dir):
    return clustering.kmeans_sweep(customer_table(spark, data_dir))


_fitted: dict[tuple[str, str], list[list[float]]] = {}


def _clustered(spark, data_dir, refit=False):
    """Customers with their clusters; the centres are fitted once per application and data folder."""
    customers_now = customer_table(spark, data_dir)
    key = (spark.sparkContext.applicationId, data_dir)
    if refit or key not in _fitted:
        _fitted[key] = clustering.fit_centers(customers_now)
    return clustering.customer_clusters(customers_now, centers=_fitted[key])


def customer_clusters(spark, data_dir):
    """Fits the clusters anew, writes the table (replacing the previous one) and reads it back."""
    path = write_table(_clustered(spark, data_dir, refit=True), f"{out_root(spark, data_dir)}/customer_clusters")
    return spark.read.parquet(path)


def cluster_centroids(spark, data_dir):
    return clustering.cluster_centroids(_clustered(spark, data_dir))


def cluster_profiles(spark, data_dir):
    return clustering.cluster_profiles(_clustered(spark, data_dir))


def segment_cluster_overlap(spark, data_dir):
    return clustering.segment_cluster_overlap(_clustered(spark, data_dir))


def analysis_report_job(spark, data_dir):
    return jobs.analysis_report_job(
        spark,
        src.table_path(data_dir, "retail_sales"),
        src.table_path(data_dir, "customer_summary"),
        out_root(spark, data_dir),
    )


def forecast_backtest(spark, data_dir):
    return forecast.forecast_backtest(sales(spark, data_dir))


def churn_prediction(spark, data_dir):
    """Writes every customer's current churn score; returns how the model does on the last 90 days."""
    lines = sales(spark, data_dir)
    write_table(churn.churn_scores(lines), f"{out_root(spark, data_dir)}/churn_scores")
    return churn.churn_backtest(lines)


def product_recommendations(spark, data_dir):
    """Writes every customer's current recommendations; returns those of 90 days before, to hold against what was bought."""
    lines = sales(spark, data_dir)
    now = recommendations.recommend_products(lines, latest_time(lines))
    write_table(now, f"{out_root(spark, data_dir)}/product_recommendations")
    return recommendations.recommendation_backtest(lines)


def winback_mailing(spark, data_dir):
    """Writes the mailing list, replacing the previous one, and reads it back."""
    path = write_table(winback.winback_mailing(sales(spark, data_dir)), f"{out_root(spark, data_dir)}/winback_mailing")
    return spark.read.parquet(path)


def winback_experiment(spark, data_dir):
    """Writes which offer each lapsed customer gets, to compare their purchases later, and reads it back."""
    lapsed = winback.winback_mailing(sales(spark, data_dir))
    path = write_table(winback.winback_experiment(lapsed), f"{out_root(spark, data_dir)}/winback_experiment")
    return spark.read.parquet(path)


def customer_value_forecast(spark, data_dir):
    """Writes what to expect of every customer from now on; returns how such a forecast did on the last 90 days."""
    lines = sales(spark, data_dir)
    write_table(expected_value.customer_value_forecast(lines), f"{out_root(spark, data_dir)}/customer_value_forecast")
    return expected_value.customer_value_backtest(lines)


def seasonal_forecast(spark, data_dir):
    """Writes the forecast of the next three months; returns how such forecasts did in the past."""
    lines = sales(spark, data_dir)
    write_table(forecast.seasonal_forecast(lines), f"{out_root(spark, data_dir)}/seasonal_forecast")
    return forecast.seasonal_backtest(lines)


def second_purchase_curve(spark, data_dir):
    return cohorts.second_purchase_curve(sales(spark, data_dir))


def purchase_sequences(spark, data_dir):
    return sequences.purchase_sequences(sales(spark, data_dir))


def misspelt_product_names(spark, data_dir):
    return product_names.misspelt_product_names(sales_fact(clean_lines(raw(spark, data_dir))))


def refresh_sales_fact(spark, data_dir):
    """Builds the fact from the first extract, brings it up to date with the second and reports the months."""
    root = f"{out_root(spark, data_dir)}/refreshed"
    first, second = (src.ingest_extracts(spark, {name: path}).drop("extract") for name, path in src.extract_paths(data_dir).items())
    refresh.start_sales_fact(first, root)
    return refresh.refresh_sales_fact(second, root)


def segment_migration(spark, data_dir):
    return customers.segment_migration(sales(spark, data_dir))


def products_bought_together(spark, data_dir):
    return baskets.products_bought_together(sales(spark, data_dir))


def cancellation_matching(spark, data_dir):
    return cancellations.match_cancellations(raw(spark, data_dir))


def sales_csv_exchange(spark, data_dir):
    """Writes the sales fact and the customer table as CSV and reads the fact back."""
    root = f"{out_root(spark, data_dir)}/csv"
    written = export_tables({"sales": sales(spark, data_dir), "customers": customer_table(spark, data_dir)}, root, fmt="csv")
    return src.scan_csv(spark, written["sales"], SALES_SCHEMA)


# ------------------------------------------------------------ approximate
def approx_monthly_active_customers(spark, data_dir):
    return approx.approx_monthly_active_customers(sales(spark, data_dir))


def approx_customer_quantiles(spark, data_dir):
    return approx.approx_customer_quantiles(customer_table(spark, data_dir))


def approx_product_reach(spark, data_dir):
    return approx.approx_product_reach(sales(spark, data_dir))


# ------------------------------------------------------------ streaming
def _stream_dirs(spark, data_dir, name):
    """Output folder of a streaming job and its progress folder, kept together so
    the progress always describes the output it sits beside."""
    root = f"{out_root(spark, data_dir)}/streams/{name}"
    return root, session.stream_checkpoint(root)


def stream_clean_extracts(spark, data_dir):
    root, checkpoint = _stream_dirs(spark, data_dir, "clean_extracts")
    raw_lines = streams.raw_stream(spark, data_dir, pattern="extract_lines_y*.parquet", bytes_per_batch=2**30)
    streams.stream_clean_extracts(raw_lines, f"{root}/sales_fact", checkpoint)
    return spark.read.parquet(f"{root}/sales_fact").select(*SALES_COLUMNS)


def stream_sales_quarantine(spark, data_dir):
    root, checkpoint = _stream_dirs(spark, data_dir, "sales_quarantine")
    streams.stream_sales_quarantine(streams.sales_stream(spark, data_dir, pattern="retail_sales.parquet"), root, checkpoint)
    return streams.read_quarantine(spark, root)


def stream_monthly_kpis(spark, data_dir):
    root, checkpoint = _stream_dirs(spark, data_dir, "monthly_kpis")
    streams.stream_monthly_kpis(streams.sales_stream(spark, data_dir, pattern="retail_sales.parquet"), root, checkpoint)
    return spark.read.parquet(f"{root}/kpis").orderBy("year", "month")


def stream_customer_totals(spark, data_dir):
    root, checkpoint = _stream_dirs(spark, data_dir, "customer_totals")
    streams.stream_customer_totals(streams.sales_stream(spark, data_dir, pattern="retail_sales.parquet"), root, checkpoint)
    return streams.customer_totals_from_log(spark, root)


def stream_cohort_retention(spark, data_dir):
    root, checkpoint = _stream_dirs(spark, data_dir, "cohort_retention")
    streams.stream_cohort_retention(streams.sales_stream(spark, data_dir, pattern="retail_sales.parquet"), root, checkpoint)
    return spark.read.parquet(f"{root}/cohorts").orderBy("cohort_month", "month_number")
