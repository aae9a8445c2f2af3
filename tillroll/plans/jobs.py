"""Whole jobs: the cleaning job, the customer job, the end-to-end first
stage, the SQL report suite and the advanced-analysis job.

Each job reads its inputs with fixed schemas, writes its tables under an
output folder (replacing the previous copy) and returns where it wrote.
Written tables are read back by later steps, which also cuts the lineage
between stages.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    clustering,
    cohorts,
    customer_value,
    customers,
    forecast,
    markets,
    products,
    trends,
)
from tillroll.operators.cleaning import accepted_lines, cleaning_audit, normalise_text
from tillroll.operators.features import sales_fact
from tillroll.operators.validation import assert_valid, validate_sales
from tillroll.schema import CUSTOMER_COLUMNS, SALES_COLUMNS
from tillroll.sources.extracts import ingest_extracts, read_customers, read_sales, register_sales
from tillroll.sources.sinks import export_audit, write_table

log = logging.getLogger(__name__)


@dataclass
class JobOutput:
    """Tables a job wrote, by name, and the validation report if any."""

    tables: dict[str, str] = field(default_factory=dict)
    checks: list = field(default_factory=list)


def build_sales_fact(spark: SparkSession, extracts: Mapping[str, str], out_root: str, fmt: str = "parquet") -> JobOutput:
    """Raw extracts to the validated sales fact, plus the cleaning audit.

    The accepted lines are kept (memory, spilling to disk) while the six checks
    run, so repeats are removed once; if a check fails nothing is written.  The
    fact is written partitioned by year, then the audit with the start time.  Lines
    are counted for the audit as they are written.
    """
    started = datetime.now()
    raw = ingest_extracts(spark, extracts, fmt=fmt, report=True).drop("extract")
    lines = accepted_lines(raw).persist(StorageLevel.MEMORY_AND_DISK)
    fact = sales_fact(normalise_text(lines), worth="worth")
    try:
        checks = assert_valid(validate_sales(fact, worth="worth"))
        out = JobOutput(checks=checks)
        written = Observation()
        counted = fact.drop("worth").observe(written, F.count(F.lit(1)).alias("lines"))
        out.tables["sales_fact"] = write_table(counted, f"{out_root}/sales_fact", partition_by=["year"])
    finally:
        lines.unpersist()
    audit = cleaning_audit(raw, kept=written.get["lines"])
    out.tables["cleaning_audit"] = export_audit(audit, f"{out_root}/cleaning_audit", started)
    return out


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """A written sales fact with its columns in the standard order."""
    return read_sales(spark, path).select(*SALES_COLUMNS)


def build_customer_table(sales: DataFrame, out_root: str) -> JobOutput:
    """The scored customer table, written as one table."""
    table = customers.customer_rfm_table(sales)
    return JobOutput(tables={"customer_summary": write_table(table, f"{out_root}/customer_summary")})


def first_stage(spark: SparkSession, extracts: Mapping[str, str], out_root: str) -> JobOutput:
    """Extracts -> validated fact -> customer table, every table written."""
    out = build_sales_fact(spark, extracts, out_root)
    fact = read_fact(spark, out.tables["sales_fact"])
    out.tables.update(build_customer_table(fact, out_root).tables)
    return out


def report_queries(sales: DataFrame) -> dict[str, DataFrame]:
    """The twenty-five business result sets over one sales fact."""
    return {
        "monthly_revenue": trends.monthly_revenue(sales),
        "quarterly_revenue": trends.quarterly_revenue(sales),
        "top_products_by_revenue": products.top_products_by_revenue(sales),
        "top_products_by_volume": products.top_products_by_volume(sales),
        "country_performance": markets.country_performance(sales),
        "customer_pareto": customer_value.customer_pareto(sales),
        "new_vs_repeat": cohorts.new_vs_repeat(sales),
        "aov_trend": trends.aov_trend(sales),
        "top_customers": customer_value.top_customers(sales),
        "cohort_retention": cohorts.cohort_retention(sales),
        "weekday_revenue": trends.weekday_revenue(sales),
        "running_revenue": trends.running_revenue(sales),
        "churn_risk": customer_value.churn_risk(sales),
        "basket_size_distribution": products.basket_size_distribution(sales),
        "top_product_per_country": markets.top_product_per_country(sales),
        "country_yoy_growth": markets.country_yoy_growth(sales),
        "top_products_per_category": products.top_products_per_category(sales),
        "purchase_frequency": customer_value.purchase_frequency(sales),
        "zero_repeat_skus": products.zero_repeat_skus(sales),
        "revenue_concentration": products.revenue_concentration(sales),
        "hourly_revenue": trends.hourly_revenue(sales),
        "rfm_ntile_summary": customer_value.rfm_ntile_summary(sales),
        "weekend_vs_weekday": trends.weekend_vs_weekday(sales),
        "monthly_active_customers": trends.monthly_active_customers(sales),
        "customer_360": customer_value.customer_360(sales),
    }


def _summary(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in tables.items()]
    return spark.createDataFrame(rows, "table string, path string, rows long").orderBy("table")


def sql_report_suite(spark: SparkSession, sales_path: str, out_root: str, view: str = "retail_sales") -> DataFrame:
    """Expose the fact to SQL as ``view`` and write all twenty-five reports.

    Returns one row per written table with its path and row count.
    """
    sales = register_sales(read_sales(spark, sales_path), view)

    def write(report: tuple[str, DataFrame]) -> tuple[str, str]:
        name, rows = report
        return name, write_table(rows, f"{out_root}/reports/{name}")

    # A few at a time, so that the last tasks of one report don't leave the cluster idle.
    with ThreadPoolExecutor(max_workers=4) as pool:
        tables = dict(pool.map(write, report_queries(sales).items()))
    return _summary(spark, tables)


def analysis_report_job(spark: SparkSession, sales_path: str, customers_path: str, out_root: str) -> DataFrame:
    """Forecast, customer clusters and cohort retention, each written out."""
    sales = read_sales(spark, sales_path)
    cust = read_customers(spark, customers_path).select(*CUSTOMER_COLUMNS)
    root = f"{out_root}/analysis"
    tables = {"revenue_forecast": write_table(forecast.revenue_forecast(sales), f"{root}/revenue_forecast")}
    tables["revenue_trend"] = write_table(forecast.revenue_trend(sales), f"{root}/revenue_trend")
    tables["customer_clusters"] = write_table(clustering.customer_clusters(cust), f"{root}/customer_clusters")
    clustered = spark.read.parquet(tables["customer_clusters"])
    tables["cluster_profiles"] = write_table(clustering.cluster_profiles(clustered), f"{root}/cluster_profiles")
    tables["cohort_retention"] = write_table(cohorts.cohort_retention(sales), f"{root}/cohort_retention")
    tables["retention_matrix"] = write_table(cohorts.retention_matrix(sales), f"{root}/retention_matrix")
    return _summary(spark, tables)

