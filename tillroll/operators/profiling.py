"""Profiles of raw invoice lines before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import SQL_INVOICE_TIME, parse_invoice_time
from tillroll.schema import RAW_COLUMNS
from tillroll.sources.extracts import SQL_RAW


def profile_overview(raw: DataFrame) -> DataFrame:
    """Size, valid date range, exact distinct invoices / customers / countries
    and cancelled lines (invoice starting with upper-case C), in one aggregate."""
    ts = parse_invoice_time(F.col("invoicedate"))
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.lit(len(RAW_COLUMNS)).cast("int").alias("column_count"),
        F.min(ts).alias("first_date"),
        F.max(ts).alias("last_date"),
        F.countDistinct("invoice").alias("unique_invoices"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.countDistinct("country").alias("unique_countries"),
        F.count_if(F.coalesce(F.col("invoice").startswith("C"), F.lit(False))).alias("cancelled_lines"),
    )


def profile_missing(raw: DataFrame) -> DataFrame:
    """Null count and percentage of each raw column that has nulls."""
    agg = raw.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS],
    )
    rows = F.array(*[F.struct(F.lit(i).alias("k"), F.lit(c).alias("column"), F.col(c).alias("nulls")) for i, c in enumerate(RAW_COLUMNS)])
    return (
        agg.select("_total", F.inline(rows))
        .where(F.col("nulls") > 0)
        .select(
            "column",
            F.col("nulls").cast("long").alias("nulls"),
            (F.lit(100.0) * F.col("nulls").cast("double") / F.col("_total").cast("double")).alias("pct"),
            "k",
        )
        .orderBy("k")
        .drop("k")
    )


def profile_anomalies(raw: DataFrame) -> DataFrame:
    """Negative quantities, non-positive prices and exact repeated lines.

    Repeats are counted from one group-by over all eight raw values (nulls
    equal); the partial aggregate combines hot groups map-side.
    """
    groups = raw.groupBy(*RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("quantity") < 0).alias("_neg"),
        F.count_if(F.col("price") <= 0).alias("_price"),
    )
    return groups.agg(
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("negative_quantity"),
        F.coalesce(F.sum("_price"), F.lit(0)).cast("long").alias("nonpositive_price"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


PROFILE_OVERVIEW_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(8 AS INTEGER) AS column_count,
       min({SQL_INVOICE_TIME.format(c='invoicedate')}) AS first_date,
       max({SQL_INVOICE_TIME.format(c='invoicedate')}) AS last_date,
       CAST(count(DISTINCT invoice) AS BIGINT) AS unique_invoices,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT country) AS BIGINT) AS unique_countries,
       CAST(count_if(coalesce(starts_with(invoice, 'C'), false)) AS BIGINT) AS cancelled_lines
FROM {SQL_RAW} raw
"""

_SQL_NULL_COUNTS = ", ".join(f"count_if({c} IS NULL) AS {c}" for c in RAW_COLUMNS)
_SQL_NULL_ROWS = " UNION ALL ".join(
    f"SELECT {i} AS k, '{c}' AS column_name, {c} AS nulls, total FROM t" for i, c in enumerate(RAW_COLUMNS)
)
_SQL_RAW_KEYS = ", ".join(RAW_COLUMNS)

PROFILE_MISSING_SQL = f"""
WITH t AS (SELECT count(*) AS total, {_SQL_NULL_COUNTS} FROM {SQL_RAW} raw),
u AS ({_SQL_NULL_ROWS})
SELECT column_name AS "column", CAST(nulls AS BIGINT) AS nulls, 100.0 * CAST(nulls AS DOUBLE) / CAST(total AS DOUBLE) AS pct
FROM u WHERE nulls > 0 ORDER BY k
"""

PROFILE_ANOMALIES_SQL = f"""
WITH g AS (
  SELECT count(*) AS n, count_if(quantity < 0) AS neg, count_if(price <= 0) AS bad
  FROM {SQL_RAW} raw GROUP BY {_SQL_RAW_KEYS}
)
SELECT CAST(coalesce(sum(neg), 0) AS BIGINT) AS negative_quantity,
       CAST(coalesce(sum(bad), 0) AS BIGINT) AS nonpositive_price,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM g
"""
