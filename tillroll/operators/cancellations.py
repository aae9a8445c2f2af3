"""Cancelled sales: how much of what was sold was cancelled again.

Cleaning drops cancellation invoices (numbers starting with ``C``) from the
sales fact, so these figures are taken from the raw extracts.  A raw line
with a parseable time and a positive price is either a sale (not a
cancellation invoice, positive quantity) or a cancellation (cancellation
invoice, negative quantity); other lines take no part.  Exact repeats over
the eight raw values are dropped first, as cleaning does, so the month that
both yearly extracts cover counts once.  A line's value is |quantity| x
price in pence, half to even, like the fact's revenue.

Rates compare flows of the same month or product; a cancellation is not
matched to the sale it reverses.  Each report is one grouped aggregate with
a map-side partial stage, so a hot month or product never gathers its lines
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import SQL_INVOICE_TIME, parse_invoice_time, whole_days
from tillroll.functions.money import half_even_pence, rounded_ratio
from tillroll.functions.money import sql_rounded_ratio as R
from tillroll.functions.text import sql_strip_space, strip_space
from tillroll.operators.cleaning import clean_lines, parse_dates, standardise_columns
from tillroll.schema import MONEY_SUM, RAW_COLUMNS
from tillroll.sources.extracts import SQL_RAW

SALE = "sale"
CANCEL = "cancel"


def _line_kind(prefix: str) -> Column:
    cancelled = F.coalesce(F.col("invoice").startswith(prefix), F.lit(False))
    priced = F.coalesce((F.col("price") > 0) & ~F.isnan(F.col("price")), F.lit(False))
    return F.when(priced & ~cancelled & (F.col("quantity") > 0), SALE).when(
        priced & cancelled & (F.col("quantity") < 0), CANCEL
    )


def sale_and_cancel_lines(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Raw lines to (kind, invoice, stockcode, year, month, units, value).

    ``stockcode`` is trimmed and upper-cased as in the fact; ``units`` and
    ``value`` are positive for both kinds.
    """
    lines = (
        standardise_columns(raw)
        .select(*RAW_COLUMNS)
        .transform(parse_dates)
        .where(_line_kind(prefix).isNotNull())
        .dropDuplicates(RAW_COLUMNS)
        .withColumn("kind", _line_kind(prefix))
    )
    units = F.abs(F.col("quantity"))
    return lines.select(
        "kind",
        "invoice",
        F.upper(strip_space(F.col("stockcode"))).alias("stockcode"),
        F.year("invoicedate").alias("year"),
        F.month("invoicedate").alias("month"),
        units.cast("long").alias("units"),
        half_even_pence(units.cast("double") * F.col("price")).alias("value"),
    )


def _rates(lines: DataFrame, keys: list[str]) -> DataFrame:
    sale = F.col("kind") == SALE
    cancel = F.col("kind") == CANCEL

    def total(cond: Column, col: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0))

    g = lines.groupBy(*keys).agg(
        F.count(F.when(sale, 1)).alias("sold_lines"),
        total(sale, "units").cast("long").alias("sold_units"),
        total(sale, "value").cast(MONEY_SUM).alias("sold_revenue"),
        F.count(F.when(cancel, 1)).alias("cancelled_lines"),
        F.countDistinct(F.when(cancel, F.col("invoice"))).alias("cancelled_invoices"),
        total(cancel, "units").cast("long").alias("cancelled_units"),
        total(cancel, "value").cast(MONEY_SUM).alias("cancelled_revenue"),
    )
    return g.select(
        *keys,
        "sold_lines",
        "sold_units",
        "sold_revenue",
        "cancelled_lines",
        "cancelled_invoices",
        "cancelled_units",
        "cancelled_revenue",
        rounded_ratio(F.col("cancelled_units"), F.col("sold_units"), 2, num_scale=0, times=100, precision=12).alias(
            "cancelled_units_pct"
        ),
        rounded_ratio(
            F.col("cancelled_revenue"), F.col("sold_revenue"), 2, den_scale=2, times=100, precision=12
        ).alias("cancelled_revenue_pct"),
    )


def cancellation_rate(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Per calendar month: units and revenue sold and cancelled, and the
    cancelled share of each (null in a month with no sales)."""
    return _rates(sale_and_cancel_lines(raw, prefix), ["year", "month"]).orderBy("year", "month")


def product_cancellation_rate(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Per stock code with at least one cancellation line: the same figures,
    most cancelled revenue first."""
    rates = _rates(sale_and_cancel_lines(raw, prefix), ["stockcode"]).where(F.col("cancelled_lines") > 0)
    return rates.orderBy(F.col("cancelled_revenue").desc(), F.col("stockcode").asc_nulls_last())


# ---------------------------------------------------------------- DuckDB SQL twins
_SQL_LINES = f"""
  SELECT kind, invoice, upper({sql_strip_space('stockcode')}) AS stockcode,
         year(invoicedate) AS year, month(invoicedate) AS month, abs(quantity) AS units,
         CAST(round_even(CAST(abs(quantity) AS DOUBLE) * price * 100.0, 0) / 100.0 AS DECIMAL(18,2)) AS value
  FROM (
    SELECT DISTINCT *,
      CASE WHEN NOT coalesce(starts_with(invoice, 'C'), false) AND quantity > 0 THEN 'sale'
           WHEN coalesce(starts_with(invoice, 'C'), false) AND quantity < 0 THEN 'cancel' END AS kind
    FROM (SELECT invoice, stockcode, description, quantity, {SQL_INVOICE_TIME.format(c='invoicedate')} AS invoicedate,
                 price, customer_id, country FROM {SQL_RAW} r) p
    WHERE invoicedate IS NOT NULL AND price > 0 AND NOT isnan(price)) k
  WHERE kind IS NOT NULL
"""


def _sql_rates(keys: str) -> str:
    return f"""
  SELECT {keys},
         count(*) FILTER (WHERE kind = 'sale') AS sold_lines,
         CAST(coalesce(sum(units) FILTER (WHERE kind = 'sale'), 0) AS BIGINT) AS sold_units,
         CAST(coalesce(sum(value) FILTER (WHERE kind = 'sale'), 0) AS DECIMAL(38,2)) AS sold_revenue,
         count(*) FILTER (WHERE kind = 'cancel') AS cancelled_lines,
         count(DISTINCT invoice) FILTER (WHERE kind = 'cancel') AS cancelled_invoices,
         CAST(coalesce(sum(units) FILTER (WHERE kind = 'cancel'), 0) AS BIGINT) AS cancelled_units,
         CAST(coalesce(sum(value) FILTER (WHERE kind = 'cancel'), 0) AS DECIMAL(38,2)) AS cancelled_revenue
  FROM ({_SQL_LINES}) l GROUP BY {keys}
"""


_SQL_PCTS = f"""
       {R('cancelled_units', 'sold_units', 2, num_scale=0, times=100, precision=12)} AS cancelled_units_pct,
       {R('cancelled_revenue', 'sold_revenue', 2, den_scale=2, times=100, precision=12)} AS cancelled_revenue_pct
"""

_SQL_FIGURES = (
    "CAST(sold_lines AS BIGINT) AS sold_lines, sold_units, sold_revenue, CAST(cancelled_lines AS BIGINT) AS cancelled_lines, "
    "CAST(cancelled_invoices AS BIGINT) AS cancelled_invoices, cancelled_units, cancelled_revenue"
)


def match_cancellations(raw: DataFrame) -> DataFrame:
    """Each cancelled line with the sale it most likely cancels.

    That is the customer's latest cleaned sale of the product up to the cancellation,
    of equally late ones that with the smallest invoice.  Sales and cancellations
    of a customer and product are put in order of time together, and the last sale
    before each cancellation is carried forward.
    """
    cancelled = raw.select(*RAW_COLUMNS).distinct().where(F.col("invoice").startswith("C"))
    keys = ["customer_id", "stockcode"]
    events = cancelled.select(
        F.upper(strip_space(F.col("stockcode"))).alias("stockcode"),
        strip_space(F.col("customer_id")).alias("customer_id"),
        parse_invoice_time(F.col("invoicedate")).alias("at"),
        F.struct("invoice", "quantity", "price").alias("cancelled"),
        F.lit(None).cast("struct<invoice: string, at: timestamp_ntz>").alias("sale"),
    ).unionByName(
        clean_lines(raw).select(
            *keys,
            F.col("invoicedate").alias("at"),
            F.lit(None).cast("struct<invoice: string, quantity: int, price: double>").alias("cancelled"),
            F.struct("invoice", F.col("invoicedate").alias("at")).alias("sale"),
        )
    )
    so_far = (
        Window.partitionBy(*keys)
        .orderBy(F.asc_nulls_first("at"), F.col("cancelled").isNotNull(), F.desc("sale.invoice"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = events.withColumn("last_sale", F.last("sale", ignorenulls=True).over(so_far))
    return matched.where(F.col("cancelled").isNotNull()).select(
        "cancelled.invoice",
        "stockcode",
        "customer_id",
        "cancelled.quantity",
        "cancelled.price",
        F.col("at").alias("cancelled_at"),
        F.col("last_sale.invoice").alias("sale_invoice"),
        F.col("last_sale.at").alias("sold_at"),
        whole_days(F.col("last_sale.at"), F.col("at")).alias("days_to_cancel"),
    )


CANCELLATION_RATE_SQL = f"""
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, {_SQL_FIGURES}, {_SQL_PCTS}
FROM ({_sql_rates('year, month')}) g ORDER BY year, month
"""

PRODUCT_CANCELLATION_RATE_SQL = f"""
SELECT stockcode, {_SQL_FIGURES}, {_SQL_PCTS}
FROM ({_sql_rates('stockcode')}) g WHERE cancelled_lines > 0
ORDER BY cancelled_revenue DESC, stockcode ASC NULLS LAST
"""
