"""What customers buy next: product categories that follow one another over their orders."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_categories(sales: DataFrame, prefix_len: int = 2) -> DataFrame:
    """customer_id, invoice, at, category of every order.

    A category is a stock-code prefix. An order's is the one with most units, then most
    revenue, then the smaller text; its time is that of its first line.
    """
    bought = sales.groupBy("customer_id", "invoice", F.substring("stockcode", 1, prefix_len).alias("category")).agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("rev"), F.min("invoicedate").alias("at")
    )
    most = F.min(F.struct((-F.col("units")).alias("units"), (-F.col("rev")).alias("rev"), "category"))
    return bought.groupBy("customer_id", "invoice").agg(F.min("at").alias("at"), most["category"].alias("category"))


def purchase_sequences(sales: DataFrame, min_support: float = 0.1, min_customers: int = 20, prefix_len: int = 2) -> DataFrame:
    """Sequences of two or more categories that many customers' orders show, with other orders in between allowed.

    ``customers`` show the sequence; ``confidence`` is their share of those who show all of it
    but the last category, and ``lift`` compares that with the share of all customers who
    ever choose the last category.
    """
    step = F.array_sort(F.collect_list(F.struct("at", "invoice", "category")))
    orders = order_categories(sales, prefix_len).groupBy("customer_id").agg(step["category"].alias("history"))
    histories = orders.select(F.transform("history", lambda category: F.array(category)).alias("sequence")).checkpoint()
    everyone = histories.count()
    needed = max(min_customers, ceil(round(min_support * everyone, 6)))
    if everyone < needed:
        found = histories.select("sequence", F.lit(0).cast("long").alias("freq")).limit(0)
    else:
        # Half a customer less, so that rounding can't ask for one more.
        spans = PrefixSpan(minSupport=(needed - 0.5) / everyone, maxPatternLength=2**31 - 1)
        found = spans.findFrequentSequentialPatterns(histories)
    found = found.select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("customers")).checkpoint()
    before = found.select(F.col("sequence").alias("start"), F.col("customers").alias("started"))
    last = found.where(F.size("sequence") == 1).select(F.col("sequence")[0].alias("last"), (F.col("customers") / everyone).alias("share"))
    longer = found.where(F.size("sequence") > 1).withColumns(
        {"start": F.slice("sequence", F.lit(1), F.size("sequence") - 1), "last": F.element_at("sequence", -1)}
    )
    confidence = F.col("customers") / F.col("started")
    return (
        longer.join(before, "start")
        .join(last, "last")
        .select("sequence", "customers", confidence.alias("confidence"), (confidence / F.col("share")).alias("lift"))
    )
