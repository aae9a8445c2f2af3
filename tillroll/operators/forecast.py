"""Monthly revenue trend and a short linear forecast.

The series has one row per month present (a partial last month is kept, a
missing month is skipped), so it is bounded by the calendar; the fit uses
Spark's own ``regr_*`` least-squares aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schema import MONEY_SUM


def smoothed_revenue(sales: DataFrame, window: int = 3) -> DataFrame:
    """Monthly revenue, 0-based position ``idx`` and a centred ``window``-month
    mean, null where the frame is not full (both ends)."""
    half = window // 2
    m = sales.groupBy("year", "month").agg(F.sum("revenue").alias("rev"))
    order = Window.orderBy("year", "month")
    frame = order.rowsBetween(-half, half)
    full = F.count("rev").over(frame) == window
    return m.select(
        "year",
        "month",
        (F.row_number().over(order) - 1).cast("int").alias("idx"),
        F.col("rev").cast(MONEY_SUM).alias("revenue"),
        F.when(full, F.sum("rev").over(frame).cast("double") / F.lit(float(window))).alias("smoothed"),
    ).orderBy("year", "month")


def revenue_trend(sales: DataFrame, window: int = 3) -> DataFrame:
    """Least-squares line through the non-null smoothed points, with the
    population standard deviation of its residuals.  Null with < 2 points."""
    series = smoothed_revenue(sales, window).where(F.col("smoothed").isNotNull())
    fit = series.agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("smoothed", "idx").alias("slope"),
        F.regr_intercept("smoothed", "idx").alias("intercept"),
    )
    params = fit.select(F.struct("slope", "intercept")).scalar()
    resid = F.col("smoothed") - (params["slope"] * F.col("idx") + params["intercept"])
    sigma = series.agg(F.stddev_pop(resid)).scalar()
    enough = F.col("points") >= 2
    return fit.select(
        F.col("points").cast("long").alias("points"),
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("intercept")).alias("intercept"),
        F.when(enough, sigma).alias("resid_sigma"),
    )


def revenue_forecast(sales: DataFrame, n_ahead: int = 3, z: float = 1.28, window: int = 3) -> DataFrame:
    """Forecast for the next ``n_ahead`` positions after the last observed
    month, with a constant band of +/- ``z`` residual sigmas."""
    last = smoothed_revenue(sales, window).agg(F.max("idx")).scalar()
    trend = revenue_trend(sales, window)
    steps = trend.select("*", F.explode(F.sequence(F.lit(1), F.lit(n_ahead))).alias("step"))
    idx = (last + F.col("step")).cast("int")
    forecast = F.col("slope") * idx + F.col("intercept")
    band = F.lit(float(z)) * F.col("resid_sigma")
    return steps.select(
        F.col("step").cast("int").alias("step"),
        idx.alias("idx"),
        forecast.alias("forecast"),
        (forecast - band).alias("lower"),
        (forecast + band).alias("upper"),
    ).orderBy("step")


def forecast_backtest(sales: DataFrame, n_ahead: int = 3, z: float = 1.28, window: int = 3, first_origin: int = 4) -> DataFrame:
    """Forecasts that each past month would have given, against what was sold.

    For every origin month from position ``first_origin`` on, the line, its band
    and the forecast use the months up to the origin alone. One row per origin and
    step whose target month is in the data.
    """
    half = window // 2
    series = smoothed_revenue(sales, window)
    last = F.max("idx").over(Window.partitionBy())
    # A smoothed value is known once its frame is full, and serves every origin from there on.
    first = F.greatest(F.col("idx") + half, F.lit(first_origin))
    points = (
        series.withColumn("_last", last)
        .where(F.col("smoothed").isNotNull() & (first <= F.col("_last")))
        .select("idx", "smoothed", F.explode(F.sequence(first, F.col("_last"))).alias("origin_idx"))
    )
    origin = Window.partitionBy("origin_idx")
    line = points.withColumns(
        {"slope": F.regr_slope("smoothed", "idx").over(origin), "intercept": F.regr_intercept("smoothed", "idx").over(origin)}
    )
    fits = line.groupBy("origin_idx", "slope", "intercept").agg(
        F.stddev_pop(F.col("smoothed") - (F.col("slope") * F.col("idx") + F.col("intercept"))).alias("sigma")
    )
    steps = fits.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n_ahead)))).withColumn("idx", F.col("origin_idx") + F.col("step"))
    forecast = F.col("slope") * F.col("idx") + F.col("intercept")
    band = F.lit(float(z)) * F.col("sigma")
    actual = F.col("revenue").cast("double")
    return (
        steps.join(series, "idx")
        .withColumns({"forecast": forecast, "lower": forecast - band, "upper": forecast + band})
        .select(
            "origin_idx",
            "step",
            "year",
            "month",
            F.col("revenue").alias("actual"),
            "forecast",
            "lower",
            "upper",
            (100 * (F.col("forecast") - actual) / F.nullif(actual, F.lit(0.0))).alias("error_pct"),
            actual.between(F.col("lower"), F.col("upper")).alias("in_band"),
        )
        .orderBy("origin_idx", "step")
    )


def _yearly_growth(sales: DataFrame, memory: float) -> DataFrame:
    """Per month: its number ``at`` on the calendar, revenue, and growth over the year before as seen at its end.

    Growth compares months with the same months a year earlier, each further month back counting ``memory``
    times as much. The latest month may be cut short, so its forerunner counts up to the same day.
    """
    at = F.col("year") * 12 + F.col("month")
    clock = F.col("invoicedate")
    day = sales.agg(F.max("invoicedate") - F.expr("INTERVAL '1' YEAR")).scalar()
    beyond = (clock > day) & (F.trunc(clock.cast("date"), "month") == F.trunc(day.cast("date"), "month"))
    so_far = F.coalesce(F.sum(F.when(~beyond, F.col("revenue"))), F.lit(0))
    months = sales.groupBy(at.alias("at")).agg(
        F.sum("revenue").cast("double").alias("revenue"), so_far.cast("double").alias("so_far")
    )
    before = months.select((F.col("at") + 12).alias("at"), F.col("so_far").alias("before"))
    pairs = months.join(before, "at").select(F.col("at").alias("then"), F.col("revenue").alias("now"), "before")
    weight = F.pow(F.lit(float(memory)), F.col("at") - F.col("then"))
    seen = months.join(pairs, F.col("then") <= F.col("at"), "left").groupBy("at", "revenue")
    growth = F.try_divide(F.sum(weight * F.col("now")), F.sum(weight * F.col("before")))
    return seen.agg(F.coalesce(growth, F.lit(1.0)).alias("growth"))


def _seasonal(months: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``seasonal_forecast`` to rows of ``origin`` and ``target`` month: the target's revenue a year earlier times growth.

    Where that month is missing or not over yet at the origin, the mean month of the origin's last year stands in.
    """
    origins = months.select(F.col("at").alias("origin"), "growth")
    past = months.select(F.col("at").alias("then"), F.col("revenue").alias("sold"))
    year = (F.col("then") <= F.col("origin")) & (F.col("then") > F.col("origin") - 12)
    usual = origins.join(past, year).groupBy("origin", "growth").agg(F.avg("sold").alias("usual"))
    known = (F.col("then") == F.col("target") - 12) & (F.col("then") <= F.col("origin"))
    expected = F.coalesce(F.col("sold") * F.col("growth"), F.col("usual"))
    return targets.join(usual, "origin").join(past, known, "left").withColumn("seasonal_forecast", expected).drop("then", "sold", "usual", "growth")


def seasonal_backtest(sales: DataFrame, n_ahead: int = 3, first_origin: int = 12, memory: float = 0.9) -> DataFrame:
    """Seasonal forecasts that past months would have given, beside the straight line's and what was sold.

    One row per row of ``forecast_backtest`` whose origin has a year of months before it.
    """
    line = forecast_backtest(sales, n_ahead).where(F.col("origin_idx") >= first_origin)
    numbered = smoothed_revenue(sales).select(F.col("idx").alias("origin_idx"), (F.col("year") * 12 + F.col("month")).alias("origin"))
    targets = line.withColumn("target", F.col("year") * 12 + F.col("month")).join(numbered, "origin_idx")
    return (
        _seasonal(_yearly_growth(sales, memory), targets)
        .select("origin_idx", "step", "year", "month", "actual", F.col("forecast").alias("line_forecast"), "seasonal_forecast")
        .orderBy("origin_idx", "step")
    )


def seasonal_forecast(sales: DataFrame, n_ahead: int = 3, memory: float = 0.9) -> DataFrame:
    """Revenue to expect in each of the ``n_ahead`` months after the latest one."""
    months = _yearly_growth(sales, memory)
    steps = months.agg(F.max("at").alias("origin")).where("origin IS NOT NULL").select("origin", F.explode(F.sequence(F.lit(1), F.lit(n_ahead))).alias("step"))
    month = F.pmod(F.col("target") - 1, F.lit(12)) + 1
    return (
        _seasonal(months, steps.withColumn("target", F.col("origin") + F.col("step")))
        .select("step", ((F.col("target") - month) / 12).cast("int").alias("year"), month.alias("month"), "seasonal_forecast")
        .orderBy("step")
    )


SMOOTHED_REVENUE_SQL = """
WITH m AS (SELECT year, month, sum(revenue) AS rev FROM retail_sales GROUP BY year, month)
SELECT year, month, CAST(row_number() OVER w - 1 AS INTEGER) AS idx, CAST(rev AS DECIMAL(38,2)) AS revenue,
       CASE WHEN count(rev) OVER f = 3 THEN CAST(sum(rev) OVER f AS DOUBLE) / 3.0 END AS smoothed
FROM m WINDOW w AS (ORDER BY year, month), f AS (ORDER BY year, month ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
ORDER BY year, month
"""

FORECAST_BACKTEST_SQL = """
WITH m AS (SELECT year, month, sum(revenue) AS rev FROM retail_sales GROUP BY year, month),
s AS (SELECT year, month, row_number() OVER (ORDER BY year, month) - 1 AS idx, rev FROM m),
p AS (SELECT b.idx, (a.rev + b.rev + c.rev)::DOUBLE / 3 AS smoothed FROM s a JOIN s b ON b.idx = a.idx + 1 JOIN s c ON c.idx = b.idx + 1),
f AS (SELECT o.idx AS origin, regr_slope(smoothed, p.idx) AS slope, regr_intercept(smoothed, p.idx) AS base
      FROM s o JOIN p ON p.idx < o.idx WHERE o.idx >= 4 GROUP BY o.idx),
e AS (SELECT origin, slope, base, 1.28 * stddev_pop(smoothed - slope * idx - base) AS band
      FROM f JOIN p ON p.idx < origin GROUP BY ALL),
t AS (SELECT e.*, s.*, slope * idx + base AS forecast FROM e JOIN s ON s.idx BETWEEN origin + 1 AND origin + 3)
SELECT CAST(origin AS INTEGER) AS origin_idx, CAST(idx - origin AS INTEGER) AS step, year, month, CAST(rev AS DECIMAL(38,2)) AS actual,
       forecast, forecast - band AS lower, forecast + band AS upper,
       100 * (forecast - rev::DOUBLE) / nullif(rev::DOUBLE, 0) AS error_pct,
       rev::DOUBLE BETWEEN forecast - band AND forecast + band AS in_band
FROM t ORDER BY 1, 2
"""
