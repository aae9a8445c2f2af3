"""Calendar columns derived from a wall-clock invoice time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Short weekday labels, Monday first (weekday index 0..6).
WEEKDAY_SHORT = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
# Full weekday names, Monday first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

INVOICE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_invoice_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text; anything else becomes null.

    The format check rejects other layouts the cast would accept, and
    ``try_cast`` rejects impossible dates such as 2011-02-30, without raising
    under ANSI mode.
    """
    return F.when(text.rlike(INVOICE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


SQL_INVOICE_TIME = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN TRY_CAST({c} AS TIMESTAMP) END"
)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """year, month, month_name (Jan), quarter (Q1), ISO week, day_of_week
    (Monday = 0), day_name, is_weekend, hour."""
    dow = F.weekday(ts)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "month_name": F.date_format(ts, "MMM"),
        "quarter": F.concat(F.lit("Q"), F.quarter(ts).cast("string")),
        "week": F.weekofyear(ts),
        "day_of_week": dow,
        "day_name": F.date_format(ts, "EEEE"),
        "is_weekend": dow.isin(5, 6),
        "hour": F.hour(ts),
    }


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one wall-clock time to another, the same in every session time zone."""

    def of_day(ts: Column) -> Column:
        return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)

    return F.datediff(end, start).cast("long") * 86_400 + of_day(end) - of_day(start)


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end``."""
    seconds = seconds_between(start, end)
    return ((seconds - F.pmod(seconds, F.lit(86_400))) / 86_400).cast("int")


def month_start(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "month")


def wall_clock(at: datetime) -> Column:
    """A time as it stands on the clock, whatever the time zones of Python and of the session."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def latest_time(sales: DataFrame) -> datetime:
    """Time of the latest line; any time does for an empty table."""
    return sales.agg(F.max("invoicedate")).first()[0] or datetime(1970, 1, 1)
