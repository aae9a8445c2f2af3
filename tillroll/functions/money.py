"""Money arithmetic with exact rounding.

Sums are always taken over decimals, so totals do not depend on how rows are
partitioned.  Rounded ratios (order values, shares, means) are computed in
integer units with half-away-from-zero rounding, which avoids both binary
floating point and the six-digit scale Spark keeps when it divides wide
decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WIDE = DecimalType(38, 0)


def _unscaled(col: Column, scale: int) -> Column:
    """The column as an integer number of 10^-scale units."""
    return (col.cast(DecimalType(38, scale)) * F.lit(10**scale)).cast(_WIDE)


def rounded_ratio(
    num: Column,
    den: Column,
    scale: int,
    *,
    num_scale: int = 2,
    den_scale: int = 0,
    times: int = 1,
    precision: int = 18,
) -> Column:
    """``round(times * num / den, scale)``, half away from zero, exact.

    ``num`` and ``den`` are decimals or integers holding at most ``num_scale``
    and ``den_scale`` decimal places.  Null when ``den`` is zero or null.
    """
    n = _unscaled(num, num_scale) * F.lit(times * 10 ** (scale + den_scale)).cast(_WIDE)
    d = _unscaled(den, den_scale) * F.lit(10**num_scale).cast(_WIDE)
    q = F.call_function("div", F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(d == 0, F.lit(None)).when(negative & (n != 0), -q).otherwise(q)
    if scale == 0:
        return signed.cast(DecimalType(precision, 0))
    return (signed.cast(_WIDE) / F.lit(10**scale)).cast(DecimalType(precision, scale))


def round_money(col: Column, scale: int = 2, precision: int = 38) -> Column:
    """Decimal rounding, half away from zero."""
    return F.round(col, scale).cast(DecimalType(precision, scale))


def half_even_pence(value: Column) -> Column:
    """A double amount rounded to pence half-to-even, as NumPy rounds floats."""
    return (F.rint(value * F.lit(100.0)) / F.lit(100.0)).cast(DecimalType(18, 2))


def as_double(col: Column) -> Column:
    return col.cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """Unrounded double ratio, null when the divisor is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


# ---------------------------------------------------------------- DuckDB text
def sql_rounded_ratio(
    num: str,
    den: str,
    scale: int,
    *,
    num_scale: int = 2,
    den_scale: int = 0,
    times: int = 1,
    precision: int = 18,
) -> str:
    """DuckDB twin of :func:`rounded_ratio`, as SQL text."""
    n = f"(CAST(({num}) * {10**num_scale} AS HUGEINT) * {times * 10 ** (scale + den_scale)})"
    d = f"(CAST(({den}) * {10**den_scale} AS HUGEINT) * {10**num_scale})"
    r = (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)"
    )
    if scale == 0:
        return f"CAST({r} AS DECIMAL({precision},0))"
    return f"CAST(CAST({r} AS DECIMAL(38,0)) * CAST({10.0 ** -scale:.{scale}f} AS DECIMAL(38,{scale})) AS DECIMAL({precision},{scale}))"
