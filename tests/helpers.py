"""Shared test helpers: building small tables and comparing result sets."""

import math
from datetime import datetime
from decimal import Decimal
from tillroll.schema import RAW_SCHEMA


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return str(v)[:19]
    return v


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=lambda t: tuple((x is None, str(x)) for x in t))


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def ts(text):
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
