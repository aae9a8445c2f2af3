"""Reading raw extracts and derived tables with fixed schemas."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.schema import CUSTOMER_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, SALES_SCHEMA
from tillroll.sources.sinks import CSV_OPTIONS

log = logging.getLogger(__name__)

EXTRACT_TABLES = ("extract_lines_y1", "extract_lines_y2")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        # The header has to name the schema's columns; texts may hold line breaks.
        # An empty field is read as the null marker, here a character no text consists of,
        # so that a quoted empty text stays a text.
        reader = reader.options(**CSV_OPTIONS, multiLine="true", enforceSchema="false", mode="FAILFAST", nullValue="\0")
    return reader.load(path)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """The 21-column sales fact."""
    return read_table(spark, path, SALES_SCHEMA)


def register_sales(sales: DataFrame, name: str = "retail_sales") -> DataFrame:
    """Expose a sales fact to SQL as the temporary view ``name``.

    Returns the view as a DataFrame, so ``spark.sql`` queries over ``name``
    and DataFrame code read the same plan.
    """
    sales.createOrReplaceTempView(name)
    return sales.sparkSession.table(name)


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """The 17-column customer table."""
    return read_table(spark, path, CUSTOMER_SCHEMA)


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table exported as CSV with a header row, read with its fixed schema."""
    return read_table(spark, path, schema, fmt="csv")


def _check_columns(spark: SparkSession, name: str, path: str, fmt: str) -> None:
    try:
        found = spark.read.format(fmt).option("header", True).load(path).columns
    except Exception as exc:  # missing path, unreadable file
        raise FileNotFoundError(f"extract {name!r} cannot be read from {path}") from exc
    missing = [c for c in RAW_COLUMNS if c not in found]
    if missing:
        raise ValueError(f"extract {name!r} lacks column(s) {missing}")


def ingest_extracts(
    spark: SparkSession,
    paths: Mapping[str, str],
    fmt: str = "parquet",
    report: bool = True,
) -> DataFrame:
    """Stack yearly raw extracts by column name, keeping every line.

    Each extract is read with the fixed raw schema (customer id and invoice
    date stay text).  A missing extract or column fails at once.  The result
    carries ``extract``, the name of the source table.  With ``report`` the
    line count of each extract is logged (one aggregation over the scan).
    """
    frames = []
    for name, path in paths.items():
        _check_columns(spark, name, path, fmt)
        frames.append(read_table(spark, path, RAW_SCHEMA, fmt).withColumn("extract", F.lit(name)))
    if not frames:
        raise ValueError("no extract given")
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame)
    if report:
        for row in extract_line_counts(stacked).collect():
            log.info("extract %s: %d lines", row["extract"], row["lines"])
    return stacked


def extract_line_counts(stacked: DataFrame) -> DataFrame:
    """Lines per extract of a stacked raw table (one row per extract)."""
    return stacked.groupBy("extract").agg(F.count(F.lit(1)).alias("lines")).orderBy("extract")


def extract_paths(data_dir: str) -> dict[str, str]:
    return {name: table_path(data_dir, name) for name in EXTRACT_TABLES}


def raw_lines(spark: SparkSession, data_dir: str, report: bool = False) -> DataFrame:
    """Both yearly extracts of a folder, stacked, without the extract column."""
    return ingest_extracts(spark, extract_paths(data_dir), report=report).drop("extract")


SQL_RAW = "(SELECT * FROM extract_lines_y1 UNION ALL SELECT * FROM extract_lines_y2)"
