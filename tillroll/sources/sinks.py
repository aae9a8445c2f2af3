"""Writing result tables.

Tables are Parquet folders replaced as a whole on each run, so a job that is
rerun after a failure leaves one consistent copy.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Quotes are doubled, white space is part of a text, an empty field is null and "" an
# empty text, and times are written as they stand on the wall clock.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# A file whose texts may hold line breaks is read by one task, so none may grow with the table.
CSV_LINES_PER_FILE = 500_000


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> str:
    """Replace the table at ``path`` with ``df``; CSV gets a header row."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS).option("maxRecordsPerFile", CSV_LINES_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def export_tables(tables: dict[str, DataFrame], root: str, fmt: str = "parquet") -> dict[str, str]:
    """Write several tables under ``root``, one folder each."""
    return {name: write_table(df, f"{root.rstrip('/')}/{name}", fmt=fmt) for name, df in tables.items()}


def export_audit(audit: DataFrame, path: str, started_at: datetime) -> str:
    """Persist a cleaning audit with the start time of the run that made it."""
    stamped = audit.withColumn("generated_at", F.lit(started_at).cast("timestamp_ntz"))
    return write_table(stamped.coalesce(1), path)
