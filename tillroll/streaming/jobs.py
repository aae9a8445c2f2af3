"""Streaming jobs over invoice lines arriving as files.

Sources are file streams with fixed schemas; every job keeps its progress in
a checkpoint folder, so a restart resumes where it stopped.  Outputs are
either Spark's file sink (exactly-once through its commit log) or
``foreachBatch`` writes into per-batch folders (see :mod:`batchlog`), so a
replayed batch replaces its own output.  Late and out-of-order lines are
never dropped: no watermark discards them, and every derived table is
recomputed for the keys a batch touches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampNTZType

from tillroll.functions.calendar import month_start
from tillroll.functions.money import rounded_ratio
from tillroll.operators.cleaning import accepted_lines, normalise_text
from tillroll.operators.features import sales_fact
from tillroll.schema import RAW_COLUMNS, RAW_SCHEMA, SALES_COLUMNS, SALES_SCHEMA
from tillroll.streaming.batchlog import BatchLog, Snapshots


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str | None = None,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Parquet files of ``folder`` as a stream.

    With ``pattern``, the tables of the folder whose names match it, each a single
    file or a folder of part files.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if pattern:
        # The last letter in brackets makes any name a pattern; only of patterns does
        # Spark take files and folders alike.
        folder = f"{folder.rstrip('/')}/{pattern[:-1]}[{pattern[-1]}]"
    return reader.load(folder)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------------ cleaning
def stream_clean_extracts(raw: DataFrame, fact_path: str, checkpoint: str, available_now: bool = True):
    """Append cleaned lines of a raw-line stream to the fact at ``fact_path``.

    The accepted lines of each batch are kept as exported, by month, in ``<fact_path>_lines``.
    Exact repeats share their time, so a batch is compared with the stored lines of its own
    months only, and no line stays in memory from one batch to the next.
    """
    spark = raw.sparkSession
    month = StructType().add("year", IntegerType()).add("month", IntegerType())
    kept = StructType([StructField(f.name, TimestampNTZType()) if f.name == "invoicedate" else f for f in RAW_SCHEMA] + month.fields)
    lines = BatchLog(spark, f"{fact_path.rstrip('/')}_lines", kept, month.names)
    fact = BatchLog(spark, fact_path, SALES_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        by_month = {"year": F.year("invoicedate"), "month": F.month("invoicedate")}
        fresh = accepted_lines(batch, sorted_by=by_month).select(*kept.names)
        if batch_id:
            fresh.persist(StorageLevel.MEMORY_AND_DISK)
            seen = lines.read(before=batch_id).where(_touched(fresh, month.names)).alias("seen")
            new = fresh.join(seen, [fresh[c].eqNullSafe(F.col(f"seen.{c}")) for c in RAW_COLUMNS], "left_anti")
        else:
            new = fresh
        try:
            lines.write(new, batch_id)
        finally:
            fresh.unpersist()
        added = lines.read().where(F.col("batch_id") == batch_id)
        fact.write(sales_fact(normalise_text(added.select(*RAW_COLUMNS))), batch_id)

    writer = raw.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# ------------------------------------------------------------------ quarantine
QUARANTINE_REASONS = [
    "missing customer_id",
    "zero or negative revenue",
    "cancellation invoice",
    "non-positive quantity",
    "revenue mismatch",
]


def quarantine_reason() -> F.Column:
    """First row-level fact invariant a sales line breaks, null if none."""
    c = F.col
    mismatch = c("total_price").isNull() | (F.abs(c("total_price") - c("quantity") * c("price")) >= F.lit(0.01))
    return (
        F.when(c("customer_id").isNull(), QUARANTINE_REASONS[0])
        .when(F.coalesce(c("revenue") <= 0, F.lit(True)), QUARANTINE_REASONS[1])
        .when(F.coalesce(c("invoice").startswith("C"), F.lit(False)), QUARANTINE_REASONS[2])
        .when(F.coalesce(c("quantity") <= 0, F.lit(True)), QUARANTINE_REASONS[3])
        .when(F.coalesce(mismatch, F.lit(True)), QUARANTINE_REASONS[4])
    )


QUARANTINE_COLUMNS = ["invoice", "stockcode", "customer_id", "invoicedate", "quantity", "price", "total_price", "revenue", "reason"]


def quarantine_schema() -> StructType:
    fields = [SALES_SCHEMA[c] for c in QUARANTINE_COLUMNS[:-1]]
    return StructType(fields).add("reason", "string")


def stream_sales_quarantine(sales: DataFrame, out_root: str, checkpoint: str, available_now: bool = True):
    """Split a sales-line stream: passing lines to ``<out_root>/validated``,
    failing lines with their reason to ``<out_root>/quarantine``."""
    spark = sales.sparkSession
    passed = BatchLog(spark, f"{out_root}/validated", SALES_SCHEMA)
    failed = BatchLog(spark, f"{out_root}/quarantine", quarantine_schema())

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", quarantine_reason()).persist()
        try:
            passed.write(tagged.where(F.col("reason").isNull()), batch_id)
            failed.write(tagged.where(F.col("reason").isNotNull()), batch_id)
        finally:
            tagged.unpersist()

    writer = sales.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    return BatchLog(spark, f"{out_root}/quarantine", quarantine_schema()).read().select(*QUARANTINE_COLUMNS)


def read_validated(spark: SparkSession, out_root: str) -> DataFrame:
    return BatchLog(spark, f"{out_root}/validated", SALES_SCHEMA).read().select(*SALES_COLUMNS)


# ------------------------------------------------------------------ key logs
def _touched(keys: DataFrame, scope: list[str]) -> F.Column:
    """A filter on the ``scope`` columns matching the values ``keys`` holds.

    The scope is calendar columns (year and month, or a month date), so the
    distinct values a batch holds are bounded by the calendar, not by the
    data, and may be brought to the driver.  On a log partitioned by the
    scope the filter becomes a partition filter: only the touched months'
    folders are read.
    """
    values = keys.select(*scope).distinct().collect()
    match = F.lit(False)
    for row in values:
        cell = F.lit(True)
        for name in scope:
            cell = cell & (F.col(name) == F.lit(row[name]))
        match = match | cell
    return match


def _new_keys(
    log: BatchLog, batch_keys: DataFrame, keys: list[str], batch_id: int, scope: list[str] | None = None
) -> DataFrame:
    """Keys of this batch not seen in any earlier batch (replay-safe).

    Keys with a null part are left out, as distinct counts ignore them.  With
    ``scope`` (calendar columns such as year and month) only the scope values
    that the batch touches are read of earlier keys; on a log partitioned by
    them those are its only folders opened.
    """
    fresh = batch_keys.select(*keys).dropna().distinct()
    seen = log.read(before=batch_id)
    if scope:
        seen = seen.where(_touched(fresh, scope))
    return fresh.join(seen.select(*keys), keys, "left_anti")


# ------------------------------------------------------------------ monthly KPIs
def _kpi_logs(spark: SparkSession, root: str):
    month = StructType().add("year", IntegerType()).add("month", IntegerType())
    by_month = ["year", "month"]
    orders = BatchLog(spark, f"{root}/keys_orders", StructType(list(month.fields)).add("invoice", "string"), by_month)
    people = BatchLog(spark, f"{root}/keys_customers", StructType(list(month.fields)).add("customer_id", "string"), by_month)
    deltas = BatchLog(
        spark,
        f"{root}/deltas",
        StructType(list(month.fields)).add("revenue", "decimal(38,2)").add("new_orders", "long").add("new_customers", "long"),
    )
    return orders, people, deltas


def monthly_kpis_from_log(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    *_, deltas = _kpi_logs(spark, root)
    return (
        deltas.read(upto=upto)
        .groupBy("year", "month")
        .agg(
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.sum("new_orders").cast("long").alias("orders"),
            F.sum("new_customers").cast("long").alias("customers"),
        )
    )


def stream_monthly_kpis(sales: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Monthly revenue, exact distinct orders and customers, kept current.

    Each batch records the (month, invoice) and (month, customer) keys it is
    the first to see, and one delta row per month it touches; the monthly
    table at ``<root>/kpis`` is rebuilt from the deltas after every batch,
    so months touched by late lines are updated in place.
    """
    spark = sales.sparkSession
    orders, people, deltas = _kpi_logs(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("year", "month", "invoice", "customer_id", "revenue").persist()
        try:
            month = ["year", "month"]
            new_orders = _new_keys(orders, lines, ["year", "month", "invoice"], batch_id, scope=month).persist()
            new_people = _new_keys(people, lines, ["year", "month", "customer_id"], batch_id, scope=month).persist()
            orders.write(new_orders, batch_id)
            people.write(new_people, batch_id)
            rev = lines.groupBy("year", "month").agg(F.sum("revenue").alias("revenue"))
            no = new_orders.groupBy("year", "month").agg(F.count(F.lit(1)).alias("new_orders"))
            nc = new_people.groupBy("year", "month").agg(F.count(F.lit(1)).alias("new_customers"))
            delta = rev.join(no, ["year", "month"], "left").join(nc, ["year", "month"], "left").fillna(0, ["new_orders", "new_customers"])
            deltas.write(delta.withColumn("revenue", F.col("revenue").cast("decimal(38,2)")), batch_id)
            new_orders.unpersist()
            new_people.unpersist()
            table = monthly_kpis_from_log(spark, root, upto=batch_id)
            table.coalesce(1).write.mode("overwrite").parquet(f"{root}/kpis")
        finally:
            lines.unpersist()

    writer = sales.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# ------------------------------------------------------------------ customer totals
# Batches between two snapshots of the merged customer rows; set per session
# with ``spark.tillroll.streaming.compactEvery``.
COMPACT_EVERY = 50


def _compact_every(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.tillroll.streaming.compactEvery", str(COMPACT_EVERY)))


def _totals_log(spark: SparkSession, root: str) -> tuple[BatchLog, BatchLog, Snapshots]:
    keys = BatchLog(spark, f"{root}/keys_orders", StructType().add("customer_id", "string").add("invoice", "string"))
    merged = (
        StructType()
        .add("customer_id", "string")
        .add("total_revenue", "decimal(28,2)")
        .add("total_orders", "long")
        .add("total_items", "long")
        .add("first_purchase", "timestamp_ntz")
        .add("last_purchase", "timestamp_ntz")
        .add("first_key", StructType().add("t", "timestamp_ntz").add("i", "string").add("c", "string"))
    )
    changes = BatchLog(spark, f"{root}/changes", merged)
    snapshots = Snapshots(spark, f"{root}/snapshots", merged)
    return keys, changes, snapshots


def _merged_rows(
    changes: BatchLog, snapshots: Snapshots, before: int | None = None, snapshot_before: int | None = None
) -> DataFrame:
    """Merged customer rows written before batch ``before`` (all if None):
    the newest complete snapshot (below ``snapshot_before`` if given, else
    below ``before``) and the change log's batches after it."""
    upto = snapshots.latest(before if snapshot_before is None else snapshot_before)
    rows = changes.read(before=before)
    if upto is None:
        return rows
    return rows.where(F.col("batch_id") > upto).unionByName(snapshots.read(upto))


def _latest_per_customer(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("customer_id").agg(F.max_by(F.struct("*"), "batch_id").alias(name))


def customer_totals_from_log(spark: SparkSession, root: str) -> DataFrame:
    """The upserted customer table: the latest merged row of each customer."""
    _, changes, snapshots = _totals_log(spark, root)
    latest = _latest_per_customer(_merged_rows(changes, snapshots), "r")
    return latest.select("customer_id", "r.total_revenue", "r.total_orders", "r.total_items", "r.first_purchase", "r.last_purchase", F.col("r.first_key.c").alias("country"))


def stream_customer_totals(sales: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Customer totals merged by customer id as lines stream in.

    Each batch aggregates its lines per customer, counts only invoices not
    seen in earlier batches, merges the result with the customer's previous
    row and appends the merged rows under its batch id; readers take the
    latest row per customer (merge on read).  Earlier rows are read only for
    the customers the batch touches.  Every
    ``spark.tillroll.streaming.compactEvery`` batches the latest row per customer
    is written as a snapshot, and later batches read only the snapshot and
    the changes after it, so the rows read per batch stop growing with the
    number of batches.
    """
    spark = sales.sparkSession
    keys, changes, snapshots = _totals_log(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("customer_id").isNotNull()).persist()
        try:
            new = _new_keys(keys, lines, ["customer_id", "invoice"], batch_id).persist()
            keys.write(new, batch_id)
            first_key = F.struct(F.col("invoicedate").alias("t"), F.col("invoice").alias("i"), F.col("country_clean").alias("c"))
            part = lines.groupBy("customer_id").agg(
                F.sum("revenue").alias("total_revenue"),
                F.sum("quantity").cast("long").alias("total_items"),
                F.min("invoicedate").alias("first_purchase"),
                F.max("invoicedate").alias("last_purchase"),
                F.min(first_key).alias("first_key"),
            ).join(new.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_orders")), "customer_id", "left")
            earlier = _merged_rows(changes, snapshots, before=batch_id)
            touched = earlier.join(lines.select("customer_id").distinct(), "customer_id", "left_semi")
            before = _latest_per_customer(touched, "p")
            merged = part.join(before, "customer_id", "left").select(
                "customer_id",
                (F.col("total_revenue") + F.coalesce(F.col("p.total_revenue"), F.lit(0))).cast("decimal(28,2)").alias("total_revenue"),
                (F.coalesce(F.col("total_orders"), F.lit(0)) + F.coalesce(F.col("p.total_orders"), F.lit(0))).cast("long").alias("total_orders"),
                (F.col("total_items") + F.coalesce(F.col("p.total_items"), F.lit(0))).cast("long").alias("total_items"),
                F.least("first_purchase", "p.first_purchase").alias("first_purchase"),
                F.greatest("last_purchase", "p.last_purchase").alias("last_purchase"),
                F.least("first_key", "p.first_key").alias("first_key"),
            )
            changes.write(merged, batch_id)
            new.unpersist()
            if (batch_id + 1) % _compact_every(spark) == 0:
                # Built from an older snapshot, never from the folder being written (a replay).
                rows = _merged_rows(changes, snapshots, before=batch_id + 1, snapshot_before=batch_id)
                snapshot = _latest_per_customer(rows, "r")
                snapshots.write(snapshot.select("r.*"), batch_id)
        finally:
            lines.unpersist()

    writer = sales.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# ------------------------------------------------------------------ cohorts
def _cohort_log(spark: SparkSession, root: str) -> BatchLog:
    return BatchLog(
        spark,
        f"{root}/keys_customer_months",
        StructType().add("customer_id", "string").add("order_month", "date"),
        ["order_month"],
    )


def cohort_table_from_keys(keys: DataFrame, max_offset: int = 11) -> DataFrame:
    """Cohort retention cells from distinct (customer, month) keys."""
    from pyspark.sql import Window

    cm = keys.withColumn("first_month", F.min("order_month").over(Window.partitionBy("customer_id"))).withColumn(
        "month_number", F.months_between("order_month", "first_month").cast("int")
    )
    cells = cm.where(F.col("month_number") <= max_offset).groupBy(F.col("first_month").alias("cohort_month"), "month_number").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    cells = cells.withColumn("cohort_customers", size)
    return cells.select(
        "cohort_month",
        "cohort_customers",
        "month_number",
        "active_customers",
        rounded_ratio(F.col("active_customers"), F.col("cohort_customers"), 1, num_scale=0, times=100, precision=12).alias(
            "retention_rate_pct"
        ),
    )


def stream_cohort_retention(sales: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Cohort retention kept current as lines stream in.

    Each batch appends the (customer, month) keys it is first to see; the
    cohort table at ``<root>/cohorts`` is rebuilt from all keys after the
    batch, so a late line that moves a customer into an earlier cohort
    rewrites or removes the cells it changes.
    """
    spark = sales.sparkSession
    keys = _cohort_log(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        months = batch.where(F.col("customer_id").isNotNull()).select(
            "customer_id", month_start(F.col("invoicedate")).alias("order_month")
        )
        keys.write(_new_keys(keys, months, ["customer_id", "order_month"], batch_id, scope=["order_month"]), batch_id)
        table = cohort_table_from_keys(keys.read(upto=batch_id))
        table.write.mode("overwrite").parquet(f"{root}/cohorts")

    writer = sales.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def raw_stream(
    spark: SparkSession,
    folder: str,
    pattern: str | None = None,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    return file_stream(spark, folder, RAW_SCHEMA, pattern, files_per_batch, bytes_per_batch)


def sales_stream(spark: SparkSession, folder: str, pattern: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    return file_stream(spark, folder, SALES_SCHEMA, pattern, files_per_batch)


STREAM_SALES_QUARANTINE_SQL = """
WITH t AS (
  SELECT invoice, stockcode, customer_id, invoicedate, quantity, price, total_price, revenue,
    CASE WHEN customer_id IS NULL THEN 'missing customer_id'
         WHEN coalesce(revenue <= 0, true) THEN 'zero or negative revenue'
         WHEN coalesce(starts_with(invoice, 'C'), false) THEN 'cancellation invoice'
         WHEN coalesce(quantity <= 0, true) THEN 'non-positive quantity'
         WHEN coalesce(total_price IS NULL OR abs(total_price - quantity * price) >= 0.01, true) THEN 'revenue mismatch' END AS reason
  FROM retail_sales)
SELECT * FROM t WHERE reason IS NOT NULL
"""
