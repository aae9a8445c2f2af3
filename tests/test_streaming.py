"""Streams fed in shuffled batches, stopped part-way and restarted."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import raw_frame, rows_of
from tillroll.operators.cohorts import cohort_retention
from tillroll.streaming import jobs as streams
from tillroll.sources.extracts import raw_lines, read_sales, table_path


def _split(df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in random row order: late lines arrive early and vice versa."""
    shuffled = df.withColumn("_k", F.rand(seed)).withColumn("_part", (F.col("_k") * parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_k", "_part").coalesce(1).write.parquet(f"{folder}/part{p:02d}")
    return [f"{folder}/part{p:02d}" for p in range(parts)]


def _feed(chunks, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks[:upto]):
        for name in os.listdir(chunk):
            if name.endswith(".parquet") and not os.path.exists(f"{folder}/c{i:02d}-{name}"):
                os.link(f"{chunk}/{name}", f"{folder}/c{i:02d}-{name}")


@pytest.fixture(scope="module")
def sales_chunks(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="tillroll-stream-")
    sales = read_sales(spark, table_path(sf0001, "retail_sales"))
    return sales, _split(sales, f"{scratch}/chunks", 6, 3), scratch


def _restarted(run, chunks, scratch, name):
    inbox, ckpt = f"{scratch}/{name}/inbox", f"{scratch}/{name}/ckpt"
    _feed(chunks, inbox, 3)
    run(inbox, ckpt)
    _feed(chunks, inbox, len(chunks))
    run(inbox, ckpt)
    run(inbox, ckpt)


def test_monthly_kpis_survive_restart(spark, sales_chunks):
    sales, chunks, scratch = sales_chunks
    root = f"{scratch}/kpi_out"
    _restarted(lambda inbox, ckpt: streams.stream_monthly_kpis(streams.sales_stream(spark, inbox, files_per_batch=1), root, ckpt), chunks, scratch, "kpi")
    got = spark.read.parquet(f"{root}/kpis")
    want = sales.groupBy("year", "month").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.countDistinct("invoice").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
    )
    assert rows_of(got.select(*want.columns).collect()) == rows_of(want.collect())


def test_cohorts_rewritten_by_late_lines(spark, sales_chunks):
    sales, chunks, scratch = sales_chunks
    root = f"{scratch}/cohort_out"
    _restarted(lambda inbox, ckpt: streams.stream_cohort_retention(streams.sales_stream(spark, inbox, files_per_batch=1), root, ckpt), chunks, scratch, "cohort")
    got = spark.read.parquet(f"{root}/cohorts")
    want = cohort_retention(sales)
    assert rows_of(got.select(*want.columns).collect()) == rows_of(want.collect())


def test_quarantine_holds_each_line_once(spark, sales_chunks):
    sales, chunks, scratch = sales_chunks
    root = f"{scratch}/gate_out"
    _restarted(lambda inbox, ckpt: streams.stream_sales_quarantine(streams.sales_stream(spark, inbox, files_per_batch=1), root, ckpt), chunks, scratch, "gate")
    passed, failed = streams.read_validated(spark, root), streams.read_quarantine(spark, root)
    assert passed.count() + failed.count() == sales.count()
    assert failed.where(F.col("reason").isNull()).count() == 0
    bad = sales.where(~(F.col("revenue") > 0)).count()
    assert failed.where(F.col("reason") == "zero or negative revenue").count() == bad


def test_new_keys_leave_out_null_parts_and_keys_seen_before(spark):
    from pyspark.sql.types import StructType

    from tillroll.streaming.batchlog import BatchLog

    root = tempfile.mkdtemp(prefix="tillroll-keys-")
    log = BatchLog(spark, f"{root}/keys", StructType().add("customer_id", "string").add("invoice", "string"))
    first = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", None)], "customer_id string, invoice string")
    log.write(streams._new_keys(log, first, ["customer_id", "invoice"], 0), 0)
    second = spark.createDataFrame([("a", "1"), ("a", "2"), (None, "3")], "customer_id string, invoice string")
    new = streams._new_keys(log, second, ["customer_id", "invoice"], 1)
    assert sorted(tuple(r) for r in new.collect()) == [("a", "2")]
    assert sorted(tuple(r) for r in log.read().select("customer_id", "invoice").collect()) == [("a", "1")]


def test_month_partitioned_key_log_reads_only_touched_months(spark):
    from pyspark.sql.types import IntegerType, StructType

    from tillroll.streaming.batchlog import BatchLog

    root = tempfile.mkdtemp(prefix="tillroll-month-keys-")
    schema = StructType().add("year", IntegerType()).add("month", IntegerType()).add("invoice", "string")
    log = BatchLog(spark, f"{root}/keys", schema, ["year", "month"])
    keys = ["year", "month", "invoice"]
    first = spark.createDataFrame([(2010, 12, "1"), (2011, 1, "2"), (2011, 3, "3")], schema)
    log.write(streams._new_keys(log, first, keys, 0, scope=["year", "month"]), 0)
    log.write(spark.createDataFrame([], schema), 1)
    second = spark.createDataFrame([(2011, 3, "3"), (2011, 3, "4"), (None, 3, "5")], schema)
    new = streams._new_keys(log, second, keys, 2, scope=["year", "month"])
    plan = spark._jvm.PythonSQLUtils.explainString(new._jdf.queryExecution(), "formatted")
    scans = [line for line in plan.splitlines() if line.startswith("PartitionFilters") and "batch_id" in line]
    assert scans and all("(year" in line and "= 2011)" in line and "(month" in line and "= 3)" in line for line in scans)
    assert sorted(tuple(r) for r in new.collect()) == [(2011, 3, "4")]
    assert sorted(r.invoice for r in log.read().collect()) == ["1", "2", "3"]


def test_snapshot_cut_short_is_ignored(spark):
    from pyspark.sql.types import StructType

    from tillroll.streaming.batchlog import Snapshots

    root = tempfile.mkdtemp(prefix="tillroll-snapshots-")
    snaps = Snapshots(spark, f"{root}/snapshots", StructType().add("customer_id", "string"))
    rows = spark.createDataFrame([("a", 0), ("b", 1)], "customer_id string, batch_id long")
    snaps.write(rows, 1)
    snaps.write(rows, 3)
    # Drop the success marker, as if the writer of snapshot 3 had died part-way.
    os.remove(f"{root}/snapshots/upto=3/_SUCCESS")
    assert snaps.latest() == 1
    assert snaps.latest(before=1) is None
    assert sorted(map(tuple, snaps.read(1).collect())) == [("a", 0), ("b", 1)]


def test_cleaning_stream_holds_no_lines_in_memory(spark, tmp_path):
    # Made-up lines; the first comes again in the second batch, with a new one of the same month.
    first = ("1", "A", "MUG", 1, "2011-01-05 10:00:00", 1.0, "7", None)
    batches = [[first, ("2", None, "MUG", 1, "2011-02-05 10:00:00", 1.0, "7", "UK")], [first, ("3", "A", "MUG", 1, "2011-01-06 10:00:00", 1.0, "7", "UK")]]
    fact, progress = str(tmp_path / "fact"), str(tmp_path / "progress")
    for lines in batches:
        raw_frame(spark, lines).coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        streams.stream_clean_extracts(streams.raw_stream(spark, str(tmp_path / "inbox"), bytes_per_batch=2**20), fact, progress)
    assert sorted(r.invoice for r in spark.read.parquet(fact).collect()) == ["1", "2", "3"]
    assert not os.path.exists(f"{progress}/state")
