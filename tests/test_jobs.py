import os
import tempfile

import pytest

from tests.helpers import raw_frame
from tests.test_cleaning import DIRTY
from tillroll.plans import jobs


def _extracts(spark, rows_y1, rows_y2):
    scratch = tempfile.mkdtemp(prefix="tillroll-job-")
    paths = {}
    for name, rows in (("extract_lines_y1", rows_y1), ("extract_lines_y2", rows_y2)):
        raw_frame(spark, rows).write.parquet(f"{scratch}/{name}.parquet")
        paths[name] = f"{scratch}/{name}.parquet"
    return scratch, paths


def test_cleaning_job_writes_fact_and_audit(spark):
    scratch, paths = _extracts(spark, DIRTY[:5], DIRTY[5:])
    out = jobs.first_stage(spark, paths, f"{scratch}/out")
    fact = jobs.read_fact(spark, out.tables["sales_fact"])
    assert fact.count() == 4
    listed = sorted(n for n in os.listdir(out.tables["sales_fact"]) if not n.startswith("."))
    assert listed[0] == "_SUCCESS" and all(n.startswith("year=") for n in listed[1:])
    audit = spark.read.parquet(out.tables["cleaning_audit"])
    assert audit.where("generated_at IS NULL").count() == 0 and audit.count() == 6
    assert spark.read.parquet(out.tables["customer_summary"]).count() == 2


def test_sales_of_a_fraction_of_a_penny_pass(spark):
    tiny = [("2001", "1", "X", 1, "2011-01-01 10:00:00", 0.0004, "7", "UK")]
    scratch, paths = _extracts(spark, DIRTY, tiny)
    fact = jobs.read_fact(spark, jobs.build_sales_fact(spark, paths, f"{scratch}/out").tables["sales_fact"])
    assert [float(r.revenue) for r in fact.where("invoice = '2001'").collect()] == [0.0]
