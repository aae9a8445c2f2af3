"""Per-batch folders that make ``foreachBatch`` writes idempotent.

Structured Streaming replays a micro-batch with the same id after a failure.
Writing each batch's output to its own folder ``batch_id=<id>`` in overwrite
mode means a replay replaces, rather than duplicates, what the batch wrote;
reading the log back gives every batch exactly once.

A log may also be partitioned inside each batch folder by some of its own
columns (``batch_id=<id>/year=<y>/month=<m>``); a filter on those columns
then skips the folders of other values when the log is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, schema: StructType, partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by or [])

    def write(self, df: DataFrame, batch_id: int) -> None:
        out = df.select(*self.schema.fieldNames()).write.mode("overwrite")
        if self.partition_by:
            out = out.partitionBy(*self.partition_by)
        out.parquet(f"{self.root}/batch_id={batch_id}")

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf).exists(path)

    def read(self, before: int | None = None, upto: int | None = None) -> DataFrame:
        """Rows of every batch (or of batches before / up to an id), with ``batch_id``."""
        with_id = StructType(self.schema.fields + [StructField("batch_id", LongType())])
        if not self._exists():
            return self.spark.createDataFrame([], with_id)
        df = self.spark.read.schema(with_id).parquet(self.root)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        if upto is not None:
            df = df.where(F.col("batch_id") <= upto)
        return df


class Snapshots:
    """Compacted copies of a change log, one folder ``upto=<id>`` each.

    A snapshot holds the latest row per key over every batch up to ``id``,
    with the ``batch_id`` each row came from, so the state before a batch is
    the newest complete snapshot plus the log's batches after it.  Readers
    then scan a bounded tail of the log instead of its whole history.  A
    snapshot is written in overwrite mode from replay-safe logs, so a replay
    rewrites it unchanged; one cut short lacks ``_SUCCESS`` and is ignored.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = StructType(schema.fields + [StructField("batch_id", LongType())])

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(conf), path

    def latest(self, before: int | None = None) -> int | None:
        """Id of the newest complete snapshot (below ``before`` if given)."""
        jvm, fs, path = self._fs()
        if not fs.exists(path):
            return None
        best = None
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith("upto=")):
                continue
            upto = int(name.split("=", 1)[1])
            if before is not None and upto >= before:
                continue
            if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                continue
            best = upto if best is None else max(best, upto)
        return best

    def write(self, df: DataFrame, upto: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/upto={upto}")

    def read(self, upto: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/upto={upto}")
