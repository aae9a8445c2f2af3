"""Where the library keeps its written tables and lineage checkpoints.

Both locations come from the session so that a cluster points them at shared
storage: ``spark.checkpoint.dir`` for checkpoints and ``spark.tillroll.output.dir``
(falling back to ``spark.sql.warehouse.dir``) for written tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.tillroll.output.dir"


def output_root(spark: SparkSession) -> str:
    """Root folder under which jobs write their tables."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tillroll"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set from the configuration when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def stream_checkpoint(output: str) -> str:
    """Progress folder of a streaming job writing under ``output``.

    Progress and output must move together: a progress log that outlives its
    output would skip input the output never received.
    """
    return f"{output.rstrip('/')}/_progress"
