"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each vertex that has an edge.

    ``edges`` has long columns a and b; loops and repeats do no harm. Returns
    vertex, root. Edges are rewired in rounds: first every larger neighbour of a
    vertex is tied to the vertex's smallest neighbour, then every smaller one is,
    until only stars around the roots are left. Each round combines before its
    shuffles and ends in a checkpoint, so its plan and its recovery stay short.
    """
    checkpoint_root(edges.sparkSession)
    wired = edges.select(F.greatest("a", "b").alias("b"), F.least("a", "b").alias("a")).where("a < b").distinct().checkpoint()
    state = None
    while True:
        found = wired.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if found == state:
            break
        state = found
        both = wired.select("a", "b").unionByName(wired.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("m").alias("a"), "b").where("a < b").distinct()
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b").select("m", F.explode(F.array("a", "b")).alias("v"))
        wired = small.where("m < v").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct().checkpoint()
    roots = wired.groupBy("b").agg(F.min("a").alias("root")).select(F.col("b").alias("vertex"), "root")
    return roots.unionByName(wired.select(F.col("a").alias("vertex"), F.col("a").alias("root")).distinct())
