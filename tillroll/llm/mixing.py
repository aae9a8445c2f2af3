"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the mixture; a document's expected number of copies
is its source's target over its source's size. Walking through a source, the
expected copies add up, and a document is taken once for every integer boundary
that the running sum, started at one random offset, crosses in it. The walk goes
from short to long documents, so what is taken follows the target closely.

The running sum needs no ordered pass over a whole source: documents fall into
cells of similar size (cut further by a hash of the id), cells are counted, and
only the cells' counts are summed per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import word_count
from tillroll.session import checkpoint_root

SOURCE_WEIGHTS = (5, 2, 1)
_SIZE_STEPS = 8  # size classes per doubling of the size
_BUCKETS = 256


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: source, source_size. Sources in code point
    order, null last, weigh ``weights`` in turn. Together they get ``share``
    times all words, by weight; none gets over ``most`` times its own size, and
    what a full source can't take is shared again among the others. Full sources
    are those that fill up first when all targets rise together, so one pass in
    that order finds them.
    """
    if share > most:
        raise ValueError("the mixture can't hold more than every source's largest target")
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    earlier = Window.orderBy(full / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    total = F.sum("source_size").over(everything) * F.lit(float(share))

    def left(column, window):
        return F.coalesce(F.sum(column).over(window), F.lit(0.0))

    level = (total - left(full, earlier)) / (
        F.sum("weight").over(everything) - left(F.col("weight"), earlier)
    )
    ranked = sizes.withColumn("weight", weight).withColumn("fills", full <= F.col("weight") * level)
    taken = F.sum(F.when(F.col("fills"), full).otherwise(0.0)).over(everything)
    sharing = F.sum(F.when(F.col("fills"), 0.0).otherwise(F.col("weight"))).over(everything)
    return ranked.select(
        "source",
        "source_size",
        F.when(F.col("fills"), full).otherwise(F.col("weight") * (total - taken) / F.nullif(sharing, F.lit(0.0))).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    into: str = "mix",
) -> DataFrame:
    """Adds how often the mixture takes each document.

    Takes ``doc_id``, ``source`` and ``text``; all columns stay, and a struct named
    ``into`` (replaced if present) has size (words), source_size, target, copies
    and taken (words). No document is taken over ceil(``most``) times. Null texts
    have size 0 and null is a source of its own. Rows that repeat an id count as
    separate documents. The same rows and seed give the same mixture.
    """
    checkpoint_root(docs.sparkSession)
    size = word_count("text")
    cells = ["_source", "_class", "_bucket"]
    placed = (
        docs.withColumn("_size", size)
        .withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
        .withColumn("_class", F.floor(F.log2(F.col("_size") + 1) * _SIZE_STEPS).cast("int"))
        .withColumn("_bucket", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_BUCKETS)).cast("int"))
    )
    counted = (
        placed.groupBy(*cells)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_size").alias("_words"))
        .checkpoint()
    )
    sizes = counted.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(
        sizes.select(F.when(F.col("_source") != "", F.substring("_source", 2, 1 << 30)).alias("source"), "source_size"),
        weights, share, most,
    ).select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_source"),
        F.struct("source_size", "target").alias("_target"),
    )
    before = Window.partitionBy("_source").orderBy("_class", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counted.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .join(targets, "_source")
        .select(*cells, "_before", "_target")
    )
    rank = F.row_number().over(Window.partitionBy(*cells).orderBy("_size", "doc_id"))
    start = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1_000_003)) / F.lit(1_000_003.0)
    each = F.when(F.col("_target.source_size") > 0, F.col("_target.target") / F.col("_target.source_size")).otherwise(0.0)
    crossed = F.floor(each * F.col("_rank") + start) - F.floor(each * (F.col("_rank") - 1) + start)
    return (
        placed.withColumn("_in_cell", rank)
        .join(offsets, cells)
        .withColumn("_rank", F.col("_before") + F.col("_in_cell"))
        .withColumn("_copies", crossed.cast("long"))
        .select(
            *[F.col(f"`{c}`") for c in docs.columns if c != into],
            F.struct(
                F.col("_size").alias("size"),
                F.col("_target.source_size").alias("source_size"),
                F.col("_target.target").alias("target"),
                F.col("_copies").alias("copies"),
                (F.col("_copies") * F.col("_size")).alias("taken"),
            ).alias(into),
        )
    )


def sample_mixture(docs: DataFrame, **settings) -> DataFrame:
    """The mixture itself: each document as many times as ``mix_sources`` takes it."""
    mixed = mix_sources(docs, into="_mix", **settings)
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_mix.copies").cast("int")))).drop("_mix", "_copy")
