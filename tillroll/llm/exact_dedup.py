"""Exact duplicates: texts equal once white space is deleted.

Rows are combined in three steps, each comparing whole texts and not digests
alone: inside every input partition, then per (digest, salt), then per digest
over the salts' winners. A text that makes up a third of all rows therefore
reaches the last step as one row per salt. Texts are dropped after that step;
documents find their group again by (digest, salt), so the hot text's documents
stay spread over the salts too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import SPACE_CLASS, text_or_empty
from tillroll.session import checkpoint_root

SALTS = 32  # at most 63: the salts a text occurs in are kept as bits of a long


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def duplicate_groups(docs: DataFrame, digest=sha256) -> DataFrame:
    """Every row's group of equal texts and the document that stands for it.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, keep_id, group_size, kept, text_sha256. The kept document
    has the most characters in its original text, then the smallest id. Null
    texts count as empty, and all empty texts are equal. Rows that repeat an id
    count as separate rows and share one answer. Texts whose ``digest`` collides
    are told apart by their content.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = text_or_empty("text")
    rows = docs.select(
        F.col("doc_id"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"),
        F.regexp_replace(text, SPACE_CLASS + "+", "").alias("content"),
        F.length(text).alias("chars"),
    ).withColumn("digest", digest(F.col("content")))

    # Grouping combines inside each input partition before rows are shuffled by salt.
    salted = rows.groupBy("digest", "salt", "content", "chars").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    groups = (
        salted.repartition("digest")
        .groupBy("digest", "content", "chars")
        .agg(
            F.min("first_id").alias("first_id"),
            F.sum("n").alias("n"),
            F.expr("bit_or(shiftleft(1L, salt))").alias("salts"),
        )
        .groupBy("digest", "content")
        .agg(
            F.max_by("first_id", "chars").alias("keep_id"),
            F.sum("n").alias("group_size"),
            F.bit_or("salts").alias("salts"),
        )
        .select("digest", "keep_id", "group_size", "salts")
        .withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("digest")))
        .checkpoint()
    )
    spread = groups.where("texts = 1").select(
        "digest",
        F.explode(F.expr(f"filter(sequence(0, {SALTS - 1}), s -> (shiftright(salts, s) & 1) = 1)")).alias("salt"),
        "keep_id",
        "group_size",
    )
    members = rows.select("doc_id", "digest", "salt").join(spread, ["digest", "salt"])
    clashing = groups.where("texts > 1").select("digest").distinct()
    if not clashing.isEmpty():
        members = members.unionByName(_members_by_content(rows, clashing), allowMissingColumns=True)
    return members.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _members_by_content(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """The groups of documents whose digest stands for several texts, found by the texts themselves."""
    equal = Window.partitionBy("digest", "content")
    best = equal.orderBy(F.desc("chars"), F.asc_nulls_last("doc_id"))
    return rows.join(digests, "digest", "left_semi").select(
        "doc_id",
        "digest",
        "salt",
        F.first("doc_id").over(best).alias("keep_id"),
        F.count(F.lit(1)).over(equal).alias("group_size"),
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stand for their group, with all their columns."""
    kept = duplicate_groups(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")
