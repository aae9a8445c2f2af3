"""Near duplicates by SimHash fingerprints.

A document's fingerprint is the majority vote, bit by bit, of the hashes of its
word shingles. Documents whose fingerprints differ in few bits are linked, and
linked documents form a group.

Links are searched in a hierarchical index. Its upper nodes are bit patterns: the
64 bits are cut into blocks, and two fingerprints that differ in at most d bits
agree on all but d of them. Every fingerprint is filed under each choice of
blocks it could agree on, so near ones meet under at least one pattern. Spark
spreads the patterns; inside one, ``gray_index`` searches the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.gray_index import connect_near
from tillroll.llm.words import utf8, words
from tillroll.session import checkpoint_root

SALTS = 32
_SHINGLES_AT_ONCE = 1 << 16
_ROWS_AT_ONCE = 1 << 19


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of UTF-8 text: bit b is set if it is in over half the shingles' XXH64 (seed 42).

    Shingles are runs of ``shingle`` lower-cased words, repeats included; a
    shorter text is one shingle, a text without words has fingerprint 0.
    """
    found = words(text)
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    count = max(1, len(found) - shingle + 1)
    ends = ends[min(shingle, len(found)) - 1 :]
    votes = np.zeros(64, np.int64)
    for at in range(0, count, _SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + _SHINGLES_AT_ONCE].tolist(), ends[at : at + _SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and the fingerprint of its whole text, as a signed long; null texts count as empty."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    return texts.mapInArrow(read, "doc_id long, fingerprint long")


def _patterns(most: int) -> list[int]:
    """Masks of the blocks on which fingerprints with at most ``most`` differing bits may agree."""
    edges = np.linspace(0, 64, most + 3).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def near_links(prints: DataFrame, most: int = 4, node_size: int = 1 << 20) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``most`` bits of each other.

    ``prints`` has distinct longs in ``fingerprint``. A pattern with over
    ``node_size`` fingerprints is cut into parts, and every two parts are searched
    in a task of their own, so a task's memory is bounded and no pair is lost.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in _patterns(most)]
    filed = prints.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("node", "pattern"),
    )
    # At most one row per node_size fingerprints and mask, so small enough to send to every task.
    crowded = filed.groupBy("node", "pattern").count().where(F.col("count") > node_size)
    parts = F.coalesce(F.ceil(F.col("count") / node_size).cast("int"), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    placed = (
        filed.join(F.broadcast(crowded), ["node", "pattern"], "left")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("pattern", (F.least("own", "other") * F.lit(1 << 20) + F.greatest("own", "other")).cast("long").alias("cell"), F.col("node").cast("long").alias("node"), "fingerprint")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([batch[c].to_numpy() for c in ("node", "pattern", "cell", "fingerprint")]))
            if sum(h.shape[1] for h in held) >= _ROWS_AT_ONCE:
                rows = np.concatenate(held, axis=1)
                last = np.flatnonzero((rows[:3] != rows[:3, -1:]).any(0))
                cut = int(last[-1]) + 1 if len(last) else 0  # the last node may go on
                held = [rows[:, cut:]]
                if cut:
                    yield edges(rows[:, :cut])
        if held:
            yield edges(np.concatenate(held, axis=1))

    def edges(rows: np.ndarray) -> pa.RecordBatch:
        new = np.r_[True, (rows[:3, 1:] != rows[:3, :-1]).any(0)]
        alone = new & np.r_[new[1:], True]
        a, b = connect_near(np.cumsum(new)[~alone], rows[3][~alone].view(np.uint64), most)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    keys = ["node", "pattern", "cell"]
    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """Every document's fingerprint and group of near duplicates.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id among all documents reachable over links of at most ``most`` differing
    bits. Null and empty texts have fingerprint 0 and are linked like any other.
    """
    checkpoint_root(docs.sparkSession)
    marked = (
        fingerprints(docs, shingle).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).checkpoint()
    )
    # A fingerprint shared by very many documents is met as one row per salt.
    salted = marked.groupBy("fingerprint", "salt").agg(F.min("doc_id").alias("first_id"))
    prints = salted.groupBy("fingerprint").agg(F.min("first_id").alias("first_id")).checkpoint()
    roots = connected_components(near_links(prints.select("fingerprint"), most))
    rooted = prints.join(roots.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return (
        marked.join(salted.join(named, "fingerprint").select("fingerprint", "salt", "component_id"), ["fingerprint", "salt"])
        .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns."""
    groups = near_duplicate_groups(docs, shingle, most)
    return docs.join(groups.where("doc_id <=> component_id").select("doc_id").distinct(), "doc_id", "left_semi")
