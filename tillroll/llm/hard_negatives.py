"""Hard negatives: rows of other classes that score almost as high as an anchor's own class.

A score is the inner product of two vectors scaled to integers. It is computed exactly
with fast float32 matrix products in a residue number system: once per small prime, on
remainders so small that float32 holds every sum, and then put together by the Chinese
remainder theorem.

Rows and anchors meet in blocks of bounded size, so no task holds all of either, and each
block keeps only its best few rows per anchor. Blocks are dealt out by row number, not by
label, so a label with a third of all rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf, isqrt, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.blocks import best_columns, in_blocks

ROWS_PER_BLOCK = 1 << 14
ANCHORS_PER_BLOCK = 1 << 15
_TILE = 1 << 21  # scores in memory at once
_EXACT_FLOAT32 = 1 << 24
_EXACT_FLOAT64 = 1 << 52


def moduli(width: int, largest: int) -> list[int]:
    """The largest primes that keep products of ``width`` remainders exact in float32, enough for scores up to ``largest``."""
    found: list[int] = []
    candidate = 2 * isqrt(_EXACT_FLOAT32 // max(width, 1)) + 1
    while prod(found) <= 2 * largest:
        while candidate > 2 and any(candidate % d == 0 for d in range(2, isqrt(candidate) + 1)):
            candidate -= 1
        if candidate < 3 or largest >= _EXACT_FLOAT64:
            raise ValueError(f"vectors of {width} components with scores up to {largest} can't be scored exactly")
        found.append(candidate)
        candidate -= 1
    return found


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime/2 and prime/2."""
    return values - prime * np.rint(values / prime)


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [_centred(vectors, prime).astype(np.float32) for prime in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Signed inner products of every left with every right row, from their residues."""
    scores, step = np.zeros((len(left[0]), len(right[0]))), 1
    for a, b, prime in zip(left, right, primes):
        missing = _centred((a @ b.T).astype(np.float64) - scores, prime)
        scores += step * _centred(missing * pow(step, -1, prime), prime)
        step *= prime
    return scores


def _integers(vectors: pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    """floor(scale * x) of every component; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks()
    filled = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    out = np.zeros(filled.shape)
    out[filled] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: float = 256.0,
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels a little below.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Components x
    count as floor(scale * x). An anchor's positives are the ``positives`` best other rows of
    its label. A negative scores between ``least_percent`` and ``most_percent`` of the
    positive. Higher scores come first, then smaller ids. Returns anchor_id, positive_id,
    rank (from 1), negative_id, positive_score, negative_score; positives without a negative
    are left out, and so are fewer than ``negatives`` where no more exist.

    Rows with a null in id, label, vector or component, or a component that isn't finite, take no
    part. Shorter vectors count as ending in zeros. Rows that repeat an id are candidates
    of their own, but never for an anchor with that id; the first by label and vector is
    the anchor. Raises ValueError where scores reach 2^52.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(inf)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", is_anchor.alias("_anchor")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
    )
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.abs(F.lit(scale) * x) + 1, F.lit(2.0)))
    known = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_anchor").alias("anchors"),
        F.coalesce(F.max(F.size("embedding")), F.lit(0)).alias("width"),
        F.coalesce(F.max(square), F.lit(0.0)).alias("largest"),
    ).first()
    width = known["width"]
    primes = moduli(width, int(min(known["largest"], 2.0**60)))

    anchors = rows.where("_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("own"))
    anchors = anchors.select(F.col("vec_id").alias("anchor_id"), "own.*")
    rows = rows.drop("_anchor")

    def tiles(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple[pa.Table, pa.Table, np.ndarray]]:
        """Anchors a few at a time with the rows by id and their scores."""
        rows = rows.sort_by("vec_id")
        right = residues(_integers(rows["embedding"], width, scale), primes)
        few = max(1, _TILE // max(rows.num_rows, 1))
        for start in range(0, anchors.num_rows, few):
            part = anchors.slice(start, few)
            yield rows, part, exact_scores(residues(_integers(part["embedding"], width, scale), primes), right, primes)

    def same(part: pa.Table, rows: pa.Table, of_anchor: str, of_row: str) -> np.ndarray:
        return part[of_anchor].to_numpy()[:, None] == rows[of_row].to_numpy()

    positive_fields = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())])

    def find_positives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [positive_fields.empty_table()]
        for label in pc.unique(anchors["label"]):
            alike = (table.filter(pc.equal(table["label"], label)) for table in (rows, anchors))
            for own, part, scores in tiles(*alike):
                scores[same(part, own, "anchor_id", "vec_id")] = -inf
                kept = scores.copy()
                for a, r in best_columns(scores, positives):
                    columns = [part["anchor_id"].take(a), own["vec_id"].take(r), pa.array(kept[a, r].astype(np.int64))]
                    found.append(pa.table(columns, schema=positive_fields))
        return pa.concat_tables(found)

    counts, sizes = (known["rows"], known["anchors"]), (ROWS_PER_BLOCK, ANCHORS_PER_BLOCK)
    near = in_blocks(rows, anchors, counts, sizes, find_positives, "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("place", place).where(F.col("place") <= positives)
    wanted = near.groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("own")
    )
    wanted = anchors.join(wanted, "anchor_id").select(
        "anchor_id", "label", "embedding", F.col("own.positive_id").alias("ids"), F.col("own.positive_score").alias("scores")
    )

    names = ("anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score")
    negative_fields = pa.schema([(name, pa.int32() if name == "place" else pa.int64()) for name in names])

    def find_negatives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [negative_fields.empty_table()]
        for others, part, scores in tiles(rows, anchors):
            scores[same(part, others, "label", "label") | same(part, others, "anchor_id", "vec_id")] = -inf
            counts = pc.list_value_length(part["ids"]).to_numpy()
            for place in range(positives):
                have = np.flatnonzero(counts > place)
                if not len(have):
                    break
                with_place = part.take(have)
                id_there, score_there = (pc.list_element(with_place[name], place) for name in ("ids", "scores"))
                goal, offered = score_there.to_numpy()[:, None], 100 * scores[have]
                within = (offered >= least_percent * goal) & (offered <= most_percent * goal)
                for a, r in best_columns(np.where(within, scores[have], -inf), negatives):
                    columns = [
                        with_place["anchor_id"].take(a),
                        pa.array(np.full(len(a), place, np.int32)),
                        id_there.take(a),
                        score_there.take(a),
                        others["vec_id"].take(r),
                        pa.array(scores[have[a], r].astype(np.int64)),
                    ]
                    found.append(pa.table(columns, schema=negative_fields))
        return pa.concat_tables(found)

    schema = "anchor_id long, place int, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = in_blocks(rows, wanted, counts, sizes, find_negatives, schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id"))
    return (
        hard.withColumn("rank", rank)
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
