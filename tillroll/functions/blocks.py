"""Meeting every row of one table with every row of another, in blocks of bounded size.

For searches that have to score all pairs: each side is sent once per block of the
other, no task holds more than one block of each, and ``find`` keeps only the few best
matches of a pair of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(
    left: DataFrame,
    right: DataFrame,
    rows: tuple[int, int],
    sizes: tuple[int, int],
    find: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """``find`` over every block of ``left`` with every block of ``right``.

    ``rows`` has the row count of each side and ``sizes`` how many rows a block holds at most on
    average. Rows are dealt out by number, so no value makes a block larger than others.
    """
    blocks = [n // size + 1 for n, size in zip(rows, sizes)]

    def dealt(frame: DataFrame, own: int, other: int):
        numbered = frame.withColumn(f"_block{own}", F.monotonically_increasing_id() % blocks[own])
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[other] - 1).cast("long")))
        return numbered.withColumn(f"_block{other}", every).groupBy("_block0", "_block1")

    return dealt(left, 0, 1).cogroup(dealt(right, 1, 0)).applyInArrow(find, schema)


def best_columns(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``k`` best columns of each row in turn, equal scores from left to right.

    Scores of -infinity are never chosen; those that are chosen get it.
    """
    every = np.arange(len(scores))
    for _ in range(k if scores.shape[1] else 0):
        column = scores.argmax(axis=1)
        row = every[scores[every, column] > -inf]
        if not len(row):
            return
        yield row, column[row]
        scores[row, column[row]] = -inf
