"""Finding test items of a benchmark inside documents, small edits included.

An item may occur with up to k edits. Cut into k + 1 pieces, at least one piece
then occurs unchanged, so exact hits of pieces show everywhere an item can be.
The text around the hits is checked with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import text_or_empty
from tillroll.session import checkpoint_root

BLOCK_CHARS = 2_000_000
WHOLE_WORDS = 20  # items of fewer characters only count where no letter or digit touches them


def plain(text: str) -> str:
    """Lower case, with single spaces between words."""
    return " ".join(text.lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """The item cut into edits + 1 pieces of nearly equal length, with their positions."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def nearest(item: str, text: str) -> tuple[int, int]:
    """Fewest edits between the item and any passage of the text, and where that passage ends."""
    size = len(item)
    places: dict[str, int] = defaultdict(int)
    for i, letter in enumerate(item):
        places[letter] |= 1 << i
    full, high = (1 << size) - 1, 1 << (size - 1)
    up, down, edits = full, 0, size  # columns where the distance rises, falls; distance of the whole item
    best = (size, 0)
    for end, letter in enumerate(text, 1):
        same = places.get(letter, 0)
        vertical = same | down
        across = (((same & up) + up) ^ up) | same
        rise = down | (full & ~(across | up))
        fall = up & across
        if rise & high:
            edits += 1
        elif fall & high:
            edits -= 1
        rise, fall = rise << 1 & full, fall << 1 & full
        up = fall | (full & ~(vertical | rise))
        down = rise & vertical
        if edits < best[0]:
            best = (edits, end)
    return best


class Items:
    """Test items ready to be found in texts."""

    def __init__(self, items: list[tuple[int, str]], tolerance: float):
        self.items = [(key, text, int(len(text) * tolerance) if len(text) >= WHOLE_WORDS else 0) for key, text in items]
        at: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, text, edits) in enumerate(self.items):
            for start, piece in pieces(text, edits):
                at[piece].append((number, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in at.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def found_in(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Item, edits and end of its best passage, for each item within its edits."""
        starts: dict[int, list[int]] = defaultdict(list)
        for last, (length, places) in self.pieces.iter(text):
            for number, offset in places:
                starts[number].append(last + 1 - length - offset)
        for number, where in starts.items():
            key, item, edits = self.items[number]
            if len(item) < WHOLE_WORDS:
                ends = (start + len(item) for start in where if not text[start - 1 : start].isalnum())
                if end := next((end for end in ends if not text[end : end + 1].isalnum()), 0):
                    yield key, 0, end
                continue
            best = (edits + 1, 0)
            done = 0
            for start in sorted(where):
                # What was searched before needs no second look, but for what may overlap its end.
                end = start + len(item) + edits
                if end <= done:
                    continue
                begin = max(0, start - edits)
                distance, at = nearest(item, text[begin:end])
                best = min(best, (distance, begin + at))
                done = end
            if best[0] <= edits:
                yield key, best[0], best[1]


def _blocks(items: DataFrame, chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _passages(spark: SparkSession, block: list[tuple[int, str]], tolerance: float) -> Callable[[Column], Column]:
    """A function of texts: the items of the block that a text contains."""
    sent = spark.sparkContext.broadcast([(key, plain(text)) for key, text in block])

    @F.pandas_udf("array<struct<item_id: long, edits: long, passage_end: long>>")
    def contained(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        items = Items(sent.value, tolerance)
        for batch in batches:
            yield pd.Series(
                [[{"item_id": i, "edits": n, "passage_end": end} for i, n, end in items.found_in(plain(text))] for text in batch],
                dtype=object,
            )

    return contained


def _searches(
    spark: SparkSession, benchmark: DataFrame, tolerance: float = 0.05, shortest: int = 1, block_chars: int = BLOCK_CHARS
) -> Iterator[Column]:
    """One search of the text column for each block of the benchmark."""
    cleaned = F.trim(F.regexp_replace("text", r"\s+", " "))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.length(cleaned) >= shortest)
    for block in _blocks(items, block_chars):
        yield _passages(spark, block, tolerance)(text_or_empty("text"))


def find_items(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The test items that documents contain.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of the
    benchmark; other columns are ignored. Case and white space don't count.
    Returns one row per document row and item: doc_id, item_id, edits (of the best
    passage, at most ``tolerance`` times the item's length) and passage_end (how
    many characters of the plain text end with it). Null and empty texts contain
    nothing. Items under 20 characters have to occur unchanged and as whole words; those
    under ``shortest`` characters are left out.
    The benchmark is taken in blocks of ``block_chars`` characters; each block is
    sent to all tasks and searched in all documents.
    """
    names = ["item_id", "edits", "passage_end"]
    found = docs.select(F.col("doc_id"), *[F.lit(0).cast("long").alias(n) for n in names]).limit(0)
    for passages in _searches(docs.sparkSession, benchmark, **settings):
        found = found.unionByName(docs.select("doc_id", F.inline(passages)))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, shortest: int = 20, **settings) -> DataFrame:
    """The documents that contain no test item, with all their columns; settings as in ``find_items``.

    Items under ``shortest`` characters occur by chance, so they cost no document.
    """
    checkpoint_root(docs.sparkSession)
    for number, passages in enumerate(_searches(docs.sparkSession, benchmark, shortest=shortest, **settings)):
        # A further block is searched in a pass of its own, so that tasks hold one at a time.
        docs = (docs.checkpoint() if number else docs).where(F.size(passages) == 0)
    return docs
