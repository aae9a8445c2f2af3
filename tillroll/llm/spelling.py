"""Spelling variants: words one typing slip apart, found through numbered trie nodes.

Every prefix of a word is a node of a trie, every suffix a node of the trie of reversed
words. A word split at some place is then a pair of two node numbers, and so is a word
with one letter skipped. Words that share such a pair are one slip apart:

- two words with a letter skipped: that letter is replaced;
- a word with a letter skipped and a whole word: that letter is deleted or inserted.

A pair stands for one text with one gap, so it is shared by at most one whole word and
one word per letter of the alphabet. Nodes are numbered while going through the words in
order, so each word costs as many numbers as it has letters, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import text_or_empty
from tillroll.session import checkpoint_root

LETTERS = "[A-Za-zÀ-ÿ]"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PAIRS_PER_BUCKET = 1 << 20
_NODES = 40  # bits for the nodes of one part
WHOLE, SKIPPED, REPEATED = range(3)


def word_counts(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """word, n: runs of letters of at least ``shortest`` letters in all texts, A-Z in lower case, seen ``least`` times or more.

    Takes ``text``; other columns are ignored and null texts have no words.
    """
    runs = F.explode(F.regexp_extract_all(text_or_empty("text"), F.lit(f"{LETTERS}{{{shortest},}}"), 0))
    words = docs.select(runs.alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    small = F.translate("word", _CAPITALS, _SMALL)
    return words.groupBy(small.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _shared(a: str, b: str) -> int:
    """Letters that two words have in common from their start."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _in_order(words: DataFrame, key: Column) -> tuple[DataFrame, dict[int, tuple[str, list[int]]]]:
    """The words sorted over all partitions, and each partition's first word with the nodes of its prefixes."""
    ordered = words.withColumn("key", key).repartitionByRange("key").sortWithinPartitions("key").checkpoint()
    firsts = ordered.groupBy(F.spark_partition_id().alias("part")).agg(F.min("key").alias("key")).orderBy("part").collect()
    nodes: dict[int, tuple[str, list[int]]] = {}
    before, path = "", [-1]
    for part, word in firsts:
        known = _shared(before, word) + 1
        path = path[:known] + [-(part + 1 << _NODES) - i for i in range(known, len(word) + 1)]
        nodes[part], before = (word, path), word
    return ordered, nodes


def _numbered(words: list[str], part: int, firsts: dict[int, tuple[str, list[int]]], state: list) -> Iterator[list[int]]:
    """The nodes of every prefix of each word of one partition, the empty one first.

    Words in order share a prefix with their neighbours. One that reaches over the end of
    the partition is also one of the next partition's first word, which has its number.
    """
    following, path_there = firsts.get(min((p for p in firsts if p > part), default=-1), ("", [-1]))
    before, path, used = state or (*firsts[part], part << _NODES)
    for word in words:
        known = _shared(before, word) + 1
        path = path[:known]
        if known <= len(word):
            path += path_there[known : _shared(following, word) + 1]
            fresh = len(word) + 1 - len(path)
            path += range(used, used + fresh)
            used += fresh
        before = word
        yield path
    state[:] = before, path, used


def _flat(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy()


def node_pairs(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The words with an id each, in order, and their pairs of trie nodes: prefix, suffix, kind, id, n."""
    ordered, firsts = _in_order(counts, F.col("word"))
    ordered = ordered.withColumn("id", F.monotonically_increasing_id())

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list = []
        for batch in batches:
            nodes = _numbered(batch["word"].to_pylist(), TaskContext.get().partitionId(), firsts, state)
            nodes = pa.array(list(nodes), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], batch["id"], nodes], ["word", "n", "id", "prefixes"])

    forward = ordered.drop("key").mapInArrow(prefixes, "word string, n long, id long, prefixes array<long>")
    backward, lasts = _in_order(forward, F.reverse("word"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list = []
        for batch in batches:
            if not batch.num_rows:
                continue
            nodes = _numbered(batch["key"].to_pylist(), TaskContext.get().partitionId(), lasts, state)
            suffix = np.concatenate([path[::-1] for path in nodes])
            prefix, sizes = _flat(batch["prefixes"]), batch["prefixes"].value_lengths().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            inner = np.ones(len(row), bool)  # places with a letter after them
            inner[np.cumsum(sizes) - 1] = False
            letters = np.zeros(len(row), np.uint32)
            letters[inner] = np.frombuffer("".join(batch["word"].to_pylist()).encode("utf-32-le"), np.uint32)
            skip = np.flatnonzero(inner)
            # Skipping any of several equal letters in a row gives the same text; the first one counts.
            again = (letters[skip] == letters[skip - 1]) & inner[skip - 1] & (skip > 0)
            kind = np.concatenate([np.full(len(row), WHOLE), np.where(again, REPEATED, SKIPPED)])
            of = pa.array(np.concatenate([row, row[skip]]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([prefix, prefix[skip]])),
                    pa.array(np.concatenate([suffix, suffix[skip + 1]])),
                    pa.array(kind.astype(np.int8)),
                    batch["id"].take(of),
                    batch["n"].take(of),
                ],
                ["prefix", "suffix", "kind", "id", "n"],
            )

    found = backward.select("key", "word", "n", "id", "prefixes").mapInArrow(pairs, "prefix long, suffix long, kind byte, id long, n long")
    return backward.select("word", "n", "id"), found


def _near_in_bucket(pairs: pa.Table) -> pa.Table:
    """For each word that shares a pair: how many words it meets there, and the most frequent of them."""
    prefix, suffix, kind, word, n = (pairs[name].to_numpy() for name in ("prefix", "suffix", "kind", "id", "n"))
    order = np.lexsort((word, -n, suffix, prefix))
    prefix, suffix, kind, word, n = (column[order] for column in (prefix, suffix, kind, word, n))
    group = np.cumsum(np.r_[False, (prefix[1:] != prefix[:-1]) | (suffix[1:] != suffix[:-1])]) if len(word) else word
    groups = int(group[-1]) + 1 if len(group) else 0
    found = []

    def meet(these: np.ndarray, those: np.ndarray) -> None:
        """Rows ``these`` meet all rows ``those`` of their group but themselves; both hold row numbers in order."""
        size = np.bincount(group[those], minlength=groups)
        first = np.searchsorted(group[those], group[these])
        itself = np.isin(these, those, assume_unique=True)
        others = size[group[these]] - itself
        these, first, others = these[others > 0], first[others > 0], others[others > 0]
        best = those[first]
        best = np.where(best == these, those[np.minimum(first + 1, len(those) - 1)], best)
        found.append((word[these], others, n[best], word[best]))

    whole, skipped, shortened = (np.flatnonzero(chosen) for chosen in (kind == WHOLE, kind != WHOLE, kind == SKIPPED))
    if len(word):
        for these, those in ((skipped, skipped), (shortened, whole), (whole, shortened)):
            if len(those):
                meet(these, those)
    columns = [np.concatenate(column).astype(np.int64) for column in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
    return pa.table(columns, ["id", "near", "best_n", "best_id"])


def near_words(pairs: DataFrame, n_pairs: int) -> DataFrame:
    """id, n_near and best (n, id) of every word that is one slip from another.

    Pairs meet in buckets of bounded size by the hash of both nodes; each pair's own rows are at
    most one more than the alphabet has letters.
    """
    bucket = F.pmod(F.xxhash64("prefix", "suffix"), F.lit(n_pairs // _PAIRS_PER_BUCKET + 1))
    met = pairs.groupBy(bucket.alias("bucket")).applyInArrow(_near_in_bucket, "id long, near long, best_n long, best_id long")
    best = F.max(F.struct(F.col("best_n").alias("n"), (-F.col("best_id")).alias("id")))
    return met.groupBy("id").agg(F.sum("near").alias("n_near"), best.alias("best"))


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """Each word's likely right form, and the root that forms lead to.

    Takes distinct ``word`` and ``n``, as ``word_counts`` gives them; rows without a word are left
    out. Two words are near if one inserted, deleted or replaced letter turns one into the other. A
    word's form is its most frequent near word, ties going to the smaller text, if it is at least ``times``
    as frequent; ``times`` is 2 or more. Returns word, form (or null), root (the word itself without a form), n,
    n_near and form_n.
    """
    checkpoint_root(counts.sparkSession)
    words, pairs = node_pairs(counts.select("word", "n").where("word IS NOT NULL"))
    known = words.agg(F.sum(2 * F.length("word") + 1).alias("pairs"), F.max("n").alias("n")).first()
    near = near_words(pairs, known["pairs"] or 0)
    form = F.when(F.col("best.n") >= times * F.col("n"), -F.col("best.id"))
    judged = words.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form.alias("form_id"), F.when(form.isNotNull(), F.col("best.n")).alias("form_n")
    ).checkpoint()

    # Each form is ``times`` as frequent as the one before, so chains are short; every round doubles the steps taken.
    links = judged.where("form_id IS NOT NULL").select("id", F.col("form_id").alias("root_id"))
    steps, longest = 1, 0
    while times ** (longest + 1) <= (known["n"] or 0):
        longest += 1
    while steps < longest:
        further = links.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        links = links.join(further, "root_id", "left").select("id", F.coalesce("next_id", "root_id").alias("root_id")).checkpoint()
        steps *= 2

    def named(name: str) -> DataFrame:
        return words.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))

    corrected = judged.join(links, "id").join(named("form"), "form_id").join(named("root"), "root_id")
    plain = judged.where("form_id IS NULL").withColumns({"form": F.lit(None).cast("string"), "root": F.col("word")})
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    return corrected.select(*columns).unionByName(plain.select(*columns))
