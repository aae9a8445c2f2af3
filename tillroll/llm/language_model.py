"""Scoring texts by a word bigram model with deleted interpolation.

A text's tokens are its lower-cased words and one end, which also stands before
its first word. A token's probability mixes three estimates:

    P(word | previous) = a * n(previous, word) / n(previous) + b * n(word) / tokens + c / (distinct + 1)

The last is the same for all words, one unseen word included. The weights a, b and
c depend on how often the previous word was seen. Expectation-maximisation learns
them: each half of the training texts is held out in turn and explained by the
counts of the other.

All words and all pairs of the corpus are counted, and the counts are never gathered
in one place. Texts are read in portions. A portion sends each distinct word and
pair once, as a 63-bit hash with its count, to the task that adds up its range of
hashes, and gets back the totals. So a frequent pair costs no more than a rare one.
Among a billion distinct pairs, the chance that any two share a hash is one in 20.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import coded_words, portions, utf8
from tillroll.session import checkpoint_root

TEXT_END = b" "  # no word holds a space
_ONLY_SCORED = 2  # stands for the half of texts that aren't learned from
_LIMITS = 2.0 ** np.arange(0, 40, 2)  # of the context counts that share weights
_STEPS = 8  # to a doubling: estimates that near count as equal when weights are learned
_LEVELS = 512
_ROUNDS = 30
_TOKENS_PER_RANGE = 1 << 22  # so that the hashes one task adds up stay as many, however large the corpus
_PORTION = 1 << 24  # bytes of text; the larger, the fewer words and pairs are sent more than once


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed with bytes of the same rank side by side."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return struct.pack("<Q", len(numbers)) + pa.Codec("zstd", compression_level=9).compress(planes, asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    (n,) = struct.unpack_from("<Q", data)
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


@dataclass
class Pairs:
    """The distinct (previous word, word) pairs of a portion and which of them each token ends."""

    before: np.ndarray
    word: np.ndarray
    of_token: np.ndarray
    times: np.ndarray


def _pairs(codes: np.ndarray, sizes: np.ndarray, distinct: int) -> Pairs:
    """``codes`` says which distinct word each token is; the last word is the end."""
    before = np.roll(codes, 1)
    before[np.cumsum(sizes) - sizes] = distinct - 1
    pairs, of_token, times = np.unique(before * distinct + codes, return_inverse=True, return_counts=True)
    return Pairs(pairs // distinct, pairs % distinct, of_token, times)


def _keys(words: np.ndarray, pairs: Pairs) -> np.ndarray:
    """Hashes of the distinct words, which are odd, and then of the pairs, which are even."""
    both = words[pairs.before] * np.uint64(0x9E3779B97F4A7C15) + words[pairs.word]
    return np.r_[words | np.uint64(1), both & ~np.uint64(1)]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId() << 32
    for batch in batches:
        for half in (0, 1, _ONLY_SCORED):
            rows, done = batch.filter(pc.equal(batch["half"], half)), 0
            for texts in portions(rows["text"], _PORTION):
                distinct, codes, sizes = coded_words(texts)
                # Frequent words get small numbers, which take less room.
                order = np.argsort(-np.bincount(codes, minlength=len(distinct)), kind="stable")
                distinct, codes = distinct.take(pa.array(order)), np.argsort(order)[codes]
                tokens = np.full(len(codes) + len(sizes), len(distinct))
                is_word = np.ones(len(tokens), bool)
                is_word[np.cumsum(sizes + 1) - 1] = False
                tokens[is_word] = codes
                words = pd.util.hash_array(np.array([*distinct.to_pylist(), TEXT_END], object), categorize=False)
                ids = rows["doc_id"][done : done + len(texts)].to_pylist()
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([part], pa.int64()),
                        "half": pa.array([half], pa.int32()),
                        "n_tokens": pa.array([len(tokens)], pa.int64()),
                        "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                        "sizes": [packed(sizes + 1)],
                        "tokens": [packed(tokens)],
                        "words": [packed(words)],
                    }
                )
                part, done = part + 1, done + len(texts)


def _asked(row: dict) -> tuple[np.ndarray, Pairs, np.ndarray, np.ndarray]:
    """Tokens and pairs of a portion, and its hashes with the order in which they are sent."""
    words, tokens = unpacked(row["words"]), unpacked(row["tokens"]).astype(np.int64)
    pairs = _pairs(tokens, unpacked(row["sizes"]).astype(np.int64), len(words))
    keys = _keys(words, pairs)
    return tokens, pairs, keys, np.argsort(keys, kind="stable")


def _count(texts: DataFrame, ranges: int) -> DataFrame:
    """Adds to each portion how often its words and pairs occur in the training texts.

    ``cells`` and ``times`` are what ``_held_out`` returns, and before it -1 with a number of
    distinct words; these numbers add up to that of the whole corpus.
    """
    starts = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            tokens, pairs, keys, order = _asked(row)
            times = np.r_[np.bincount(tokens, minlength=len(keys) - len(pairs.times)), pairs.times][order]
            keys = keys[order]
            cuts = [*np.searchsorted(keys, starts), len(keys)]
            full = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_pydict(
                {
                    "range": pa.array([i for i, _, _ in full], pa.int32()),
                    "part": pa.array([row["part"]] * len(full), pa.int64()),
                    "half": pa.array([row["half"]] * len(full), pa.int32()),
                    "keys": pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in full], pa.binary()),
                    "times": pa.array([packed(times[a:b]) for _, a, b in full], pa.binary()),
                }
            )

    def add_up(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(steps)) for steps in asked["keys"].to_pylist()]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.zeros((2, len(distinct)), np.int64)
        for half, own, times in zip(asked["half"].to_pylist(), np.split(which, cuts), asked["times"]):
            if half != _ONLY_SCORED:
                totals[half, own] += unpacked(times.as_py()).astype(np.int64)  # a portion has each key once
        words = np.count_nonzero(totals.any(0) & (distinct % 2 == 1))
        return pa.table(
            {
                "part": asked["part"],
                "range": asked["range"],
                "first": pa.array([packed(totals[0, own]) for own in np.split(which, cuts)], pa.binary()),
                "second": pa.array([packed(totals[1, own]) for own in np.split(which, cuts)], pa.binary()),
                "new_words": pa.array([words] + [0] * len(cuts), pa.int64()),
            }
        )

    def take(portion: pa.Table, answers: pa.Table) -> pa.Table:
        (row,) = portion.to_pylist()
        answers = answers.sort_by("range")
        _, pairs, _, order = _asked(row)
        counts = np.empty((2, len(order)), np.int64)
        for half, name in enumerate(("first", "second")):
            counts[half, order] = np.concatenate([unpacked(a) for a in answers[name].to_pylist()])
        n_words = len(order) - len(pairs.times)
        cells, times = np.array([-1]), np.array([pc.sum(answers["new_words"]).as_py()])
        if row["half"] != _ONLY_SCORED:
            seen, tokens = _held_out(row["half"], pairs, counts[1 - row["half"]], n_words)
            cells, times = np.r_[cells, seen], np.r_[times, tokens]
        return pa.table(
            {name: portion[name] for name in ("doc_ids", "sizes", "tokens")}
            | {
                "n_words": pa.array([n_words], pa.int64()),
                "counts": pa.array([packed(counts.sum(0))], pa.binary()),
                "cells": pa.array([cells], pa.list_(pa.int64())),
                "times": pa.array([times], pa.list_(pa.int64())),
            }
        )

    asked = texts.mapInArrow(ask, "range int, part long, half int, keys binary, times binary")
    answers = asked.groupBy("range").applyInArrow(
        add_up, "part long, range int, first binary, second binary, new_words long"
    )
    return texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        take,
        "doc_ids array<long>, sizes binary, tokens binary, n_words long, counts binary, cells array<long>, times array<long>",
    )


def _held_out(half: int, pairs: Pairs, rest: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells of about equal counts in the other half, ``rest``, and how many tokens of a portion are in each."""
    single, pair = rest[:n_words].astype(float), rest[n_words:]
    context = single[pairs.before]
    share = _level(np.where(pair > 0, context / np.maximum(pair, 1), 0))
    cell = (half * 32 + np.digitize(context, _LIMITS)) * _LEVELS + share
    cells, of_cell = np.unique(cell * _LEVELS + _level(single)[pairs.word], return_inverse=True)
    return cells, np.bincount(of_cell, pairs.times).astype(np.int64)


def _level(x: np.ndarray) -> np.ndarray:
    """0 for 0, else a number from 1 that grows with the logarithm of ``x``, which is 1 at least."""
    return np.where(x > 0, 1 + np.rint(_STEPS * np.log2(np.maximum(x, 1))), 0).astype(np.int64)


def mixture_weights(cells: np.ndarray, times: np.ndarray, distinct: int) -> np.ndarray:
    """Weights of the pair, single and uniform estimates for each range of context counts."""
    rest, single = np.divmod(cells, _LEVELS)
    rest, share = np.divmod(rest, _LEVELS)
    half, context = np.divmod(rest, 32)
    tokens = np.bincount(half, times, 2)[::-1]  # those of the other half
    amount = lambda level, sign: np.where(level > 0, 2.0 ** (sign * (level - 1) / _STEPS), 0)
    estimates = np.stack(
        [amount(share, -1), amount(single, 1) / np.maximum(tokens[half], 1), np.full(len(cells), 1 / (distinct + 1))]
    )
    weights = np.full((3, len(_LIMITS) + 1), 1 / 3)
    for _ in range(_ROUNDS):
        parts = weights[:, context] * estimates
        parts *= times / parts.sum(0)
        expected = np.stack([np.bincount(context, p, len(_LIMITS) + 1) for p in parts]) + [[0.01], [0.1], [0.1]]
        weights = expected / expected.sum(0)
    weights[:, 0] = [0, *weights[1:, 0] / weights[1:, 0].sum()]  # a context never seen has no pairs
    return weights


@dataclass
class LanguageModel:
    texts: DataFrame  # portions of the texts with the counts of their words and pairs
    tokens: int
    distinct: int
    weights: np.ndarray

    def chances(self, pair: np.ndarray, context: np.ndarray, single: np.ndarray) -> np.ndarray:
        """P(word | previous) from the counts of the pair, of the previous word and of the word."""
        a, b, c = self.weights[:, np.digitize(context, _LIMITS)]
        return a * pair / np.maximum(context, 1) + b * single / max(self.tokens, 1) + c / (self.distinct + 1)


def learn_language_model(docs: DataFrame, learn_from: Column | None = None) -> LanguageModel:
    """Counts all words and pairs of the rows of ``docs`` (doc_id, text) that meet ``learn_from``, or of all rows.

    The model knows the counts that the texts of ``docs`` need, so texts that are
    only to be scored belong there too.
    """
    checkpoint_root(docs.sparkSession)
    half = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(2)).cast("int")
    if learn_from is not None:
        half = F.when(learn_from, half).otherwise(_ONLY_SCORED)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"), half.alias("half"))
    read = rows.mapInArrow(
        _read, "part long, half int, n_tokens long, doc_ids array<long>, sizes binary, tokens binary, words binary"
    ).checkpoint()
    ranges = (read.agg(F.sum("n_tokens")).first()[0] or 0) // _TOKENS_PER_RANGE + 1
    texts = _count(read, ranges).checkpoint()
    cells = texts.select(F.explode(F.arrays_zip("cells", "times")).alias("seen"))
    cells = cells.groupBy(F.col("seen.cells").alias("cell")).agg(F.sum("seen.times").alias("n")).toArrow()
    cell, times = cells["cell"].to_numpy(), cells["n"].to_numpy()
    distinct, learned = int(times[cell < 0].sum()), cell >= 0
    weights = mixture_weights(cell[learned], times[learned], distinct)
    return LanguageModel(texts, int(times[learned].sum()), distinct, weights)


def score_texts(model: LanguageModel) -> DataFrame:
    """The log10 probability of each whole text that the model was given.

    Null texts count as empty (an end alone), and rows that repeat an id are scored
    one by one. Returns doc_id, n_tokens, n_known (tokens seen in training),
    base_score (of single words with add-one smoothing) and score.
    """
    known = LanguageModel(None, model.tokens, model.distinct, model.weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            sizes, tokens = (unpacked(row[x]).astype(np.int64) for x in ("sizes", "tokens"))
            pairs, starts = _pairs(tokens, sizes, row["n_words"]), np.cumsum(sizes) - sizes
            counts = unpacked(row["counts"]).astype(float)
            single, pair = counts[: row["n_words"]], counts[row["n_words"] :]
            alone = np.log10((single + 1) / (known.tokens + known.distinct + 1))
            chances = np.log10(known.chances(pair, single[pairs.before], single[pairs.word]))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "n_tokens": pa.array(sizes, pa.int64()),
                    "n_known": pa.array(np.add.reduceat(single[tokens] > 0, starts, dtype=np.int64)),
                    "base_score": pa.array(np.add.reduceat(alone[tokens], starts)),
                    "score": pa.array(np.add.reduceat(chances[pairs.of_token], starts)),
                }
            )

    return model.texts.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
