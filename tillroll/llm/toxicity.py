"""Toxicity by comparing two Kneser-Ney models, one of toxic and one of ordinary texts.

The models spell words: each gives a byte's probability after the bytes before it
in the word. Each has its own counts and backs off to one model of both classes
together, so a spelling that is rare in both says little, and inflected forms
profit from what they share.

Where a class has no counts of its own, the shared part cancels out of the ratio.
A model is so two tables: the log-ratio of every spelling seen, and that of backing
off from every context seen. A word's evidence is its log-ratio per byte. Most words
of a toxic text are ordinary, and an average would drown the others; so a text's
evidence adds up what its distinct words have above a margin, over the root of their
number, by which chance alone would make it grow.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import utf8, words
from tillroll.session import checkpoint_root

ORDER = 6  # bytes of context
DISCOUNT = 0.75
STRENGTH = 20  # occurrences of a context that count as much as the shared model
MARGIN = 0.1  # log-ratio per byte that ordinary words reach by chance
ADDED_LENGTH = 9  # bytes without evidence added to every word, as chance weighs more in short ones
START, END = b"\xff", b"\xfe"  # bytes that UTF-8 never has
FOLDS = 4
_KNOWN_WORDS = 300_000
_TEXTS_AT_ONCE = 200  # their words are in memory together


def spellings(found: Collection[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the words with its context, packed into a number, and each word's number of bytes.

    A spelling is up to ORDER bytes and the byte after them, the last byte lowest;
    those at the start of a word begin with START, and END follows its last byte.
    """
    text = np.frombuffer(b"".join(START + w + END for w in found), np.uint8)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) + 2
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    packed = text.astype(np.uint64)
    for back in range(1, ORDER + 1):
        packed[back:] |= np.where(place[back:] >= back, text[:-back], 0).astype(np.uint64) << np.uint64(8 * back)
    return packed[place > 0], sizes - 1


def _length(packed: np.ndarray) -> np.ndarray:
    return sum((packed >> np.uint64(8 * i)) > 0 for i in range(ORDER + 1))


def _tail(packed: np.ndarray, length: int) -> np.ndarray:
    """The spellings without the first of their ``length`` bytes."""
    return packed & np.uint64((1 << 8 * (length - 1)) - 1)


def _by_context(packed: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Contexts, where each spelling's is among them, and each context's sum and number of counts over 0."""
    contexts, where = np.unique(packed >> np.uint64(8), return_inverse=True)
    return contexts, where, np.bincount(where, counts), np.bincount(where, counts > 0)


def _shared(seen: np.ndarray) -> np.ndarray:
    """Each spelling's chance after a context one byte shorter, from how many contexts it continues."""
    length = _length(seen)
    lower, longer = {}, seen[length == ORDER + 1]
    for size in range(ORDER, 0, -1):
        lower[size] = np.unique(_tail(longer, size + 1), return_counts=True)
        longer = np.r_[lower[size][0], seen[length == size]]
    chance = {}
    for size in range(1, ORDER + 1):
        found, counts = lower[size]
        _, where, total, kinds = _by_context(found, counts)
        below = chance[size - 1][np.searchsorted(lower[size - 1][0], _tail(found, size))] if size > 1 else 1 / 256
        chance[size] = (counts - DISCOUNT + DISCOUNT * kinds[where] * below) / total[where]
    result = np.empty(len(seen))
    for size in range(2, ORDER + 2):
        own = length == size
        result[own] = chance[size - 1][np.searchsorted(lower[size - 1][0], _tail(seen[own], size))]
    return result


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The wanted keys' values, NaN where there is none."""
    if not len(keys):
        return np.full(len(wanted), np.nan)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], np.nan)


@dataclass
class Evidence:
    """Log-ratios of toxic over ordinary, and the share of toxic texts at some levels of evidence."""

    seen: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray
    levels: np.ndarray = field(default_factory=lambda: np.zeros(1))
    shares: np.ndarray = field(default_factory=lambda: np.zeros(1))

    @classmethod
    def learn(cls, seen: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> Evidence:
        """``seen`` has sorted spellings; the others how often each occurs in texts of a class."""
        contexts, where, total, kinds = _by_context(seen, ordinary + toxic)
        shared = (ordinary + toxic - DISCOUNT + DISCOUNT * kinds[where] * _shared(seen)) / total[where]
        chances, weights = [], []
        for counts in (ordinary, toxic):
            _, _, total, kinds = _by_context(seen, counts)
            weight = (DISCOUNT * kinds + STRENGTH) / (total + STRENGTH)
            weights.append(weight)
            chances.append(np.maximum(counts - DISCOUNT, 0) / (total + STRENGTH)[where] + weight[where] * shared)
        return cls(seen, np.log(chances[1] / chances[0]), contexts, np.log(weights[1] / weights[0]))

    def of_words(self, found: Collection[bytes]) -> np.ndarray:
        """Log-ratio per byte of each word."""
        if not found:
            return np.empty(0)
        packed, sizes = spellings(found)
        ratio = _look_up(self.seen, self.ratios, packed)
        new = np.isnan(ratio)
        ratio[new] = np.nan_to_num(_look_up(self.contexts, self.backoffs, packed[new] >> np.uint64(8)))
        return np.add.reduceat(ratio, np.cumsum(sizes) - sizes) / (sizes + ADDED_LENGTH)

    def calibrate(self, judged: DataFrame) -> None:
        """Fits the rising curve from evidence to the share of toxic texts; ``judged`` has evidence and toxic."""
        if not judged.isEmpty():
            curve = IsotonicRegression(featuresCol="evidence", labelCol="toxic").fit(judged)
            self.levels, self.shares = curve.boundaries.toArray(), curve.predictions.toArray()

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """A hundredth follows the evidence itself, so that more of it always scores higher."""
        return 0.99 * np.interp(evidence, self.levels, self.shares) + 0.01 * evidence / (1 + evidence)


@dataclass
class Spellings:
    """How often each spelling occurs in each part of the labelled texts."""

    seen: np.ndarray
    times: np.ndarray  # by fold, class and spelling

    def learn(self, without: int | None = None) -> Evidence:
        """Models of all texts, or of those outside one fold."""
        ordinary, toxic = self.times.sum(axis=0) - (0 if without is None else self.times[without])
        left = ordinary + toxic > 0
        return Evidence.learn(self.seen[left], ordinary[left], toxic[left])


def _count(rows: DataFrame) -> Spellings:
    """Counts a bounded set of texts; a word counts once a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = defaultdict(Counter)
        for batch in batches:
            for text, part in zip(batch["text"], batch["part"].to_pylist()):
                texts[part].update(set(words(text.as_py())))
        for part, found in texts.items():
            if found:
                packed, sizes = spellings(found)
                seen, where = np.unique(packed, return_inverse=True)
                times = np.bincount(where, np.repeat(np.fromiter(found.values(), np.int64, len(found)), sizes)).astype(np.int64)
                columns = [seen.view(np.int64), np.full(len(seen), part), times]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["seen", "part", "times"])

    parts = rows.select("text", (F.col("fold") * 2 + F.col("toxic")).cast("long").alias("part"))
    counted = parts.mapInArrow(count, "seen long, part long, times long").groupBy("seen", F.col("part").cast("byte").alias("part"))
    table = counted.agg(F.sum("times").cast("int").alias("times")).toArrow()
    seen, where = np.unique(table["seen"].to_numpy().view(np.uint64), return_inverse=True)
    times = np.zeros((2 * FOLDS, len(seen)))
    times[table["part"].to_numpy(), where] = table["times"].to_numpy()
    return Spellings(seen, times.reshape(FOLDS, 2, -1))


def text_evidence(spark: SparkSession, model: Evidence, as_probability: bool = False) -> Callable[[Column], Column]:
    """A function of UTF-8 texts: each one's evidence, 0 without words, or how likely that makes it toxic."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, float] = {}
        for batch in batches:
            found = []
            for start in range(0, len(batch), _TEXTS_AT_ONCE):
                texts = [set(words(text)) for text in batch.iloc[start : start + _TEXTS_AT_ONCE]]
                new = set().union(*texts) - known.keys()
                known.update(zip(new, np.maximum(sent.value.of_words(new) - MARGIN, 0).tolist()))
                found += [math.fsum(map(known.__getitem__, text)) / math.sqrt(len(text) or 1) for text in texts]
                if len(known) > _KNOWN_WORDS:
                    known = {}
            result = np.array(found, float)
            yield pd.Series(sent.value.probability(result) if as_probability else result)

    return evidence


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, per_class: int = 3_000) -> Evidence:
    """Learns from labelled texts.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; rows with null
    are left out). ``learn_from`` is a condition on doc_id. At most ``per_class``
    texts of each label are used, picked by a hash of the id, repeated texts once;
    this bounds the model whatever the number of labels. To calibrate, each fold of
    the texts is judged by models of the others: a text's own words would look too
    familiar.
    """
    checkpoint_root(docs.sparkSession)
    labelled = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    if learn_from is not None:
        labelled = labelled.where(learn_from)
    key = F.xxhash64("doc_id", F.lit(7))
    picked = None
    for label in (0, 1):
        some = labelled.where(F.col("toxic") == label).orderBy(key, "doc_id").limit(per_class)
        picked = some if picked is None else picked.unionByName(some)
    rows = (
        docs.select("doc_id", utf8("text").alias("text"))
        .join(F.broadcast(picked), "doc_id")
        .dropDuplicates(["text"])
        .select("text", "toxic", F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(FOLDS)).alias("fold"))
        .checkpoint()
    )
    counted = _count(rows)
    judged = []
    for fold in range(FOLDS):
        evidence = text_evidence(docs.sparkSession, counted.learn(without=fold))
        judged.append(rows.where(F.col("fold") == fold).select(F.col("toxic").cast("double").alias("toxic"), evidence(F.col("text")).alias("evidence")))
    model = counted.learn()
    model.calibrate(reduce(DataFrame.unionByName, judged).checkpoint())
    return model


def toxicity(spark: SparkSession, model: Evidence, text: str = "text") -> Column:
    """How likely each whole text is toxic, from 0 to 1. Nothing but the text counts; null counts as empty."""
    return text_evidence(spark, model, as_probability=True)(utf8(text))


def drop_toxic(docs: DataFrame, model: Evidence, threshold: float = 0.7) -> DataFrame:
    """The rows whose text scores below the threshold, with all their columns."""
    return docs.where(toxicity(docs.sparkSession, model) < threshold)
