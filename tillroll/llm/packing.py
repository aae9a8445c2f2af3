"""Packing tokenized documents into sequences of a fixed length, with little left empty.

Only the number of pieces of each length matters for a good packing, so it is planned on
that histogram, whose size doesn't depend on the corpus. Patterns of two or three lengths
that fill a sequence exactly are repeated so that together they come near the histogram
(non-negative least squares). Repeats are rounded down, and what they leave over is packed by
best fit, longest first. Each piece then looks up its place by its length and its number
among the pieces of that length.
"""

from __future__ import annotations

import re
import uuid
import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.words import coded_words, portions, utf8
from tillroll.session import checkpoint_root

Sequences = list[tuple[int, dict[int, int]]]  # how many alike, and how many pieces of each length they hold

_LEFT_TO_BEST_FIT = 0.1  # share of each length that patterns leave, for best fit to close their gaps
_BEST_PATTERNS = 20_000
_SWEEPS = 100
_KNOWN_WORDS = 500_000
_LONGEST_KNOWN = 64
_RANKS = 40  # bits for the number of a piece among those of its length
_LATIN_LETTERS = "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
_PLAIN_WORD = re.compile(rf"([A-Za-z{_LATIN_LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")  # letters and marks after them, without apostrophes


def exact_patterns(size: int) -> np.ndarray:
    """Every two or three lengths that add up to ``size``, longest first; pairs end in 0."""
    last = np.arange(size // 3 + 1)
    third, second = np.meshgrid(last, np.arange(1, size // 2 + 1))
    first = size - second - third
    valid = (first >= second) & (second >= third)
    return np.stack([first[valid], second[valid], third[valid]], axis=1)


def pattern_repeats(histogram: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Repeats of each pattern, none negative, whose lengths come nearest the histogram.

    Errors weigh by the square of the length, as long pieces are the hardest to place later.
    Patterns that share no length don't affect each other, so each sweep solves a whole set
    of them exactly, those with most to gain first. Ends when no pattern would change by
    more than a 40,000th of all pieces, or one.
    """
    weight = (np.arange(len(histogram)) / len(histogram)) ** 2
    alike = (patterns[:, :, None] == patterns[:, None, :]) & (patterns[:, :, None] > 0)
    norm = (alike * weight[patterns][:, :, None]).sum(axis=(1, 2))
    missing, repeats = histogram.astype(float), np.zeros(len(patterns))
    least = max(1.0, histogram.sum() / 40_000)
    for _ in range(_SWEEPS):
        step = np.maximum((weight * missing)[patterns].sum(axis=1) / norm, -repeats)
        gain = step * step * norm
        worth = np.flatnonzero(np.abs(step) >= least)
        worth = worth[np.argsort(-gain[worth], kind="stable")][:_BEST_PATTERNS]
        taken: set[int] = set()
        chosen = []
        for pattern, lengths in zip(worth.tolist(), patterns[worth].tolist()):
            if taken.isdisjoint(lengths):
                taken.update(length for length in lengths if length)
                chosen.append(pattern)
        if not chosen:
            break
        repeats[chosen] += step[chosen]
        np.subtract.at(missing, patterns[chosen], step[chosen][:, None])
    return repeats


def best_fit(histogram: np.ndarray) -> Sequences:
    """Packs pieces longest first, each into the fullest sequence that has room, many alike at once."""
    size = len(histogram) - 1
    gaps: list[int] = []
    with_gap: dict[int, Sequences] = defaultdict(list)

    def keep(gap: int, alike: int, lengths: dict[int, int]) -> None:
        if gap not in with_gap:
            insort(gaps, gap)
        with_gap[gap].append((alike, lengths))

    for length in range(size, 0, -1):
        left = int(histogram[length])
        while left:
            place = bisect_left(gaps, length)
            if place < len(gaps):
                gap = gaps[place]
                alike, lengths = with_gap[gap].pop()
                used = min(alike, left)
                if used < alike:
                    with_gap[gap].append((alike - used, lengths))
                elif not with_gap[gap]:
                    del with_gap[gap], gaps[place]
                keep(gap - length, used, {**lengths, length: lengths.get(length, 0) + 1})
                left -= used
            else:
                each = min(size // length, left)
                keep(size - each * length, left // each, {length: each})
                left %= each
    return [sequences for gap in gaps for sequences in with_gap[gap]]


def plan_sequences(histogram: np.ndarray) -> Sequences:
    """Sequences for ``histogram[length]`` pieces of each length; the longest length fills one."""
    left = histogram.astype(np.int64)
    size = len(left) - 1
    patterns = exact_patterns(size)
    patterns = patterns[(left[patterns] > 0)[:, :2].all(axis=1) & ((patterns[:, 2] == 0) | (left[patterns[:, 2]] > 0))]
    planned: Sequences = [(int(left[size]), {size: 1})] if left[size] else []
    left[size] = 0
    repeats = pattern_repeats(left * (1 - _LEFT_TO_BEST_FIT), patterns)
    for pattern in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats >= 1)]:
        lengths = Counter(length for length in patterns[pattern].tolist() if length)
        alike = min(int(repeats[pattern]), *(int(left[length]) // each for length, each in lengths.items()))
        if alike:
            planned.append((alike, dict(lengths)))
            for length, each in lengths.items():
                left[length] -= alike * each
    return planned + best_fit(left)


class WordEncoder(dict):
    """Token ids of words as packed 32-bit numbers, remembered by word in lower case without marks.

    Serves tokenizers that split at white space, then into lower-case letters and marks, and
    whose models read bytes as characters. Words of Latin letters go to the model at once,
    others through the whole tokenizer. Texts for other tokenizers are encoded as a whole.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model.tokenize
        change, split = tokenizer.normalizer, tokenizer.pre_tokenizer
        probe = split.pre_tokenize_str(change.normalize_str("Ab,. \n\tcD")) if change and split else []
        self.in_words = [part for part, _ in probe] == ["ab", ",.", "cd"]
        self.as_bytes = {ord(c): split.pre_tokenize_str(c)[0][0] for c in _LATIN_LETTERS} if self.in_words else {}

    def direct(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if plain := _PLAIN_WORD.fullmatch(word):
            letters, marks = plain.groups()
            small = letters.lower()
            if marks or small != word:
                return self[small] + self[marks] if marks else self[small]
            text = small if small.isascii() else small.translate(self.as_bytes)
            ids = array("I", [token.id for token in self.model(text)]).tobytes()
        else:
            ids = self.direct(word)
        if len(word) <= _LONGEST_KNOWN:
            if len(self) >= _KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each UTF-8 text."""
        if not self.in_words:
            yield from (self.direct(text.decode()) for text in texts.to_pylist())
            return
        for portion in portions(texts):
            words, codes, sizes = coded_words(portion, lower=False)
            known = pa.array([self[word] for word in words.view(pa.string()).to_pylist()], pa.large_binary())
            _, ends, ids = known.take(pa.array(codes)).buffers()
            cuts = np.frombuffer(ends, np.int64)[np.r_[0, np.cumsum(sizes)]] if len(codes) else np.zeros(len(sizes) + 1, np.int64)
            yield from (bytes(ids[start:end]) if end > start else b"" for start, end in zip(cuts.tolist(), cuts[1:].tolist()))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that they share what it remembers."""
    return WordEncoder(Tokenizer.from_str(tokenizer))


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int) -> DataFrame:
    """Every document's ids and ``end_id``, cut after each ``size`` ids.

    Written once to the session's shared folder, so that later steps read the same pieces:
    doc_id, piece, start, length, ids, ids_crc32, and part and place, which number the pieces
    of each length within a task.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer = docs.sparkSession.sparkContext.broadcast(source.read())
    names = ("doc_id", "piece", "start", "length", "ids", "ids_crc32", "part", "place")
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer.value), np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[start : start + 4 * size]
                    length = len(own) // 4
                    rows.append((doc, piece, start // 4, length, own, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
                held += len(ids)
                if held > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    folder = f"{checkpoint_root(docs.sparkSession)}/pieces-{uuid.uuid4().hex}"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long, part int, place long"
    texts.mapInArrow(cut, schema).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder)


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Places whole documents into sequences of at most ``size`` token ids; only longer ones are cut.

    Takes ``doc_id`` and ``text``; other columns are ignored. Each text is followed by
    ``end_id``. Returns a row per piece: doc_id, piece (from 0), start (the document's ids before
    it), length, ids (little-endian unsigned 32-bit), ids_crc32, sequence_id and offset (its place
    there; sequences have no gaps). Null texts count as empty and are packed as an end id
    alone. Rows that repeat an id, or have none, are documents of their own.
    """
    pieces = token_pieces(docs, tokenizer_file, size, end_id)
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(size + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n

    slots, used, sequence = [], np.zeros(size + 1, np.int64), 0
    for alike, lengths in plan_sequences(histogram):
        offset = 0
        for length, each in lengths.items():
            slots.append((length << _RANKS | int(used[length]), used[length], each, sequence, offset))
            used[length] += alike * each
            offset += each * length
        sequence += alike
    first_key, first_rank, per_sequence, first_sequence, offset_there = np.array(sorted(slots), np.int64).reshape(-1, 5).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slot = np.searchsorted(first_key, length.to_numpy() << _RANKS | rank.to_numpy(), "right") - 1
        row, column = np.divmod(rank.to_numpy() - first_rank[slot], per_sequence[slot])
        return pd.DataFrame({"sequence_id": first_sequence[slot] + row, "offset": offset_there[slot] + column * length.to_numpy()})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["part", "length"]).withColumn("at", place("length", F.col("before") + F.col("place")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "at.sequence_id", "at.offset")
