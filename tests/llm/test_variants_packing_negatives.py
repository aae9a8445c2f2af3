"""Hard negatives, spelling variants and packing against brute force on small rows."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import hard_negatives as hn
from tillroll.llm import packing, spelling


# ---------------------------------------------------------------- hard negatives
@pytest.mark.parametrize(("width", "size"), [(1, 9), (3, 10**6), (64, 300), (700, 40_000)])
def test_scores_are_exact(width, size):
    draw = np.random.default_rng(width)
    left, right = (draw.integers(-size, size, (n, width)).astype(float) for n in (7, 11))
    primes = hn.moduli(width, width * size * size)
    got = hn.exact_scores(hn.residues(left, primes), hn.residues(right, primes), primes)
    assert got.astype(int).tolist() == (left.astype(int) @ right.astype(int).T).tolist()


def test_scores_that_cannot_be_exact_are_refused():
    with pytest.raises(ValueError):
        hn.moduli(64, 1 << 52)


def _negatives(rows):
    """Brute force over (id, vector, label)."""
    rows = [(i, [math.floor(256 * x) for x in v], c) for i, v, c in rows if None not in (i, v, c) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, v, c in rows:
        if i % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, d) for j, w, d in rows if j != i)
        for p, j, _ in [s for s in scored if s[2] == c][:5]:
            fits = [(s, k) for s, k, d in scored if d != c and 50 * -p <= 100 * -s <= 95 * -p][:3]
            found += [(i, j, rank, k, -p, -s) for rank, (s, k) in enumerate(fits, 1)]
    return sorted(found)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "ROWS_PER_BLOCK", 40)
    monkeypatch.setattr(hn, "ANCHORS_PER_BLOCK", 10)
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(0.3, 0.5, 4).tolist(), int(draw.integers(0, 3))) for i in range(150)]
    rows += [(i, [0.5, 0.25, 0.0, 0.0], i % 2) for i in range(150, 220)]  # ties: many copies of one vector
    rows += [(300, None, 1), (301, [1.0, None, 0.0, 0.0], 1), (302, [math.nan, 1.0, 0.0, 0.0], 1), (303, [math.inf] * 4, 1)]
    rows += [(305, [1.0, 1.0, 1.0, 1.0], None), (None, [1.0, 1.0, 1.0, 1.0], 1), (310, [0.5], 1), (315, [], 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("x"))
    got = hn.hard_negatives(frame, F.col("vec_id") % 5 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == _negatives(rows)
    assert hn.hard_negatives(frame.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_rows_that_repeat_an_id_are_never_its_own_negatives(spark):
    rows = [(0, [1.0], 1), (0, [0.9], 2), (1, [1.0], 1), (2, [0.8], 2), (2, [0.8], 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = hn.hard_negatives(frame, F.col("vec_id") == 0).select("positive_id", "rank", "negative_id").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2), (1, 2, 2)]


# ---------------------------------------------------------------- spelling variants
def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(counts):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= 10 * counts[word]:
            form[word] = best
    rows = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(rows, key=str)


def test_variants_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_PAIRS_PER_BUCKET", 500)
    draw = np.random.default_rng(5)
    words = {"".join(draw.choice(list("abé"), draw.integers(1, 7))) for _ in range(500)}
    counts = {word: int(10 ** draw.integers(0, 5)) for word in sorted(words)}
    counts |= {"b" * 3000: 5, "b" * 2999 + "a": 50, "b" * 1500 + "a" + "b" * 1500: 500}  # very long ones
    frame = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long").withColumn("id", F.lit("x"))
    got = spelling.spelling_variants(frame)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = sorted(map(tuple, got.collect()), key=str)
    assert rows == _variants(counts)
    assert any(form != root for _, form, root, *_ in rows if form)
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_words_are_counted_in_lower_case(spark):
    texts = [("Straßen, STRAßen straßen2Élégante élégante Élégante kürzer",), (None,), ("",)]
    counts = spelling.word_counts(spark.createDataFrame(texts, "text string"))
    assert {tuple(r) for r in counts.collect()} == {("straßen", 3), ("Élégante", 2)}


# ---------------------------------------------------------------- packing
@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fill(plan, size):
    held = np.zeros(size + 1, int)
    for alike, lengths in plan:
        assert alike > 0 and sum(length * each for length, each in lengths.items()) <= size
        for length, each in lengths.items():
            held[length] += alike * each
    return held


@pytest.mark.parametrize("shape", ["even", "short", "bell", "long", "few", "none"])
def test_plans_hold_every_piece_and_leave_little_room(shape):
    draw, size = np.random.default_rng(1), 128
    lengths = {
        "even": draw.integers(1, size + 1, 100_000),
        "short": draw.integers(1, 20, 100_000),
        "bell": draw.normal(44, 6, 100_000).astype(int),
        "long": draw.integers(70, size, 1000),
        "few": np.array([128, 100, 28, 5, 5]),
        "none": np.array([], int),
    }[shape]
    histogram = np.bincount(lengths, minlength=size + 1)
    plan = packing.plan_sequences(histogram)
    assert _fill(plan, size).tolist() == histogram.tolist()
    sequences, least = sum(alike for alike, _ in plan), -(-int(lengths.sum()) // size)
    assert sequences == len(lengths) if shape == "long" else sequences <= least * (1.05 if shape == "bell" else 1.005) + 1


def test_patterns_are_all_exact_fills():
    wanted = {(a, b, 12 - a - b) for a in range(12) for b in range(1, a + 1) if 0 <= 12 - a - b <= b}
    assert sorted(map(tuple, packing.exact_patterns(12).tolist())) == sorted(wanted)


def test_words_are_encoded_as_the_tokenizer_encodes_texts(tokenizer_file):
    import pyarrow as pa

    tokenizer, draw = Tokenizer.from_file(tokenizer_file), np.random.default_rng(2)
    # Made-up fragments: accents apart from their letter, odd white space, contractions, control tokens.
    parts = ["a", "B", "É", "é", "́", "ß", "×", " ", " ", "\n", "\x0b", "\x1c", " ", "'s", "'T", ",.", "7", "中", "😀", "<|endoftext|>", "<|EndOfText|>", "İ", "Don't"]
    texts = ["".join(draw.choice(parts, draw.integers(0, 9))) for _ in range(3000)]
    got = packing.WordEncoder(tokenizer).encode(pa.array([text.encode() for text in texts], pa.binary()))
    for text, ids in zip(texts, got, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_packed_documents_can_be_put_together_again(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = [(1, "some words " * 90), (2, None), (3, ""), (3, "again"), (None, "no id"), *((i, "ein Satz. " * (i % 30)) for i in range(10, 200))]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumns({"length": F.lit(1), "place": F.lit("x")}).repartition(3)
    rows = packing.pack_documents(docs, tokenizer_file, size=64).collect()
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append(row)
    for held in by_sequence.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(r.length for r in held[:k]) for k in range(len(held))]
        assert held[-1].offset + held[-1].length <= 64
    assert len(by_sequence) <= 1.05 * sum(r.length for r in rows) / 64
    documents = Counter((doc, tuple([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])) for doc, text in texts)
    whole = {doc: b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)) for doc in (1, 2, 150)}
    for doc, ids in whole.items():
        assert documents[(doc, tuple(np.frombuffer(ids, "<u4").tolist()))] == 1
    assert packing.pack_documents(docs.limit(0), tokenizer_file).count() == 0
