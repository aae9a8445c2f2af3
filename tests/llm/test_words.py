"""Words found many texts at a time equal those found one text at a time."""

import random

import pyarrow as pa

from tillroll.llm.words import coded_words, portions, words


def test_coded_words_equal_words():
    rng = random.Random(5)
    letters = [bytes([b]) for b in range(128)] + [b" ", b"\n", "É".encode(), " ".encode(), "\x85".encode(), "漢".encode(), b"Ab"] * 9
    texts = [b"", b" ", b"a", b" A a ", *(b"".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(500))]
    for some in (texts, texts[:1], texts[:2], texts[2:3], []):
        for part in [pa.array(some, pa.binary()), pa.array([b"x", *some], pa.binary())[1:]]:
            distinct, codes, sizes = coded_words(part)
            found = [distinct[int(c)].as_py() for c in codes]
            assert found == [w for text in some for w in words(text)]
            assert sizes.tolist() == [len(words(text)) for text in some]
            assert len(set(distinct.to_pylist())) == len(distinct)


def test_portions_hold_every_text_in_order():
    texts = [b"x" * n for n in (0, 5, 30, 0, 1, 9, 10, 11, 0)]
    parts = [p.to_pylist() for p in portions(pa.array(texts, pa.binary()), 10)]
    assert sum(parts, []) == texts and len(parts) > 3
    assert list(portions(pa.array([], pa.binary()))) == []
