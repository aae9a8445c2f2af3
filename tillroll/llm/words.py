"""Words as the text operators see them: runs of anything but ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_CLASS = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str | Column) -> Column:
    """The text as a string, null read as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit(""))


def utf8(text: str | Column) -> Column:
    """The UTF-8 bytes of the text, for operators that read words in Python."""
    return text_or_empty(text).cast("binary")


def word_count(text: str | Column) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD_CLASS)).cast("long")


def words(text: bytes) -> list[bytes]:
    """Words of UTF-8 bytes with A-Z lower-cased.

    On bytes, Python lower-cases A-Z only and splits on exactly the six
    characters that ``WORD_CLASS`` leaves out.
    """
    return text.lower().split()


def portions(texts: pa.Array, size: int = 1 << 23) -> Iterator[pa.Array]:
    """The texts in order, in portions of about ``size`` bytes, so that the words of few are in memory at once."""
    if len(texts):
        part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            yield texts[start:end]


def coded_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct ``words`` of UTF-8 texts, which of them each word is, and how many words each text has.

    Without ``lower``, capitals stay as they are.
    """
    texts = texts.view(pa.string())
    found = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = found.flatten().dictionary_encode()
    distinct, codes = coded.dictionary.view(pa.binary()), coded.indices.to_numpy()
    sizes = pc.list_value_length(found).to_numpy()
    blank = pc.index(distinct, b"").as_py()  # left by white space at the ends of a text
    if blank >= 0:
        text_of = np.repeat(np.arange(len(texts)), sizes)[codes != blank]
        codes, sizes = codes[codes != blank], np.bincount(text_of, minlength=len(texts))
        codes = codes - (codes > blank)
        distinct = pa.concat_arrays([distinct[:blank], distinct[blank + 1 :]])
    return distinct, codes, sizes
