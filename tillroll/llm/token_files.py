"""Token ids in length-delimited binary files, with an index for shuffled reads.

A file is a run of records; all numbers are little-endian:

    length   uint64   bytes of the payload
    check    uint32   masked CRC-32 of the eight length bytes
    payload  doc_id int64 (-2^63: null), bytes per id uint32 (2 or 4), token ids
    check    uint32   masked CRC-32 of the payload

A check is masked, (crc rotated right by 15) + 0xA282EAD8, so that a CRC taken
over stored records isn't fooled by the CRCs inside them.

``<folder>/records`` has the files and ``<folder>/index`` a Parquet table with
each record's doc_id, part (place of its file in the order), file, offset and
n_tokens. Tasks write files of their own names, and only those of tasks that
succeeded are in the index, so a lost executor leaves no trace in a read.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.words import text_or_empty

NO_ID = -(1 << 63)
_KNOWN_PIECES = 700_000
_LONGEST_KNOWN = 64
_ROWS = 2_000
# A word and ASCII marks after it, which are tokens of their own; an apostrophe may not be.
_MARKED_WORD = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]+)")


class _NotAlone(Exception):
    """A piece that the tokenizer may treat otherwise beside its neighbours."""


class Encoder(dict):
    """Token ids of texts as packed bytes, with the pieces between spaces remembered.

    Byte-level tokenizers always start a new token at a space that a word follows,
    so such pieces can be encoded once, by the tokenizer's own splitter and model. A
    text with other white space around its spaces is encoded as a whole, as are texts
    that hold the string of an added token, such as an end-of-text mark, and all texts
    of other kinds of tokenizers.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.code = "H" if self.width == 2 else "I"
        splitter = tokenizer.pre_tokenizer
        self.in_pieces = tokenizer.normalizer is None and isinstance(splitter, ByteLevel) and splitter.use_regex
        self.in_pieces = self.in_pieces and not splitter.add_prefix_space
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.marks: dict[str, bytes] = {}
        self.split, self.model = splitter and splitter.pre_tokenize_str, tokenizer.model.tokenize

    def packed(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def direct(self, text: str) -> bytes:
        return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise _NotAlone
        if marked := _MARKED_WORD.fullmatch(piece):
            word, marks = marked.groups()
            if marks not in self.marks:
                self.marks[marks] = self.packed([token.id for token in self.model(marks)])
            tail = self.marks[marks]
            ids = self[word] + tail
        else:
            # The splitter writes a space as Ġ and leaves ASCII letters as they are.
            plain = piece.isascii() and piece.isalpha()
            parts = ["Ġ" + piece] if plain else [part for part, _ in self.split(" " + piece)]
            ids = self.packed([token.id for part in parts for token in self.model(part)])
        if len(piece) <= _LONGEST_KNOWN:
            if len(self) >= _KNOWN_PIECES:
                self.clear()
                self.marks.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not self.in_pieces or any(added in text for added in self.added):
            return self.direct(text)
        first, *rest = text.split(" ")
        try:
            return self.direct(first) + b"".join(map(self.__getitem__, rest))
        except _NotAlone:
            return self.direct(text)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that they share what it remembers."""
    return Encoder(Tokenizer.from_str(tokenizer))


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def payloads(stream) -> Iterator[bytes]:
    """The records of a file; raises ValueError where one is cut short or damaged."""
    while head := stream.read(12):
        length, check = struct.unpack("<QI", head) if len(head) == 12 else (0, -1)
        if check != masked_crc(head[:8]):
            raise ValueError("damaged record length")
        payload, tail = stream.read(length), stream.read(4)
        if len(payload) != length or len(tail) != 4 or struct.unpack("<I", tail)[0] != masked_crc(payload):
            raise ValueError("damaged record")
        yield payload


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and path[6:7] != "/" else path)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2) -> None:
    """Encodes whole texts, each followed by ``end_id``, into files in ascending doc_id order.

    Takes ``doc_id`` and ``text``; other columns are ignored. Null texts count as
    empty (a record with the end id alone), null ids come first, and rows that
    repeat an id get a record each, in the order of their texts. ``folder`` must be
    new and visible to all executors; ``tokenizer_file`` is read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer = docs.sparkSession.sparkContext.broadcast(source.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        part = TaskContext.get().partitionId()
        store, root = _store(f"{folder}/records")
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        stream, offset = None, 0
        for batch in batches:
            if stream is None:
                encoder = _encoder(tokenizer.value)
                end = np.array([end_id], f"<u{encoder.width}").tobytes()
                store.create_dir(root, recursive=True)
                stream = store.open_output_stream(f"{root}/{name}")
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + end
                record = framed(struct.pack("<qI", NO_ID if doc is None else doc, encoder.width) + ids)
                stream.write(record)
                rows.append((doc, part, name, offset, len(ids) // encoder.width))
                offset += len(record)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                    ["doc_id", "part", "file", "offset", "n_tokens"],
                )
        if stream is not None:
            stream.close()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = ordered.mapInArrow(write, "doc_id long, part int, file string, offset long, n_tokens long")
    index.write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every record, in any order: doc_id, start (ids in all records before it), ids."""
    files = spark.read.parquet(f"{folder}/index").groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(f"{folder}/records")
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                with store.open_input_stream(f"{root}/{name}", buffer_size=1 << 20) as stream:
                    for payload in payloads(stream):
                        doc, width = struct.unpack_from("<qI", payload)
                        ids = np.frombuffer(payload, f"<u{width}", offset=12).astype("<u4")
                        rows.append((None if doc == NO_ID else doc, start, ids.tobytes()))
                        start += len(ids)
                        if len(rows) == _ROWS:
                            yield records(rows)
                            rows = []
                if rows:
                    yield records(rows)

    def records(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["doc_id", "start", "ids"])

    return starts.repartition("file").mapInArrow(read, "doc_id long, start long, ids binary")


def token_digests(records: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of each record's ids as unsigned 32-bit integers."""
    return records.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
