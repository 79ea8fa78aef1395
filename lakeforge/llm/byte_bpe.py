"""Byte-level BPE encoding and decoding through a sentencepiece model made from a rank file.

Every token of the rank file becomes a piece in which a letter stands for each byte, with its
negative rank as score, so that sentencepiece merges in the order of the ranks. No text is
normalised. A text is first split by a pattern, and each part is encoded on its own.
"""

from __future__ import annotations

import base64
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from lakeforge.llm.words import give_back_memory, text_slices

#: Contractions, then words, numbers and other marks with the blank before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A blank before something else always begins a new part.
CUT = re.compile(r" (?=\S)")
#: Characters of text whose ids a task remembers before it starts afresh.
REMEMBERED = 8 << 20

BPE, NORMAL, UNKNOWN = 2, 1, 2  # values of the model format: the kind of model, and of its pieces


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with a base64 token and its rank on every line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def to_letters(data: bytes) -> str:
    """One letter for each byte: that with its value, and U+0100 for byte 0, which no piece may hold."""
    return data.decode("latin-1").replace("\0", "\u0100")


def to_bytes(letters: str) -> bytes:
    return letters.replace("\u0100", "\0").encode("latin-1")


def _number(value: int) -> bytes:
    """A number in groups of seven bits, the lowest first."""
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _field(key: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, float):
        return _number(key << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return _number(key << 3 | 2) + _number(len(value)) + value
    return _number(key << 3) + _number(value)


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks, with one more id for unknown letters."""
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in tokens] != list(range(len(tokens))) or any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError("ranks must count up from 0 and hold every single byte")
    pieces = [_field(1, to_letters(t).encode()) + _field(2, float(-rank)) + _field(3, NORMAL) for rank, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, UNKNOWN))
    training = _field(3, BPE) + _field(40, len(tokens))
    # No blank before the text, no blanks removed, none replaced.
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, training) + _field(3, normaliser)


class ByteEncoder:
    """Encodes and decodes with a model of ``serialise_model``."""

    def __init__(self, model: bytes, pattern: str = SPLIT):
        self._model = SentencePieceProcessor(model_proto=model)
        self._parts = regex.compile(pattern).findall
        self.tokens = [to_bytes(self._model.id_to_piece(k)) for k in range(self._model.unk_id())]
        #: A part that is a token itself has that token's id, whatever merges would give.
        self._whole = {token: np.uint32(k).tobytes() for k, token in enumerate(self.tokens)}
        self.forget()

    def forget(self) -> None:
        """Free the memory of texts seen so far."""
        self._remembered = 0
        self._ids: dict[str, bytes] = {}
        self._ids_of_parts: dict[bytes, bytes] = {}

    def _learn(self, chunks: set[str]) -> None:
        """Encode chunks of text that aren't remembered."""
        split = {chunk: [part.encode() for part in self._parts(chunk)] for chunk in chunks.difference(self._ids)}
        parts = list(set().union(*split.values()).difference(self._ids_of_parts))
        merged = self._model.encode(list(map(to_letters, parts)), num_threads=1)
        self._ids_of_parts.update((part, self._whole.get(part) or array("I", ids).tobytes()) for part, ids in zip(parts, merged, strict=True))
        self._ids.update((chunk, b"".join(map(self._ids_of_parts.__getitem__, found))) for chunk, found in split.items())
        self._remembered += sum(map(len, split)) + sum(map(len, parts))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if self._remembered > REMEMBERED:
            self.forget()
        cut = [CUT.split(text) for text in texts]
        cut = [[first, *(" " + chunk for chunk in others)] for first, *others in cut]
        self._learn(set().union(*cut))
        for chunks in cut:
            yield b"".join(map(self._ids.__getitem__, chunks))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def encoder(model: bytes, pattern: str = SPLIT) -> ByteEncoder:
    """The encoder of a model, kept for a worker's later tasks; its size doesn't depend on the texts."""
    return ByteEncoder(model, pattern)


def _share_model(spark: SparkSession, ranks_path: str):
    return spark.sparkContext.broadcast(serialise_model(read_ranks(ranks_path)))


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT) -> DataFrame:
    """Token ids of each text by the ranks of a file, without special tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. Returns doc_id and ids
    (array of int); a null or empty text has no ids.
    """
    shared = _share_model(docs.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value, pattern)
        coder.forget()
        for part in (part for batch in batches for part in text_slices(batch, 1)):
            ids = list(coder.encode([x or "" for x in part.column(1).to_pylist()]))
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([part.column(0), column], ["doc_id", "ids"])
        coder.forget()
        give_back_memory()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with the bytes that its column ids stands for in a column decoded; null for null ids."""
    shared = _share_model(encoded.sparkSession, ranks_path)
    place = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(k, 1000) for batch in batches for k in range(0, batch.num_rows, 1000)):
            texts = [None if x is None else encoder(shared.value).decode(x) for x in part.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))
