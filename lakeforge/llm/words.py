"""Words of UTF-8 text as 64-bit hashes, computed by numpy over whole Arrow buffers.

A word is a maximal run of bytes other than ASCII white space (0x20 and 0x09-0x0D), with
A-Z read as a-z. Hashes depend on the bytes alone, so every task gives a word the same one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Bytes hashed at a time; pieces end between words, so only a longer word makes a larger one.
PIECE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_UNSTEP = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one-to-one, so it makes no new collisions."""
    x = x ^ (x >> np.uint64(32))
    x = x * _STEP
    x = x ^ (x >> np.uint64(29))
    x = x * _ODD
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False


def _powers(step: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, step, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


#: Only the C library of most Linux systems has this.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)

_CACHED: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse, kept for the usual piece size only."""
    if n <= 2 * PIECE_BYTES:
        if not _CACHED:
            _CACHED[0] = (_powers(_STEP, 2 * PIECE_BYTES), _powers(_UNSTEP, 2 * PIECE_BYTES))
        return _CACHED[0]
    return _powers(_STEP, n), _powers(_UNSTEP, n)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each row in them; a null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def _hash_piece(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word; a row's end also ends a word."""
    inside = is_word[data]
    begins, stops = inside.copy(), inside.copy()
    cuts = offsets[1:-1]
    cuts = cuts[cuts < len(data)]
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    stops[:-1] &= ~inside[1:]
    cuts = cuts[cuts > 0]
    stops[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes; spans are in order and don't overlap."""
    found = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, low + PIECE_BYTES, side="right")))
        found[at:upto] = _hash_piece(data[low : ends[upto - 1]], starts[at:upto] - low, ends[at:upto] - low)
        at = upto
    return found


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a string column in order, and where each row's words begin.

    Row i has the words ``hashes[bounds[i]:bounds[i + 1]]``; null and blank texts have none.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    starts, ends = word_spans(data, offsets)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def give_back_memory() -> None:
    """Return freed memory to the system; Spark keeps a worker, with all that it holds, for later stages."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def text_slices(batch: pa.RecordBatch, column: int, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of bounded text; only a single longer text exceeds the bound."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths.astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    give_back_memory()
