"""Document fingerprints from statistically improbable byte windows.

Every window of 32 bytes has an entropy. The rarer its entropy is among all windows of the
corpus, the more improbable the window. The most improbable one of each neighbourhood becomes
a feature; features fill chained Bloom filters in text order, and two fingerprints are
compared by the bits that their filters share beyond chance.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.bpe import text_column
from lakeforge.llm.scratch import Scratch
from lakeforge.llm.words import mix, text_bytes, text_slices

WINDOW = 32
#: A feature is the most improbable window within this many places to either side.
REACH = 16
FILTER_BYTES, PER_FILTER, BITS_EACH = 128, 64, 4
#: Entropies fall into as many levels as there may be pairs of equal bytes in a window.
LEVELS = WINDOW * (WINDOW - 1) // 2 + 1
PIECE_BYTES = 1 << 17
#: Text that goes to one task of the fingerprint stage, in code points.
SLICE_CHARS = 2_000_000

_PRIME = np.uint64(0x9E3779B97F4A7C15)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Pairs of equal bytes in each window: its collision entropy, from highest to lowest."""
    n = len(data) - WINDOW + 1
    earlier, later = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for shift in range(1, WINDOW):
        equal = data[shift:] == data[:-shift]
        earlier[shift:] += equal
        later[:-shift] += equal
    first = sum(np.count_nonzero(data[s:WINDOW] == data[: WINDOW - s]) for s in range(1, WINDOW))
    changes = earlier[WINDOW:].astype(np.int32) - later[: n - 1]
    return np.concatenate([[first], first + np.cumsum(changes)]).astype(np.int32)


def _least_around(values: np.ndarray) -> np.ndarray:
    """The smallest value within REACH places of each one."""
    size = 2 * REACH + 1
    padded = np.full(len(values) + 2 * REACH, np.iinfo(values.dtype).max, values.dtype)
    padded[REACH:-REACH] = values
    width = 1
    while 2 * width <= size:
        padded = np.minimum(padded[:-width], padded[width:])
        width *= 2
    rest = size - width
    return np.minimum(padded[: len(values)], padded[rest : rest + len(values)])


def _inside(starts: np.ndarray, n: int) -> np.ndarray:
    """Which of the n windows of joined texts don't reach into the next text."""
    whole = np.ones(n, bool)
    across = (starts[:, None] - np.arange(1, WINDOW)).ravel()
    whole[across[(across >= 0) & (across < n)]] = False
    return whole


def features(texts: list[bytes], rarity: np.ndarray) -> list[np.ndarray]:
    """Hashes of the selected windows of each text, in order and each once.

    A text shorter than a window is one feature, an empty one has none.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    places = []
    margin = REACH + WINDOW
    for start in range(0, len(data), PIECE_BYTES):
        low, high = max(0, start - margin), min(len(data), start + PIECE_BYTES + margin)
        part = data[low:high]
        if len(part) < WINDOW:
            continue
        # Equal rarities are told apart by two of the window's bytes, not by its place.
        tie = (part[: len(part) - WINDOW + 1].astype(np.uint32) * 31 + part[WINDOW - 1 :]) * np.uint32(2654435761) >> np.uint32(16)
        rank = rarity[entropy_levels(part)].astype(np.uint32) << np.uint32(16) | tie
        near = ends[np.searchsorted(ends, low, "right") : np.searchsorted(ends, high + WINDOW)] - low
        whole = _inside(near, len(rank))
        rank[~whole] = np.iinfo(np.uint32).max
        chosen = np.flatnonzero((rank == _least_around(rank)) & whole) + low
        places.append(chosen[(chosen >= start) & (chosen < start + PIECE_BYTES)])
    chosen = np.concatenate([np.zeros(0, np.int64), *places])
    hashes = np.zeros(0, np.uint64)
    if len(chosen):
        windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen]
        hashes = _hash_rows(np.ascontiguousarray(windows).view(np.uint64))
    cuts = np.searchsorted(chosen, np.concatenate([[0], ends])).tolist()
    found = []
    for text, low, high in zip(texts, cuts, cuts[1:], strict=False):
        if 0 < len(text) < WINDOW:
            found.append(_hash_rows(np.frombuffer(text.ljust(WINDOW, b"\0"), np.uint64)[None]))
        else:
            own = hashes[low:high]
            found.append(own[np.sort(np.unique(own, return_index=True)[1])])
    return found


def _hash_rows(words: np.ndarray) -> np.ndarray:
    value = np.full(len(words), WINDOW, np.uint64)
    for k in range(words.shape[1]):
        value = mix(value * _PRIME + words[:, k])
    return value


def bloom_filters(hashes: np.ndarray) -> np.ndarray:
    """Chained filters as rows of bytes, each holding the next PER_FILTER features."""
    chain = np.arange(len(hashes)) // PER_FILTER
    bits = np.zeros((int(chain[-1]) + 1 if len(chain) else 0, 8 * FILTER_BYTES), bool)
    for k in range(BITS_EACH):
        bits[chain, (hashes >> np.uint64(16 * k)).astype(np.int64) % (8 * FILTER_BYTES)] = True
    return np.packbits(bits, axis=1)


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """Mean overlap of each filter of the shorter chain with its best match in the longer one.

    The overlap of two filters is their number of common bits, less what chance gives for so
    many set bits, over the most that is possible: 0 for unrelated texts, 1 for equal ones. Two
    empty chains are alike, an empty and another one are not.
    """
    if not len(one) or not len(two):
        return float(len(one) == len(two))
    if len(one) > len(two):
        one, two = two, one
    filled_two = np.bitwise_count(two).sum(1, dtype=np.int64)
    weights, total = 0, 0.0
    for row in one:
        filled = int(np.bitwise_count(row).sum())
        common = np.bitwise_count(two & row).sum(1, dtype=np.int64)
        most = np.minimum(filled, filled_two)
        chance = filled * filled_two / (8 * FILTER_BYTES)
        score = np.where(most > chance, (common - chance) / np.maximum(most - chance, 1e-9), 0)
        weights += filled
        total += filled * float(np.clip(score.max(), 0, 1))
    return total / weights


def encode_filters(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode()


def rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level, from the one with the fewest windows in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for start in range(0, max(0, len(data) - WINDOW + 1), PIECE_BYTES):
                levels = entropy_levels(data[start : start + PIECE_BYTES + WINDOW - 1])
                near = offsets[np.searchsorted(offsets, start, "right") : np.searchsorted(offsets, start + PIECE_BYTES + WINDOW)]
                counts += np.bincount(levels[_inside(near - start, len(levels))], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(counts)], ["level", "n"])

    totals = docs.select("text").mapInArrow(run, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(LEVELS)
    for row in totals:
        counts[row["level"]] = row["n"]
    ranks = np.empty(LEVELS, np.uint16)
    ranks[np.argsort(counts, kind="stable")] = np.arange(LEVELS)
    return ranks


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (the filters, in base64) of each text; a null text is empty."""
    rarity = rarity_ranks(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            found = [encode_filters(bloom_filters(x)) for x in features(text_column(batch.column(1)), rarity)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def edit(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the start of another one."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def _with_next(docs: DataFrame) -> DataFrame:
    """Slices of documents in descending doc_id, each with the first document of the next slice.

    Returns slice, doc_id, text and place (0: a document of the slice, 1: the one that follows
    it). The slices hold ranges of doc_id; only their limits pass through the driver.
    """
    lengths = docs.agg(F.sum(F.length("text")), F.min("doc_id"), F.max("doc_id")).first()
    count = 1 + (lengths[0] or 0) // SLICE_CHARS
    shares = [k / count for k in range(1, count)]
    limits = sorted(set(docs.approxQuantile("doc_id", shares, 0.1 / count))) if shares else []
    piece = F.array_size(F.filter(F.lit([int(x) for x in limits]), lambda x: x >= F.col("doc_id"))) if limits else F.lit(0)
    cut = docs.select(piece.alias("slice"), "doc_id", "text")
    firsts = cut.groupBy("slice").agg(F.max("doc_id").alias("doc_id"))
    # One row a slice: the slice before it also needs its first document, and the last needs the very first.
    order = Window.orderBy("slice")
    # Stored first, so that its size is known and the texts need no further shuffle to meet it.
    guests = Scratch(docs.sparkSession).keep(
        firsts.select(F.coalesce(F.lag("slice").over(order), F.max("slice").over(Window.partitionBy())).alias("to"), "doc_id"))
    followers = docs.join(guests, "doc_id").select(F.col("to").alias("slice"), "doc_id", "text", F.lit(1).alias("place"))
    return cut.withColumn("place", F.lit(0)).unionByName(followers)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy, and compare it with the copy and the next text.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; a null text is empty. The next
    document is the one with the next smaller doc_id, after the last the first. In the edited
    text, the last third of the code points is replaced by as many first ones of the next
    document, or by all that it has. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (0 to 1).
    """
    rarity = rarity_ranks(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, str, int]] = []
        for batch in batches:
            for part in text_slices(batch, 2):
                columns = (c.to_pylist() for c in part.columns)
                rows = held + [(number, doc_id, text or "", place) for number, doc_id, text, place in zip(*columns, strict=True)]
                yield compare(rows)
                held = rows[-1:]

    def compare(rows: list[tuple[int, int, str, int]]) -> pa.RecordBatch:
        """Results for all rows but the last, each with the row after it."""
        filters = [bloom_filters(x) for x in features([row[2].encode() for row in rows], rarity)]
        firsts = [i for i in range(len(rows) - 1) if not rows[i][3]]
        edited = [edit(rows[i][2], rows[i + 1][2]).encode() for i in firsts]
        changed = [bloom_filters(x) for x in features(edited, rarity)]
        columns = [[rows[i][1] for i in firsts], [len(rows[i][2]) for i in firsts], [hashlib.sha256(x).hexdigest() for x in edited],
                   [encode_filters(filters[i]) for i in firsts], [encode_filters(x) for x in changed],
                   [likeness(filters[i], x) for i, x in zip(firsts, changed, strict=True)],
                   [likeness(filters[i], filters[i + 1]) for i in firsts]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RESULT, strict=True)], schema=RESULT)

    return (_with_next(docs.select("doc_id", "text")).repartition("slice")
            .sortWithinPartitions("slice", "place", F.desc("doc_id"))
            .select("slice", "doc_id", "text", "place")
            .mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string,"
                             " edited_fingerprint string, near_edited double, near_next double"))


RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])
