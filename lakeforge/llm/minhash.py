"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Each text gets 160 minimum hashes. Bands of five full minima propose candidates; of every
minimum only the low four bits are kept, packed into 80 bytes, and the share of equal ones,
corrected for chance, estimates the similarity of a candidate pair. What remains is compared
on the full sets of shingles, so no link below the threshold is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.groups import LocalLinks, block_pairs, connected_components
from lakeforge.llm.scratch import Scratch
from lakeforge.llm.words import mix, text_slices, word_hashes

#: With 32 bands of 5 rows, a pair at similarity 0.8 shares no band once in 300,000 times.
BANDS, ROWS = 32, 5
HASHES = BANDS * ROWS
LOW_BITS = 4
#: The estimate's standard error is 0.033; pairs this far below the threshold are passed over.
MARGIN = 0.14
ROWS_PER_BLOCK = 256

_MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(20)
_FACTORS = (_random.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1))[:, None]
_TERMS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)[:, None]
_LANES = np.uint64(0x1111111111111111)


def shingle_sets(column: pa.Array, words_each: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, a blank one none."""
    words, bounds = word_hashes(column)
    runs = words[: max(0, len(words) - words_each + 1)].copy()
    for k in range(1, words_each):
        runs = runs * _MIX + words[k : k + len(runs)]
    runs = mix(runs)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if high - low >= words_each:
            yield np.unique(runs[low : high - words_each + 1])
        elif high > low:
            whole = np.full(1, high - low, np.uint64)
            for k in range(low, high):
                whole = mix(whole * _MIX + words[k : k + 1])
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), 512):
        np.minimum(least, (_FACTORS * short[k : k + 512] + _TERMS).min(1), out=least)
    return least


def pack(values: np.ndarray) -> np.ndarray:
    """Low bits of each row of minima, two minima a byte."""
    low = (values & np.uint32(15)).astype(np.uint8)
    return low[:, ::2] | (low[:, 1::2] << 4)


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures, less the share of low bits that agree by chance."""
    unlike = left ^ right
    unlike |= unlike >> np.uint64(2)
    unlike |= unlike >> np.uint64(1)
    equal = 1 - np.bitwise_count(unlike & _LANES).sum(-1, dtype=np.int32) / HASHES
    chance = 0.5**LOW_BITS
    return (equal - chance) / (1 - chance)


def _sketch(words_each: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            sizes, codes, all_minima = [], [], []
            for shingles in shingle_sets(batch.column(1), words_each):
                sizes.append(len(shingles))
                codes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                all_minima.append(minima(shingles))
            values = np.array(all_minima)
            bands = np.zeros((len(values), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                bands = mix(bands * _MIX + values[:, k::ROWS].astype(np.uint64))
            offsets = pa.array(np.arange(0, len(values) * BANDS + 1, BANDS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(codes, pa.binary()),
                pa.array([x.tobytes() for x in pack(values)], pa.binary()),
                pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64)))],
                ["doc_id", "n_shingles", "code", "signature", "bands"])
    return run


def _side(column: pa.Array, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes] | None] | None:
    """Ids, set sizes, signatures and, where carried, sets of one block."""
    if not column.is_valid()[row].as_py():
        return None
    block = column[row].values
    marks = np.frombuffer(b"".join(block.field("signature").to_pylist()), np.uint64).reshape(len(block), -1)
    kind = block.type
    sets = block.field("shingles").to_pylist() if kind.get_field_index("shingles") >= 0 else None
    return block.field("doc_id").to_numpy(), block.field("n_shingles").to_numpy(), marks, sets


def _shared(one: bytes, others: list[bytes]) -> np.ndarray:
    """How many values of ``one`` each of the others holds; all are sorted and distinct."""
    mine = np.frombuffer(one, np.uint64)
    theirs = np.frombuffer(b"".join(others), np.uint64)
    at = np.searchsorted(mine, theirs)
    at[at == len(mine)] = 0
    lengths = np.fromiter(map(len, others), np.int64, len(others)) // 8
    return np.add.reduceat(mine[at] == theirs, np.concatenate([[0], np.cumsum(lengths)[:-1]]), dtype=np.int64)


def _link_blocks(percent: int):
    """Links within or between blocks, reduced to as many as connect the same rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 2]
            for row in range(batch.num_rows):
                left, right = _side(batch.column(0), row), _side(batch.column(1), row)
                n = len(left[0])
                ids, sizes, marks = left[:3] if right is None else (np.concatenate(x) for x in zip(left[:3], right[:3], strict=True))
                sets = left[3] if right is None or left[3] is None else left[3] + right[3]
                links = LocalLinks(ids)
                for i in range(n):
                    others = np.arange(i + 1 if right is None else n, len(ids))
                    others = others[links.group[others] != links.group[i]]
                    low, high = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
                    others = others[100 * low >= percent * high]
                    others = others[estimate(marks[others], marks[i]) >= percent / 100 - MARGIN]
                    if sets is not None and len(others):
                        both = _shared(sets[i], [sets[j] for j in others])
                        others = others[100 * both >= percent * (sizes[others] + sizes[i] - both)]
                    links.add(i, others)
                found.append(links.edges())
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b"])
    return run


def _with_sets(words_each: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            sets = pa.array([x.tobytes() for x in shingle_sets(batch.column(1), words_each)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["doc_id", "shingles"])
    return run


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` of their union or more.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``. Returns per document: doc_id,
    n_shingles (distinct shingles of ``words_each`` words), component_id (smallest doc_id
    reachable by links, itself included) and kept (doc_id = component_id). A text with fewer
    words is one shingle; a null or blank one has none and is linked with nothing. Documents
    with equal sets form one class, and only one of each class is compared further.

    Rows that share a band are first compared by signature, in blocks, and grouped where the
    estimate comes near the threshold. Within such a group every pair is then checked on full
    sets, again in blocks, so the largest group of copies is spread over many tasks.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    texts = docs.select("doc_id", "text")
    sketches = scratch.keep(texts.mapInArrow(
        _sketch(words_each), "doc_id long, n_shingles long, code binary, signature binary, bands array<long>"))
    classes = sketches.where("n_shingles > 0").groupBy("code").agg(
        F.min("doc_id").alias("class_id"))
    firsts = sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    candidates = banded.join(shared, "band").join(sketches.select("doc_id", "n_shingles", "signature"), "doc_id")
    alike = block_pairs(candidates, "band", "doc_id", ROWS_PER_BLOCK).mapInArrow(_link_blocks(percent), "a long, b long")
    groups = scratch.keep(connected_components(alike, scratch))

    members = (texts.join(groups.select(F.col("id").alias("doc_id")), "doc_id").mapInArrow(
        _with_sets(words_each), "doc_id long, shingles binary")
        .join(groups.select(F.col("id").alias("doc_id"), "component"), "doc_id")
        .join(sketches.select("doc_id", "n_shingles", "signature"), "doc_id"))
    links = block_pairs(members, "component", "doc_id", ROWS_PER_BLOCK).mapInArrow(_link_blocks(percent), "a long, b long")
    linked = connected_components(links, scratch)

    placed = (classes.join(linked, F.col("class_id") == F.col("id"), "left")
              .select("code", F.coalesce("component", "class_id").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "code").join(placed, "code", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
