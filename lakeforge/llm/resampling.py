"""Importance resampling: draw the documents that are likeliest under a target distribution.

Features (runs of words) are hashed into buckets, whose counts over all documents and over all
target texts give each bucket a gain. A document's weight is the mean gain of its features; noise
from its id turns the highest scores into a draw without replacement. The cutoff comes from a
quantile sketch: exact counts outside of a bracket of scores show whether it holds the cutoff, and
only the rows inside are sorted to find it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.bpe import text_column
from lakeforge.llm.scratch import Scratch
from lakeforge.llm.words import text_slices

#: Words are ASCII letters and digits, in lower case, and all that isn't ASCII.
WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b > 0x7F else 0x20 for b in range(256))
#: Bytes of features whose buckets a task remembers before it starts afresh.
REMEMBERED = 16 << 20
#: First half width of the bracket, as a share of all rows that can be drawn.
NEAR = 0.001


class Buckets(dict):
    """The bucket of each feature, remembered as it is asked for."""

    def __init__(self, buckets: int):
        self.buckets, self.size = buckets, 0

    def __missing__(self, feature: bytes) -> int:
        self[feature] = bucket = crc32(feature) % self.buckets
        self.size += len(feature)
        return bucket


def _features(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words."""
    runs = list(words)
    for size in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False))
    return runs


def _bucketed(batches: Iterator[pa.RecordBatch], column: int, buckets: int, longest: int) -> Iterator[tuple]:
    """Slices of the batches with each text's number of words and of features, and the buckets of all features."""
    known = Buckets(buckets)
    for part in (part for batch in batches for part in text_slices(batch, column)):
        if known.size > REMEMBERED:
            known = Buckets(buckets)
        words = [text.translate(WORDS).split() for text in text_column(part.column(column))]
        features = words if longest == 1 else [_features(x, longest) for x in words]
        found = np.fromiter((known[f] for x in features for f in x), np.int64)
        yield part, np.array(list(map(len, words))), np.array(list(map(len, features))), found


def count_buckets(texts: DataFrame, buckets: int, longest: int = 1) -> list[int]:
    """How many features of the column text fall into each bucket, over all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for *_, found in _bucketed(batches, 0, buckets, longest):
            counts += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])

    counts = [0] * buckets
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def gains(source: list[int], target: list[int]) -> np.ndarray:
    """Log odds of each bucket under the target against the source, in thousandths, with one feature added to every bucket."""
    total, wanted, n = sum(source), sum(target), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (total + n) / ((s + 1) * (wanted + n)))) for s, t in zip(source, target, strict=True)])


def noise(seed: int, doc_id: int | None) -> int:
    """A standard Gumbel variate in thousandths, from a hash of the id."""
    draw = int.from_bytes(sha256(f"{seed}:{doc_id}".encode()).digest()[:4], "big")
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))


def score_documents(docs: DataFrame, target: DataFrame, seed: int, buckets: int, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of each document; one without features has the weight 0."""
    shared = docs.sparkSession.sparkContext.broadcast(gains(count_buckets(docs, buckets, longest), count_buckets(target, buckets, longest)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, n_words, n_features, found in _bucketed(batches, 1, buckets, longest):
            sums = np.concatenate([[0], np.cumsum(shared.value[found])])
            ends = np.cumsum(n_features)
            weights = (sums[ends] - sums[ends - n_features]) // np.maximum(n_features, 1)
            scores = weights + np.array([noise(seed, k) for k in part.column(0).to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, (n_words, n_features, weights, scores))],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long, score long")


def number_rows(rows: DataFrame, scratch: Scratch, *order: Column) -> DataFrame:
    """``rows`` with their place in the given order, from 1 on, in a column rank.

    The rows are dealt into ranges, each numbered on its own; a range then begins after all rows
    of those before it.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The number holds the range in its upper bits and the place in that range in the lower 33.
    dealt = scratch.keep(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                         .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    before, firsts = 0, []
    for row in dealt.groupBy(part.alias("part")).count().orderBy("part").collect():
        firsts.append((row["part"], before))
        before += row["count"]
    starts = rows.sparkSession.createDataFrame(firsts, "_part long, _before long")
    return (dealt.join(F.broadcast(starts), part == F.col("_part"))
            .withColumn("rank", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).drop("_at", "_part", "_before"))


def find_cutoff(rows: DataFrame, wanted: int, scratch: Scratch, near: float = NEAR) -> tuple[int, int]:
    """Score and doc_id of the last of the ``wanted`` rows with the highest scores; ties go to the smaller doc_id."""
    share = 1 - wanted / max(rows.count(), wanted)
    while True:
        low, high = rows.approxQuantile("score", [max(share - near, 0.0), min(share + near, 1.0)], near / 2)
        if near >= 1:
            low, high = -math.inf, math.inf
        above, inside = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            break
        near *= 4
    bracket = number_rows(rows.where(F.col("score").between(low, high)).select("score", "doc_id"), scratch, F.desc("score"), F.asc("doc_id"))
    return tuple(bracket.where(F.col("rank") == wanted - above).select("score", "doc_id").first())


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, least_words: int = 20,
             buckets: int = 10_000, longest: int = 1) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, to resemble the texts of ``target``.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``, ``target`` needs ``text``; other
    columns are left out. Returns every document's doc_id, n_features, weight, score and rank: 1, 2,
    3 ... from the highest score drawn on, null for what isn't drawn. A null text has no features.
    """
    scratch = Scratch(docs.sparkSession)
    scored = scratch.keep(score_documents(docs, target, seed, buckets, longest))
    able = scored.where(F.col("n_words") >= least_words)
    wanted = able.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, doc_id = find_cutoff(able, wanted, scratch)
    drawn = (F.col("n_words") >= least_words) & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= doc_id)))
    ranked = number_rows(scored.where(drawn).select(*columns), scratch, F.desc("score"), F.asc("doc_id"))
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
