"""Interpolated modified Kneser-Ney bigram model, counted in Spark and memory-mapped for scoring.

Words and pairs of words are known by 64-bit hashes. Tasks send their counts as packed sorted
arrays, each range of hashes to its own task, which writes one sorted file. Scoring tasks map
the files and find the hashes of their texts in them by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.scratch import Scratch
from lakeforge.llm.store import map_file, write_file
from lakeforge.llm.words import mix, text_slices, word_hashes

#: Stand for the start of a text, which is only a context, and its end, which counts as a token.
START, END = np.uint64(1), np.uint64(2)
#: Text for each file of the model, in bytes.
SHARD_BYTES = 16 << 20
#: Counts that a task gathers before it sends them on.
GATHERED = 4_000_000
#: Frequent words whose pairs are spread over all files, for each file.
FREQUENT_EACH = 8

_PRIME = np.uint64(0x9E3779B97F4A7C15)
WORD_FIELDS = ("count", "once", "twice", "more", "before")


def tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts, the token before each, and where each text begins."""
    words, bounds = word_hashes(batch.column("text"))
    n = len(bounds) - 1
    found = np.full(len(words) + n, END)
    places = np.arange(len(words)) + np.repeat(np.arange(n), np.diff(bounds))
    found[places] = words
    starts = bounds[:-1] + np.arange(n)
    before = np.empty_like(found)
    before[1:] = found[:-1]
    before[starts] = START
    return found, before, starts


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The range of hashes that each one falls into."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def total(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their rows of values."""
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[firsts], np.add.reduceat(values[order], firsts, axis=0) if len(firsts) else values[:0]


def _packed(shards: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """For each shard with rows, its number and the bytes of its part of each column."""
    order = np.argsort(shards, kind="stable")
    names, firsts = np.unique(shards[order], return_index=True)
    columns = [c[order] for c in columns]
    for name, low, high in zip(names.tolist(), firsts.tolist(), [*firsts[1:].tolist(), len(order)], strict=True):
        yield name, *(c[low:high].tobytes() for c in columns)


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
    kinds = [pa.int64(), *[pa.binary()] * (len(names) - 1)]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in range(1, 5)]


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What is taken off counts of one, two and more, from how many counts are 1, 2, 3 and 4.

    A corpus too small to have them all gets the usual middle values.
    """
    if not (n1 and n2 and n3 and n4):
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    return tuple(float(np.clip(k - (k + 1) * y * b / a, 0.1, k - 0.1)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


@dataclass(frozen=True)
class BigramModel:
    """Where the files of a model are, and the few numbers that they share."""

    folder: str
    shards: int
    frequent: np.ndarray
    n_tokens: int
    n_words: int
    n_texts: int
    n_pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_kinds: tuple[int, int, int]

    def pair_shards(self, before: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return pair_shards(before, keys, self.frequent, self.shards)


def pair_shards(before: np.ndarray, keys: np.ndarray, frequent: np.ndarray, shards: int) -> np.ndarray:
    """Pairs lie with the first word's hash, those of a frequent first word with their own."""
    return shard_of(np.where(np.isin(before, frequent), keys, before), shards)


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * _PRIME + words)


#: Words have exact counts of 64 bits. Those of pairs, of which there are many more, are rounded
#: to 24 bits of precision once they exceed these.
WORD_COUNTS, PAIR_COUNTS = np.uint64, np.float32


def _open(model_file: str, fields: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of a mapped file and the columns of counts that follow them."""
    data = map_file(model_file)
    n = len(data) // (8 + np.dtype(kind).itemsize * fields)
    return np.frombuffer(data, np.uint64, n), np.frombuffer(data, kind, fields * n, 8 * n).reshape(fields, n)


def train(docs: DataFrame, folder: str, scratch: Scratch) -> BigramModel:
    """Count the texts of ``docs`` and write the model's files below ``folder``.

    ``docs`` needs ``text``; a null text is empty and still has its end token. Tokens are words
    between ASCII white space with A-Z in lower case, then one end a text. All texts count.
    """
    texts = docs.select("text")
    n_texts, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    shards = 1 + (size or 0) // SHARD_BYTES

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["shard", "words", "counts"]
        gathered, waiting = [], 0
        for batch in (part for whole in batches for part in text_slices(whole, 0)):
            gathered.append(np.unique(tokens(batch)[0], return_counts=True))
            waiting += len(gathered[-1][0])
            if waiting > GATHERED:
                yield _rows(send(gathered), names)
                gathered, waiting = [], 0
        yield _rows(send(gathered), names)

    def send(gathered: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple]:
        if not gathered:
            return []
        words, counts = total(*(np.concatenate(x) for x in zip(*gathered, strict=True)))
        return list(_packed(shard_of(words, shards), words, counts.astype(np.uint32)))

    def store_words(table: pa.Table) -> pa.Table:
        words, counts = total(_column(table, "words", np.uint64), _column(table, "counts", np.uint32).astype(np.int64))
        write_file(f"{folder}/counts-{table.column('shard')[0].as_py()}", words.tobytes(), counts.astype(WORD_COUNTS).tobytes())
        top = np.argsort(-counts, kind="stable")[: 8 * FREQUENT_EACH]
        return pa.table({"n_tokens": [int(counts.sum())], "n_words": [len(words)],
                         "top": [words[top].view(np.int64).tolist()], "top_counts": [counts[top].tolist()]})

    found = (texts.mapInArrow(count_words, "shard long, words binary, counts binary").groupBy("shard")
             .applyInArrow(store_words, "n_tokens long, n_words long, top array<long>, top_counts array<long>").collect())
    n_tokens, n_words = (sum(r[k] for r in found) for k in ("n_tokens", "n_words"))
    # At most FREQUENT_EACH words a file can be this frequent, whatever the data.
    limit = n_tokens / (FREQUENT_EACH * shards)
    frequent = np.array(sorted(w for r in found for w, n in zip(r["top"], r["top_counts"], strict=True) if n >= limit), np.int64).view(np.uint64)
    frequent = np.append(frequent, START)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["shard", "firsts", "lengths", "words", "counts"]
        gathered, waiting = [], 0
        for batch in (part for whole in batches for part in text_slices(whole, 0)):
            words, before, _ = tokens(batch)
            _, at, counts = np.unique(pair_keys(before, words), return_index=True, return_counts=True)
            gathered.append((before[at], words[at], counts))
            waiting += len(at)
            if waiting > GATHERED:
                yield _rows(send_pairs(gathered), names)
                gathered, waiting = [], 0
        yield _rows(send_pairs(gathered), names)

    def send_pairs(gathered: list[tuple]) -> list[tuple]:
        """Pairs by shard; within one, each first word is named once with the number of its pairs."""
        if not gathered:
            return []
        before, words, counts = (np.concatenate(x) for x in zip(*gathered, strict=True))
        keys = pair_keys(before, words)
        order = np.argsort(keys)
        firsts = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
        counts = np.add.reduceat(counts[order], firsts)
        before, words, keys = (x[order][firsts] for x in (before, words, keys))
        rows = []
        order = np.argsort(before, kind="stable")
        before, words, keys, counts = (x[order] for x in (before, words, keys, counts))
        for shard, b, w, c in _packed(pair_shards(before, keys, frequent, shards), before, words, counts.astype(np.uint32)):
            names, lengths = np.unique(np.frombuffer(b, np.uint64), return_counts=True)
            rows.append((shard, names.tobytes(), lengths.astype(np.uint32).tobytes(), w, c))
        return rows

    def store_pairs(table: pa.Table) -> pa.Table:
        before = np.repeat(_column(table, "firsts", np.uint64), _column(table, "lengths", np.uint32))
        words, counts = _column(table, "words", np.uint64), _column(table, "counts", np.uint32)
        keys = pair_keys(before, words)
        order = np.argsort(keys)
        keys = keys[order]
        firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.add.reduceat(counts[order].astype(np.int64), firsts)
        write_file(f"{folder}/pairs-{table.column('shard')[0].as_py()}", keys[firsts].tobytes(), counts.astype(PAIR_COUNTS).tobytes())
        before, words = before[order][firsts], words[order][firsts]
        stats = np.zeros((2 * len(firsts), 4), np.uint32)
        stats[np.arange(len(firsts)), np.minimum(counts, 3) - 1] = 1
        stats[len(firsts) :, 3] = 1
        touched, stats = total(np.concatenate([before, words]), stats)
        rows = list(_packed(shard_of(touched, shards), touched, stats.astype(np.uint32)))
        kinds = _counts_of_counts(counts)
        return pa.table({"shard": pa.array([r[0] for r in rows], pa.int64()), "words": pa.array([r[1] for r in rows], pa.binary()),
                         "stats": pa.array([r[2] for r in rows], pa.binary()),
                         "kinds": pa.array([kinds if k == 0 else None for k in range(len(rows))], pa.list_(pa.int64()))})

    touched = scratch.keep(
        texts.mapInArrow(count_pairs, "shard long, firsts binary, lengths binary, words binary, counts binary")
        .groupBy("shard").applyInArrow(store_pairs, "shard long, words binary, stats binary, kinds array<long>"))

    def finish_words(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        words, stats = total(_column(table, "words", np.uint64), _column(table, "stats", np.uint32).reshape(-1, 4).astype(np.int64))
        known, counts = _open(f"{folder}/counts-{shard}", 1, WORD_COUNTS)
        all_counts = np.zeros((1, len(words)), WORD_COUNTS)
        all_counts[0, np.searchsorted(words, known)] = counts[0]
        write_file(f"{folder}/words-{shard}", words.tobytes(), all_counts.tobytes(), np.ascontiguousarray(stats.T, WORD_COUNTS).tobytes())
        before = stats[:, 3]
        return pa.table({"pairs": [int(before.sum())], "more": [int((before > 2).sum())], "kinds": [_counts_of_counts(before)]})

    words = touched.groupBy("shard").applyInArrow(finish_words, "pairs long, more long, kinds array<long>").agg(
        F.sum("pairs"), F.sum("more"), *[F.sum(F.col("kinds")[k]) for k in range(4)]).first()
    pairs = touched.agg(*[F.sum(F.col("kinds")[k]) for k in range(4)]).first()
    scratch.drop(touched)
    return BigramModel(folder, shards, frequent, n_tokens, n_words, n_texts, words[0] or 0,
                       discounts(*(x or 0 for x in pairs)), discounts(*(x or 0 for x in words[2:])),
                       (words[2] or 0, words[3] or 0, words[1] or 0))


class Lookup:
    """The mapped files of a model, as one task uses them."""

    def __init__(self, model: BigramModel):
        self.model = model
        self._files: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def _find(self, kind: str, fields: int, type_of_counts: type, keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """Columns of counts of each key; zeros for a key that the model doesn't have."""
        order = np.lexsort((keys, shards))
        values = np.zeros((fields, len(keys)))
        names, firsts = np.unique(shards[order], return_index=True)
        for shard, part in zip(names.tolist(), np.split(order, firsts[1:]), strict=False):
            name = f"{kind}-{shard}"
            if name not in self._files:
                try:
                    self._files[name] = _open(f"{self.model.folder}/{name}", fields, type_of_counts)
                except FileNotFoundError:  # no word of the training texts falls into this range
                    self._files[name] = np.zeros(0, np.uint64), np.zeros((fields, 0), type_of_counts)
            known, counts = self._files[name]
            if len(known):
                at = np.minimum(np.searchsorted(known, keys[part]), len(known) - 1)
                values[:, part] = np.where(known[at] == keys[part], counts[:, at], 0)
        return values

    def probabilities(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count of each word, and its probability after the word before it.

        Words that the model doesn't know share the probability of one more word.
        """
        m = self.model
        distinct, places = np.unique(np.concatenate([words, before]), return_inverse=True)
        known = self._find("words", len(WORD_FIELDS), WORD_COUNTS, distinct, shard_of(distinct, m.shards))
        of_word, of_before = places[: len(words)], places[len(words) :]
        keys = pair_keys(before, words)
        pairs = self._find("pairs", 1, PAIR_COUNTS, keys, m.pair_shards(before, keys))[0]

        count, once, twice, more, continued = known
        off = np.array([0.0, *m.word_discounts])
        spread = sum(d * n for d, n in zip(m.word_discounts, m.word_kinds, strict=True))
        everywhere = m.n_pairs or 1
        single = (continued - off[np.minimum(continued, 3).astype(np.int64)] + (spread if m.n_pairs else 1.0) / (m.n_words + 1)) / everywhere

        uses = np.where(distinct == START, m.n_texts, count)
        off = np.array([0.0, *m.pair_discounts])
        rest = off[1] * once + off[2] * twice + off[3] * more
        rest = np.divide(rest, uses, out=np.ones_like(rest), where=uses > 0)
        own = np.divide(pairs - off[np.minimum(pairs, 3).astype(np.int64)], uses[of_before], out=np.zeros_like(pairs), where=pairs > 0)
        return count[of_word], own + rest[of_before] * single[of_word]


def score(docs: DataFrame, model: BigramModel) -> DataFrame:
    """log10 probability of each text under the model, and under add-one word counts.

    ``docs`` needs ``doc_id`` and ``text``. Returns doc_id, n_tokens, n_known (tokens that the
    training texts have), base_score, score and perplexity.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(model)
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            words, before, starts = tokens(batch)
            counts, chances = lookup.probabilities(words, before)
            lengths = np.diff(np.append(starts, len(words)))
            base = np.add.reduceat(np.log10((counts + 1) / (model.n_tokens + model.n_words + 1)), starts)
            scores = np.add.reduceat(np.log10(chances), starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths), pa.array(np.add.reduceat(counts > 0, starts, dtype=np.int64)),
                 pa.array(base), pa.array(scores), pa.array(10 ** (-scores / lengths))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double")


def train_and_score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all ``docs`` by a model of those that ``held_out``, a condition on doc_id, is false for.

    Adds held_out and train_tokens (tokens counted) to what ``score`` returns.
    """
    scratch = Scratch(docs.sparkSession)
    model = train(docs.where(~held_out), scratch.folder(), scratch)
    return score(docs, model).withColumns({"held_out": held_out, "train_tokens": F.lit(model.n_tokens).cast("long")})
