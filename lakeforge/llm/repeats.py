"""Periodic runs: stretches of words that repeat one another at once, found by recompression.

The words of many texts are laid out in one row and compressed in rounds. Each round gives
repetitions of one letter a name of their own, then adjacent letters of two sides of the alphabet
(a fixed function of the letters), so that equal stretches are compressed alike except near their
ends. The letters of all rounds are a run-length grammar; walking up and down its rounds tells
exactly how far two places agree. A run of period p covers a place divisible by p together with
the place p further on, so only such pairs of equal words are extended.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeforge.llm.bpe import text_column
from lakeforge.llm.words import mix, text_slices

#: Letters from which on another round is worth it, and candidates that are extended together.
FEW_LETTERS, CANDIDATES_EACH = 64, 1 << 18
RUNS = "array<struct<start: long, length: long, period: long>>"


class Grammar:
    """Run-length grammar over a row of letters, whose first letter and last letter occur only once."""

    def __init__(self, letters: np.ndarray):
        self.rounds = []
        self._names = int(letters.max()) + 1
        while True:
            starts = np.flatnonzero(np.concatenate([[True], letters[1:] != letters[:-1]]))
            ends = np.append(starts[1:], len(letters))
            sizes = ends - starts
            first, last = np.repeat(starts, sizes), np.repeat(ends, sizes)
            if len(letters) <= FEW_LETTERS:
                self.rounds.append((letters, first, last, np.full(len(letters) + 1, -1), None))
                return
            blocks = letters[starts]
            repeated = np.flatnonzero(sizes > 1)
            blocks[repeated] = self._name(blocks[repeated], sizes[repeated])
            side = mix(blocks.astype(np.uint64) + np.uint64(len(self.rounds) << 40)) & np.uint64(1)
            left = np.flatnonzero(side[:-1] < side[1:])
            blocks[left] = self._name(blocks[left], blocks[left + 1])
            stays = np.ones(len(blocks), bool)
            stays[left + 1] = False
            down = np.append(starts[stays], len(letters))
            up = np.full(len(letters) + 1, -1)
            up[down] = np.arange(len(down))
            self.rounds.append((letters, first, last, up, down))
            letters = blocks[stays]

    def _name(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """New letters for pairs of numbers, the same for equal pairs."""
        distinct, names = np.unique(one << 32 | two, return_inverse=True)
        self._names += len(distinct)
        return names + (self._names - len(distinct))

    def _advance(self, k: int, a: np.ndarray, b: np.ndarray, forward: bool) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs of places have equal letters next to them in a round, and how many of these repeat there."""
        letters, first, last, _, _ = self.rounds[k]
        if forward:
            equal = np.flatnonzero(letters[a] == letters[b])
            a, b = a[equal], b[equal]
            return equal, np.minimum(last[a] - a, last[b] - b)
        equal = np.flatnonzero(letters[a - 1] == letters[b - 1])
        a, b = a[equal], b[equal]
        return equal, -np.minimum(a - first[a - 1], b - first[b - 1])

    def extend(self, one: np.ndarray, two: np.ndarray, forward: bool = True) -> np.ndarray:
        """How many letters from the places ``one`` on equal those from ``two`` on, or those before them."""
        a, b = one.copy(), two.copy()
        climbing, stopped = np.arange(len(a)), []
        for k, (_, _, _, up, _) in enumerate(self.rounds):
            going, ready = climbing, []
            while len(going):
                equal, steps = self._advance(k, a[going], b[going], forward)
                going = going[equal]
                higher = (up[a[going]] >= 0) & (up[b[going]] >= 0)
                ready.append(going[higher])
                going, steps = going[~higher], steps[~higher]
                a[going] += steps
                b[going] += steps
            higher = np.concatenate([climbing[:0], *ready])
            stays = np.ones(len(one), bool)
            stays[higher] = False
            stopped.append(climbing[stays[climbing]])
            a[higher], b[higher] = up[a[higher]], up[b[higher]]
            climbing = higher
        falling = climbing
        for k in range(len(self.rounds) - 1, -1, -1):
            down = self.rounds[k][4]
            if down is not None:
                a[falling], b[falling] = down[a[falling]], down[b[falling]]
            falling = going = np.concatenate([falling, stopped[k]])
            while len(going):
                equal, steps = self._advance(k, a[going], b[going], forward)
                going = going[equal]
                a[going] += steps
                b[going] += steps
        return np.abs(a - one)


def _candidates(row: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to extend; the texts in the row begin at ``bounds``, the longest first."""
    sizes = np.diff(bounds) - 1
    places, periods, held = [], [], 0
    for period in range(1, int(sizes.max(initial=0)) // 2 + 1):
        grid = row[: bounds[np.searchsorted(-sizes, -2 * period, side="right")] : period]
        found = np.flatnonzero(grid[:-1] == grid[1:]) * period
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
            held += len(found)
        if held >= CANDIDATES_EACH:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[list[bytes]], least_words: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Runs in lists of words: the index of the list, and rows of (start, length, period), in this order."""
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    numbers = dict(zip(set().union(*texts), count(), strict=False))
    bounds = np.cumsum([1, *(len(texts[k]) + 1 for k in order)])
    # A letter of its own stands before, between and after the texts.
    row = np.arange(len(numbers), len(numbers) + bounds[-1])
    inside = np.ones(len(row), bool)
    inside[bounds - 1] = False
    row[inside] = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts[k] for k in order)), np.int64, inside.sum())
    grammar = Grammar(row)
    found = [np.zeros((0, 3), np.int64)]
    for places, periods in _candidates(row, bounds):
        ahead = grammar.extend(places, places + periods)
        behind = grammar.extend(places, places + periods, forward=False)
        length = ahead + behind + periods
        long = length >= np.maximum(least_words, 2 * periods)
        found.append(np.unique(np.stack([places - behind, length, periods], axis=1)[long], axis=0))
    # A stretch that also repeats with multiples of its period is found with each; the first is the smallest.
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    slot = np.searchsorted(bounds, runs[:, 0], side="right") - 1
    runs[:, 0] -= bounds[slot]
    owner = np.array(order, np.int64)[slot]
    sort = np.argsort(owner, kind="stable")
    return owner[sort], runs[sort]


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run holds after its first period."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, np.cumsum(depth) == 0))


def periodic_runs(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """Runs of repeated words in each text, and the text with a single copy of what repeats.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. Words are what ASCII white
    space separates, numbered from 0. A run is a stretch of at least ``least_words`` words that holds
    its smallest period twice or more and that no neighbouring word extends. Returns doc_id, runs
    (start, length and period, by start and then period) and collapsed: the words that no run holds
    after its first period, joined by single blanks. A null text has no runs and collapses to "".
    """
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, 1)):
            texts = [text.split() for text in text_column(part.column(1))]
            owner, runs = find_runs(texts, least_words)
            ends = np.searchsorted(owner, np.arange(len(texts) + 1))
            collapsed = [_collapse(words, runs[a:b]) if a < b else b" ".join(words)
                         for words, a, b in zip(texts, ends, ends[1:], strict=False)]
            fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x)) for x in runs.T], fields=list(kind))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), fields),
                                              pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")
