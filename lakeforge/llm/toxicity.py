"""Toxicity scores by a bidirectional gated recurrent network over words and their characters.

A word enters as a hashed word vector plus the mean of its hashed character n-gram vectors.
The network reads windows of 32 words, each overlapping half of the next, pools its states by
attention and gives a logit; a text has the score of its most toxic window. Labels are known
for texts only, so training takes the window of a toxic text that scores highest so far as its
example, and the highest of a clean text among its counterexamples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.words import SPACES, hash_spans, mix, text_bytes, text_slices, word_spans

LENGTH, STRIDE = 32, 16
VECTOR, STATES = 12, 8
WORD_ROWS, GRAM_ROWS = 1 << 15, 1 << 15
GRAMS = (3, 4, 5)
#: Windows that go through the network together.
WINDOWS_EACH = 4096
#: Words whose n-gram vectors are in memory together.
WORDS_EACH = 20_000
LEAST_TEXTS = 4

#: Letters and digits of ASCII, and every byte of other characters.
_LETTERS = np.array([b >= 0x80 or (chr(b).isalnum() and b not in SPACES) for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Words:
    """Distinct words of some texts as rows of the two tables of vectors."""

    rows: np.ndarray
    grams: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(np.append(self.firsts, len(self.grams)))


def read_words(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Distinct words, the number of each word of the texts among them, and where each text begins.

    Number 0 is the blank that fills up short windows.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        starts = ends = np.zeros(0, np.int64)
        hashes = np.zeros(0, np.uint64)
    else:
        starts, ends = word_spans(data, offsets, _LETTERS)
        hashes = hash_spans(data, starts, ends)
    bounds = np.searchsorted(starts, offsets)
    distinct, at, numbers = np.unique(hashes, return_index=True, return_inverse=True)
    # Each distinct word stands between two marks, so that its n-grams know its ends.
    lengths = np.concatenate([[0], ends[at] - starts[at]]) + 2
    firsts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    letters = np.zeros(int(lengths.sum()), np.uint8)
    inner = np.ones(len(letters), bool)
    inner[firsts] = inner[firsts + lengths - 1] = False
    sources = np.arange(len(letters)) - np.repeat(firsts + 1 - np.concatenate([[0], starts[at]]), lengths)
    letters[inner] = _LOWER[data[sources[inner]]] if len(data) else 0
    left = np.repeat(firsts + lengths, lengths) - np.arange(len(letters))
    codes, owners = [], []
    own = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    value = np.zeros(len(letters), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        value = value[: len(letters) - n + 1] * _PRIME + letters[n - 1 :] + np.uint64(1)
        if n in GRAMS:
            whole = left[: len(value)] >= n
            codes.append((mix(value[whole]) % np.uint64(GRAM_ROWS)).astype(np.int32))
            owners.append(own[: len(value)][whole])
    del sources, inner, left, own, value  # each as long as all letters, and the sort below needs room
    # A word of one letter has one 3-gram; the blank has none and gets row 0, which stays zero.
    blank = np.zeros(1, np.int32)
    owners, codes = np.concatenate([blank, *owners]), np.concatenate([blank, *codes])
    order = np.argsort(owners, kind="stable")
    rows = np.concatenate([[0], 1 + (distinct % np.uint64(WORD_ROWS - 1)).astype(np.int64)])
    return Words(rows, codes[order], np.searchsorted(owners[order], np.arange(len(rows)))), numbers + 1, bounds


def windows(numbers: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all overlapping windows, and the text of each; every text has one at least."""
    lengths = np.diff(bounds)
    counts = 1 + np.maximum(0, -(-(lengths - LENGTH) // STRIDE))
    owners = np.repeat(np.arange(len(lengths)), counts)
    places = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (bounds[:-1][owners] + places * STRIDE)[:, None] + np.arange(LENGTH)
    padded = np.append(numbers, 0)
    return padded[np.where(at < bounds[1:][owners][:, None], at, len(numbers))], owners


def _by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows, but for the blank's row 0, with the sums of their values."""
    distinct, places = np.unique(rows, return_inverse=True)
    sums = np.stack([np.bincount(places, values[:, k]) for k in range(values.shape[1])], axis=1)
    return distinct[distinct > 0], sums[distinct > 0].astype(np.float32)


class Network:
    """The network's weights, its scores and its gradients. Both directions run side by side."""

    def __init__(self, seed: int = 3):
        r = np.random.default_rng(seed)
        both = 2 * STATES
        normal = lambda *shape, scale: (r.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {
            "word": np.zeros((WORD_ROWS, VECTOR), np.float32), "gram": normal(GRAM_ROWS, VECTOR, scale=0.3),
            "input": normal(VECTOR, 2, 3 * STATES, scale=0.4), "bias": np.zeros((2, 3 * STATES), np.float32),
            "state": normal(2, STATES, 3 * STATES, scale=0.3),
            "attend": normal(both, both, scale=0.3), "pick": normal(both, scale=0.3),
            "out": normal(both, scale=0.3), "out_bias": np.zeros(1, np.float32)}
        self.weights["gram"][0] = 0
        self.scale, self.shift = 1.0, 0.0

    def vectors(self, words: Words) -> np.ndarray:
        vectors = self.weights["word"][words.rows]
        ends = np.append(words.firsts, len(words.grams))
        for k in range(0, len(vectors), WORDS_EACH):
            low = ends[k : k + WORDS_EACH + 1]
            grams = self.weights["gram"][words.grams[low[0] : low[-1]]]
            vectors[k : k + WORDS_EACH] += np.add.reduceat(grams, low[:-1] - low[0], axis=0) / np.diff(low)[:, None]
        return vectors

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        w = self.weights["input"]
        inputs = (vectors @ w.reshape(VECTOR, -1)).reshape(-1, 2, 3 * STATES)
        inputs += self.weights["bias"]  # in place, for there is a row for every distinct word
        return inputs

    def run(self, inputs: np.ndarray, picked: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Logit of each window. ``inputs`` are those of each word, ``picked`` the words of each window."""
        w, n = self.weights, len(picked)
        real = picked > 0
        real[:, 0] = True
        state = np.zeros((2, n, STATES), np.float32)
        states = np.empty((LENGTH, 2, n, STATES), np.float32)
        steps = []
        for t in range(LENGTH):
            given = np.stack([inputs[picked[:, t], 0], inputs[picked[:, LENGTH - 1 - t], 1]])
            recurrent = state @ w["state"]
            gates = _sigmoid(given[..., : 2 * STATES] + recurrent[..., : 2 * STATES])
            update, reset = gates[..., :STATES], gates[..., STATES:]
            new = np.tanh(given[..., 2 * STATES :] + reset * recurrent[..., 2 * STATES :])
            if keep:
                steps.append((state, update, reset, new, recurrent[..., 2 * STATES :]))
            state = new + update * (state - new)
            states[t] = state
        both = np.concatenate([states[:, 0], states[::-1, 1]], axis=2).transpose(1, 0, 2)
        hidden = np.tanh(both @ w["attend"])
        energy = np.where(real, hidden @ w["pick"], -1e9)
        share = np.exp(energy - energy.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
        pooled = (both * share[..., None]).sum(1)
        logits = pooled @ w["out"] + w["out_bias"][0]
        return logits, {"both": both, "hidden": hidden, "share": share, "pooled": pooled, "steps": steps} if keep else {}

    def gradients(self, words: Words, picked: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
        """Mean log loss of windows and its gradient for every weight; for the tables, rows and their gradients."""
        w, n = self.weights, len(picked)
        vectors = self.vectors(words)
        inputs = self.inputs(vectors)
        logits, k = self.run(inputs, picked, keep=True)
        chance = _sigmoid(logits)
        loss = float(-np.mean(np.log(np.where(labels == 1, chance, 1 - chance) + 1e-9)))
        d_logit = ((chance - labels) / n).astype(np.float32)
        g = {"out": k["pooled"].T @ d_logit, "out_bias": np.array([d_logit.sum()])}
        d_pooled = d_logit[:, None] * w["out"]
        d_share = (k["both"] * d_pooled[:, None]).sum(2)
        d_energy = k["share"] * (d_share - (k["share"] * d_share).sum(1, keepdims=True))
        g["pick"] = np.einsum("nt,ntd->d", d_energy, k["hidden"])
        d_hidden = d_energy[..., None] * w["pick"] * (1 - k["hidden"] ** 2)
        g["attend"] = np.einsum("nti,ntj->ij", k["both"], d_hidden)
        d_both = k["share"][..., None] * d_pooled[:, None] + d_hidden @ w["attend"].T
        d_states = np.stack([d_both[..., :STATES].transpose(1, 0, 2), d_both[:, ::-1, STATES:].transpose(1, 0, 2)], axis=1)
        d_inputs = np.zeros_like(inputs)
        g["state"] = np.zeros_like(w["state"])
        d_state = np.zeros((2, n, STATES), np.float32)
        for t in reversed(range(LENGTH)):
            before, update, reset, new, recurrent = k["steps"][t]
            d_state = d_state + d_states[t]
            d_new = d_state * (1 - update) * (1 - new**2)
            d_update = d_state * (before - new) * update * (1 - update)
            d_reset = d_new * recurrent * reset * (1 - reset)
            d_recurrent = np.concatenate([d_update, d_reset, d_new * reset], axis=2)
            d_given = np.concatenate([d_update, d_reset, d_new], axis=2)
            g["state"] += before.transpose(0, 2, 1) @ d_recurrent
            np.add.at(d_inputs[:, 0], picked[:, t], d_given[0])
            np.add.at(d_inputs[:, 1], picked[:, LENGTH - 1 - t], d_given[1])
            d_state = d_state * update + d_recurrent @ w["state"].transpose(0, 2, 1)
        g["bias"] = d_inputs.sum(0)
        flat = d_inputs.reshape(len(inputs), -1)
        g["input"] = (vectors.T @ flat).reshape(w["input"].shape)
        d_vectors = flat @ w["input"].reshape(VECTOR, -1).T
        g["word"] = _by_row(words.rows, d_vectors)
        g["gram"] = _by_row(words.grams, np.repeat(d_vectors / words.counts[:, None], words.counts, axis=0))
        return loss, g

    def window_logits(self, words: Words, picked: np.ndarray) -> np.ndarray:
        inputs = self.inputs(self.vectors(words)).astype(np.float32, copy=False)
        parts = [self.run(inputs, picked[k : k + WINDOWS_EACH])[0] for k in range(0, len(picked), WINDOWS_EACH)]
        return np.concatenate([np.zeros(0, np.float32), *parts])

    def scores(self, column: pa.Array) -> np.ndarray:
        """Calibrated probability that each text is toxic."""
        words, numbers, bounds = read_words(column)
        picked, owners = windows(numbers, bounds)
        highest = np.full(len(column), -np.inf)
        np.maximum.at(highest, owners, self.window_logits(words, picked))
        return _sigmoid(self.scale * highest + self.shift)


def _only(words: Words, picked: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words that some windows use, and the windows with their new numbers."""
    used = np.union1d([0], picked)
    counts = words.counts[used]
    firsts = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(words.firsts[used] - firsts, counts)
    return Words(words.rows[used], words.grams[at], firsts), np.searchsorted(used, picked)


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 6, steps: int = 40, batch: int = 192, rate: float = 0.02) -> Network:
    """Train a network on labelled texts; a fifth of them calibrates its scores."""
    network, random = Network(), np.random.default_rng(5)
    words, numbers, bounds = read_words(pa.array(texts, pa.string()))
    picked, owners = windows(numbers, bounds)
    toxic = np.asarray(toxic)
    calibrates = np.arange(len(texts)) % 5 == 4
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    spread = {k: np.zeros_like(v) for k, v in network.weights.items()}
    odds, shared = _word_odds(numbers, bounds, toxic, ~calibrates, len(words.rows))
    # Only words of several texts get a vector of their own; others are known by their n-grams.
    learned = np.zeros(WORD_ROWS, bool)
    learned[words.rows[shared >= LEAST_TEXTS]] = True
    step = 0
    toxic_windows = np.flatnonzero(~calibrates[owners] & (toxic[owners] == 1))
    clean_windows = np.flatnonzero(~calibrates[owners] & (toxic[owners] == 0))
    for turn in range(rounds):
        # One window of each toxic text, and as many each of the worst and of any clean ones.
        logits = network.window_logits(words, picked[toxic_windows]) if turn else odds[picked[toxic_windows]].max(1)
        order = toxic_windows[np.lexsort((-logits, owners[toxic_windows]))]
        examples = order[np.flatnonzero(np.diff(owners[order], prepend=-1))]
        some = random.choice(clean_windows, min(len(clean_windows), 16 * len(examples)), replace=False)
        worst = some[np.argsort(-network.window_logits(words, picked[some]))[: len(examples)]] if turn else some[: len(examples)]
        chosen = np.concatenate([examples, worst, some[-len(examples) :]])
        for _ in range(steps):
            part = random.choice(chosen, batch)
            used, renumbered = _only(words, picked[part])
            _, gradients = network.gradients(used, renumbered, toxic[owners[part]])
            step += 1
            for name, g in gradients.items():
                rows, g = g if isinstance(g, tuple) else (slice(None), g)
                if name == "word":
                    rows, g = rows[learned[rows]], g[learned[rows]]
                mean[name][rows] += 0.1 * (g - mean[name][rows])
                spread[name][rows] += 0.01 * (g * g - spread[name][rows])
                size = np.sqrt(spread[name][rows] / (1 - 0.99**step)) + 1e-6
                network.weights[name][rows] -= rate * 0.85**turn * mean[name][rows] / (1 - 0.9**step) / size
    _calibrate(network, words, picked, owners, calibrates, toxic)
    return network


def _word_odds(numbers: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, learns: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """How much likelier a toxic text has each word, for the first choice of examples, and how many texts have it."""
    texts = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    texts, held = np.divmod(np.unique(texts * n_words + numbers), n_words)
    has = [np.bincount(held[learns[texts] & (toxic[texts] == k)], minlength=n_words) for k in (0, 1)]
    shares = [np.log((n + 0.5) / (np.sum(learns & (toxic == k)) + 1)) for k, n in enumerate(has)]
    return shares[1] - shares[0], has[0] + has[1]


def _calibrate(network: Network, words: Words, picked: np.ndarray, owners: np.ndarray, calibrates: np.ndarray, toxic: np.ndarray) -> None:
    """Fit a logistic curve from the highest logit of a text to its label."""
    part = np.flatnonzero(calibrates[owners])
    highest = np.full(len(toxic), -np.inf)
    np.maximum.at(highest, owners[part], network.window_logits(words, picked[part]))
    x, y = highest[calibrates], toxic[calibrates].astype(float)
    if not 0 < y.sum() < len(y):
        return
    y = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    middle, width = x.mean(), x.std() + 1e-6
    design = np.stack([(x - middle) / width, np.ones_like(x)], axis=1)
    curve = np.array([0.0, np.log(y.mean() / (1 - y.mean()))])
    for _ in range(200):
        p = _sigmoid(design @ curve)
        slope = design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        curve += 0.5 * np.clip(np.linalg.solve(slope, design.T @ (y - p)), -1, 1)
    network.scale = max(float(curve[0]), 0.0) / width
    network.shift = float(curve[1]) - network.scale * middle


def choose_labels(labels: DataFrame, most_each: int) -> DataFrame:
    """doc_id and toxic of the first ``most_each`` rows of either label; each partition sends on no more than these."""
    clean, toxic = (labels.where(F.col("toxic") == k).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_each)
                    for k in (0, 1))
    return clean.unionAll(toxic)


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, most_each: int = 1500) -> Network:
    """Fit a network on at most ``most_each`` texts of either label.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1; others are left out).
    Rows are taken in the order of a hash of doc_id, from those that ``learn_from``, a condition
    on doc_id, holds for. Without texts of both labels, the network scores every text 0.
    """
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = choose_labels(labels.where(learn_from), most_each).withColumn("place", F.row_number().over(order))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("place", "toxic").select("text", "toxic").collect()
    if len({r["toxic"] for r in rows}) < 2:
        network = Network()
        network.scale, network.shift = 0.0, -30.0
        return network
    return fit([r["text"] or "" for r in rows], np.array([r["toxic"] for r in rows]))


def score(docs: DataFrame, network: Network, limit: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``limit`` on) of each text.

    ``docs`` needs doc_id and text. A null, empty or wordless text is one window of blanks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1, 1 << 20)):
            scores = shared.value.scores(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= limit).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")
