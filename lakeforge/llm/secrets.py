"""Secrets in text: pattern rules, and a character convolutional network for what they miss.

The rules find assigned passwords, access keys and long hexadecimal strings. Every other string
that mixes letters and digits, and whatever follows a word like "password", is a candidate, which
the network scores with its surrounding characters. It learns from the rules' findings and from
examples made of the texts' own words; candidates that no rule explains teach it nothing, for they
may be secrets. Its threshold keeps at least a set share of known secrets.

Every text teaches the network. The examples are dealt into groups that learn side by side, each
from the same weights, and the mean of what they learned is where the next round begins.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.scratch import Scratch
from lakeforge.llm.words import give_back_memory, text_slices

#: Kinds of findings in the order that breaks ties, and the least length of what each must hold.
KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings of 6 characters or more with a digit and a letter.
MIXED = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{6,}={0,2}")
#: What follows a word that announces a secret.
ANNOUNCED = re.compile(r"""(?:pass|pwd|secret|token|key|auth|bearer|credential|login)[a-z_-]{0,20}["']?(?:\s*(?:[:=]+|\bis\b)\s*|\s+)["']?(?:(?:bearer|basic|token)\s+)?([^\s"'<>,;]{5,}[^\s"'<>,;.:!?)])""", re.IGNORECASE)
#: Ordinary words, of which examples are made.
WORD = re.compile(r"(?<!\S)[^\W\d_]{3,12}(?=[\s.,])")
#: Places of a text at which such words are looked for, and how far.
WORD_PLACES, WORD_REACH = 24, 400

BEFORE, INSIDE, AFTER = 20, 40, 8
WIDTH, FILTERS, VECTOR = 5, 24, 8
#: Turns of learning, and the part of the examples (one in so many) that calibrates the scores instead.
ROUNDS, CHECKS = 3, 4
#: Examples of a group that learns by itself, those learned from at once, and the least steps of a round.
GROUP, BATCH, LEAST_STEPS = 100_000, 128, 270
#: Weights are added up as whole numbers of this fraction, so that their order doesn't matter.
FRACTION = 2.0**-32
#: Logits are counted in steps of this size.
BIN = 1 / 64
SPANS = "array<struct<kind: string, start: long, end: long>>"


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of each finding of the rules, by start and then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), kind, m.end()) for kind, rule in ((1, ACCESS), (2, HEX)) for m in rule.finditer(text)]
    return sorted(found)


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Strings that might be secrets and don't touch a known finding; those that overlap are one."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted([m.span() for m in MIXED.finditer(text)] + [m.span(1) for m in ANNOUNCED.finditer(text)]):
        if spans and start < spans[-1][1]:
            start, end = spans[-1][0], max(end, spans.pop()[1])
        spans.append((start, end))
    starts = np.array([start for start, _, _ in known])
    # Findings come by their start, so those that begin before a string ends are the first ones.
    reach = np.maximum.accumulate([0, *(end for _, _, end in known)])
    return [(a, b) for a, b in spans if reach[np.searchsorted(starts, b)] <= a]


#: Characters of the candidate itself have codes of their own.
_MARKED = bytes(b | 128 for b in range(256))


def views(text: str, start: int, end: int) -> Iterator[bytes]:
    """The whole candidate in pieces, each with the characters around it."""
    plain = lambda part: part.encode("ascii", "replace")
    for at in range(start, end, INSIDE):
        upto = min(at + INSIDE, end)
        piece = plain(text[max(0, at - BEFORE) : at]).rjust(BEFORE, b"\0") + plain(text[at:upto]).translate(_MARKED)
        yield (piece + plain(text[upto : upto + AFTER])).ljust(BEFORE + INSIDE + AFTER, b"\0")


def _codes(pieces: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(pieces), np.uint8).reshape(len(pieces), -1)


def made_examples(words: list[str], draw: random.Random) -> Iterator[tuple[bytes, int]]:
    """Views of secrets (1) and of harmless strings (0), made up from ordinary words."""
    pick = draw.choice
    letters = lambda alphabet, least, most: "".join(draw.choices(alphabet, k=draw.randrange(least, most)))
    digits, small = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    number = lambda most: letters(digits, 1, most)
    word = lambda: pick(words)
    key = lambda: pick([str.lower, str.title, str.upper])(pick(
        ["password", "passphrase", "passcode", "pwd", "pass", "secret", "token", "api key", "access_key", "auth", "bearer", "credentials", "login"]))
    mixed = lambda: pick([lambda: word() + number(5), lambda: word() + number(4) + word(), lambda: letters(small + digits, 6, 16) + number(3)])()
    noise = lambda: letters(small + small.upper() + pick(["", digits, digits + "+/_-"]), 16, 40)
    reference = lambda: pick([lambda: f"{pick(small).upper()}{number(4)}-{number(5)}-{number(7)}", lambda: f"{word()}-{number(5)}",
                              lambda: word() + number(5), lambda: number(5) + pick(["th", "kg", "km", "px", "mm"]), lambda: f"{word()}_{word()}{number(3)}"])()
    for before, inside, label in (
        (key() + pick(["=", ": ", " = ", ":", " is ", " "]), mixed(), 1), (key() + pick(["=", ": ", " is ", " "]), noise(), 1),
        (key() + pick(["=", ": "]), word() + word(), 1), ("", noise() + number(4), 1),
        (key() + pick([" ", " is ", " "]), word(), 0), ("", word(), 0), ("", reference(), 0), ("", reference(), 0),
    ):
        before = f"{word()} {word()} {word()} {before}"
        yield next(views(f"{before}{inside}{pick([' ', '. ', ', '])}{word()} {word()}", len(before), len(before) + len(inside))), label


def examples(text: str) -> Iterator[tuple[bytes, int]]:
    """Views of all findings of the rules in a text, and of examples made of words from all over it; equal texts give equal ones."""
    for start, kind, end in rule_spans(text):
        value = ASSIGN.match(text, start).start(2) if KINDS[kind] == "assign" else start
        yield next(views(text, value, end)), 1
    draw = random.Random(zlib.crc32(text.encode("utf-8", "replace")))
    places = [draw.randrange(len(text)) for _ in range(WORD_PLACES)] if text else []
    words = [m[0] for at in places if (m := WORD.search(text, at, at + WORD_REACH))]
    if not words and (only := WORD.search(text)):
        words = [only[0]]
    if words:
        yield from made_examples(words, draw)


@dataclass
class CharacterNetwork:
    """One convolution over character vectors, its highest answers, and a logistic output."""

    weights: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        w = self.weights
        given = np.lib.stride_tricks.sliding_window_view(w["letters"][codes], WIDTH, axis=1)
        given = given.reshape(*given.shape[:2], -1)
        answers = np.maximum(given @ w["filters"] + w["bias"], 0)
        at = answers.argmax(1)
        highest = np.take_along_axis(answers, at[:, None], 1)[:, 0]
        return highest @ w["out"] + w["out_bias"][0], (given, at, highest)

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        logits, (given, at, highest) = self.forward(codes)
        d = (1 / (1 + np.exp(-logits)) - labels) / len(labels)
        d_high = d[:, None] * w["out"] * (highest > 0)
        rows = np.arange(len(codes))[:, None]
        seen = given[rows, at]
        letters = np.zeros(w["letters"].size)
        back = (d_high[..., None] * w["filters"].T).reshape(len(codes), FILTERS, VECTOR, WIDTH)
        for k in range(WIDTH):
            places = codes[rows, at + k][..., None] * np.int64(VECTOR) + np.arange(VECTOR)
            letters += np.bincount(places.ravel(), back[..., k].ravel(), len(letters))
        return {"letters": letters.reshape(w["letters"].shape).astype(np.float32), "filters": np.einsum("nfi,nf->if", seen, d_high), "bias": d_high.sum(0),
                "out": highest.T @ d, "out_bias": np.array([d.sum()])}

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(self.forward(codes[k : k + 128])[0] for k in range(0, len(codes), 128))])

    def chances(self, pieces: list[bytes]) -> np.ndarray:
        """Calibrated probability of each view to be of a secret."""
        logits = self.logits(_codes(pieces)) if pieces else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.scale * logits + self.shift, -30, 30)))


    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def with_weights(self, flat: np.ndarray) -> CharacterNetwork:
        """The same network with other weights, given in the order of :meth:`flat`."""
        parts = np.split(flat.astype(np.float32), np.cumsum([w.size for w in self.weights.values()])[:-1])
        return replace(self, weights={k: part.reshape(w.shape) for (k, w), part in zip(self.weights.items(), parts, strict=True)})


def new_network() -> CharacterNetwork:
    draw = np.random.default_rng(11)
    normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
    return CharacterNetwork({"letters": normal(256, VECTOR, scale=0.5), "filters": normal(VECTOR * WIDTH, FILTERS, scale=0.2),
                             "bias": np.zeros(FILTERS, np.float32), "out": normal(FILTERS, scale=0.2), "out_bias": np.zeros(1, np.float32)})


def learn(network: CharacterNetwork, codes: np.ndarray, labels: np.ndarray, turn: int) -> CharacterNetwork:
    """The network after one round over some examples, all of which it sees; the rarer kind more often."""
    draw = np.random.default_rng(turn)
    kinds = [np.flatnonzero(labels == k) for k in (0, 1)]
    if not min(map(len, kinds)):
        return network
    half = BATCH // 2
    steps = max(LEAST_STEPS, -(-max(map(len, kinds)) // half))
    shown = [np.concatenate([draw.permutation(k) for _ in range(-(-steps * half // len(k)))])[: steps * half].reshape(steps, half) for k in kinds]
    weights = {k: w.copy() for k, w in network.weights.items()}
    network = replace(network, weights=weights)
    mean, spread = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    for step, part in enumerate(np.concatenate(shown, axis=1), 1):
        for name, g in network.gradients(codes[part], labels[part].astype(np.float32)).items():
            mean[name] += 0.1 * (g - mean[name])
            spread[name] += 0.01 * (g * g - spread[name])
            weights[name] -= 0.01 * 0.8**turn * mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
    return network


def calibrate(network: CharacterNetwork, logits: np.ndarray, labels: np.ndarray, counts: np.ndarray, recall: float) -> CharacterNetwork:
    """Fit a logistic curve from logits to labels, each of which stands for a count of examples, and set the threshold."""
    curve = np.array([1.0, 0.0])
    design = np.stack([logits, np.ones_like(logits)], axis=1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        slope = design.T @ (design * (counts * p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        curve += 0.5 * np.clip(np.linalg.solve(slope, design.T @ (counts * (labels - p)) - 0.1 * (curve - [1, 0])), -1, 1)
    secrets = labels == 1
    order = np.argsort(logits[secrets])
    missed = np.cumsum(counts[secrets][order])
    # The lower edge of the step in which the last known secret lies that may be missed.
    lowest = logits[secrets][order][np.searchsorted(missed, int((1 - recall) * missed[-1]), side="right")] - BIN / 2
    threshold = 1 / (1 + np.exp(-np.clip(curve[0] * lowest + curve[1], -30, 30)))
    return replace(network, scale=float(curve[0]), shift=float(curve[1]), threshold=min(0.5, float(threshold)))


def _binned(logits: np.ndarray) -> np.ndarray:
    return np.rint(logits / BIN).astype(np.int64)


def fit(texts: list[str], recall: float = 0.98) -> CharacterNetwork:
    """Train on texts in memory as :func:`train` does on a table."""
    pieces, labels = zip(*(x for text in texts for x in examples(text)), strict=True)
    codes, labels = _codes(list(pieces)), np.array(labels)
    checks = np.random.default_rng(11).integers(CHECKS, size=len(labels)) == 0
    network = new_network()
    for turn in range(ROUNDS):
        network = learn(network, codes[~checks], labels[~checks], turn)
    return calibrate(network, _binned(network.logits(codes[checks])) * BIN, labels[checks], np.ones(checks.sum()), recall)


def train(docs: DataFrame, recall: float = 0.98) -> CharacterNetwork:
    """Train a network on all texts: the findings of the rules, and examples made of the texts' ordinary words.

    ``docs`` needs doc_id and text. A quarter of the examples calibrates the scores and sets the
    threshold: the highest that keeps ``recall`` of the known secrets, and no more than 0.5.
    Without both kinds of examples, the threshold is above 1 and the network finds nothing. The
    driver gets weights and counts of logits only, whose number doesn't grow with the texts.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            rows = [(doc_id, place, *x) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                    for place, x in enumerate(examples(text or ""))]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = (batch.schema.field(0).type, pa.int32(), pa.binary(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "place", "piece", "label"])

    made = docs.select("doc_id", "text").mapInArrow(make, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, place int, piece binary, label int")
    draw = F.xxhash64("doc_id", "place")
    kept = scratch.keep(made.select("piece", "label", draw.alias("draw"), (F.pmod(draw, F.lit(CHECKS)) == 0).alias("checks")))
    network = new_network()
    counts = {(r["checks"], r["label"]): r["count"] for r in kept.groupBy("checks", "label").count().collect()}
    if len(counts) < 4:
        scratch.drop(kept)
        return replace(network, threshold=2.0)
    groups = -(-sum(counts.values()) // GROUP)
    for turn in range(ROUNDS):
        network = _learn_side_by_side(kept.where("NOT checks"), network, turn, groups)
    shared = spark.sparkContext.broadcast(network)

    def logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _binned(shared.value.logits(_codes(batch.column(0).to_pylist()))) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), batch.column(1)], ["bin", "label"])

    checks = kept.where("checks").select("piece", "label").mapInArrow(logits, "bin long, label int")
    curve = checks.groupBy("bin", "label").count().orderBy("bin", "label").collect()
    scratch.drop(kept)
    bins, labels, counts = (np.array([r[k] for r in curve], float) for k in range(3))
    return calibrate(network, bins * BIN, labels, counts, recall)


def _learn_side_by_side(rows: DataFrame, network: CharacterNetwork, turn: int, groups: int) -> CharacterNetwork:
    """The mean of the networks that the groups of examples make of one."""
    shared = rows.sparkSession.sparkContext.broadcast(network)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("draw", "ascending"), ("piece", "ascending")])
        found = learn(shared.value, _codes(table.column("piece").to_pylist()), table.column("label").to_numpy(), turn).flat()
        give_back_memory()
        return pa.table({"at": np.arange(len(found), dtype=np.int32), "weight": np.rint(found / FRACTION).astype(np.int64)})

    # Other bits of the draw than those that chose what calibrates.
    group = F.pmod(F.shiftright("draw", 8), F.lit(groups))
    learned = rows.withColumn("group", group).groupBy("group").applyInArrow(run, "at int, weight long")
    means = learned.groupBy("at").agg((F.sum(F.col("weight").cast("decimal(20,0)")) / F.count("*")).cast("double").alias("weight"))
    return network.with_weights(np.array([r["weight"] for r in means.orderBy("at").collect()]) * FRACTION)


def _spans(texts: list[str | None], network: CharacterNetwork) -> list[list[tuple[int, int, int]]]:
    """Start, kind and end of each finding of the rules and of the network in each text, in order."""
    found, pieces, owners = [], [], []
    for row, text in enumerate(texts):
        found.append(rule_spans(text or ""))
        for start, end in candidates(text or "", found[-1]):
            for piece in views(text, start, end):
                pieces.append(piece)
                owners.append((row, start, end))
    for row, start, end in dict.fromkeys(o for o, p in zip(owners, network.chances(pieces), strict=True) if p >= network.threshold):
        found[row].append((start, 3, end))
    return [sorted(x) for x in found]


def find_secrets(docs: DataFrame, network: CharacterNetwork) -> DataFrame:
    """doc_id and spans (kind, start, end) of the secrets in each text.

    ``docs`` needs doc_id and text; a null text is empty. Spans count code points, the end not
    included, and are ordered by start and then by kind: assign, access, hex, model. Spans of
    the rules may overlap one another; those of the network touch none of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            spans = [[{"kind": KINDS[k], "start": start, "end": end} for start, k, end in x]
                     for x in _spans(batch.column(1).to_pylist(), shared.value)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, spans {SPANS}")


def redact(docs: DataFrame, network: CharacterNetwork, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with ``mark`` in the place of every secret; other texts and all columns stay as they are.

    Where there is a column n_chars, it is the length of the new text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def clean(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, at = [], 0
        for start, _, end in spans:
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            place = whole.schema.get_field_index("text")
            for batch in text_slices(whole, place):
                given = batch.column(place).to_pylist()
                texts = [None if x is None else clean(x, spans) for x, spans in zip(given, _spans(given, shared.value), strict=True)]
                columns = list(batch.columns)
                columns[place] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    cleaned = docs.mapInArrow(run, docs.schema)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned
