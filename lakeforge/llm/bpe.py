"""Byte-pair encoding with a pair occurrence index, and decoding.

The new words of a batch are laid out in one row of symbols, with an index of the mergeable
pairs in it. Words don't affect each other, so each round merges the pair of lowest rank of
every word, wherever that pair occurs in it, and indexes the pairs that this makes.

A round passes over the whole of a word, which long ones would need too often. For these the
index maps each pair to all of its positions; ranks are applied in ascending order, each to every
position it still has, and the pairs that a merge makes join the lists of their own, higher ranks.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from lakeforge.llm.words import give_back_memory, text_slices

#: Memory in bytes for words that a task has seen, before it
#: forgets the rarer ones, and what each takes besides its letters.
REMEMBERED, EACH_TAKES = 32 << 20, 120
#: Texts whose new words are gathered, and words that are merged together.
TEXTS_EACH, WORDS_EACH = 2000, 8000
#: Bytes of a word up to which rounds over all words are faster than a list of positions for each pair.
SHORT = 100
#: Printable letters whose lower case and composition don't depend on their neighbours.
_PLAIN = re.compile("[\x21-\x7e\xa1-\u024f]+")
#: Marks that, at the end of a word, are a word of their own.
_MARKS = frozenset([b".", b",", b";", b":", b"!", b"?"])


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable Latin-1 itself, others from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class PairIndexEncoder:
    """Encodes white-space separated chunks with the vocabulary and merges of a tokenizer file.

    The file must describe byte-level BPE with a split pattern and an end-of-word suffix.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.names = {i: name for name, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.names |= {i: name for name, i in self.special.items()}
        self._special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._pieces_of = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._library = Tokenizer.from_str(definition)
        letters = byte_letters()
        self._letter_to_byte = {ord(x): b for b, x in enumerate(letters)}
        self._inner = np.array([vocab[x] for x in letters])
        self._last = np.array([vocab[x + suffix] for x in letters])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        made = {new: rank for rank, (_, _, new) in enumerate(self._merges)}
        if any(max(made.get(a, -1), made.get(b, -1)) >= rank for rank, (a, b, _) in enumerate(self._merges)):
            raise ValueError("a merge uses a symbol that only a later merge makes")
        keys = np.array([a << 20 | b for a, b, _ in self._merges], np.int64)
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        self._made = np.array([new for _, _, new in self._merges])
        self.forget()

    def forget(self) -> None:
        """Free the memory of words seen so far."""
        self._remembered = 0
        #: Ids of words and special tokens; plain bytes keep the garbage collector away.
        self._words: dict[bytes | int, bytes] = {i: i.to_bytes(4, "little") for i in self.special.values()}
        #: A number for each chunk, the ids of all chunks in a row, and where those of each begin.
        self._chunks: dict[bytes, int] = {}
        self._ids, self._starts = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _ranks_of(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the pairs can be merged, and the ranks of those."""
        at = np.minimum(np.searchsorted(self._keys, pairs), len(self._keys) - 1)
        found = np.flatnonzero(self._keys[at] == pairs)
        return found, self._ranks[at[found]]

    def _symbols_of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all words in a row before any merge, and where each word ends."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self._inner[data]
        symbols[ends - 1] = self._last[data[ends - 1]]
        return symbols, ends

    @staticmethod
    def _ids_left(symbols: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Ids of each word from a row of symbols in which those merged into others are negative."""
        alive = symbols >= 0
        ids = symbols[alive].astype("<u4").tobytes()
        cuts = [0, *(4 * np.cumsum(alive)[ends - 1]).tolist()]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def _merge_short_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word after all merges, made in all words at once."""
        symbols, ends = self._symbols_of(words)
        final = np.full(len(symbols), -1)
        none = len(self._merges)
        places = np.arange(len(symbols), dtype=np.int32)
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(ends, prepend=0))
        # The index: for each symbol, the rank of its pair with the next one of the word.
        ranks = np.full(len(symbols), none, np.int32)
        changed = places
        while len(symbols):
            changed = changed[changed < len(symbols) - 1]
            ranks[changed] = none
            changed = changed[word[changed] == word[changed + 1]]
            found, new = self._ranks_of(symbols[changed] << 20 | symbols[changed + 1])
            ranks[changed[found]] = new

            begins = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, begins), np.diff(begins, append=len(word)))
            kept = lowest < none
            final[places[~kept]] = symbols[~kept]
            first = np.flatnonzero(kept & (ranks == lowest))
            # Places side by side are overlapping pairs of equal symbols: every other one counts.
            runs = np.flatnonzero(np.diff(first, prepend=-2) != 1)
            first = first[(np.arange(len(first)) - np.repeat(runs, np.diff(runs, append=len(first)))) % 2 == 0]
            symbols[first] = self._made[ranks[first]]
            kept[first + 1] = False
            merged = np.cumsum(kept)[first] - 1
            symbols, word, places, ranks = symbols[kept], word[kept], places[kept], ranks[kept]
            ranks[merged] = none
            changed = np.concatenate([merged, merged[merged > 0] - 1])
        return self._ids_left(final, ends)

    def _merge_long_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word after all merges, made rank by rank."""
        symbols, ends = self._symbols_of(words)
        n = len(symbols)
        symbols = np.append(symbols, -1)
        # The place n, without a symbol, stands before and after every word.
        before, after = np.arange(-1, n), np.arange(1, n + 2)
        before[np.concatenate([[0], ends])] = n
        after[ends - 1] = after[n] = n
        merged = np.zeros(n + 1, bool)

        where, ranks = self._ranks_of(np.where(after[:n] < n, symbols[:n] << 20 | symbols[1:], -1))
        order = np.argsort(ranks, kind="stable")
        active, firsts = np.unique(ranks[order], return_index=True)
        index = dict(zip(active.tolist(), [x.tolist() for x in np.split(where[order], firsts[1:])], strict=False))
        heap = list(index)
        heapq.heapify(heap)
        while heap:
            rank = heapq.heappop(heap)
            one, two, new = self._merges[rank]
            first = np.array(index.pop(rank))
            first = first[(symbols[first] == one) & (symbols[after[first]] == two)]
            if one == two:
                first = self._apart(np.unique(first), after)
            if not len(first):
                continue
            second = after[first]
            symbols[first], symbols[second] = new, -1
            after[first] = after[second]
            before[after[first]] = first
            before[n] = n
            merged[first] = True
            left = before[first]
            left = left[~merged[left]]
            merged[first] = False
            left = np.concatenate([left, first])
            left = left[(left < n) & (after[left] < n)]
            found, ranks = self._ranks_of(symbols[left] << 20 | symbols[after[left]])
            for k, place in zip(ranks.tolist(), left[found].tolist(), strict=True):
                if k in index:
                    index[k].append(place)
                else:
                    index[k] = [place]
                    heapq.heappush(heap, k)
        return self._ids_left(symbols[:n], ends)

    @staticmethod
    def _apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of overlapping places of a pair of equal symbols, every other one from the left."""
        if not np.isin(after[places], places, assume_unique=True).any():
            return places
        kept, taken = [], -1
        for place, following in zip(places.tolist(), after[places].tolist(), strict=True):
            if place != taken:
                kept.append(place)
                taken = following
        return np.array(kept)

    def _split(self, chunk: str) -> list[bytes | int]:
        """Words of a chunk as UTF-8, and special tokens as their ids."""
        if _PLAIN.fullmatch(chunk) and "<|" not in chunk:
            low = chunk.lower()
            return [low.encode()] if low.isalpha() else [x.encode() for x in self._pieces_of(low)]
        found: list[bytes | int] = []
        for part in self._special_split.split(chunk) if self.special else [chunk]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                normal = self._library.normalizer.normalize_str(part)
                found += [bytes(map(self._letter_to_byte.__getitem__, map(ord, x)))
                          for x, _ in self._library.pre_tokenizer.pre_tokenize_str(normal)]
        return found

    def _learn(self, chunks: list[bytes]) -> None:
        """Encode chunks that aren't remembered."""
        if self._remembered > REMEMBERED:
            self._keep_only([c for c in chunks if c in self._chunks])
        new = [c for c in chunks if c not in self._chunks]
        if not new:
            return
        words: list[bytes | int] = []
        counts = []
        text = b"\n".join(new)
        for chunk, low in zip(new, text.lower().split(b"\n"), strict=True):
            if low.isalpha():  # of bytes, only A-Z and a-z are letters
                words.append(low)
                counts.append(1)
            elif low[-1:] in _MARKS and low[:-1].isalpha():
                words += low[:-1], low[-1:]
                counts.append(2)
            else:
                found = self._split(chunk.decode())
                words += found
                counts.append(len(found))
        unknown = list(set(words).difference(self._words))
        for merge, some in ((self._merge_short_words, [w for w in unknown if len(w) <= SHORT]),
                            (self._merge_long_words, [w for w in unknown if len(w) > SHORT])):
            for first in range(0, len(some), WORDS_EACH):
                part = some[first : first + WORDS_EACH]
                self._words.update(zip(part, merge(part), strict=True))
        ids = list(map(self._words.__getitem__, words))
        ends = np.cumsum([0, *map(len, ids)])[np.cumsum(counts)] // 4
        self._chunks.update(zip(new, range(len(self._chunks), len(self._chunks) + len(new)), strict=True))
        self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(ids), "<u4")])
        self._starts = np.concatenate([self._starts, self._starts[-1] + ends])
        self._remembered += len(text) + EACH_TAKES * len(new) + sum(map(len, unknown)) + EACH_TAKES * len(unknown)

    def _numbers_of(self, chunks: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self._chunks.__getitem__, chunks), np.int64, len(chunks))

    def _ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known chunks, given by their numbers, in a row, and where those of each end, from 0 on."""
        starts = self._starts[numbers]
        lengths = self._starts[numbers + 1] - starts
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self._ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)], ends

    def _keep_only(self, chunks: list[bytes]) -> None:
        """Forget all words but those of some known chunks."""
        ids, ends = self._ids_of(self._numbers_of(chunks))
        self.forget()
        self._chunks, self._ids, self._starts = dict(zip(chunks, range(len(chunks)), strict=True)), ids, ends
        self._remembered = sum(map(len, chunks)) + EACH_TAKES * len(chunks)

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        for first in range(0, len(texts), TEXTS_EACH):
            some = pa.array(texts[first : first + TEXTS_EACH], pa.large_binary())
            split = pc.ascii_split_whitespace(some.view(pa.large_string()))
            # Each distinct chunk is looked up once; an empty one stands before or after blanks at a text's end.
            found = split.flatten().view(pa.large_binary()).dictionary_encode()
            listed = pa.ListArray.from_arrays([0, len(found.dictionary)], found.dictionary)
            chunks = pc.binary_join(listed, pa.scalar(b"\n", pa.large_binary()))[0].as_py().split(b"\n")
            self._learn(chunks)
            ids, ends = self._ids_of(self._numbers_of(chunks)[found.indices.to_numpy()])
            ids = ids.tobytes()
            cuts = 4 * ends[split.offsets.to_numpy()]
            for a, b in zip(cuts.tolist(), cuts[1:].tolist(), strict=False):
                yield ids[a:b]

    def decode(self, ids: bytes) -> str:
        """The tokens' names joined by blanks, as for a tokenizer file without a decoder."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def encoder(definition: str) -> PairIndexEncoder:
    """The encoder of a tokenizer file's content, kept for a worker's later tasks."""
    return PairIndexEncoder(definition)


def share_definition(spark: SparkSession, tokenizer_path: str):
    """Send a tokenizer file (its size doesn't depend on the data) to all executors."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def text_column(column: pa.Array) -> list[bytes]:
    return column.cast(pa.large_string()).fill_null("").cast(pa.large_binary()).to_pylist()


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of each text.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty and has no tokens. Returns
    doc_id, n_tokens and ids (little-endian unsigned 32-bit integers).
    """
    shared = share_definition(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        for part in (part for batch in batches for part in text_slices(batch, 1)):
            ids = list(coder.encode(text_column(part.column(1))))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                                             ["doc_id", "n_tokens", "ids"])
        coder.forget()
        give_back_memory()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with the text of its column ids, as ``encode_documents`` returns it, in a column decoded."""
    shared = share_definition(encoded.sparkSession, tokenizer_path)
    place = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(k, 1000) for batch in batches for k in range(0, batch.num_rows, 1000)):
            texts = [None if x is None else encoder(shared.value).decode(x) for x in part.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))


def encode_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """SHA-256 of the ids and of the text decoded from them for each document, for comparing encoders."""
    decoded = decode_documents(encode_documents(docs, tokenizer_path), tokenizer_path)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
