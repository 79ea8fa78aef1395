import collections

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeforge.llm.bpe import decode_documents, encode_digests, encode_documents, encoder
from lakeforge.llm.packing import best_fit, pack_documents

TEXTS = [None, "", " ", "Hello world, hello!", "don't I'LL", "ab<|endoftext|>cd <|startoftext|>", "ΑΣ ΟΔΟΣ İstanbul",
         "aaaaaaaaa llll", "é ́x", "日本語 123", "a b c\x1cd", "word " * 3000, "Hello world, hello!"]


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


def test_encoding_and_decoding_match_the_library(make_docs, tokenizer_path, library):
    for row in decode_documents(encode_documents(make_docs(TEXTS), tokenizer_path), tokenizer_path).collect():
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=150, deadline=None)
@given(text=st.text(max_size=30))
def test_any_text_encodes_as_by_the_library(text, tokenizer_path, library):
    with open(tokenizer_path, encoding="utf-8") as file:
        ids = next(encoder(file.read()).encode([text.encode()]))
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_of_any_length_merge_as_by_the_library(tokenizer_path, library):
    words = [letters * k for letters in ("a", "l", "ab", "lla", "é") for k in (1, 2, 3, 7, 49, 50, 51, 99, 100, 101, 130)]
    with open(tokenizer_path, encoding="utf-8") as file:
        ids = next(encoder(file.read()).encode([" ".join(words).encode()]))
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(" ".join(words), add_special_tokens=False).ids


def test_many_new_words_merge_in_few_rounds(tokenizer_path, monkeypatch):
    with open(tokenizer_path, encoding="utf-8") as file:
        coder = encoder(file.read())
    coder.forget()
    lookups, ranks_of = [], coder._ranks_of
    monkeypatch.setattr(coder, "_ranks_of", lambda pairs: lookups.append(len(pairs)) or ranks_of(pairs))
    letters = np.random.default_rng(1).choice(list("aeinorst"), (3000, 12))
    next(coder.encode([" ".join(map("".join, letters)).encode()]))
    assert 0 < len(lookups) <= 12


def test_no_documents_encode_to_nothing(make_docs, tokenizer_path):
    assert encode_digests(make_docs([]), tokenizer_path).collect() == []
    assert pack_documents(make_docs([]), tokenizer_path).collect() == []


def test_packing_keeps_every_token_once(make_docs, tokenizer_path, library):
    room = 64
    rows = pack_documents(make_docs(TEXTS * 20).repartition(5), tokenizer_path, room=room).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    for doc_id, found in pieces.items():
        ids = np.array([*library.encode(TEXTS[doc_id % len(TEXTS)] or "", add_special_tokens=False).ids, 0], "<u4")
        found.sort(key=lambda r: r["piece"])
        assert [r["start"] for r in found] == list(range(0, len(ids), room))
        assert all(r["ids"] == ids[r["start"] : r["start"] + r["length"]].tobytes() for r in found)
        assert sum(r["length"] for r in found) == len(ids)
    assert len(pieces) == 20 * len(TEXTS)
    for found in sequences.values():
        found.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in found] == [sum(r["length"] for r in found[:k]) for k in range(len(found))]
        assert sum(r["length"] for r in found) <= room
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // room) + 5


def test_best_fit_takes_the_fullest_bin_that_holds_an_item():
    bins = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1]
