import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeforge.llm.byte_bpe import SPLIT, ByteEncoder, decode_ids, encode_texts, read_ranks, serialise_model

TEXTS = [None, "", " ", "Hello world", "Hello world", "don't I'LL we've 1234½ x²", "a  b\n\n c\t \r\n d ", "\0\0 \x00a", "日本語 ひらがな 123",
         "ΑΣ é ́  x", "a" * 3000, " " * 3000 + "x", "<|endoftext|>", "word, word. " * 3000]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks_path), special_tokens={})


def test_ids_match_the_library_and_decode_to_the_text(make_docs, ranks_path, library):
    encoded = encode_texts(make_docs(TEXTS), ranks_path)
    rows = decode_ids(encoded, ranks_path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()


@pytest.fixture(scope="module")
def coder(ranks_path):
    return ByteEncoder(serialise_model(read_ranks(ranks_path)))


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n'sta1")), max_size=30))
def test_any_text_encodes_as_by_the_library(text, coder, library):
    ids = memoryview(next(coder.encode([text]))).cast("I").tolist()
    assert ids == library.encode_ordinary(text) and coder.decode(ids) == text.encode()


def test_no_documents_and_null_ids(spark, make_docs, ranks_path):
    assert encode_texts(make_docs([]), ranks_path).collect() == []
    assert decode_ids(spark.createDataFrame([(1, None)], "decoded_id long, ids array<int>"), ranks_path).first()["decoded"] is None


def test_ranks_with_gaps_are_refused():
    with pytest.raises(ValueError):
        serialise_model({bytes([b]): b + 1 for b in range(256)})
