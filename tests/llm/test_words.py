import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeforge.llm import words


def test_equal_words_have_equal_hashes_and_others_do_not():
    texts = ["The cat", None, "", " \t\n", "the CAT\x0bÄpfel ÄPFEL", "a" * 3_000_000 + " the"]
    hashes, bounds = words.word_hashes(pa.array(texts))
    assert bounds.tolist() == [0, 2, 2, 2, 2, 6, 8]
    assert hashes[0] == hashes[2] == hashes[7] and hashes[1] == hashes[3]
    assert hashes[4] == hashes[5] and len(set(hashes.tolist())) == 4


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aB \tä ", max_size=12)), max_size=8))
def test_words_match_splitting_bytes(texts):
    hashes, bounds = words.word_hashes(pa.array(texts, pa.string()))
    expected = [(t or "").encode().lower().split() for t in texts]
    assert [b - a for a, b in zip(bounds, bounds[1:], strict=False)] == [len(w) for w in expected]
    flat = [w for each in expected for w in each]
    assert len(set(hashes.tolist())) == len(set(flat)) == len(set(zip(hashes.tolist(), flat, strict=True)))


def test_slices_cover_every_row_once():
    batch = pa.RecordBatch.from_arrays([pa.array(["aa", None, "b" * 50, "", "c"])], ["text"])
    parts = list(words.text_slices(batch, 0, most_bytes=3))
    assert [x for part in parts for x in part.column(0).to_pylist()] == ["aa", None, "b" * 50, "", "c"]
    assert len(parts) == 3
