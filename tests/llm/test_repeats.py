import random

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeforge.llm.repeats import find_runs, periodic_runs


def runs_by_definition(words, least=12):
    """(start, length, period) of every run, from comparing all words a period apart."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period - start), period)
            i += i == start
    return sorted((start, length, period) for (start, length), period in found.items())


def grouped(texts, least=12):
    found = [[] for _ in texts]
    for owner, run in zip(*find_runs(texts, least), strict=True):
        found[owner].append(tuple(run.tolist()))
    return found


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60), min_size=1, max_size=5))
def test_runs_are_those_of_the_definition(texts):
    assert grouped(texts) == [runs_by_definition(words) for words in texts]


def test_long_repeats_inside_of_long_texts():
    dice = random.Random(5)
    texts = []
    for period in (1, 2, 7, 100, 333):
        words = [str(dice.randrange(50)).encode() for _ in range(1000)]
        words[300:300] = (words[:period] * 1000)[:700]
        texts.append(words * 2 if period == 7 else words)
    found = grouped(texts)
    assert found == [runs_by_definition(words) for words in texts] and all(found)


def test_collapsed_texts_keep_one_period(make_docs):
    texts = [None, "", " one  two\n", "x " * 40, "go " + "a b c " * 5 + "end", "A a " * 3, "go " + "a b c " * 5 + "end", "é é " * 12]
    rows = {row["doc_id"]: row for row in periodic_runs(make_docs(texts)).collect()}
    assert [rows[k]["collapsed"] for k in range(len(texts))] == ["", "", "one two", "x", "go a b c end", "A a A a A a", "go a b c end", "é é"]
    assert [tuple(run) for run in rows[4]["runs"]] == [(1, 15, 3)]
    assert [tuple(run) for run in rows[3]["runs"]] == [(0, 40, 1)]
    assert rows[0]["runs"] == rows[5]["runs"] == []
    assert periodic_runs(make_docs([])).collect() == []
