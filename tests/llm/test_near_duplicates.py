import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from lakeforge.llm.embeddings import near_duplicate_vectors
from lakeforge.llm.minhash import near_duplicates


def components(ids, links):
    group = {i: i for i in ids}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {i: low if g == high else g for i, g in group.items()}
    return group


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    vocabulary = [f"w{k}" for k in range(400)]
    base = [r.choices(vocabulary, k=60) for _ in range(8)]
    found = [None, "", "  ", "one two", "ONE two", "one", "one two three four", *(" ".join(b) for b in base)]
    for _ in range(320):  # near copies of every closeness, one group larger than a block
        words = list(base[0] if r.random() < 0.9 else r.choice(base))
        for _ in range(r.choice([0, 1, 1, 2, 3, 6])):
            words[r.randrange(len(words))] = r.choice(vocabulary)
        found.append(" ".join(words))
    return found


def test_near_duplicates_match_all_pairs(make_docs, texts):
    found = {r["doc_id"]: r for r in near_duplicates(make_docs(texts), words_each=4, percent=80).collect()}
    sets = [shingles(t, 4) for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = components(range(len(texts)), links)
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert all(r["kept"] == (i == group[i]) for i, r in found.items())


def test_near_duplicates_of_no_documents(make_docs):
    assert near_duplicates(make_docs([])).collect() == []


def test_vectors_match_all_pairs(spark):
    r = np.random.default_rng(3)
    centre = r.standard_normal(16)
    rows = [(k, (centre + 0.06 * r.standard_normal(16)).tolist(), 1 if k % 50 else 2) for k in range(600)]
    rows += [(600 + k, r.standard_normal(16).tolist(), k % 3) for k in range(40)]
    rows += [(700, rows[1][1], 1), (701, rows[1][1], None), (702, None, 1), (703, [0.0] * 16, 1), (704, [math.nan] * 16, 1),
             (705, [None] * 16, 1), (706, [], 1), (707, [1.0, 2.0], 1), (708, [1.0, 2.0], 1)]
    found = {x["vec_id"]: x for x in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [(k, np.array(v), label) for k, v, label in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    links = [(a, b) for (a, v, x), (b, w, y) in itertools.combinations(usable, 2)
             if x == y and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93]
    group = components([row[0] for row in rows], links)
    counts = {i: sum(i in pair for pair in links) for i in group}
    assert {i: x["component_id"] for i, x in found.items()} == group
    assert {i: x["n_links"] for i, x in found.items()} == counts


def test_no_pair_is_lost_in_a_large_label(spark):
    r = np.random.default_rng(5)
    first = r.standard_normal((15_000, 32))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside = r.standard_normal(first.shape)
    aside -= (aside * first).sum(1, keepdims=True) * first
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    second = 0.935 * first + math.sqrt(1 - 0.935**2) * aside
    rows = pa.table({"vec_id": np.arange(30_000), "embedding": [*first, *second], "label": np.ones(30_000, int)})
    found = near_duplicate_vectors(spark.createDataFrame(rows))
    assert found.where("n_links = 1 and component_id = vec_id % 15000").count() == 30_000


def test_pairs_in_a_crowd_of_close_vectors(spark):
    r = np.random.default_rng(8)
    # All share most hashes, few are close enough to link: more than a window holds.
    vectors = r.standard_normal(24) * 2 + r.standard_normal((5000, 24)) * 1.3
    vectors[4000:4500] = vectors[:500] + 0.3 * r.standard_normal((500, 24))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.93
    np.fill_diagonal(near, False)
    assert 500 < near.sum() < 100_000
    rows = pa.table({"vec_id": np.arange(5000), "embedding": list(vectors), "label": np.ones(5000, int)})
    found = near_duplicate_vectors(spark.createDataFrame(rows)).orderBy("vec_id").toPandas()
    assert found["n_links"].tolist() == near.sum(1).tolist()
    links = [(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(near)), strict=True) if a < b]
    roots = list(range(5000))

    def root(i):
        while roots[i] != i:
            i = roots[i]
        return i
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        roots[b] = a
    assert found["component_id"].tolist() == [root(i) for i in range(5000)]


def test_vectors_of_an_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
