import collections
import math
import re
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from lakeforge.llm.resampling import find_cutoff, resample
from lakeforge.llm.scratch import Scratch

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def resampled_by_definition(texts, target, percent, least_words, buckets):
    bucket = lambda word: crc32(word.encode()) % buckets
    ours = collections.Counter(bucket(w) for text in texts for w in words_of(text))
    theirs = collections.Counter(bucket(w) for text in target for w in words_of(text))
    gain = lambda b: math.floor(1000 * math.log((theirs[b] + 1) * (ours.total() + buckets) / ((ours[b] + 1) * (theirs.total() + buckets))))
    rows = {}
    for doc_id, text in enumerate(texts):
        gains = [gain(bucket(w)) for w in words_of(text)]
        weight = sum(gains) // len(gains) if gains else 0
        draw = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None]
    able = sorted((k for k, row in rows.items() if row[0] >= least_words), key=lambda k: (-rows[k][2], k))
    for rank, k in enumerate(able[: len(able) * percent // 100], 1):
        rows[k][3] = rank
    return rows


@pytest.mark.parametrize("percent,least_words", [(10, 3), (100, 0), (35, 1), (0, 0), (50, 1000)])
def test_draws_are_those_of_the_definition(spark, make_docs, percent, least_words):
    texts = [None, "", "ÀÉ été Été", "one-two_three 4"] + [f"alpha w{k % 7} Beta {k} " * (k % 5) for k in range(300)] + ["same text again"] * 60
    target = ["alpha beta", None, "w3 w3 4"]
    got = resample(make_docs(texts).repartition(7), make_docs(target), percent=percent, least_words=least_words, buckets=50)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {row[0]: list(row[1:]) for row in got.collect()} == resampled_by_definition(texts, target, percent, least_words, 50)


def test_longer_features_join_words_by_a_blank(make_docs):
    row = resample(make_docs(["a b c"]), make_docs(["b c"]), longest=2, least_words=1, percent=100).first()
    assert row["n_features"] == 5 and row["weight"] != 0 and row["rank"] == 1


@pytest.mark.parametrize("wanted", [1, 2, 500, 999, 1000])
def test_cutoff_among_ties_and_with_a_bracket_that_misses_it(spark, wanted):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), (F.col("id") % 3).alias("score"))
    order = sorted(((k % 3, k) for k in range(1000)), key=lambda row: (-row[0], row[1]))
    assert find_cutoff(rows, wanted, Scratch(spark), near=1e-9) == order[wanted - 1]


def test_no_documents(make_docs):
    assert resample(make_docs([]), make_docs([])).collect() == []
