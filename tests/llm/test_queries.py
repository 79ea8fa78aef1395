"""The ready-made jobs over a folder of tables, against plain versions of what they return."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from lakeforge.llm import queries
from lakeforge.llm.byte_bpe import SPLIT, read_ranks

LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
DIGEST = lambda data: sha256(data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """Small tables of made-up rows besides some given ones, with a column that clashes with names used inside."""
    folder = str(tmp_path_factory.mktemp("tables"))
    given = [r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text").orderBy("doc_id").limit(120).collect()]
    secrets = ["password = hunter42x and AKIA" + "Q" * 16 + " end", "hash " + "0f" * 16 + " token: abc", "", None, "é API_KEY='x1/y2+z3'"]
    texts = [*given, *secrets, "same words here again", "same words here again", "word " * 5000]
    spark.createDataFrame([(3 * k, x, "en", "site", len(x or ""), "extra") for k, x in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long, component string").write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def rows(df):
    found = {r["doc_id"]: r for r in df.collect()}
    assert df.count() == len(found)
    return found


def test_word_counts_of_the_language_model(spark, folder, texts):
    tokens = {k: [*x.encode().translate(LETTERS).split(), None] for k, x in texts.items()}
    held_out = {k: crc32(str(k).encode()) % 7 == 2 for k in texts}
    counts = Counter(t for k, x in tokens.items() if not held_out[k] for t in x)
    n, v = counts.total(), len(counts)
    found = rows(queries.language_model_scores(spark, folder))
    assert found.keys() == texts.keys()
    for k, r in found.items():
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[k], len(tokens[k]), sum(counts[t] > 0 for t in tokens[k]), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens[k]), rel_tol=1e-9)
        assert r.score < 0


def test_secrets_of_the_rules(spark, folder, texts):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = rows(queries.document_secrets(spark, folder))
    assert found.keys() == texts.keys()
    for k, r in found.items():
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(texts[k]) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", texts[k]) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", texts[k]) if len(m[0]) >= 24]
        written = [f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in sorted(spans)]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == kind for s in spans) for kind in range(3)]
        assert r.base_sha256 == DIGEST(",".join(written).encode()) and set(written) <= set(r.spans.split(",")) | {""}


def test_token_digests(spark, folder, texts, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    ranks = read_ranks(tokenizer_path.replace("word_bpe_49k.json", "byte_bpe_multi_50k.tiktoken"))
    other = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    words, parts = rows(queries.bpe_round_trip(spark, folder)), rows(queries.byte_bpe_round_trip(spark, folder))
    for k, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert tuple(words[k])[1:] == (len(ids), DIGEST(np.array(ids, "<u4").tobytes()), DIGEST(library.decode(ids, skip_special_tokens=False).encode()))
        ids = other.encode_ordinary(text)
        assert tuple(parts[k])[1:] == (len(ids), DIGEST(",".join(map(str, ids)).encode()), DIGEST(text.encode()))


def test_packed_pieces(spark, folder, texts, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    ids = {k: np.array([*library.encode(x, add_special_tokens=False).ids, 0], "<u4") for k, x in texts.items()}
    found = queries.packed_sequences(spark, folder).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(
        (k, n, at, len(x[at : at + 2048]), crc32(x[at : at + 2048].tobytes())) for k, x in ids.items() for n, at in enumerate(range(0, len(x), 2048)))
    used = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 2048 and len(used) <= -(-used.total() // 2048) + 3


def test_edited_texts_of_fingerprints(spark, folder, texts):
    found = rows(queries.document_fingerprints(spark, folder))
    order = sorted(texts, reverse=True)
    for k, following in zip(order, [*order[1:], order[0]], strict=True):
        text, third = texts[k], len(texts[k]) // 3
        assert found[k].n_chars == len(text)
        assert found[k].edited_sha256 == DIGEST((text[: len(text) - third] + texts[following][:third]).encode())
        assert 0 <= found[k].near_next <= 1 and (texts[k] != texts[following] or found[k].fingerprint == found[following].fingerprint)
