import hashlib
import random

import numpy as np

from lakeforge.llm import fingerprint as f


def prose(seed, n=900):
    r = random.Random(seed)
    words = ["".join(r.choices("etaoinshrdlu", k=r.randint(2, 9))) for _ in range(300)]
    return " ".join(r.choices(words, k=n // 6))


def test_levels_count_equal_pairs_in_each_window():
    data = np.frombuffer(prose(1).encode(), np.uint8)[:200]
    windows = np.lib.stride_tricks.sliding_window_view(data, f.WINDOW)
    expected = [sum(int(n) * (int(n) - 1) // 2 for n in np.unique(w, return_counts=True)[1]) for w in windows]
    assert f.entropy_levels(data).tolist() == expected


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    rarity = np.arange(f.LEVELS, dtype=np.uint16)
    texts = [prose(k).encode() for k in range(4)] + [b"", b"short", prose(2).encode()]
    together = f.features(texts, rarity)
    assert all(np.array_equal(a, f.features([t], rarity)[0]) for a, t in zip(together, texts, strict=True))
    assert np.array_equal(together[2], together[6]) and len(together[4]) == 0 and len(together[5]) == 1


def test_edited_copies_are_near_and_others_are_not(make_docs, monkeypatch):
    monkeypatch.setattr(f, "SLICE_CHARS", 5000)
    texts = [prose(k) for k in range(40)] + [None, "", "ä", prose(3), prose(3)]
    rows = {r["doc_id"]: r for r in f.edited_fingerprints(make_docs(texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        text, following = text or "", texts[k - 1] or ""
        edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        assert rows[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[k]["n_chars"] == len(text)
    assert rows[3]["fingerprint"] == rows[43]["fingerprint"] == rows[44]["fingerprint"] and rows[44]["near_next"] == 1
    assert min(rows[k]["near_edited"] for k in range(40)) > 0.4 > 0.2 > max(rows[k]["near_next"] for k in range(1, 40))


def test_fingerprints_of_no_or_one_document(make_docs):
    assert f.edited_fingerprints(make_docs([])).collect() == []
    row = f.edited_fingerprints(make_docs(["abcdef"])).first()
    assert row["edited_sha256"] == hashlib.sha256(b"abcdab").hexdigest()
