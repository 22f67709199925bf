"""Language model scores: counts by brute force, normalised probabilities, held-out accuracy."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from basketflow.llm.language_model import Model, score_texts


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2


def tokens(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + ["\n"]


def grammar_texts(n, seed):
    """Made-up texts in which the word before says much about the next word."""
    rng = random.Random(seed)
    after = {f"w{i}": [f"w{(i * 7 + j) % 60}" for j in range(4)] for i in range(60)}
    for _ in range(n):
        word, text = "w0", []
        for _ in range(rng.randrange(20, 120)):
            word = rng.choice(after[word])
            text.append(word if rng.random() < 0.9 else f"x{rng.randrange(500)}")
        yield " ".join(text)


def test_base_scores_equal_brute_force_and_the_model_beats_them_on_held_out_texts(documents):
    rows = [*enumerate(grammar_texts(4000, 1)), (10000, None), (10001, ""), (None, "É w1 W1 é\x1c"), (10002, "never-seen words")]
    rows.append(rows[2])
    seen = [t for d, t in rows if d is None or zlib.crc32(str(d).encode()) % 7 != 2]
    counts = Counter(w for t in seen for w in tokens(t))
    total = sum(counts.values())
    got = score_texts(documents(rows), held_out(), common_words=80).collect()
    key = lambda r: str(r[0]) + str(r[1])
    want = []
    for doc_id, text in rows:
        ts = tokens(text)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ts)
        want.append((doc_id, len(ts), sum(counts[w] > 0 for w in ts), total, base))
    mine = [(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in got]
    for a, b in zip(sorted(mine, key=key), sorted(want, key=key), strict=True):
        assert a[:4] == b[:4] and math.isclose(a[4], b[4], rel_tol=1e-9), (a, b)
    held = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.9 * sum(r["base_score"] for r in held)


def test_probabilities_after_each_context_sum_to_one():
    rng = np.random.default_rng(0)
    model = Model(np.sort(rng.integers(1, 500, 43))[::-1], end=3)
    far, near, unit = rng.integers(0, 43, (3, 20_000)).astype(np.int32)
    before = model.flat
    model.flat = model.trained(iter([(far, near, unit)]))
    assert not np.allclose(before, model.flat)
    every = np.tile(np.arange(43, dtype=np.int32), 50)
    logs = model.log_probabilities(np.repeat(far[:50], 43), np.repeat(near[:50], 43), every)
    assert np.allclose((10.0 ** logs.astype(float)).reshape(50, 43).sum(1), 1, atol=1e-4)


def test_a_larger_corpus_teaches_more_words(documents, monkeypatch):
    """Made-up words by Zipf's law; no constant may limit how many become units of their own."""
    units = []
    start = Model.__init__
    monkeypatch.setattr(Model, "__init__", lambda self, sizes, end: (units.append(len(sizes)), start(self, sizes, end))[1])
    rng = np.random.default_rng(1)
    for n in (100, 1000, 10_000):
        words = np.minimum(rng.zipf(1.2, (n, 100)), 10**9)
        score_texts(documents([" ".join(map(str, row)) for row in words]), F.lit(False), rounds=1)
    assert units[1] > 1.5 * units[0] and units[2] > 1.5 * units[1]


def test_empty_table_and_no_training_texts(documents):
    assert score_texts(documents([]), held_out()).count() == 0
    row = score_texts(documents(["a b"]), F.lit(True)).first()
    assert row["n_known"] == 0 and row["base_score"] == 0 and row["score"] < 0
