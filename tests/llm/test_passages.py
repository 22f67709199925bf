"""Passage removal against a direct reading of its definition."""

from __future__ import annotations

import hashlib
import random
import re

import pandas as pd
import xxhash

from basketflow.llm.passages import _codes, _locate, chosen_phrases, drop_repeated_passages, passage_dedup
from basketflow.llm.words import word_hashes
from basketflow.sources.tables import read_table
from tests.conftest import data_dir


def _order(doc_id, text):
    """Rows without a doc_id come last, in the order of a hash of their text."""
    return doc_id if doc_id is not None else 2**62 + (xxhash.xxh64_intdigest(text, seed=42) >> 2)


def brute_force(rows, window):
    first, split = {}, {}
    for doc_id, text in rows:
        order = _order(doc_id, text)
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, (order, i)), (order, i))
    out = []
    for doc_id, text in rows:
        order = _order(doc_id, text)
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < (order, i):
                gone.update(range(i, i + window))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def test_equals_brute_force_with_overlaps_repeats_and_odd_rows(documents):
    rng = random.Random(5)
    pool = [[f"w{rng.randrange(300)}" for _ in range(rng.randrange(8, 40))] for _ in range(12)]
    rows = []
    for doc_id in range(120):
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = rng.choice(pool) if rng.random() < 0.6 else [f"w{rng.randrange(300)}" for _ in range(15)]
            words += part[rng.randrange(4) :]
        rows.append((doc_id, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(500, None), (501, ""), (502, " \n"), (503, "same " * 60), (None, " ".join(pool[0] * 2)), rows[3], (3, "other text " + " ".join(pool[0])),
             (None, " ".join(pool[0] + pool[2])), (None, " ".join(pool[2])),
             (504, "a b\x1cc \x85 " + " ".join(pool[1]))]
    for window, block_chars in ((8, 2_000), (20, 10**9)):
        got = drop_repeated_passages(documents(rows), window=window, block_chars=block_chars).collect()
        assert sorted((tuple(r) for r in got), key=str) == brute_force(rows, window)


def test_empty_table_gives_no_rows(documents):
    assert drop_repeated_passages(documents([])).count() == 0


def test_repeats_inside_a_block_come_from_located_phrases():
    words = [f"w{i}" for i in range(30)]
    docs = pd.DataFrame({"doc": [1, 2], "text": [" ".join(words), " ".join(words[3:])], "block": [0, 0]})
    nothing = _locate(8, 3)(docs, pd.DataFrame({"phrase": []}))
    assert len(nothing) == 0
    codes = _codes(word_hashes([w.encode() for w in words]))
    offered = [codes[i : i + 3].tobytes() for i in chosen_phrases(codes, 8, 3)]
    runs = _locate(8, 3)(docs, pd.DataFrame({"phrase": offered})).query("at < 0")
    assert [(~r.at, r.hash % 2**20 + 1) for r in runs.itertuples(index=False)] == [(1 << 32, 20)]


def test_digests_of_the_given_documents(spark):
    rows = [(r.doc_id, r.text) for r in read_table(spark, data_dir("odd"), "documents").collect()]
    want = [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in brute_force(rows, 20)]
    got = [tuple(r) for r in passage_dedup(spark, data_dir("odd")).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(r[2] for r in got)
