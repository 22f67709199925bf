"""Line removal and its perfect hash against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from basketflow.llm.lines import PerfectHash, drop_common_lines

GAPS = " \t\n\x0b\f\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(rows, min_docs, min_chars):
    holders = defaultdict(set)
    key = lambda line: line.strip(GAPS).translate(LOWER)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        me = -1 if doc_id is None else doc_id
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == me]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_equals_brute_force_with_odd_rows(documents):
    rng = random.Random(2)
    pool = [f"{'Notice É ' * rng.randrange(1, 3)}{i}" for i in range(40)]
    rows = []
    for doc_id in range(150):
        lines = [rng.choice(["", " ", "\t"]) + rng.choice([str.lower, str])(rng.choice(pool)) for _ in range(rng.randrange(9))]
        rows.append((doc_id, "\n".join([*lines, f"only here {doc_id}"])))
    rows += [(900, None), (901, ""), (902, "\n\n"), (None, pool[0] + "\r\n" + pool[1]), rows[7]]
    for min_docs, shard_lines in ((5, 7), (2, 10**6)):
        got = drop_common_lines(documents(rows), min_docs, 12, shard_lines).select("doc_id", "n_lines", "n_dropped", "text")
        assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(rows, min_docs, 12)


def test_empty_table(documents):
    assert drop_common_lines(documents([])).count() == 0


def test_perfect_hash_is_minimal_and_survives_packing():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000, np.uint64))
    table = PerfectHash.unpacked(PerfectHash.build(keys).packed())
    assert sorted(table.slots(keys)) == list(range(len(keys)))
