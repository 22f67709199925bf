"""Benchmark overlaps: reordered, re-cased and partial passages, and texts that share nothing."""

from __future__ import annotations

import random

from basketflow.llm.decontamination import benchmark_overlaps, tiled_words

ITEMS = "item_id bigint, text string"


def test_catches_copies_and_reordered_passages_only(spark, documents):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [words(40) for _ in range(6)]
    around = lambda middle: " ".join(words(60) + middle + words(60))
    docs = [
        (0, around(items[0])),
        (1, around(items[1][20:] + words(9) + items[1][:20])),
        (2, around([w.upper() + "," for w in items[2]])),
        (3, around(items[3][:12])),
        (4, around([])),
        (5, " ".join(items[4]) + "\n" + " ".join(items[5])),
        (6, None), (7, ""), (8, "w1 w2"), (None, " ".join(items[0])),
    ]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(77, None), (78, "w1 w2")], ITEMS)
    got = {(r["doc_id"], r["item_id"]): r["coverage"] for r in benchmark_overlaps(documents(docs + [docs[0]]), benchmark).collect()}
    assert got == {(0, 0): 1.0, (1, 1): 1.0, (2, 2): 1.0, (5, 4): 1.0, (5, 5): 1.0, (None, 0): 1.0}
    assert benchmark_overlaps(documents([]), benchmark).count() == 0


def test_tiles_never_overlap():
    # One document passage cannot cover two parts of the item.
    assert tiled_words([(0, 0), (1, 1), (0, 10), (1, 11)], 5) == 6
    assert tiled_words([(i, i) for i in range(6)] + [(20 + i, 3 + i) for i in range(12)], 5) == 16
    assert tiled_words([], 5) == 0
