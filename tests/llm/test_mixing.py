"""Source mixing: targets against step-by-step resharing, taken words against the targets."""

from __future__ import annotations

import math
import random

from basketflow.llm.mixing import mix_sources, source_targets


def reshared(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, rest = {}, set(names), share * sum(sizes.values())
    while open_:
        level = rest / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level >= most * sizes[s]}
        for s in over or open_:
            target[s] = most * sizes[s] if over else weight[s] * level
        rest -= sum(target[s] for s in over)
        open_ = open_ - over if over else set()
    return target


def test_targets_equal_repeated_resharing(spark):
    rng = random.Random(4)
    for n in (1, 2, 7, 30):
        sizes = {f"s{i}": rng.choice([0, 5, 100, 10_000, rng.randrange(3000)]) for i in range(n)} | {None: 40}
        got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"), (5, 2, 1), 1.5, 2)
        want = reshared(sizes, (5, 2, 1), 1.5, 2)
        for row in got.collect():
            assert math.isclose(row["target"], want[row["source"]], abs_tol=1e-6)


def test_sources_come_near_their_targets_and_reruns_agree(documents):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randrange(60), "en", rng.choice(["a", "a", "a", "b", "c", "é", None]), 0) for i in range(3000)]
    rows += [(5000, None, "en", "only null text", 0), (5001, "one two", None, "tiny", 0), (None, "x", None, None, None)]
    docs = documents(rows)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    by = {}
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        by.setdefault(r["source"], [r["target"], 0])[1] += r["taken"]
    assert all(abs(target - taken) <= 30 for target, taken in by.values()), by
    key = lambda r: str(tuple(r))
    assert sorted(map(key, got)) == sorted(map(key, mix_sources(docs.repartition(7)).collect()))


def test_empty_table(documents):
    assert mix_sources(documents([])).count() == 0
