"""Quality counts by brute force, fences that adapt, and held-out labels."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from basketflow.llm.quality import judge, measure


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_equal_brute_force(documents):
    rng = random.Random(9)
    texts = ["".join(rng.choice(["a ", "b ", "é", "#", "\n", "word ", "\t", "c\x1cd "]) for _ in range(rng.randrange(400))) for _ in range(200)]
    texts += [None, "", " ", "one", "a b c", "a a a", "a a a a", "\na\n\na\n", "x " * 70_000]
    rows = measure(documents(texts)).collect()
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r["doc_id"]: tuple(r[f] for f in fields) for r in rows} == {i: counts(t) for i, t in enumerate(texts)}


def test_limits_follow_the_source(documents):
    rng = random.Random(1)
    word = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    text = lambda n: " ".join(word(n) for _ in range(80))
    rows = [(i, text(4), "en", "short", 0) for i in range(200)] + [(1000 + i, text(12), "en", "long", 0) for i in range(200)]
    rows += [(5000, text(12), "en", "short", 0), (5001, text(4), "en", "long", 0), (5002, text(4), None, None, 0), (5003, None, None, "long", 0)]
    dropped = {r["doc_id"] for r in judge(measure(documents(rows))).filter("not kept").collect()}
    assert dropped == {5000, 5001, 5003}
    assert judge(measure(documents([]))).count() == 0


def test_agrees_with_quality_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = judge(measure(docs)).join(labels, "doc_id").filter("n_words >= 50")
    found = {(r["quality"], r["kept"]): r["n"] for r in judged.groupBy("quality", "kept").agg(F.count("*").alias("n")).collect()}
    assert found.get((1, True), 0) > 0.97 * sum(n for (q, _), n in found.items() if q == 1)
    assert found.get((0, False), 0) > 0.8 * sum(n for (q, _), n in found.items() if q == 0)
