"""The corpus pipeline: each stage acts, clean documents stay, odd rows pass."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_clean_documents(spark, documents, tmp_path):
    rng = random.Random(7)
    text = lambda n=120: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 8))) for _ in range(n))
    clean = {i: text() for i in range(200)}
    notice = "All rights reserved by the operators of this website."
    item, copy = text(40), text(150)
    rows = [*clean.items(), *((300 + i, f"{text()}\n{notice}") for i in range(6))]
    rows += [(400, copy), (401, copy + " end"), (402, copy), (500, f"{text()} {item} {text()}"), (600, "#### " * 100), (601, None), (602, ""), (None, text())]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = docs.columns
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert docs.columns[: len(columns)] == columns
    everyone = {r[0] for r in rows}
    assert set(kept["quality_rules"]) == everyone - {600, 601, 602}
    assert [notice in kept["line_dedup"][300 + i] for i in range(6)] == [False] * 5 + [True]
    assert set(kept["line_dedup"]) - set(kept["near_duplicates"]) == {401, 402}
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {500}
    assert set(kept["source_mix"]) == set(kept["decontamination"]) and min(r["copies"] for r in docs.collect()) >= 1
