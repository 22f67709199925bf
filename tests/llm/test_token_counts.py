"""Token attribution: exact round trips, boundaries and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from basketflow.llm.token_counts import RANKS_FILE, Encoder, count_tokens


def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return Encoder(file.read())


def test_token_lengths_rebuild_the_text():
    e = encoder()
    for text in ("Hello  wörld\n\n\tof 12345 日本語 🙂!", "x" * 5000, " \n \r\n", ""):
        tokens = e.encoding.encode_ordinary(text)
        assert e.encoding.decode(tokens) == text
        assert sum(e.length[t] for t in tokens) == len(text.encode())


def test_every_token_counts_where_it_starts():
    e = encoder()
    for parts in (["Hel", "lo wor", "ld", "", " again\n", "\n\n", "é", None, "é end"], ["one part"], []):
        want, at = [0] * len(parts), 0
        ends = [len("".join(p or "" for p in parts[: i + 1]).encode()) for i in range(len(parts))]
        for t in e.encoding.encode_ordinary("".join(p or "" for p in parts)):
            want[next(i for i, end in enumerate(ends) if at < end)] += 1
            at += e.length[t]
        assert e.part_tokens(parts).tolist() == want


def test_rows_nulls_and_long_texts(documents):
    docs = documents(["a b\nc d\n", "", None, "word " * 200_000, (None, "x\n\ny")])
    got = {r["doc_id"]: r for r in count_tokens(docs, F.split("text", r"(?<=\n)")).collect()}
    assert got[0]["n_tokens"] == sum(got[0]["part_tokens"]) == 6
    assert got[1]["part_tokens"] == [0] and got[2]["part_tokens"] == []
    assert got[3]["n_tokens"] >= 200_000 and len(got[None]["part_tokens"]) == 3
    assert count_tokens(documents([]), F.array("text")).count() == 0
