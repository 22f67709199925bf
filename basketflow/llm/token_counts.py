"""Token counts of documents and of their parts, from one encoding of the whole document.

Encoding parts one by one gives other tokens than the whole text has, so the parts' counts
do not add up. Here the whole text is encoded once. Token lengths give each token's place in
the text, and an interval join of token and part positions assigns every token to one part.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """A byte-pair vocabulary with the length in bytes of each token."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length[list(ranks.values())] = [len(token) for token in ranks]

    def part_tokens(self, parts: list[str | None]) -> np.ndarray:
        """Tokens per part of the text that the parts make up.

        A token that crosses a boundary counts for the part in which it starts.
        """
        parts = [p or "" for p in parts]
        tokens = np.asarray(self.encoding.encode_ordinary("".join(parts)), np.int64)
        size = self.length[tokens]
        ends = np.cumsum([len(p.encode()) for p in parts])
        return np.bincount(np.searchsorted(ends, np.cumsum(size) - size, side="right"), minlength=len(parts))


@cache
def _encoder(rank_lines: bytes) -> Encoder:
    return Encoder(rank_lines)


def count_tokens(docs: DataFrame, parts: Column, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its parts.

    ``parts`` is an array of strings which joined make up the document: its fields, sections
    or lines. Returns per input row ``doc_id, n_tokens, part_tokens``; the parts' counts add
    up to ``n_tokens``, and a token belongs to the part in which it starts.

    NULL parts are empty; an empty part has no tokens. A NULL array has no parts. The
    vocabulary is a rank file of a few MB, by default ``byte_bpe_50k.tiktoken`` in the folder
    that TOKENIZER_DIR names; it is read once and sent to the executors.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            counts = [encoder.part_tokens([] if p is None else list(p)) for p in batch["parts"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "n_tokens": np.array([c.sum() for c in counts], np.int64), "part_tokens": counts,
            })

    rows = docs.select(F.col("doc_id").cast("bigint"), parts.alias("parts"))
    return rows.mapInPandas(count, "doc_id bigint, n_tokens bigint, part_tokens array<bigint>")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines, line ends included."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, F.split("text", r"(?<=\n)")).withColumnRenamed("part_tokens", "line_tokens")
