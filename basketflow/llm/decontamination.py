"""Finding benchmark items inside documents, also when their passages were reordered.

Words are compared without case and punctuation. Karp-Rabin fingerprints of every
``min_match`` consecutive words are joined between documents and benchmark items. Per
document and item, equal fingerprints that follow each other on both sides form a match;
greedy string tiling then marks the longest match that overlaps no marked word, again and
again, until none of ``min_match`` words is left. The share of an item's words that the
tiles cover does not depend on the order in which the passages appear.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.words import ngram_hashes, text_chunks, word_hashes
from basketflow.session import reliable_checkpoint
from basketflow.sources.tables import read_table

MAX_BROADCAST_ROWS = 1_000_000
_MARKS = re.compile(r"[^\w\s]+|_+")


def _plain(text: str | None) -> str:
    return _MARKS.sub("", text).lower() if text else ""


def _fingerprints(min_match: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row per run of ``min_match`` words: its owner, position and fingerprint, and the
        number of words in the text."""
        for batch in batches:
            owner = batch["owner"].astype("Int64").array
            for first, chunk in text_chunks([_plain(t) for t in batch["text"]]):
                h = [ngram_hashes(word_hashes(w), min_match) for w in chunk]
                size = [len(x) for x in h]
                yield pd.DataFrame({
                    "owner": owner[np.repeat(np.arange(first, first + len(chunk)), size)],
                    "at": np.concatenate([np.arange(n, dtype=np.int32) for n in size]),
                    "print": np.concatenate(h).view(np.int64),
                    "words": np.repeat(np.array([len(w) for w in chunk], np.int32), size),
                })

    return run


def tiled_words(pairs: Iterable[tuple[int, int]], min_match: int) -> int:
    """Words of the item covered by greedy string tiling.

    ``pairs`` are the starts (in the document, in the item) of equal ``min_match``-word runs.
    """
    open_ = set(pairs)
    total = 0
    while open_:
        best = (0, 0, 0)
        for i, j in open_:
            if (i - 1, j - 1) not in open_:
                n = 1
                while (i + n, j + n) in open_:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0] + min_match - 1, -best[1], -best[2]
        total += n
        open_ = {
            (a, b) for a, b in open_
            if not (i - min_match < a < i + n or j - min_match < b < j + n)
        }
    return total


def _tile(min_match: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            covered = [
                tiled_words(zip(a.tolist(), b.tolist()), min_match) for a, b in zip(batch["doc_at"], batch["item_at"])
            ]
            yield batch[["doc_id", "item_id"]].assign(coverage=np.array(covered, float) / batch["words"])

    return run


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Document and benchmark item pairs where the document holds much of the item.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored. Returns
    ``doc_id, item_id, coverage``: the share of the item's words found in the document, where
    it is at least ``min_coverage``.

    Texts of fewer than ``min_match`` words, empty and NULL texts match nothing. Rows that
    share a doc_id (or item_id), or have none, count as one. Empty tables give no rows.
    """
    def prints(table: DataFrame, key: str) -> DataFrame:
        texts = table.select(F.col(key).cast("bigint").alias("owner"), "text")
        return texts.mapInPandas(_fingerprints(min_match), "owner bigint, at int, print bigint, words int")

    items = reliable_checkpoint(prints(benchmark, "item_id").select(
        F.col("owner").alias("item_id"), F.col("at").alias("item_at"), "print", "words"
    ))
    if items.count() <= MAX_BROADCAST_ROWS:
        items = F.broadcast(items)
    seeds = prints(docs, "doc_id").select(F.col("owner").alias("doc_id"), F.col("at").alias("doc_at"), "print").join(items, "print")
    places = F.collect_set(F.struct("doc_at", "item_at")).alias("places")
    shared = seeds.groupBy("doc_id", "item_id").agg(places, F.max("words").alias("words"))
    return (
        shared.select("doc_id", "item_id", "words", "places.doc_at", "places.item_at")
        .mapInPandas(_tile(min_match), "doc_id bigint, item_id bigint, coverage double")
        .filter(F.col("coverage") >= min_coverage)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with how many and the best coverage of one."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return benchmark_overlaps(docs, benchmark).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.max("coverage").alias("coverage")
    )
