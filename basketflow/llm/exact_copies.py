"""Exact duplicates of whole texts, found by looking digests up in a perfect-hash index.

A text is known by the SHA-256 digest of its normalised form. The digests that earlier reading
found more than once go into an index of shards. A minimal perfect hash gives each digest of
a shard a slot of its own, which holds the full digest, the document that stays and the number
of copies. Documents look their digest up in its shard and compare all 32 bytes with the slot:
equal means a copy. Documents whose digest is not in the index are grouped by digest on their
own; those groups are small, as every digest known to recur is in the index.

Documents are dealt to the tasks by shard. A shard that one text fills with copies is split over
as many tasks as it needs, each with the shard's index.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.lines import PerfectHash
from basketflow.session import reliable_checkpoint
from basketflow.sources.tables import read_table

SHARD_DOCS = 50_000
_NO_ID = -(2**63)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SHARD = "shard int, levels array<binary>, digests binary, keepers binary, sizes binary"
_FOUND = "doc bigint, digest binary, keeper bigint, size bigint"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z lower-cased, as hex; NULL counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), 256)


def _words(digests) -> np.ndarray:
    """Digests as rows of four 64-bit numbers."""
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _build_shard(known: pd.DataFrame) -> pd.DataFrame:
    """The index of one shard, as one row.

    The hash tells digests apart by their first 8 bytes. In the rare case that two digests share
    them, only one is indexed, and documents with the other count as not found.
    """
    words = _words(known["digest"])
    _, first = np.unique(words[:, 0], return_index=True)
    table = PerfectHash.build(words[first, 0])
    order = first[np.argsort(table.slots(words[first, 0]))]
    return pd.DataFrame({
        "shard": known["shard"].iloc[:1].to_numpy(), "levels": [table.packed()], "digests": [words[order].tobytes()],
        "keepers": [known["keeper"].to_numpy(np.int64)[order].tobytes()], "sizes": [known["size"].to_numpy(np.int64)[order].tobytes()],
    })


def _look_up(docs: pa.Table, index: pa.Table) -> pa.Table:
    """Documents with the slot values of their digest; NULL if the shard does not hold it."""
    digests = docs.column("digest")
    words = _words(digests.to_pylist())
    there, keeper, size = np.zeros(len(words), bool), np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    for shard in index.to_pylist():  # one, or none if nothing in this shard recurs
        slot = PerfectHash.unpacked(shard["levels"]).slots(words[:, 0])
        there = (slot >= 0) & (np.frombuffer(shard["digests"], np.uint64).reshape(-1, 4)[slot] == words).all(1)
        keeper, size = (np.frombuffer(shard[x], np.int64)[slot] for x in ("keepers", "sizes"))
    return pa.table({"doc": docs.column("doc"), "digest": digests, "keeper": pa.array(keeper, mask=~there), "size": pa.array(size, mask=~there)})


def _summed(docs: DataFrame) -> DataFrame:
    return docs.groupBy("digest").agg(F.max("doc").alias("keeper"), F.count(F.lit(1)).alias("size"))


def exact_copies(docs: DataFrame, shard_docs: int = SHARD_DOCS) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Takes ``doc_id`` and ``text``; other columns are ignored. Texts are equal if they are
    identical once A-Z are lower-cased. Returns per row ``doc_id``, ``keep_id`` (the largest
    doc_id of the group, which stays), ``group_size`` (rows), ``kept`` and ``text_sha256`` (of
    the lower-cased text).

    A NULL text equals an empty one. Repeated rows count each; those with the doc_id that stays
    all stay. A row without a doc_id stays only if no row of its group has one. An empty table
    gives no rows.
    """
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID))
    seen = reliable_checkpoint(docs.select(doc.alias("doc"), F.unhex(text_digest(F.col("text"))).alias("digest")))
    shards = -(-seen.count() // shard_docs) or 1
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")
    recurring = _summed(seen).filter("size > 1").select("*", shard)
    index = recurring.groupBy("shard").applyInPandas(_build_shard, _SHARD)

    # A row per shard: how many tasks share its documents.
    parts = seen.groupBy(shard).agg(F.ceil(F.count(F.lit(1)) / (2 * shard_docs)).cast("int").alias("parts"))
    dealt = seen.select("*", shard).join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("doc"), "parts").cast("int"))
    copied = index.join(parts, "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    found = reliable_checkpoint(
        dealt.select("shard", "part", "doc", "digest").groupBy("shard", "part").cogroup(copied.groupBy("shard", "part")).applyInArrow(_look_up, _FOUND)
    )
    same = Window.partitionBy("digest")
    others = found.filter("size IS NULL").select(
        "doc", "digest", F.max("doc").over(same).alias("keeper"), F.count(F.lit(1)).over(same).alias("size")
    )
    named = lambda c: F.when(F.col(c) != _NO_ID, F.col(c))
    return found.filter("size IS NOT NULL").unionByName(others).select(
        named("doc").alias("doc_id"), named("keeper").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("doc") == F.col("keeper")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, letter case aside, and which of them stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))
