"""Removal of lines that many documents share: menus, licences, notices.

The lines of a document are known by a 64-bit hash of their normalised text. Hashes found
in two or more documents go into an index of sharded arrays: a minimal perfect hash gives
every one a slot of its own, which holds its fingerprint, its document count and the
document that keeps it. The arrays take about 20 bytes a line, whatever its length.

Documents probe the arrays with their line hashes, packed into chunks by shard. A chunk and
its shard's arrays meet in an ordinary Spark join, so a line that a third of all documents
hold spreads over as many chunks as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.words import GAP_CHARS, mixed
from basketflow.session import reliable_checkpoint
from basketflow.sources.tables import read_table

SHARD_LINES = 100_000
_FIRST = -(2**63)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class PerfectHash:
    """A minimal perfect hash: ``n`` distinct 64-bit keys get the slots 0 to n - 1.

    Each level is a bit array. Keys alone in their bit settle there, the others try the next
    level; a key's slot is the number of settled bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(bits) - 1 for bits in levels]
        self.first = np.cumsum([0, *(int(bits.sum()) for bits in levels)])

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((2 * level + 1) * 0xD6E8FEB86659FD93 % 2**64)
        return (mixed(keys + seed) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = -(-2 * len(keys) // 8) * 8
            bit = cls._bit(keys, len(levels), size)
            alone = np.bincount(bit, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[bit]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key. Keys that were not built in get any slot, or -1."""
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            bit = self._bit(keys[open_], level, len(bits))
            hit = bits[bit]
            out[open_[hit]] = self.first[level] + self.ranks[level][bit[hit]]
            open_ = open_[~hit]
        return out

    def packed(self) -> list[bytes]:
        return [np.packbits(bits).tobytes() for bits in self.levels]

    @classmethod
    def unpacked(cls, levels: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(x, np.uint8)).astype(bool) for x in levels])


def _build_shard(lines: pd.DataFrame) -> pd.DataFrame:
    """The arrays of one shard, as one row."""
    keys = lines["hash"].to_numpy().view(np.uint64)
    table = PerfectHash.build(keys)
    order = np.argsort(table.slots(keys))
    column = lambda name, kind: lines[name].to_numpy()[order].astype(kind).tobytes()
    return pd.DataFrame({
        "shard": lines["shard"].iloc[:1].to_numpy(), "levels": [table.packed()], "fingerprints": [column("hash", np.int64)],
        "counts": [column("n_docs", np.uint32)], "keepers": [column("keeper", np.int64)],
    })


def _pack(shards: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Line hashes and their documents, packed by shard."""
        for batch in batches:
            h, doc = batch["hash"].to_numpy(), batch["doc"].to_numpy()
            shard = np.mod(h, shards)
            order = np.argsort(shard, kind="stable")
            found, start = np.unique(shard[order], return_index=True)
            yield pd.DataFrame({
                "shard": found.astype(np.int32),
                "hashes": [x.tobytes() for x in np.split(h[order], start[1:])] if len(h) else [],
                "docs": [x.tobytes() for x in np.split(doc[order], start[1:])] if len(h) else [],
            })

    return pack


def _probe(min_docs: int):
    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The (document, line hash) pairs whose lines go."""
        for batch in batches:
            for row in batch.itertuples():
                keys, doc = np.frombuffer(row.hashes, np.int64), np.frombuffer(row.docs, np.int64)
                slot = PerfectHash.unpacked(row.levels).slots(keys.view(np.uint64))
                known = np.frombuffer(row.fingerprints, np.int64)[slot] == keys
                common = np.frombuffer(row.counts, np.uint32)[slot] >= min_docs
                gone = (slot >= 0) & known & common & (np.frombuffer(row.keepers, np.int64)[slot] != doc)
                yield pd.DataFrame({"doc": doc[gone], "hash": keys[gone]})

    return probe


def _line_hash(line: Column, min_chars: int) -> Column:
    """The hash of a line's key; NULL if the key is too short to count."""
    key = F.translate(F.btrim(line, F.lit(GAP_CHARS)), _UPPER, _UPPER.lower())
    return F.when(F.length(key) >= min_chars, F.xxhash64(key))


def drop_common_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40, shard_lines: int = SHARD_LINES
) -> DataFrame:
    """Documents without the lines that ``min_docs`` or more documents share.

    A line's key is the line without white space at its ends, A-Z lower-cased. Keys of at
    least ``min_chars`` characters that enough documents hold stay only in the largest
    doc_id that holds them. Returns all input columns with ``text`` replaced by the lines
    that stay, and adds ``n_lines`` (before) and ``n_dropped``.

    A NULL or empty text is one empty line. Rows that share a doc_id count as one document.
    A row without a doc_id keeps a common line only if no row with one holds it. An empty
    table gives no rows.
    """
    doc = F.coalesce(F.col("doc_id"), F.lit(_FIRST)).cast("bigint")
    hashes = F.filter(F.transform(F.split("text", "\n"), lambda x: _line_hash(x, min_chars)), lambda h: h.isNotNull())
    held = docs.select(doc.alias("doc"), F.explode(F.array_distinct(hashes)).alias("hash"))
    shared = reliable_checkpoint(
        held.groupBy("hash").agg(F.count_distinct("doc").alias("n_docs"), F.max("doc").alias("keeper")).filter("n_docs > 1")
    )
    shards = -(-shared.count() // shard_lines) or 1
    index = shared.withColumn("shard", F.pmod("hash", F.lit(shards)).cast("int")).groupBy("shard").applyInPandas(
        _build_shard, "shard int, levels array<binary>, fingerprints binary, counts binary, keepers binary"
    )
    chunks = held.mapInPandas(_pack(shards), "shard int, hashes binary, docs binary")
    gone = chunks.join(index, "shard").mapInPandas(_probe(min_docs), "doc bigint, hash bigint")
    gone = gone.groupBy("doc").agg(F.collect_set("hash").alias("_gone")).withColumnRenamed("doc", "_doc")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    stays = lambda x: ~F.coalesce(F.array_contains("_gone", _line_hash(x, min_chars)), F.lit(False))
    kept = F.when(F.col("_gone").isNull(), lines).otherwise(F.filter(lines, stays))
    return (
        docs.join(gone, doc == F.col("_doc"), "left")
        .withColumns({"n_lines": F.size(lines).cast("bigint"), "_kept": kept})
        .withColumns({"text": F.array_join("_kept", "\n"), "n_dropped": F.col("n_lines") - F.size("_kept")})
        .select(*docs.columns, "n_lines", "n_dropped")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines of 40 characters or more that five or more documents share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
