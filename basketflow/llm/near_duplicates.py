"""Links between documents whose word n-gram sets are nearly equal.

1. Documents with equal n-gram sets form one *set* and count as linked; from here on every
   distinct set is handled once, however many copies it has.
2. MinHash signatures are cut into bands. Band and row counts follow from the wanted recall
   at the similarity threshold. Sets that share a band hash may be similar; the components
   of these candidate links are *clusters*.
3. The full n-gram sets of a cluster are compared. Large clusters are cut into tiles and
   every pair of tiles is a task of its own, whose matrix product counts the n-grams that its
   sets share. A tile reports link counts and one link per set to the smallest set it
   reaches, never the pairs themselves.
4. The components of the verified links are the classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.graph import components
from basketflow.llm.words import ngram_hashes, text_chunks, word_hashes
from basketflow.session import reliable_checkpoint
from basketflow.sources.tables import read_table

TILE_SETS = 1024
MAX_BROADCAST_ROWS = 500_000
_COLUMNS = 4096


def bands_and_rows(similarity: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band that find ``recall`` of the pairs at ``similarity``.

    Of the choices within ``max_hashes`` hashes, the one with the most rows per band, which
    brings the fewest dissimilar pairs together.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    if best is None:
        raise ValueError("no choice of bands reaches this recall; allow more hashes")
    return best


def _ngram_set(words: list[bytes], n: int) -> np.ndarray:
    """Sorted hashes of a text's n-grams; a shorter text is one n-gram."""
    return np.unique(ngram_hashes(word_hashes(words), min(n, len(words)))) if words else np.empty(0, np.uint64)


def _set_id(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63


def _sketch(n: int, bands: int, rows: int):
    factors = (np.random.default_rng(11).integers(0, 2**32, bands * rows, np.uint64) | np.uint64(1)).astype(np.uint32)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, chunk in text_chunks(batch["text"]):
                ids, keys = [], []
                for words in chunk:
                    grams = _ngram_set(words, n)
                    ids.append(_set_id(grams) if len(grams) else None)
                    low = (grams >> np.uint64(32)).astype(np.uint32)
                    least = np.full(bands * rows, 2**32 - 1, np.uint32)
                    for i in range(0, len(low), 4096):
                        least = np.minimum(least, (low[i : i + 4096, None] * factors).min(0))
                    band = ngram_hashes(np.r_[np.uint64(0), least.astype(np.uint64)], 1)[1:].reshape(bands, rows)
                    key = np.arange(1, bands + 1, dtype=np.uint64)
                    for column in band.T:
                        key = key * np.uint64(0x9E3779B97F4A7C15) + column
                    keys.append(key.view(np.int64))
                part = batch.iloc[first : first + len(chunk)]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64").to_numpy(object, na_value=None), "text_hash": part["text_hash"].to_numpy(),
                    "set": pd.array(ids, "Int64"), "bands": keys,
                })

    return sketch


def _grams(n: int):
    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, chunk in text_chunks(batch["text"]):
                part = batch.iloc[first : first + len(chunk)].drop(columns="text")
                yield part.assign(grams=[_ngram_set(words, n).tobytes() for words in chunk])

    return grams


def _shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values every array of ``left`` shares with every one of ``right``."""
    def places(sets, common):
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        values = np.concatenate(sets)
        at = np.minimum(np.searchsorted(common, values), len(common) - 1)
        found = common[at] == values
        order = np.argsort(at[found], kind="stable")
        return owner[found][order], at[found][order]

    out = np.zeros((len(left), len(right)), np.float32)
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    if not len(common):
        return out
    (a, a_at), (b, b_at) = places(left, common), places(right, common)
    for start in range(0, len(common), _COLUMNS):
        width = min(_COLUMNS, len(common) - start)
        blocks = []
        for owner, at, rows in ((a, a_at, len(left)), (b, b_at, len(right))):
            part = slice(*np.searchsorted(at, [start, start + width]))
            block = np.zeros((rows, width), np.float32)
            block[owner[part], at[part] - start] = 1
            blocks.append(block)
        out += blocks[0] @ blocks[1].T
    return out


def _compare(similarity: float):
    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        """Per set of one or two tiles: the documents it links to across the tiles, and the
        smallest set it reaches."""
        pair = pair.drop_duplicates("set").sort_values("set")
        found = []
        for _, rows in pair.groupby("cluster"):
            grams = [np.frombuffer(g, np.uint64) for g in rows["grams"]]
            size, ids = np.array([len(g) for g in grams]), rows["set"].to_numpy()
            tile, copies = rows["tile"].to_numpy(), rows["copies"].to_numpy()
            a, b = np.flatnonzero(tile == rows["low"].iloc[0]), np.flatnonzero(tile == rows["high"].iloc[0])
            if not len(a) or not len(b):
                continue
            shared = _shared_counts([grams[i] for i in a], [grams[i] for i in b])
            linked = np.zeros((len(ids), len(ids)), bool)
            linked[np.ix_(a, b)] = shared >= similarity * (size[a][:, None] + size[b] - shared) - 1e-6
            linked |= linked.T
            np.fill_diagonal(linked, False)
            root = np.arange(len(ids))
            while True:
                least = np.minimum(root, np.where(linked, root, len(ids)).min(1))
                least = least[least]
                if (least == root).all():
                    break
                root = least
            links = linked @ copies
            some = links > 0
            found.append(pd.DataFrame({"set": ids[some], "links": links[some], "root": ids[root[some]]}))
        return pd.concat(found) if found else pd.DataFrame({"set": [], "links": [], "root": []}, dtype="int64")

    return compare


def near_duplicates(
    docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.9999, tile_sets: int = TILE_SETS
) -> DataFrame:
    """The class of every document and its number of links.

    Two documents are linked if the Jaccard similarity of their sets of ``n``-word sequences
    is at least ``similarity``. Returns per input row ``doc_id, class_id, n_links``: documents
    connected by links share a class, named by its smallest doc_id.

    A text of fewer than ``n`` words is one sequence. Texts without words, NULL included, link
    to nothing and have their own doc_id as class. Repeated rows are copies of each other. A
    class without any doc_id has a NULL class_id. An empty table gives no rows.
    """
    bands, rows = bands_and_rows(similarity, recall)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash"))
    sketches = reliable_checkpoint(
        texts.mapInPandas(_sketch(n, bands, rows), "doc_id bigint, text_hash bigint, set bigint, bands array<bigint>")
    )
    sets = sketches.filter("set is not null").groupBy("set").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("doc_id"),
        F.min(F.struct("doc_id", "text_hash")).alias("sample"), F.first("bands").alias("bands"),
    )
    keys = sets.select("set", F.explode("bands").alias("key"))
    least = keys.groupBy("key").agg(F.min("set").alias("least"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    candidates = keys.join(least, "key").filter("set <> least").select(F.col("set").alias("a"), F.col("least").alias("b"))
    clusters = components(candidates.distinct()).withColumnsRenamed({"node": "set", "component": "cluster"})
    tiles = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / tile_sets).cast("int").alias("tiles"))
    placed = reliable_checkpoint(
        clusters.join(tiles, "cluster").join(sets.select("set", "copies", "sample.*"), "set")
        .withColumn("tile", F.pmod(F.xxhash64("set"), "tiles").cast("int"))
    )
    n_placed = placed.count()
    wanted = F.broadcast(placed) if n_placed <= MAX_BROADCAST_ROWS else placed
    wanted = wanted.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    samples = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")))
    fields = "set bigint, cluster bigint, copies bigint, tiles int, tile int"
    grams = samples.select("text", "set", "cluster", "copies", "tiles", "tile").mapInPandas(_grams(n), f"{fields}, grams binary")
    # Small clusters share a task; each pair of tiles of a large one has its own.
    packs = math.ceil(n_placed / tile_sets) or 1
    pack = F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("cluster"), F.lit(packs))).otherwise(F.col("cluster"))
    compared = reliable_checkpoint(
        grams.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns({"pack": pack, "low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
        .groupBy("pack", "low", "high").applyInPandas(_compare(similarity), "set bigint, links bigint, root bigint")
    )
    links = compared.groupBy("set").agg(F.sum("links").alias("links"))
    joined = components(compared.select(F.col("set").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "set")
    known = (
        sets.select("set", "copies", "doc_id").join(links, "set", "left").join(joined, "set", "left")
        .filter("copies > 1 or links is not null")
        .withColumns({"component": F.coalesce("component", "set"), "n_links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1})
    )
    classes = known.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    known = known.join(classes, "component").select("set", "class_id", "n_links")
    return sketches.join(known, "set", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their five-word sequences."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
