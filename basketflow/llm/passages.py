"""Removal of passages that repeat earlier text, within a document or across documents.

A window is ``window`` consecutive words of one document. A word goes when some window
covering it has a word sequence that also starts earlier: in a smaller doc_id, or earlier
in the same document. The first occurrence of every passage therefore stays whole.

The work is split by *blocks* of documents, sized by text volume:

1. Every document offers short phrases, chosen by content so that two equal windows always
   offer the same ones (the smallest phrase hash of each window). Phrases offered twice or
   more anywhere are recurring.
2. Each block compiles its recurring phrases into one Aho-Corasick automaton and streams
   its documents through it, which locates every occurrence. A window can only repeat
   if its own phrase was located. Located windows are compared exactly inside the block: all
   but the first of equal ones are marked, and the first is compared with other blocks.
3. Each block removes the words that its marked windows cover.

A hot passage is compared once per block, not once per occurrence. An automaton holds no more
phrases than its block's text offers, so its memory does not grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.words import mixed, ngram_hashes, split_words, text_chunks, word_hashes
from basketflow.sources.tables import read_table

PHRASE_WORDS = 5
BLOCK_CHARS = 4_000_000
_NO_ID = 2**62
_RUN_BITS = 20


def _codes(hashes: np.ndarray) -> np.ndarray:
    """A 16-bit code per word, from its hash. Phrases of equal codes are nearly always equal; the
    windows around them are compared by the whole hashes."""
    return (hashes >> np.uint64(48)).astype(np.uint16)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out


def chosen_phrases(codes: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """Start positions of the phrases a document offers.

    In each window the phrase with the smallest hash is offered, so equal windows offer
    equal phrases wherever they stand.
    """
    width = window - phrase + 1
    h = ngram_hashes(codes.astype(np.uint64), phrase)
    if len(h) < width:
        return np.empty(0, np.int64)
    least = _sliding(h, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero(_sliding(padded, width, np.maximum) == h)


def _offer(window: int, phrase: int):
    def offer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = batch["block"].to_numpy()
            for first, chunk in text_chunks(batch["text"]):
                phrases, owner = [], []
                for i, words in enumerate(chunk, first):
                    codes = _codes(word_hashes(words))
                    at = chosen_phrases(codes, window, phrase)
                    if len(at):
                        phrases.append(codes[at[:, None] + np.arange(phrase)])
                        owner.append(np.full(len(at), blocks[i]))
                if phrases:
                    rows, block = np.concatenate(phrases), np.concatenate(owner)
                    # Equal phrases of a block leave the task once, so a hot phrase stays small.
                    key = ngram_hashes(rows.ravel().astype(np.uint64), phrase)[::phrase] + mixed(block.astype(np.uint64) + np.uint64(1))
                    _, one, n = np.unique(key, return_index=True, return_counts=True)
                    packed = np.ascontiguousarray(rows[one]).view(f"V{2 * phrase}").ravel()
                    yield pd.DataFrame({"phrase": [r.tobytes() for r in packed], "block": block[one], "n": n})

    return offer


def _automaton(phrases: pd.Series) -> ahocorasick.Automaton | None:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for codes in phrases:
        automaton.add_word(tuple(np.frombuffer(codes, np.uint16).tolist()))
    if not len(phrases):
        return None
    automaton.make_automaton()
    return automaton


def _candidates(codes: np.ndarray, starts: list[int], window: int, phrase: int) -> np.ndarray:
    """Starts of the windows that can repeat: the phrase they offer was located."""
    width = window - phrase + 1
    h = ngram_hashes(codes.astype(np.uint64), phrase)
    located = np.full(len(h), 2**64 - 1, np.uint64)
    located[starts] = h[starts]
    return np.flatnonzero(_sliding(located, width, np.minimum) == _sliding(h, width, np.minimum))


def _in_order(docs: pd.DataFrame) -> pd.DataFrame:
    """The documents of a block in an order that is the same whenever the block is read."""
    return docs.sort_values(["doc", "text"], kind="stable")


def _locate(window: int, phrase: int):
    def locate(docs: pd.DataFrame, phrases: pd.DataFrame) -> pd.DataFrame:
        """Marks windows of the block: those that repeat earlier windows of the block, in runs, and
        the first of equal windows near a recurring phrase, which other blocks may have earlier.

        ``at`` holds the document's place in the block and the window's start in it. A run has
        the complement of ``at``, and in place of a hash a random number that ends in its
        length, so that what is shuffled stays small and spreads evenly.
        """
        docs, automaton = _in_order(docs), _automaton(phrases["phrase"])
        hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for place, text in enumerate(docs["text"] if automaton is not None else ()):
            words = split_words(text)
            if len(words) < window:
                continue
            h = word_hashes(words)
            codes = _codes(h)
            starts = [end - phrase + 1 for end, _ in automaton.iter(tuple(codes.tolist()))]
            if starts:
                near = _candidates(codes, starts, window, phrase)
                hashes.append(ngram_hashes(h, window)[near])
                places.append((place << 32) + near)
        h, at = np.concatenate(hashes), np.concatenate(places)
        doc, start = docs["doc"].to_numpy(np.int64)[at >> 32], at & 0xFFFFFFFF
        order = np.argsort(h, kind="stable")  # by document and start already
        new = np.r_[True, h[order][1:] != h[order][:-1]][: len(h)]
        leader = order[np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))]
        repeat = np.empty(len(h), bool)
        repeat[order] = (doc[order] != doc[leader]) | (start[order] != start[leader])
        first = order[~repeat[order]]  # sorted hashes take less room when compressed
        again = at[repeat]
        run = np.flatnonzero(np.r_[True, (np.diff(again) != 1) | (again[1:] % 2**_RUN_BITS == 0)][: len(again)])
        length = np.diff(np.r_[run, len(again)]).astype(np.uint64)
        key = (mixed(again[run].astype(np.uint64) + np.uint64(1)) << np.uint64(_RUN_BITS)) | (length - np.uint64(1))
        return pd.DataFrame({
            "hash": np.r_[h[first], key].view(np.int64), "doc": np.r_[doc[first], doc[repeat][run]], "at": np.r_[at[first], ~again[run]],
        })

    return locate


def _remove(window: int):
    def remove(docs: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        """Drops the words that marked windows cover."""
        docs, marks = _in_order(docs), marks.sort_values("at")
        at, n = marks["at"].to_numpy(np.int64), marks["n"].to_numpy(np.int64)
        bounds = np.searchsorted(at, np.arange(len(docs) + 1) << 32)
        rows = []
        for doc_id, text, low, high in zip(docs["doc_id"], docs["text"], bounds[:-1], bounds[1:]):
            words = kept = split_words(text)
            if high > low:
                start, cover = at[low:high] & 0xFFFFFFFF, np.zeros(len(words) + 1, np.int64)
                np.add.at(cover, start, 1)
                np.add.at(cover, start + n[low:high] - 1 + window, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(cover)[:-1] == 0)]
            rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"]).astype({"doc_id": "Int64"})

    return remove


def drop_repeated_passages(
    docs: DataFrame, window: int = 20, phrase: int = PHRASE_WORDS, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Texts without passages that repeat earlier ones.

    Takes ``doc_id`` (bigint) and ``text``; other columns are ignored. Returns per input
    row ``doc_id, n_words, n_removed`` and ``kept``, the remaining words joined by spaces.

    A NULL text has no words. Rows that share a doc_id count as the same document, so fully
    repeated rows get equal results and do not remove each other. Rows without a doc_id come
    after all others, in the order of a hash of their text, and count as the same document if
    their texts are equal. An empty table gives no rows.
    """
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_chars))

    def block(doc: str) -> Column:
        return F.pmod(F.xxhash64(doc), F.lit(blocks)).cast("int")

    nameless = F.lit(_NO_ID) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    placed = docs.select("doc_id", "text").select(
        F.col("doc_id").cast("bigint"), "text", F.coalesce(F.col("doc_id").cast("bigint"), nameless).alias("doc")
    ).withColumn("block", block("doc"))
    offered = placed.select("text", "block").mapInPandas(_offer(window, phrase), "phrase binary, block int, n int")
    recurring = (
        # One shuffle by phrase serves the sums per block and the totals.
        offered.repartition("phrase").groupBy("phrase", "block").agg(F.sum("n").alias("n"))
        .withColumn("total", F.sum("n").over(Window.partitionBy("phrase")))
        .filter("total > 1").select("phrase", "block")
    )
    located = (
        placed.groupBy("block").cogroup(recurring.groupBy("block"))
        .applyInPandas(_locate(window, phrase), "hash bigint, doc bigint, at bigint")
    )
    run = F.col("at") < 0
    marks = (
        located.withColumn("first", F.min("doc").over(Window.partitionBy("hash")))
        .filter(run | (F.col("doc") > F.col("first")))
        .select(
            F.when(run, F.bitwise_not("at")).otherwise(F.col("at")).alias("at"),
            F.when(run, F.col("hash").bitwiseAND(F.lit(2**_RUN_BITS - 1)) + 1).otherwise(1).alias("n"), block("doc").alias("block"),
        )
    )
    return (
        placed.groupBy("block").cogroup(marks.groupBy("block"))
        .applyInPandas(_remove(window), "doc_id bigint, n_words bigint, n_removed bigint, kept string")
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without 20-word passages that stand earlier in the corpus."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
