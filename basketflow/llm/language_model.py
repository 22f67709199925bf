"""Scores of documents under a log-bilinear language model trained on the corpus itself.

The model predicts a *unit* from the two units before it. Every word that occurs often enough
is a unit of its own; all other words share units by their last character, and inside a shared
unit a word has its add-one share of the unit's occurrences. How often is enough grows with the
square root of the corpus, and so does the number of units: a larger corpus teaches more words,
while the model still fits a task.

Units stand in groups of neighbours by frequency. The model first gives each group a
probability, then each unit of the group, so a normalised log-probability takes two small matrix
products instead of one over all units. It is trained by noise-contrastive estimation in numpy:
in each round every task trains a copy on its own texts, and the copies are averaged.

Word counts stay distributed: the most frequent words travel to the executors in a table, the
rest are joined by word hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.words import text_chunks, word_hashes
from basketflow.session import reliable_checkpoint
from basketflow.sources.tables import read_table

COMMON_WORDS = 100_000
ROUNDS = 4
_BLOCK = 4096
_AT_ONCE = 1 << 16
_END = xxhash.xxh3_64_intdigest(b"\n")
_CLASSES = 31


def _last_character_classes() -> np.ndarray:
    """The class of a word by its last byte: a letter each, full stop, comma, digits, other
    ASCII characters, all others."""
    table = np.full(256, 30, np.uint8)
    table[:128] = 29
    table[ord("a") : ord("z") + 1] = np.arange(26)
    table[ord(".")], table[ord(",")] = 26, 27
    table[ord("0") : ord("9") + 1] = 28
    return table


_CLASS_OF = _last_character_classes()


def _tokens(chunk: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and classes of all tokens of some texts, and the number of tokens of each."""
    words = [x for text in chunk for x in chain(text, (b"\n",))]
    last = np.fromiter(map(itemgetter(-1), words), np.uint8, len(words))
    return word_hashes(words), _CLASS_OF[last], np.array([len(text) + 1 for text in chunk])


def _lower(texts: pd.Series) -> list[str]:
    """A-Z lower-cased, other letters unchanged."""
    return [t.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass") if t else "" for t in texts]


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, chunk in text_chunks(_lower(batch["text"])):
            h, kind, _ = _tokens(chunk)
            found, at, n = np.unique(h, return_index=True, return_counts=True)
            yield pd.DataFrame({"hash": found.view(np.int64), "class": kind[at].astype(np.int32), "n": n})


@dataclass
class Vocabulary:
    """The most frequent words: sorted hashes, their counts, and the unit of those that are units
    of their own (-1 for the others). Units are numbered by falling frequency; ``sizes`` are their
    occurrences and ``endings`` the units that words share by their last character."""

    hashes: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    sizes: np.ndarray
    endings: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray, n_words: int, shared: np.ndarray) -> Vocabulary:
        """From words by falling count, of which the first ``n_words`` and the end of a text are
        units, and the occurrences of each ending's other words."""
        own = (np.arange(len(hashes)) < n_words) | (hashes == np.uint64(_END))
        sizes = np.concatenate([shared, counts[own]]).astype(float)
        order = np.argsort(-sizes, kind="stable")
        number = np.empty(len(sizes), np.int32)
        number[order] = np.arange(len(sizes))
        units = np.full(len(hashes), -1, np.int32)
        units[own] = number[_CLASSES:]
        by_hash = np.argsort(hashes)
        return cls(hashes[by_hash], counts[by_hash], units[by_hash], sizes[order], number[:_CLASSES])

    def look_up(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position in the table, and whether the hash is there."""
        at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
        return at, self.hashes[at] == h

    @property
    def end(self) -> int:
        return int(self.units[self.look_up(np.array([_END], np.uint64))[0][0]])


def _encode(vocabulary):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per text its units, what common words add to the counts, and its other words."""
        table: Vocabulary = vocabulary.value
        log_count = np.log10(table.counts + 1.0)
        for batch in batches:
            for first, chunk in text_chunks(_lower(batch["text"])):
                h, kind, size = _tokens(chunk)
                at, common = table.look_up(h)
                units = np.where(common & (table.units[at] >= 0), table.units[at], table.endings[kind])
                start = np.cumsum(size) - size
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[first : first + len(chunk)].astype("Int64").to_numpy(object, na_value=None),
                    "held_out": batch["held_out"].iloc[first : first + len(chunk)].to_numpy(),
                    "n_tokens": size, "known": np.add.reduceat((common & (table.counts[at] > 0)).astype(np.int64), start),
                    "logs": np.add.reduceat(np.where(common, log_count[at], 0.0), start),
                    "units": [units[a : a + n].tobytes() for a, n in zip(start, size)],
                    "others": [h[a : a + n][~common[a : a + n]].tobytes() for a, n in zip(start, size)],
                })

    return encode


def _in_context(texts: list[bytes], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All units of some texts, each with the two before it. Before a text stand two ends."""
    unit = np.frombuffer(b"".join(texts), np.int32)
    first = np.cumsum([0] + [len(t) // 4 for t in texts[:-1]])
    near = np.concatenate([[end], unit[:-1]]).astype(np.int32)
    near[first] = end
    far = np.concatenate([[end], near[:-1]]).astype(np.int32)
    far[first] = end
    return far, near, unit


class Model:
    """A log-bilinear model over units in groups of ``width``.

    The vectors of the two units before, each passed through a matrix of its position, add up to
    a context. The score of a group or unit is the product of its vector with the context, plus a
    bias. All parameters lie in one array, ``flat``, so that models can be averaged.
    """

    def __init__(self, sizes: np.ndarray, end: int, dims: int = 16, seed: int = 7):
        n = len(sizes)
        self.end, self.width = end, math.ceil(math.sqrt(n))
        starts = np.arange(0, n, self.width)
        group_sizes = np.add.reduceat(sizes + 1.0, starts)
        self.group_share = np.log(group_sizes / group_sizes.sum()).astype(np.float32)
        self.share = np.log((sizes + 1.0) / np.repeat(group_sizes, self.width)[:n]).astype(np.float32)
        self.shapes = {
            "vectors": (n, dims), "far": (dims, dims), "near": (dims, dims),
            "groups": (len(starts), dims), "group_bias": (len(starts),), "units": (n, dims), "bias": (n,),
        }
        self.flat = np.random.default_rng(seed).normal(0, 0.1, sum(map(math.prod, self.shapes.values()))).astype(np.float32)
        p = self.views(self.flat)
        p["far"][:], p["near"][:] = np.eye(dims) * 0.5, np.eye(dims)
        p["group_bias"][:], p["bias"][:] = self.group_share, self.share

    def views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """The parameters by name, as parts of ``flat``."""
        cuts = np.cumsum([math.prod(s) for s in self.shapes.values()])[:-1]
        return {k: part.reshape(s) for (k, s), part in zip(self.shapes.items(), np.split(flat, cuts))}

    def sorted_by_group(self, *context: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[tuple[int, int, int]]]:
        """Units in context (far, near, unit) in the order of their groups: the order, the sorted
        arrays, and each group that occurs with its first and last place."""
        group = context[2] // self.width
        order = np.argsort(group.astype(np.uint16) if len(self.group_share) < 65536 else group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(len(self.group_share) + 1))
        return order, [x[order] for x in context], [(k, bounds[k], bounds[k + 1]) for k in np.flatnonzero(np.diff(bounds))]

    def trained(self, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], noise: float = 20.0, rate: float = 0.1) -> np.ndarray:
        """Parameters after one pass over units in context.

        Noise-contrastive estimation tells each unit from ``noise`` times as many draws from the
        frequencies of its group, and its group from draws of groups. The expectation over these
        draws is computed in full. Steps are scaled per parameter by its past gradients.
        """
        flat = self.flat.copy()
        p, past = self.views(flat), self.views(np.full_like(flat, 1e-6))
        drawn_groups, drawn_units = noise * np.exp(self.group_share), noise * np.exp(self.share)

        def step(name: str, gradient: np.ndarray, part: slice = slice(None)) -> None:
            past[name][part] += gradient * gradient
            p[name][part] += rate * gradient / np.sqrt(past[name][part])

        def pull(scores: np.ndarray, drawn: np.ndarray, target: np.ndarray | int) -> np.ndarray:
            """The gradient of the scores: what is real is pulled closer as far as it is taken for
            noise, what is drawn is pushed away as far as it is taken for real."""
            np.negative(scores, out=scores)
            np.exp(scores, out=scores)
            scores *= drawn
            scores += 1
            np.divide(-drawn, scores, out=scores)
            rows = np.arange(len(scores))
            scores[rows, target] += 1 + scores[rows, target] / drawn[target]
            return scores

        def learn(far: np.ndarray, near: np.ndarray, unit: np.ndarray) -> None:
            _, (far, near, unit), groups = self.sorted_by_group(far, near, unit)
            before = {"far": (far, p["vectors"][far]), "near": (near, p["vectors"][near])}
            context = before["far"][1] @ p["far"] + before["near"][1] @ p["near"]
            back = np.empty_like(context)
            change, change_bias = np.zeros_like(p["groups"]), np.zeros_like(p["group_bias"])
            for k, first, last in groups:
                q, part = context[first:last], slice(k * self.width, (k + 1) * self.width)
                g = pull(q @ p["groups"].T + p["group_bias"], drawn_groups, k)
                np.matmul(g, p["groups"], out=back[first:last])
                change += g.T @ q
                change_bias += np.ones(len(g), np.float32) @ g
                g = pull(q @ p["units"][part].T + p["bias"][part], drawn_units[part], unit[first:last] - part.start)
                back[first:last] += g @ p["units"][part]
                step("units", g.T @ q, part)
                step("bias", np.ones(len(g), np.float32) @ g, part)
            step("groups", change)
            step("group_bias", change_bias)
            change = np.zeros_like(p["vectors"])
            for name, (ids, vectors) in before.items():
                for i, column in enumerate((back @ p[name].T).T):
                    change[:, i] += np.bincount(ids, column, len(change))
                step(name, vectors.T @ back)
            step("vectors", change)

        rng = np.random.default_rng(len(flat))
        with np.errstate(over="ignore"):
            for far, near, unit in batches:
                for rows in np.array_split(rng.permutation(len(unit)), -(-len(unit) // (200 * self.width))):
                    learn(far[rows], near[rows], unit[rows])
        return flat

    def log_probabilities(self, far: np.ndarray, near: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """Log10-probability of each unit after the two before it; over all units they sum to 1.

        Scores are kept within -60 and 60, so that their exponentials are finite.
        """
        p = self.views(self.flat)
        far_vectors, near_vectors = p["vectors"] @ p["far"], p["vectors"] @ p["near"]

        def normalised(scores: np.ndarray, target: np.ndarray | int) -> np.ndarray:
            np.clip(scores, -60, 60, out=scores)
            found = scores[np.arange(len(scores)), target]
            return found - np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], np.float32))

        out = np.empty(len(unit), np.float32)
        for i in range(0, len(unit), _AT_ONCE):
            order, (a, b, u), groups = self.sorted_by_group(*(x[i : i + _AT_ONCE] for x in (far, near, unit)))
            found = np.empty(len(u), np.float32)
            for k, first, last in groups:
                context = far_vectors[a[first:last]] + near_vectors[b[first:last]]
                part = slice(k * self.width, (k + 1) * self.width)
                found[first:last] = normalised(context @ p["groups"].T + p["group_bias"], k)
                found[first:last] += normalised(context @ p["units"][part].T + p["bias"][part], u[first:last] - part.start)
            out[i + order] = found
        return out / np.float32(math.log(10))


def _train(model):
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A copy of the model trained on the task's texts, in blocks, with its number of units."""
        seen = 0

        def read():
            nonlocal seen
            for batch in batches:
                if len(batch):
                    found = _in_context(list(batch["units"]), model.value.end)
                    seen += len(found[2])
                    yield found

        flat = model.value.trained(read())
        if seen:
            blocks = [flat[i : i + _BLOCK].tobytes() for i in range(0, len(flat), _BLOCK)]
            yield pd.DataFrame({"block": range(len(blocks)), "seen": seen, "part": blocks})

    return train


def _mean(blocks: pd.DataFrame) -> pd.DataFrame:
    """The mean of one block over all copies, weighted by what they have seen."""
    total = sum(n * np.frombuffer(part, np.float32).astype(float) for n, part in zip(blocks["seen"], blocks["part"]))
    return pd.DataFrame({"block": blocks["block"].iloc[:1], "part": [(total / blocks["seen"].sum()).astype(np.float32).tobytes()]})


def train(texts: DataFrame, n_tokens: int, model: Model, rounds: int) -> Model:
    """Trains ``model`` on encoded texts, a part of them in each round.

    A task gets at least 500 tokens a unit, so the copies that are averaged stay small against
    the texts.
    """
    context = texts.sparkSession.sparkContext
    tasks = max(1, n_tokens // (500 * len(model.share)))
    for i in range(rounds):
        part = texts.filter(F.pmod(F.xxhash64("row"), F.lit(rounds)) == i).select("units").coalesce(tasks)
        blocks = (
            part.mapInPandas(_train(context.broadcast(model)), "block int, seen bigint, part binary")
            .groupBy("block").applyInPandas(_mean, "block int, part binary").toPandas().sort_values("block")
        )
        if len(blocks):
            model.flat = np.frombuffer(b"".join(blocks["part"]), np.float32)
    return model


def _spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per packed word."""
    for batch in batches:
        h = [np.frombuffer(x, np.int64) for x in batch["others"]]
        for i in range(0, len(h), 500):
            rows = np.repeat(batch["row"].to_numpy()[i : i + 500], [len(x) for x in h[i : i + 500]])
            yield pd.DataFrame({"row": rows, "hash": np.concatenate(h[i : i + 500])})


def _score(model, per_unit):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Replaces units by the text's score, except for what the counts of words in shared
        units add."""
        for batch in batches:
            scores = np.empty(0)
            if len(batch):
                found = _in_context(list(batch["units"]), model.value.end)
                start = np.cumsum(batch["n_tokens"].to_numpy()) - batch["n_tokens"].to_numpy()
                scores = np.add.reduceat(model.value.log_probabilities(*found) - per_unit.value[found[2]], start)
            yield batch.drop(columns="units").assign(score=scores)

    return score


def score_texts(
    docs: DataFrame, held_out: Column, common_words: int = COMMON_WORDS, rounds: int = ROUNDS
) -> DataFrame:
    """Log10-probabilities of whole texts, by a model of all texts that are not held out.

    Takes ``doc_id`` and ``text``; ``held_out`` says which rows the model must not see. Tokens are the words, A-Z
    lower-cased, and one end per text. Returns per input row ``doc_id, held_out, n_tokens,
    n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one word
    frequencies) and ``score`` (the model).

    A NULL or empty text is just its end. Without training texts every token is unknown and
    the model is nearly uniform over its units. An empty table gives no rows.
    """
    share = docs.sparkSession.sparkContext.broadcast
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = reliable_checkpoint(
        docs.filter("not held_out").select("text").mapInPandas(_count_words, "hash bigint, class int, n bigint")
        .groupBy("hash").agg(F.first("class").alias("class"), F.sum("n").alias("n"))
    )
    end = F.col("hash") == F.lit(int(np.uint64(_END).astype(np.int64)))
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    own = ~end & (F.col("n") >= max(5.0, math.sqrt(train_tokens) / 10))
    classes = counts.groupBy("class").agg(
        F.count_if(own).alias("own"), F.sum(F.when(~own & ~end, F.col("n") + 1)).alias("shared"),
    ).toPandas().set_index("class")
    n_words = int(classes["own"].sum())
    top = counts.filter(~end).orderBy(F.desc("n"), "hash").limit(max(common_words, n_words))
    top = top.union(counts.filter(end)).select("hash", "n").toPandas()
    hashes, n = top["hash"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    if np.uint64(_END) not in hashes:
        hashes, n = np.append(hashes, np.uint64(_END)), np.append(n, 0)
    shared = classes["shared"].reindex(range(_CLASSES)).fillna(0).to_numpy(float)
    vocabulary = Vocabulary.of(hashes, n, n_words, shared)
    encoded = reliable_checkpoint(
        docs.mapInPandas(
            _encode(share(vocabulary)),
            "doc_id bigint, held_out boolean, n_tokens bigint, known bigint, logs double, units binary, others binary",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    model = train(encoded.filter("not held_out"), train_tokens, Model(vocabulary.sizes, vocabulary.end), rounds)
    # Every word adds the logarithm of its count, which its unit gives back: a unit of one
    # word in full, a shared unit as the size that the word's share is taken of.
    scored = encoded.drop("others").mapInPandas(
        _score(share(model), share(np.log10(vocabulary.sizes + 1))),
        "doc_id bigint, held_out boolean, n_tokens bigint, known bigint, logs double, row bigint, score double",
    )
    rare = (
        encoded.select("row", "others").mapInPandas(_spread, "row bigint, hash bigint").join(counts, "hash")
        .groupBy("row").agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    )
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    unseen = float(np.log10(train_tokens + distinct + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.lit(unseen)).alias("base_score"), (F.col("score") + logs).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores of all documents; a seventh, chosen by doc_id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, data_dir, "documents"), held_out)
