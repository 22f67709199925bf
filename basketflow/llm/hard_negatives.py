"""Hard negatives for contrastive training: rows of other labels that score nearly as high
for an anchor as its own positives.

Scores are inner products of whole-number vectors. Anchors and candidates are dealt into
blocks, and every task multiplies one block of anchors with one block of candidates, tile by
tile, by Strassen's recursion on int64. It keeps only heaps: the best positives of each
anchor in the first pass, and in the second the best negatives inside the score window that
each positive opens. Heaps of different tiles and tasks merge by taking the best of both, so
what is shuffled does not grow with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.vectors import fixed_point, matrix
from basketflow.session import reliable_checkpoint

ANCHOR_BLOCK, CANDIDATE_BLOCK = 4096, 4096
_TILE = 1024
_LEAF = 32
_NONE = np.iinfo(np.int64).min


def _halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The four quarters of a matrix, zero padded to equal sizes."""
    x = np.pad(x, ((0, x.shape[0] % 2), (0, x.shape[1] % 2)))
    r, c = x.shape[0] // 2, x.shape[1] // 2
    return x[:r, :c], x[:r, c:], x[r:, :c], x[r:, c:]


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = _LEAF) -> np.ndarray:
    """The matrix product of int64 matrices with seven half-size products per level.

    Additions may pass 64 bits on the way; they wrap, and every entry that fits in 64 bits
    comes out exact.
    """
    if min(*a.shape, b.shape[1]) <= leaf:
        return a @ b
    a11, a12, a21, a22 = _halves(a)
    b11, b12, b21, b22 = _halves(b)
    p1 = strassen(a11 + a22, b11 + b22, leaf)
    p2 = strassen(a21 + a22, b11, leaf)
    p3 = strassen(a11, b12 - b22, leaf)
    p4 = strassen(a22, b21 - b11, leaf)
    p5 = strassen(a11 + a12, b22, leaf)
    p6 = strassen(a21 - a11, b11 + b12, leaf)
    p7 = strassen(a12 - a22, b21 + b22, leaf)
    out = np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])
    return out[: a.shape[0], : b.shape[1]]


def _heap(scores: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` best scores of each row and their ids; ``scores`` is used up.

    Ids ascend, so the first of equal scores has the smallest id.
    """
    row = np.arange(len(scores))
    best = np.full((2, len(scores), size), _NONE)
    for k in range(min(size, scores.shape[1])):
        at = scores.argmax(1)
        best[0, :, k], best[1, :, k] = scores[row, at], ids[at]
        scores[row, at] = _NONE
    return best[0], best[1]


def _merged(one: tuple[np.ndarray, np.ndarray] | None, other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best entries of two heaps of equal size, row by row."""
    if one is None:
        return other
    scores, ids = np.concatenate([one[0], other[0]], 1), np.concatenate([one[1], other[1]], 1)
    order = np.lexsort((ids, ~scores))[:, : one[0].shape[1]]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _tiles(anchors: pa.Table, candidates: pa.Table):
    """Candidates in tiles, by ascending id: their ids, labels and scores for all anchors."""
    candidates = candidates.sort_by("other_id")
    a, c = matrix(anchors.column("vector")), matrix(candidates.column("other_vector"))
    width = max(a.shape[1], c.shape[1])
    a, c = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, c))
    ids, labels = _column(candidates, "other_id"), _column(candidates, "other_label")
    for i in range(0, len(c), _TILE):
        yield ids[i : i + _TILE], labels[i : i + _TILE], a, c[i : i + _TILE].T


def _positives(size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        """The best rows of the anchors' own labels; only those are multiplied."""
        own, own_labels = _column(anchors, "id"), _column(anchors, "label")
        heap = (np.full((len(own), size), _NONE), np.full((len(own), size), _NONE))
        for ids, labels, a, c in _tiles(anchors, candidates):
            for label in np.intersect1d(own_labels, labels):
                rows, columns = np.flatnonzero(own_labels == label), np.flatnonzero(labels == label)
                scores = strassen(a[rows], c[:, columns])
                scores[own[rows][:, None] == ids[columns]] = _NONE
                found = _merged((heap[0][rows], heap[1][rows]), _heap(scores, ids[columns], size))
                heap[0][rows], heap[1][rows] = found
        there = heap[0] > _NONE
        return pa.table({"anchor_id": np.repeat(own, there.sum(1)), "positive_id": heap[1][there], "positive_score": heap[0][there]})

    return best


def _negatives(size: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        """The best rows of other labels inside the window of each positive."""
        own, own_labels = _column(anchors, "id"), _column(anchors, "label")
        positives = anchors.column("positives").to_pylist()
        windows = []
        for k in range(max(map(len, positives), default=0)):
            rows = np.array([i for i, p in enumerate(positives) if len(p) > k])
            scores = [positives[i][k]["positive_score"] for i in rows]
            # Python's whole numbers have no upper limit, so the bounds cannot overflow.
            least, most = (np.array(x, np.int64) for x in ([-(-low * s // 100) for s in scores], [high * s // 100 for s in scores]))
            windows.append([rows, least, most, k, None])
        for ids, labels, a, c in _tiles(anchors, candidates):
            scores = strassen(a, c)
            scores[own_labels[:, None] == labels] = _NONE
            for window in windows:
                rows, least, most, _, heap = window
                inside = scores[rows]
                inside[(inside < least[:, None]) | (inside > most[:, None])] = _NONE
                window[4] = _merged(heap, _heap(inside, ids, size))
        out = []
        for rows, _, _, k, (scores, ids) in (w for w in windows if w[4] is not None):
            there = scores > _NONE
            of = np.repeat(rows, there.sum(1))
            out.append(pa.table({
                "anchor_id": own[of],
                "positive_id": np.array([positives[i][k]["positive_id"] for i in of], np.int64),
                "positive_score": np.array([positives[i][k]["positive_score"] for i in of], np.int64),
                "negative_id": ids[there], "negative_score": scores[there],
            }))
        return pa.concat_tables(out) if out else pa.table({
            x: pa.array([], pa.int64()) for x in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        })

    return best


def _ranked(found: DataFrame, keys: list[str], score: str, other: str, size: int) -> DataFrame:
    """The best entries over all heaps of the same keys, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def mine_hard_negatives(
    rows: DataFrame, anchor: Column, scale: int = 256, n_positives: int = 5, n_negatives: int = 3,
    low: int = 50, high: int = 95, anchor_block: int = ANCHOR_BLOCK, candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """Hard negatives of the rows that meet the condition ``anchor``.

    Takes ``vec_id``, ``label`` and ``embedding``; other columns are ignored. A score is the
    inner product of two vectors in units of 1/``scale``. An anchor's positives are the
    ``n_positives`` other rows of its label with the highest scores; its negatives for a
    positive are the ``n_negatives`` highest-scoring rows of other labels whose score is
    ``low`` to ``high`` percent of the positive's. Ties go to the smaller id. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows take no part if id, label or vector is NULL, if a component is NULL, NaN or
    infinite, or if the vector's squared length in these units reaches 2^62, beyond which
    scores do not fit in 64 bits. Of rows that share an id the smallest (label, vector) takes
    part. Shorter vectors count as ending in zeros. Anchors without a row in the window, and
    empty tables, give no rows.
    """
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    whole = fixed_point(rows.filter("vec_id IS NOT NULL AND label IS NOT NULL").withColumn("_anchor", F.coalesce(anchor, F.lit(False))), scale)
    usable = reliable_checkpoint(
        whole.filter(square < 2.0**62)
        .groupBy(F.col("vec_id").cast("bigint").alias("id"))
        .agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), F.col("embedding").cast("array<int>").alias("vector"), "_anchor")).alias("r"))
        .select("id", "r.*")
    )
    anchors = usable.filter("_anchor").select("id", "label", "vector")
    size = usable.agg(F.count(F.lit(1)), F.count_if("_anchor")).first()
    blocks, groups = max(1, -(-size[1] // anchor_block)), max(1, -(-size[0] // candidate_block))
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    # Anchors come from the same table. Under names of their own, Spark keeps the columns of both apart.
    candidates = usable.select(
        *[F.col(c).alias(f"other_{c}") for c in ("id", "label", "vector")], F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    ).groupBy("block", "group")

    def against_all(some: DataFrame, best: Callable, schema: str) -> DataFrame:
        dealt = some.select("*", own.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
        return dealt.groupBy("block", "group").cogroup(candidates).applyInArrow(best, schema)

    pairs = against_all(anchors, _positives(n_positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    positives = _ranked(pairs, ["anchor_id"], "positive_score", "positive_id", n_positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    found = against_all(
        reliable_checkpoint(anchors.join(positives, "id")), _negatives(n_negatives, low, high),
        "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
    )
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
