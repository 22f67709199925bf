"""Embeddings as whole numbers, and whole-number vectors as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 2.0**52


def fixed_point(rows: DataFrame, scale: int, vector: str = "embedding") -> DataFrame:
    """Rows with a complete vector, its components x turned into the bigints floor(scale * x).

    Rows go whose vector is NULL or holds a NULL, NaN or infinite component, or one that
    reaches 2^52 after scaling, where doubles stop being exact. Empty vectors stay.
    """
    x = F.transform(vector, lambda c: c.cast("double") * F.lit(float(scale)))
    usable = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(LARGEST)), F.lit(False)))
    return rows.filter(F.col(vector).isNotNull() & usable).withColumn(vector, F.transform(x, lambda c: F.floor(c).cast("bigint")))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """A row of int64 per vector; shorter vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.asarray(vectors.value_lengths(), np.int64)
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(vectors.flatten())
    return out
