"""Vectors of whole numbers and their exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole numbers up to this size are exact in double precision.
EXACT = 2.0**53
_LONGEST = np.iinfo(np.int64)


def whole_vectors(vectors: DataFrame, scale: int, *others: str) -> DataFrame:
    """``vec_id, vector`` and the columns ``others``: each component is ``floor(scale * x)``.

    Rows without an id, a vector, or one of ``others``, and vectors with null or
    non-finite components are left out. Components beyond 64 bits become the nearest
    64-bit number.
    """
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = vectors.select(F.col("vec_id").cast("bigint"), *others, F.col("embedding").cast("array<double>").alias("x")).dropna()
    return given.where(finite).select("vec_id", *others, F.transform("x", lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    filled = np.zeros((len(lengths), width))
    filled[np.arange(width) < lengths[:, None]] = values
    return filled


def are_exact(a: np.ndarray, b: np.ndarray) -> bool:
    """Do all inner products of ``a``'s and ``b``'s rows stay exact in double precision?"""
    return np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[-1] < EXACT


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of each row of ``a`` with each of ``b``; beyond 64 bits the nearest 64-bit number."""
    if are_exact(a, b):
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, _LONGEST.min, _LONGEST.max).astype(np.int64)


def best_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties to the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > 4 * k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], ~scores[places]))][:k]  # ~x falls as x rises, and can't overflow
