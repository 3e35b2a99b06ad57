"""Dense-vector expressions over ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Sum of squared element-wise differences, summed left to right."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    """Euclidean (L2) distance; smaller is closer, equal vectors give 0."""
    return F.sqrt(squared_distance(a, b))
