"""Lookup joins that broadcast only a side of checked size.

A lookup side (lexicon, word model, centres) is broadcast when a bounded
count proves it has at most ``max_broadcast_rows`` rows. Beyond that the join
shuffles both sides on the key; a hot key of the big side (a very common
word) is then split across tasks by adaptive query execution's skew-join
handling, which replicates only the matching lookup partition instead of the
whole lookup table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fits(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap on any input.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Join ``big`` to a lookup table on the single column ``key``.

    ``how`` is ``inner`` or ``left``; ``lookup`` must have one row per key.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    if fits(lookup, max_broadcast_rows):
        return big.join(F.broadcast(lookup), key, how)
    return big.join(lookup, key, how)
