"""Portable hashing for reproducible draws.

``h(s)`` is the first eight hex digits of the MD5 of the UTF-8 bytes of ``s``,
read as an unsigned 32-bit integer; ``h('42:0') = 2836948935``. Any engine
with MD5 gives the same values, so draws do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_hash(s: Column) -> Column:
    """``h(s)`` as a bigint."""
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("bigint")


def seed_key(seed: int, value: Column) -> Column:
    """``h(seed || ':' || value)``, with ``value`` written in decimal."""
    return md5_prefix_hash(F.concat(F.lit(f"{seed}:"), value.cast("string")))
