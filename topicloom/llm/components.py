"""Connected components of a large graph, by alternating star contractions.

Every round links the neighbours of each node to the smallest of them: first the
larger neighbours, then the smaller ones. Paths shorten quickly until every node
is linked to the smallest node it can reach. All work is joins and grouped minima,
so a node with very many links is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.storage import Rounds


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    joined = links.join(smallest, "a")
    moved = joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a, b``, in either order).

    ``component`` is the smallest node that can be reached. Self-links and repeated
    links do no harm; nodes without any link to another don't appear.
    """
    rounds = Rounds(links.sparkSession, "links")
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before = rounds.store(ordered.distinct()), None
    while True:
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        current = rounds.store(_small_star(_large_star(current)))
    rounds.keep_last()
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
