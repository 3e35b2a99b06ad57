"""Reproducible seed draws for the clustering.

Draw ``j`` picks the document at position ``h(seed:j) mod n`` of the ids in
ascending order, so the same documents are drawn however the data is
partitioned. Positions come from a distributed ranking, never a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.hashing import seed_key
from topicloom.operators.selection import global_rank

DEFAULT_DRAWS = 1000
DEFAULT_SEED = 42


def draw_with_replacement(
    docs: DataFrame, draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED, id_col: str = "id"
) -> DataFrame:
    """``(draw, id)`` for draws ``0 .. draws-1``; ids may repeat.

    With ``n`` documents the draw picks the ``h(seed:j) mod n``-th smallest
    id. Empty input gives no rows.
    """
    spark = docs.sparkSession
    ids = docs.select(F.col(id_col).alias("id"))
    n = ids.count()
    if n == 0:
        return spark.createDataFrame([], "draw int, id bigint")
    ranked = global_rank(ids, ["id"])
    picks = spark.range(draws).select(
        F.col("id").cast("int").alias("draw"),
        (F.pmod(seed_key(seed, F.col("id")), F.lit(n)) + 1).cast("bigint").alias("rank"),
    )
    return ranked.join(F.broadcast(picks), "rank").select("draw", "id")


def draw_distinct(
    docs: DataFrame, draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED, id_col: str = "id"
) -> DataFrame:
    """``(rank, id)``: the ``min(draws, n)`` ids with the smallest ``h(seed:id)``.

    Ties go to the smaller id. Planned as a top-k, so only ``draws`` rows
    ever meet in one task.
    """
    keyed = docs.select(F.col(id_col).alias("id")).withColumn("_h", seed_key(seed, F.col("id")))
    top = keyed.orderBy("_h", "id").limit(draws)
    return top.select(
        F.row_number().over(Window.orderBy("_h", "id")).cast("int").alias("rank"), "id"
    )
