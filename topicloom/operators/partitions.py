"""Dealing texts out over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text that one task gets. Its words and their counts take many times as much memory.
TASK_BYTES = 16 << 20


def partition_by_id(texts: DataFrame, id_col: str = "id", text_col: str = "body") -> DataFrame:
    """``texts`` hash-partitioned by id, with about ``TASK_BYTES`` of text in a partition.

    The number of partitions grows with the text, so a task's memory doesn't. Few texts
    are left to Spark, which spreads them over all cores.
    """
    size = texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = -(-size // TASK_BYTES)
    if parts <= texts.sparkSession.sparkContext.defaultParallelism:
        return texts.repartition(id_col)
    return texts.repartition(parts, id_col)
