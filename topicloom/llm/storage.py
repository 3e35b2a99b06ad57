"""Intermediate tables in the shared work folder.

A stored table cuts lineage and survives lost executors, because the folder is
the one the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.session import work_root

#: Lookup tables with at most this many rows are sent whole to every executor.
BROADCAST_ROWS = 500_000


def new_folder(spark: SparkSession, label: str) -> str:
    """A path in the shared work folder that no other run uses."""
    return f"{work_root(spark)}/llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and return the written table."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Rounds:
    """Tables of an iteration: storing a new one removes those before the last.

    Only folders that this object wrote are removed.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label, self.paths = spark, label, []

    def store(self, df: DataFrame) -> DataFrame:
        path = new_folder(self.spark, self.label)
        df.write.parquet(path)
        self.paths.append(path)
        while len(self.paths) > 2:
            self._remove(self.paths.pop(0))
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_last(self) -> None:
        while len(self.paths) > 1:
            self._remove(self.paths.pop(0))

    def _remove(self, path: str) -> None:
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        hadoop_path.getFileSystem(conf).delete(hadoop_path, True)


def with_lookup(df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join a stored lookup table: broadcast when its counted rows are few, else by shuffle.

    Adaptive execution splits hot keys of the shuffled join.
    """
    small = lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return df.join(F.broadcast(lookup) if small else lookup, keys, how)
