"""All-pairs Euclidean distance within a document set.

The output is quadratic by definition. Documents are dealt
to blocks of about ``block_size`` by a hash of their id; every document is sent to each block
pair it belongs to, and each block pair is one group computed with NumPy.
A group holds two blocks at most, whatever the set's size, and no
document pairs are formed outside the group that reports them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.assign import vector_matrix

DEFAULT_BLOCK = 512


def pairwise_distances(docs: DataFrame, dim: int, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``(id_a, id_b, distance)`` for every unordered pair with ``id_a < id_b``."""
    spark = docs.sparkSession
    n = docs.count()
    empty = "id_a bigint, id_b bigint, distance double"
    if n < 2:
        return spark.createDataFrame([], empty)
    blocks = (n + block_size - 1) // block_size
    dealt = docs.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("_block"))
    fanned = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("_block", "_other").alias("_lo"),
        F.greatest("_block", "_other").alias("_hi"),
        "_block",
        "id",
        "vector",
    )

    def block_pairs(table: pa.Table) -> pa.Table:
        lo = table.column("_lo")[0].as_py()
        hi = table.column("_hi")[0].as_py()
        blocks = table.column("_block").to_numpy()
        ids = table.column("id").to_numpy()
        vectors = vector_matrix(table.column("vector").combine_chunks(), table.num_rows, dim)
        left = np.flatnonzero(blocks == lo)
        left = left[np.argsort(ids[left], kind="stable")]
        a_ids, A = ids[left], vectors[left]
        if lo == hi:
            i, j = np.triu_indices(len(left), k=1)
            b_ids, B = a_ids, A
        else:
            right = np.flatnonzero(blocks == hi)
            right = right[np.argsort(ids[right], kind="stable")]
            b_ids, B = ids[right], vectors[right]
            i, j = np.meshgrid(np.arange(len(left)), np.arange(len(right)), indexing="ij")
            i, j = i.ravel(), j.ravel()
        out_d = np.empty(len(i))
        step = 1 << 16
        for s in range(0, len(i), step):
            diff = A[i[s : s + step]] - B[j[s : s + step]]
            out_d[s : s + step] = np.sqrt(np.einsum("ij,ij->i", diff, diff))
        first, second = np.minimum(a_ids[i], b_ids[j]), np.maximum(a_ids[i], b_ids[j])
        return pa.table(
            {"id_a": pa.array(first, pa.int64()), "id_b": pa.array(second, pa.int64()),
             "distance": pa.array(out_d, pa.float64())}
        )

    return fanned.groupBy("_lo", "_hi").applyInArrow(block_pairs, empty)
