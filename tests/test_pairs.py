import numpy as np
import pytest
from pyspark.sql import functions as F

from topicloom.operators.pairs import pairwise_distances
from topicloom.operators.vectors import mean_vectors


@pytest.mark.parametrize("n,partitions", [(1200, 4), (1100, 40)])
def test_every_pair_appears_once(spark, n, partitions):
    vector = F.array(F.sqrt("id"), (F.col("id") % 7).cast("double"))
    docs = spark.range(1, n + 1).select("id", vector.alias("vector")).repartition(partitions)
    got = pairwise_distances(docs, 2, block_size=128).toPandas()
    assert len(got) == n * (n - 1) // 2 == len(got.drop_duplicates(["id_a", "id_b"]))
    assert (got.id_a < got.id_b).all()
    a, b = (np.stack([np.sqrt(x), x % 7], axis=1) for x in (got.id_a.to_numpy(), got.id_b.to_numpy()))
    np.testing.assert_allclose(got.distance, np.linalg.norm(a - b, axis=1), rtol=1e-12)


def test_equal_documents_get_equal_vectors_however_dealt(spark):
    """The 7 rows of each document lie in any order, batch and partition."""
    values = F.array(*[F.sin(F.col("word") * 1.7 + d) / 3 for d in range(5)])
    rows = spark.range(3000).select("id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("word")).select("id", "word", values.alias("vector"))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        means = mean_vectors(rows.orderBy(F.rand(3)).repartition(3), "id", 5, per_row_keys=True)
        assert means.select("vector").distinct().count() == 1
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
