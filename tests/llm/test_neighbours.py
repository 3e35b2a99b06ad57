import numpy as np

from topicloom.llm import neighbours


def recall(spark, vectors: np.ndarray, every: int) -> float:
    """Part of the true five nearest that the search finds for every ``every``-th vector."""
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest_neighbours(table, table.where(f"vec_id % {every} = 0")).collect()}
    units = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    likeness = units[::every] @ units.T
    likeness[np.arange(len(likeness)), np.arange(0, len(units), every)] = -np.inf
    true = {(i * every, int(j)) for i, row in enumerate(likeness) for j in np.argsort(-row)[:5]}
    return len(got & true) / len(true)


def test_search_widens_until_neighbours_are_found(spark, monkeypatch):
    """From poor first neighbours and few held nodes, as in a table far larger than a block."""
    monkeypatch.setattr(neighbours, "BLOCK", 32)
    monkeypatch.setattr(neighbours, "ORDERS", 2)
    monkeypatch.setattr(neighbours, "BEAM", 10)
    vectors = np.random.default_rng(4).standard_normal((3000, 64)).astype(np.float32)
    assert recall(spark, vectors, 30) >= 0.9


def test_near_copies_keep_their_order(spark):
    """More slightly different copies than are asked for, closer than 16-bit numbers can tell."""
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((150, 64))
    vectors[:120] = vectors[0] * (1 + 0.001 * rng.standard_normal((120, 64)))
    assert recall(spark, vectors.astype(np.float32), 3) >= 0.95


def test_search_finds_neighbours_in_every_shard(spark, monkeypatch):
    """Each shard has a graph of its own, so a vector's nearest lie in several of them."""
    monkeypatch.setattr(neighbours, "SHARD", 400)
    vectors = np.random.default_rng(6).standard_normal((2000, 64)).astype(np.float32)
    assert recall(spark, vectors, 40) >= 0.9
