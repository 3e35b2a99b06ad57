import numpy as np
import pytest

from topicloom.llm import exact_search, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string, place string"


def rows(n, dims=16, seed=1):
    """Vectors around a few centres, with copies, zero, short, null and non-finite ones."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, dims))
    made = []
    for i in range(n):
        vector = (centres[i % 6] + 0.3 * rng.standard_normal(dims)).astype(np.float32).tolist()
        made.append([i, vector, i % 3, "a", "b", "c"])
    if n > 100:
        for i in range(20, 60):
            made[i][1] = made[20][1]
        made[61][1], made[62][1], made[63][1], made[64][2], made[65][1] = None, [None] * dims, [float("nan")] * dims, None, [0.0] * dims
        made[66][1] = made[66][1][:5]
        made[67][1] = [float("-inf")] * dims
    return [tuple(row) for row in made]


def whole(table, scale):
    """``id, label, components`` of usable rows, by plain Python."""
    good = [(i, label, v) for i, v, label, *_ in table if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    return [(i, label, [int(np.floor(scale * np.float64(np.float32(x)))) for x in v]) for i, label, v in good]


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("leaf", [20, 1000])
def test_exact_top_equals_brute_force(spark, monkeypatch, leaf):
    monkeypatch.setattr(exact_search, "LEAF", leaf)
    monkeypatch.setattr(exact_search, "GROUP", 30)
    table = rows(700)
    df = spark.createDataFrame(table, SCHEMA).repartition(5)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in exact_search.exact_top(df, df.where("vec_id % 10 = 0"), 4).collect()}
    vectors, wanted = whole(table, 1024), {}
    for query, _, own in vectors:
        if query % 10 == 0:
            best = sorted((-product(own, v), i) for i, _, v in vectors if i != query)[:4]
            wanted |= {(query, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    assert got == wanted


def test_tree_skips_pairs_of_nodes():
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 8)) * 1000
    vectors = np.floor(np.repeat(centres, 20, axis=0) + rng.standard_normal((800, 8)))
    tree = exact_search.CoverTree(vectors, 40)
    leaf, distance = tree.nearest(vectors, tree.centres)
    radius, worst = np.zeros(40), np.full(40, np.inf)
    np.maximum.at(radius, leaf, distance)
    np.minimum.at(worst, leaf, np.partition(vectors @ vectors.T, -10, axis=1)[:, -10])
    alive = tree.pairs(radius, radius, worst)
    assert alive.mean() < 0.2
    assert all(alive[leaf[i], leaf[j]] for i, row in enumerate(vectors @ vectors.T) for j in np.argsort(-row)[:5])


def negatives(table, anchors, scale=256):
    vectors, wanted = whole([row for row in table if row[2] is not None], scale), set()
    for anchor, label, own in vectors:
        if anchor not in anchors:
            continue
        scored = sorted((-product(own, v), i, other) for i, other, v in vectors if i != anchor)
        for positive_score, positive, _ in [x for x in scored if x[2] == label][:5]:
            hard = [(i, -s) for s, i, other in scored if other != label and 30 * -positive_score <= 100 * -s <= 90 * -positive_score]
            wanted |= {(anchor, positive, n, i, -positive_score, s) for n, (i, s) in enumerate(hard[:10], 1)}
    return wanted


@pytest.mark.parametrize("few", [1, 64])
def test_negatives_equal_brute_force(spark, monkeypatch, few):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "FEW", few)
    monkeypatch.setattr(hard_negatives, "STEP", 3)
    table = rows(500)
    df = spark.createDataFrame(table, SCHEMA).repartition(3)
    got = {tuple(r) for r in hard_negatives.mine_negatives(df, df.where("vec_id % 10 = 0")).collect()}
    assert got == negatives(table, range(0, 500, 10)) and len(got) > 1000


def test_scan_drops_most_candidates_early():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.standard_normal((3000, 64)) * 50 / np.arange(1, 65))
    block = hard_negatives.Block(np.arange(3000), np.zeros(3000), vectors)
    rows, scores = block.scan(vectors[0], np.arange(3000), np.array([-(2**62)]), np.array([2**62]), 10)
    assert len(rows) < 300
    assert sorted(scores)[-10:] == sorted((vectors @ vectors[0]).astype(int))[-10:]


def test_very_large_components_and_empty_tables(spark):
    """Beyond double precision scores stay exact; beyond 64 bits they end at the largest number."""
    table = [(i, [2.0**20 + i, 1.0], i % 2, None, None, None) for i in range(8)] + [(9, [3e38, 1.0], 1, None, None, None)]
    df = spark.createDataFrame(table, SCHEMA)
    got = exact_search.exact_top(df, df.where("vec_id = 3"), 3).collect()
    assert [r["vec_id"] for r in got] == [9, 7, 6]
    assert got[0]["score"] == 2**63 - 1 and got[1]["score"] == 1024**2 * ((2**20 + 3) * (2**20 + 7) + 1)
    assert {r["positive_id"] for r in hard_negatives.mine_negatives(df, df.where("vec_id = 3")).collect()} <= {1, 5, 7, 9}
    none = spark.createDataFrame([], SCHEMA)
    assert exact_search.exact_top(none, none).collect() == hard_negatives.mine_negatives(none, none).collect() == []
