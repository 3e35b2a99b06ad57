import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import numpy_model
from tests.compare import duck, mismatches
from topicloom.operators.assign import assign_centres, nearest
from topicloom.operators.clustering import cluster, membership
from topicloom.operators.pairs import pairwise_distances
from topicloom.operators.seeding import draw_distinct, draw_with_replacement
from topicloom.plans import cluster_jobs
from topicloom.plans import reference_sql as R

XS = [0, 1, 5, 20, 21, 25, 100]
NEAREST = {1: [1, 1, 1, 4, 4, 4, 7], 2: [2, 2, 2, 5, 5, 5, 7], 3: [2, 2, 2, 5, 5, 5, 7],
           4: [2, 2, 2, 5, 5, 5, 7], 12: [2, 2, 2, 5, 5, 5, 7]}
LITERAL = {1: [1, 1, 1, 4, 4, 4, 7], 2: [3, 3, 3, 6, 6, 6, 6], 3: [3, 3, 3, 3, 3, 3, 7],
           4: [6, 6, 6, 6, 6, 6, 6], 12: [7, 7, 7, 7, 7, 7, 7]}


def _fixture_docs(spark):
    return spark.createDataFrame([(i + 1, [float(x), 0.0]) for i, x in enumerate(XS)], "id long, vector array<double>")


@pytest.mark.parametrize("rule,table", [("nearest", NEAREST), ("last_nonzero", LITERAL)])
def test_fixture_rounds(spark, rule, table):
    run = cluster(_fixture_docs(spark), [1, 4, 7], 2, rounds=12, update=rule, keep_rounds=True)
    by_round = {}
    for frame in run.round_labels:
        for r in frame.collect():
            by_round.setdefault(r["round"], {})[r["id"]] = r["center"]
    assert sorted(by_round) == list(range(1, 13))
    for rnd, labels in table.items():
        assert [by_round[rnd][i] for i in range(1, 8)] == labels, (rule, rnd)
    final = {r["id"]: r["center"] for r in run.labels.collect()}
    assert [final[i] for i in range(1, 8)] == table[12]


def test_ties_and_empty_centres(spark):
    docs = spark.createDataFrame([(1, [0.0, 0.0]), (4, [20.0, 0.0]), (9, [10.0, 0.0])], "id long, vector array<double>")
    got = {r["id"]: r["center"] for r in assign_centres(docs, np.array([4, 1]), np.array([[20.0, 0], [0, 0]]), 2).collect()}
    assert got[9] == 1
    none = assign_centres(docs, np.zeros(0, dtype=np.int64), np.zeros((0, 2)), 2).collect()
    assert {r["center"] for r in none} == {-1}
    pair = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0])], "id long, vector array<double>")
    run = cluster(pair, [1], 2, rounds=2)
    assert {r["center"] for r in run.labels.collect()} == {1}


def test_kernel_breaks_near_ties_like_exact_arithmetic():
    rng = np.random.default_rng(7)
    C = rng.normal(size=(50, 16))
    X = np.vstack([C[3] + 1e-13, (C[4] + C[5]) / 2, rng.normal(size=(200, 16))])
    j, d = nearest(X, C)
    for i in range(len(X)):
        exact = np.round(np.sqrt(((C - X[i]) ** 2).sum(axis=1)), 9)
        assert j[i] == np.flatnonzero(exact == exact.min())[0]
        assert d[i] == pytest.approx(np.sqrt(((C[j[i]] - X[i]) ** 2).sum()), abs=1e-12)


def _embeddings(data_dir):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{data_dir}/sf0.01/embeddings.parquet").to_pydict()
    keep = [(i, e) for i, e in zip(table["vec_id"], table["embedding"])
            if e is not None and len(e) == 64 and all(v is not None and np.isfinite(v) for v in e)]
    keep.sort()
    return [i for i, _ in keep], np.array([e for _, e in keep], dtype=np.float64)


@pytest.mark.parametrize("rule", ["nearest", "last_nonzero"])
def test_embeddings_match_numpy_model(spark, data_dir, rule):
    ids, X = _embeddings(data_dir)
    history = numpy_model.run(ids, X, numpy_model.seed_ids(ids), rule=rule)
    job = cluster_jobs.cluster_vectors if rule == "nearest" else cluster_jobs.cluster_literal_update
    got = {r["vec_id"]: r["center"] for r in job(spark, f"{data_dir}/sf0.01").collect()}
    assert [got[i] for i in ids] == history[-1].tolist()


def test_working_set_rounds_match_numpy_model(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = duck(tables).execute(R.WORKING_SET_DOCS).df().sort_values("id")
    ids = docs["id"].tolist()
    X = np.stack(docs["vector"].to_numpy())
    history = numpy_model.run(ids, X, numpy_model.seed_ids(ids))
    rounds = cluster_jobs.cluster_rounds(spark, tables).collect()
    got = {(r["round"], r["id"]): r["center"] for r in rounds}
    for rnd in range(1, 13):
        assert [got[(rnd, i)] for i in ids] == history[rnd - 1].tolist(), rnd
    final = {r["id"]: r["center"] for r in cluster_jobs.cluster_documents(spark, tables).collect()}
    assert [final[i] for i in ids] == history[-1].tolist()
    sizes = cluster_jobs.cluster_membership(spark, tables).agg(F.sum("size")).first()[0]
    assert sizes == len(ids)


def test_no_document_is_nearer_another_centre(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    labels = cluster_jobs.cluster_documents_literal(spark, tables).collect()
    docs = duck(tables).execute(R.WORKING_SET_DOCS).df()
    vecs = {int(i): np.array(v) for i, v in zip(docs["id"], docs["vector"])}
    centres = sorted({r["center"] for r in labels if r["center"] >= 0})
    for r in labels:
        if r["center"] < 0:
            continue
        own = round(float(np.linalg.norm(vecs[r["id"]] - vecs[r["center"]])), 9)
        best = min(round(float(np.linalg.norm(vecs[r["id"]] - vecs[c])), 9) for c in centres)
        assert own == best


@pytest.mark.parametrize("name,sql", [
    ("seed_centers", R.SEED_CENTERS), ("seed_centers_distinct", R.SEED_CENTERS_DISTINCT),
    ("nearest_center", R.NEAREST_CENTER), ("cluster_means", R.CLUSTER_MEANS),
    ("cluster_representatives", R.CLUSTER_REPRESENTATIVES), ("cluster_step", R.CLUSTER_STEP),
    ("stage_counts", R.STAGE_COUNTS), ("euclidean_distance", R.EUCLIDEAN_DISTANCE),
    ("cluster_quality", R.CLUSTER_QUALITY), ("cluster_top_terms", R.CLUSTER_TOP_TERMS),
])
def test_cluster_jobs_match_sql(spark, data_dir, name, sql):
    tables = f"{data_dir}/sf0.001"
    assert mismatches(getattr(cluster_jobs, name)(spark, tables), sql, duck(tables)) == []


def test_seeds_do_not_depend_on_partitioning(spark):
    docs = spark.createDataFrame([(i * 3 + 1,) for i in range(777)], "id long")
    a = sorted(tuple(r) for r in draw_with_replacement(docs.repartition(1)).collect())
    b = sorted(tuple(r) for r in draw_with_replacement(docs.repartition(9)).collect())
    assert a == b and len(a) == 1000
    ordered = sorted(i * 3 + 1 for i in range(777))
    assert dict(a)[0] == ordered[numpy_model.h("42:0") % 777]
    d = draw_distinct(docs.repartition(5), draws=10).collect()
    assert [r["rank"] for r in d] == list(range(1, 11))
    assert spark.createDataFrame([], "id long").transform(draw_with_replacement).count() == 0


def test_pairs_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i), rng.normal(size=4).tolist()) for i in rng.permutation(1300)[:1100] + 5]
    docs = spark.createDataFrame(rows, "id long, vector array<double>")
    got = {(r["id_a"], r["id_b"]): r["distance"] for r in pairwise_distances(docs, 4, block_size=128).collect()}
    assert len(got) == 1100 * 1099 // 2
    vec = dict(rows)
    for (a, b), d in list(got.items())[:2000]:
        assert a < b
        assert d == pytest.approx(float(np.linalg.norm(np.array(vec[a]) - np.array(vec[b]))), abs=1e-12)


def test_membership_lists_sorted_ids(spark):
    labels = spark.createDataFrame([(3, 1), (1, 1), (2, 2)], "id long, center long")
    got = {r["center"]: (r["members"], r["size"]) for r in membership(labels).collect()}
    assert got == {1: ([1, 3], 2), 2: ([2], 1)}


def test_approximate_assignment_stays_within_slack(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    con = duck(tables)
    exact = {r[0]: r[2] for r in con.execute(R.NEAREST_CENTER).fetchall()}
    docs = con.execute(R.CORPUS_DOCS).df()
    vecs = {int(i): np.array(v) for i, v in zip(docs["id"], docs["vector"])}
    got = cluster_jobs.approx_nearest_center(spark, tables).collect()
    assert {r["id"] for r in got} == set(exact)
    for r in got:
        assert r["distance"] <= 1.01 * exact[r["id"]] + 1e-9
        assert r["distance"] == pytest.approx(float(np.linalg.norm(vecs[r["id"]] - vecs[r["center"]])), abs=1e-12)


def test_invalid_vectors_are_left_out(spark):
    from topicloom.operators.assign import valid_vectors

    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 0.0]),
            (5, [float("inf"), 0.0]), (6, [1.0]), (7, [0.0, -0.0])]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    assert sorted(r["id"] for r in valid_vectors(df, 2).collect()) == [1, 7]
