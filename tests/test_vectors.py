import pytest
from pyspark.sql import functions as F
from topicloom.functions.vectors import euclidean_distance
from topicloom.operators import vectors as vec
from topicloom.sources.models import read_model_json, write_model_json


def test_document_vectors_fixture(spark):
    model = spark.createDataFrame([("aa", [1.0, 0.0]), ("bb", [0.0, 3.0])], "word string, vector array<double>")
    words = spark.createDataFrame(
        [(1, 0, "aa"), (1, 1, "aa"), (1, 2, "bb"), (2, 0, "aa"), (2, 1, "zz"), (3, 0, "zz")],
        "id long, token_no int, word string",
    )
    got = {r["id"]: r["vector"] for r in vec.doc_vectors(words, model, 2).collect()}
    assert set(got) == {1, 2}
    assert got[1] == pytest.approx([2 / 3, 1.0])
    assert got[2] == [1.0, 0.0]
    pair = spark.createDataFrame([([0.0, 0.0], [3.0, 4.0])], "a array<double>, b array<double>")
    assert pair.select(euclidean_distance("a", "b")).first()[0] == 5.0


def test_weighted_means_are_exact_for_whole_numbers(spark):
    rows = [(k % 3, [float(k), float(-2 * k)]) for k in range(1, 3001)]
    df = spark.createDataFrame(rows, "k long, vector array<double>").repartition(5)
    got = {r["k"]: (r["vector"], r["n"]) for r in vec.mean_vectors(df, "k", 2, count_col="n").collect()}
    for key in range(3):
        members = [v for kk, v in rows if kk == key]
        assert got[key][1] == len(members)
        assert got[key][0] == [sum(m[0] for m in members) / len(members), sum(m[1] for m in members) / len(members)]


def test_model_json_round_trip(spark, scratch):
    model = spark.createDataFrame([("aa", [1.0, 0.0]), ("bb", [0.0, 3.0]), ("한국", [0.1, 1e-300])],
                                  "word string, vector array<double>")
    folder = f"{scratch}/model"
    write_model_json(model, folder)
    lines = sorted(spark.read.text(folder).collect())
    assert '{"word":"aa","vector":{"type":1,"values":[1.0,0.0]}}' in [r[0] for r in lines]
    back = {r["word"]: r["vector"] for r in read_model_json(spark, folder).collect()}
    assert back == {"aa": [1.0, 0.0], "bb": [0.0, 3.0], "한국": [0.1, 1e-300]}
    with pytest.raises(Exception):
        write_model_json(model, folder)


def test_invalid_stored_vectors_are_rejected(spark, scratch):
    stored = spark.createDataFrame(
        [("ok", (1, [1.0, 2.0])), ("short", (1, [1.0])), ("none", (1, None)), ("null", None)],
        "word string, vector struct<type: bigint, values: array<double>>",
    )
    from topicloom.sources.models import invalid_vectors, unwrap_model

    assert [r["word"] for r in unwrap_model(stored, 2).collect()] == ["ok"]
    assert sorted(r["word"] for r in invalid_vectors(stored, 2).collect()) == ["none", "null", "short"]


def test_per_key_means_with_keys_spread_over_partitions(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    rows = [(int(k), float(w), rng.normal(size=3).tolist()) for k, w in zip(rng.integers(0, 40, 3000), rng.integers(1, 4, 3000))]
    df = spark.createDataFrame(rows, "id long, w double, vector array<double>").repartition(7)
    got = {r["id"]: (r["vector"], r["n"]) for r in
           vec.mean_vectors(df, "id", 3, count_col="n", weight_col="w", per_row_keys=True).collect()}
    for key in {r[0] for r in rows}:
        ws = np.array([w for k, w, _ in rows if k == key])
        xs = np.array([v for k, _, v in rows if k == key])
        assert got[key][1] == int(ws.sum())
        assert got[key][0] == pytest.approx((xs * ws[:, None]).sum(axis=0) / ws.sum(), abs=1e-12)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_a_computed_model_is_computed_once_for_all_shards(spark, monkeypatch):
    monkeypatch.setattr(vec, "SHARD_WORDS", 2)
    monkeypatch.setattr(vec, "SHARD_DIM", 2)
    computed = spark.sparkContext.accumulator(0)

    def vector(word):
        computed.add(1)
        return [float(ord(word)), 1.0]

    words = [chr(97 + n) for n in range(10)]
    model = spark.createDataFrame([(w,) for w in words], "word string").select("word", F.udf(vector, "array<double>")("word").alias("vector"))
    rows = spark.createDataFrame([(i, n, w) for i in range(5) for n, w in enumerate(words[i:])], "id long, token_no int, word string")
    got = {r["id"]: r["vector"] for r in vec.doc_vectors(rows, model, 2).collect()}
    assert got == {i: [sum(map(ord, words[i:])) / (10 - i), 1.0] for i in range(5)}
    assert computed.value == 10
