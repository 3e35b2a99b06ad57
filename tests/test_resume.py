import os

import numpy as np

from topicloom.operators.clustering import cluster


def test_stopped_run_resumes_with_same_result(spark, scratch):
    rng = np.random.default_rng(11)
    rows = [(int(i), rng.normal(size=3).tolist()) for i in range(1, 301)]
    docs = spark.createDataFrame(rows, "id long, vector array<double>")
    seeds = list(range(1, 301, 7))
    whole = {r["id"]: r["center"] for r in cluster(docs, seeds, 3, rounds=8).labels.collect()}
    state = f"{scratch}/state"
    cluster(docs, seeds, 3, rounds=3, state_dir=state)
    stored = sorted(os.listdir(state))
    assert stored[:3] == ["round=01", "round=02", "round=03"]
    # A run stopped while writing round 4 leaves an unfinished attempt behind.
    os.makedirs(f"{state}/round=04/attempt=stopped/_temporary")
    resumed = cluster(docs, seeds, 3, rounds=8, state_dir=state)
    assert {r["id"]: r["center"] for r in resumed.labels.collect()} == whole
