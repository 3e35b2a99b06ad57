from fractions import Fraction

import numpy as np
import pytest

from tests import numpy_model
from topicloom.operators.assign import Centres
from topicloom.operators.clustering import cluster, representatives
from topicloom.operators.exact_sums import ExactSums


def test_sums_equal_fractions_in_any_order():
    """Components from the smallest double to nearly the largest, with zeros and signs that cancel."""
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((700, 5)) * 10.0 ** rng.integers(-200, 3, (700, 5))
    vectors[:4] = [[5e-324] * 5, [0.0] * 5, [1e300] * 5, [-1e300] * 5]
    keys, weights = rng.integers(0, 6, 700), rng.integers(1, 5, 700)
    whole, parts = ExactSums(5), ExactSums(5)
    whole.add(keys, vectors, weights)
    for rows in np.array_split(rng.permutation(700), 9):
        part = ExactSums(5)
        part.add(keys[rows], vectors[rows], weights[rows])
        parts.add_partial(part.keys(), part.encoded())
    means = dict(zip(whole.keys().tolist(), whole.means()))
    assert all((means[key] == mean).all() for key, mean in zip(parts.keys().tolist(), parts.means()))
    for key, mean in means.items():
        own = keys == key
        for j in range(5):
            true = sum(Fraction(float(x)) * int(w) for x, w in zip(vectors[own, j], weights[own])) / int(weights[own].sum())
            assert abs(Fraction(float(mean[j])) - true) <= abs(true) / 2**51


@pytest.mark.parametrize("partitions", [1, 5])
def test_literal_rule_tests_the_unrounded_distance(spark, partitions):
    """Thirds have no exact mean in doubles; the last member of group 2 is 1e-17 off it."""
    third = [1 / 3, 0.1]
    rows = [(i, third, 1) for i in range(7)] + [(i, [0.1, i * 1e-17], 2) for i in range(10, 15)] + [(20, [1.0, 1.0], 3)]
    labelled = spark.createDataFrame(rows, "id long, vector array<double>, center long").repartition(partitions)
    got = {r["center"]: r["representative"] for r in representatives(labelled, 2, "last_nonzero").collect()}
    assert got == {2: 14}


def test_rounds_skip_distances_that_cannot_change_a_label():
    """Twelve rounds by the kernel, against every distance computed; whole numbers make many ties."""
    rng = np.random.default_rng(4)
    vectors = np.round(np.repeat(rng.standard_normal((60, 12)) * 9, 25, axis=0) + rng.standard_normal((1500, 12)))
    ids = np.arange(1500) * 3
    by_id, centres, shares = {int(i): n for n, i in enumerate(ids)}, numpy_model.seed_ids(ids.tolist(), 100), []
    known = Centres(np.array(centres), vectors[[by_id[c] for c in centres]], 12)
    labels = numpy_model.assign(ids, vectors, centres, by_id)
    distance = np.linalg.norm(vectors - vectors[labels // 3], axis=1)
    for _ in range(11):
        centres = numpy_model.update(ids, vectors, labels, "nearest")
        known = Centres(np.array(centres), vectors[[by_id[c] for c in centres]], 12, previous=known.ids)
        place, distance, computed = known.relabel(vectors, labels, distance)
        labels = numpy_model.assign(ids, vectors, centres, by_id)
        assert (known.ids[place] == labels).all()
        shares.append(computed / (len(ids) * len(centres)))
    assert max(shares[2:]) < 0.5


def test_clusters_of_equal_documents_end_by_the_literal_rule(spark):
    docs = spark.createDataFrame([(i, [0.1 * (i % 2), 0.7]) for i in range(9)], "id long, vector array<double>")
    run = cluster(docs, [0, 1], 2, rounds=3, update="last_nonzero")
    assert {r["center"] for r in run.labels.collect()} == {8}
