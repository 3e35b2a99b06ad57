"""Clustering documents around representative members.

Centres are real documents. Round 1 labels every document with its nearest
seed; every later round replaces each label group by one of its members and
relabels all documents against the new centres. Two centre updates exist:

``nearest``       the member nearest the group's element-wise mean (distance
                  rounded to ``decimals`` places, ties to the lower id); a
                  one-member group keeps its member.
``last_nonzero``  the highest-id member whose unrounded distance to the mean is
                  above zero; a group with no such member (a one-member group,
                  or one of identical documents) is dropped. Sums are exact, so
                  float noise doesn't decide whether a member lies on the mean.
                  With no centres left every label is -1, and the -1 group is
                  updated like any other.

Only the centres (at most the number of seeds) and the group means reach the
driver between rounds. Document vectors are checkpointed once. A round passes them
through the assignment kernel, which also folds them into exact per-centre sums, and
once more to find each group's next centre. Its labelled rows are cached for the next
round, which computes only distances that may change a label.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.assign import assign_centres, best_members
from topicloom.operators.vectors import mean_vectors, merge_partial_sums
from topicloom.sources import fs

log = logging.getLogger(__name__)

UPDATES = ("nearest", "last_nonzero")
DEFAULT_ROUNDS = 12


def id_in(ids: list[int], col: str = "id") -> F.Column:
    """``col IN (ids)`` for a bounded id set, built in one expression.

    A single SQL string keeps planning cheap for a thousand ids; the
    optimiser turns it into a hash-set lookup.
    """
    return F.expr(f"{col} IN ({', '.join(str(int(i)) for i in ids)})") if ids else F.lit(False)


def fetch_vectors(docs: DataFrame, ids: list[int], dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids (ascending) and vectors of the given documents, as NumPy arrays.

    ``ids`` is a centre set, bounded by the number of seed draws.
    """
    if not ids:
        return np.zeros(0, dtype=np.int64), np.zeros((0, dim))
    rows = docs.where(id_in(ids)).select("id", "vector").collect()
    rows.sort(key=lambda r: r["id"])
    out_ids = np.array([r["id"] for r in rows], dtype=np.int64)
    vecs = np.array([r["vector"] for r in rows], dtype=np.float64).reshape(len(rows), dim)
    return out_ids, vecs


def group_means(labelled: DataFrame, dim: int) -> DataFrame:
    """``(center, members, vector)``: size and element-wise mean of each group."""
    return mean_vectors(labelled, "center", dim, count_col="members")


def representatives(labelled: DataFrame, dim: int, update: str = "nearest", decimals: int = 9) -> DataFrame:
    """``(center, representative, distance, vector)``: each group's next centre.

    However large a group is, its final choice sees at most one member per task.
    """
    if update not in UPDATES:
        raise ValueError(f"update must be one of {UPDATES}")
    means = mean_vectors(labelled, "center", dim, sum_col="sum")
    return best_members(labelled, means, dim, update, decimals).withColumnRenamed("id", "representative")


@dataclass
class ClusterRun:
    """Outcome of a clustering run."""

    labels: DataFrame
    centres: list[list[int]] = field(default_factory=list)
    round_labels: list[DataFrame] = field(default_factory=list)
    distances: DataFrame | None = None

    def membership(self) -> DataFrame:
        return membership(self.labels)


def cluster_quality(distances: DataFrame) -> DataFrame:
    """``(center, size, mean_distance, max_distance)`` from final assignments.

    A partial aggregate per cluster, so a cluster holding a third of all
    documents costs one partial row per task.
    """
    return distances.groupBy("center").agg(
        F.count(F.lit(1)).cast("bigint").alias("size"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )


def top_terms(labels: DataFrame, tf: DataFrame, k: int = 10) -> DataFrame:
    """``(center, rank, word, weight)``: the ``k`` words with the largest summed
    term frequency over each cluster's members (compared to 9 decimals), ties to the
    smaller word.

    Term frequencies are summed per (cluster, word) with a map-side combine;
    the ranking window then sees one row per distinct word of a cluster.
    """
    from pyspark.sql import Window

    weights = tf.join(labels, "id").groupBy("center", "word").agg(F.sum("tf").alias("weight"))
    order = Window.partitionBy("center").orderBy(F.round("weight", 9).desc(), F.col("word").asc())
    ranked = weights.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("center", F.col("rank").cast("int").alias("rank"), "word", "weight")


def membership(labels: DataFrame) -> DataFrame:
    """``(center, members, size)``: ascending member ids of every cluster."""
    return labels.groupBy("center").agg(
        F.sort_array(F.collect_list("id")).alias("members"), F.count(F.lit(1)).alias("size")
    ).select("center", "members", F.col("size").cast("bigint").alias("size"))


def _round_dir(state_dir: str, r: int) -> str:
    return posixpath.join(state_dir, f"round={r:02d}")


def _finished_attempt(spark, state_dir: str, r: int) -> str | None:
    base = _round_dir(state_dir, r)
    for name in fs.list_subfolders(spark, base):
        path = posixpath.join(base, name)
        if name.startswith("attempt=") and fs.is_finished(spark, path):
            return path
    return None


def _store_round(spark, state_dir: str, r: int, ids: np.ndarray, vecs: np.ndarray) -> None:
    """Store round ``r``'s centres in a new attempt folder (write-once).

    An attempt stopped part-way has no ``_SUCCESS`` and is ignored; nothing
    is ever overwritten or deleted.
    """
    if _finished_attempt(spark, state_dir, r):
        return
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(ids, vecs)]
    df = spark.createDataFrame(rows, "id bigint, vector array<double>").coalesce(1)
    attempt = posixpath.join(_round_dir(state_dir, r), f"attempt={uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(attempt)


def _resume(spark, state_dir: str, dim: int, rounds: int):
    """The last finished round at most ``rounds`` and its centres, if any."""
    numbers = sorted(
        (int(name.split("=")[1]) for name in fs.list_subfolders(spark, state_dir) if name.startswith("round=")),
        reverse=True,
    )
    for r in numbers:
        if r > rounds:
            continue
        attempt = _finished_attempt(spark, state_dir, r)
        if attempt:
            rows = spark.read.parquet(attempt).collect()
            rows.sort(key=lambda row: row["id"])
            ids = np.array([row["id"] for row in rows], dtype=np.int64)
            vecs = np.array([row["vector"] for row in rows], dtype=np.float64).reshape(len(rows), dim)
            return r, (ids, vecs)
    return 0, None


def cluster(
    docs: DataFrame,
    seed_ids: list[int],
    dim: int,
    rounds: int = DEFAULT_ROUNDS,
    update: str = "nearest",
    decimals: int = 9,
    state_dir: str | None = None,
    keep_rounds: bool = False,
    checkpoint_docs: bool = True,
) -> ClusterRun:
    """Cluster ``(id, vector)`` documents, starting from ``seed_ids``.

    Round 1 assigns against the seeds; rounds 2..``rounds`` update centres
    and reassign. When the centre set stops changing the remaining rounds
    would repeat it, so the loop ends early with the same result.

    ``state_dir`` (a shared folder) stores the centres of every finished
    round; a run stopped part-way resumes from the last stored round and
    yields the same labels. ``keep_rounds`` keeps the labels of every round.
    """
    if update not in UPDATES:
        raise ValueError(f"update must be one of {UPDATES}")
    spark = docs.sparkSession
    docs = docs.select("id", "vector")
    if checkpoint_docs:
        docs = docs.checkpoint(eager=True)
    start, state = (0, None)
    if state_dir:
        start, state = _resume(spark, state_dir, dim, rounds)
    if state is None:
        c_ids, c_vecs = fetch_vectors(docs, sorted(set(int(i) for i in seed_ids)), dim)
        start = 1
        if state_dir:
            _store_round(spark, state_dir, 1, c_ids, c_vecs)
    else:
        c_ids, c_vecs = state
    round_labels: list[DataFrame] = []
    history: list[list[int]] = [c_ids.tolist()]
    r = start
    labelled = cached = None
    while True:
        if keep_rounds:
            round_labels.append(
                assign_centres(docs, c_ids, c_vecs, dim, decimals, keep_vector=False).select(
                    F.lit(r).alias("round"), "id", "center"
                )
            )
        if r >= rounds:
            break
        # One pass labels the documents and folds them into per-centre sums.
        known = history[-2] if labelled is not None and history[-2] else None
        combined = assign_centres(
            docs if known is None else labelled, c_ids, c_vecs, dim, decimals, with_sums=True, previous=known and np.array(known)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        labelled = combined.where(~F.col("_sums")).drop("_sums")
        partial = combined.where(F.col("_sums")).select("center", F.col("vector").alias("_s"))
        means = merge_partial_sums(partial, "center", dim, sum_col="sum")
        picked = best_members(labelled, means, dim, update, decimals).select("id", "vector").distinct().collect()
        if cached is not None:
            cached.unpersist()
        cached = combined
        new_ids = sorted(int(row["id"]) for row in picked)
        r += 1
        if new_ids == c_ids.tolist():
            log.info("centres unchanged after round %d; later rounds repeat it", r - 1)
            if keep_rounds:
                fixed = assign_centres(docs, c_ids, c_vecs, dim, decimals, keep_vector=False)
                for later in range(r, rounds + 1):
                    round_labels.append(fixed.select(F.lit(later).alias("round"), "id", "center"))
            if state_dir:
                # The centres no longer change: storing them as the last round
                # lets a resumed run go straight to the final assignment.
                _store_round(spark, state_dir, rounds, c_ids, c_vecs)
            r = rounds
            break
        picked.sort(key=lambda row: row["id"])
        c_ids = np.array(new_ids, dtype=np.int64)
        c_vecs = np.array([row["vector"] for row in picked], dtype=np.float64).reshape(len(picked), dim)
        history.append(c_ids.tolist())
        if state_dir:
            _store_round(spark, state_dir, r, c_ids, c_vecs)
        log.info("round %d: %d centres", r, len(c_ids))
    if cached is not None:
        cached.unpersist()
    labelled = assign_centres(docs, c_ids, c_vecs, dim, decimals, keep_vector=False)
    return ClusterRun(
        labels=labelled.select("id", "center"),
        centres=history,
        round_labels=round_labels,
        distances=labelled,
    )
