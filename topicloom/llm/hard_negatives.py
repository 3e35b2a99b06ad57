"""Hard negatives for contrastive training: near rows of another label.

An anchor's positives are its nearest rows of the same label. For each of them the
nearest rows of other labels are wanted whose score lies within a window below the
positive's, so that a negative is hard but not a wrongly labelled positive.

The scan reads a block of vectors by dimension, in the order of the anchor's largest
components. What the unread dimensions can still add lies between the least and the
most that their smallest and largest values allow. Candidates whose score can no longer
enter a window drop out, so most of them are never read in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.llm.storage import new_folder, stored
from topicloom.llm.whole_vectors import are_exact, best_first, matrix, products, whole_vectors

#: Anchors that are sent to every task at once; further ones follow in further passes.
ANCHORS = 4096
#: Dimensions read before candidates are dropped.
STEP = 8
#: Fewer candidates than this are scored in full at once.
FEW = 64
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class Block:
    """Vectors stored by dimension, with each dimension's smallest and largest value."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.columns = np.ascontiguousarray(vectors.T)
        self.smallest, self.largest = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, bottoms: np.ndarray, tops: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may be among the ``k`` best of a window, and their scores.

        Window ``i`` holds scores from ``bottoms[i]`` to ``tops[i]``.
        """
        if are_exact(anchor, self.vectors):
            order = np.argsort(-np.abs(anchor), kind="stable")
            ends = np.sort([anchor * self.smallest, anchor * self.largest], axis=0)[:, order]
            # What the dimensions from each place on add at least and at most.
            low, high = np.append(ends[:, ::-1].cumsum(axis=1)[:, ::-1], [[0], [0]], axis=1)
            bottoms, score = bottoms.astype(np.float64), np.zeros(len(rows))
            for begin in range(0, len(order), STEP):
                if len(rows) <= FEW:
                    break
                dimensions = order[begin : begin + STEP]
                score += anchor[dimensions] @ self.columns[dimensions[:, None], rows]
                end = min(begin + STEP, len(order))
                least, most = score + low[end], score + high[end]
                alive = np.zeros(len(rows), dtype=bool)
                for i, top in enumerate(tops):
                    sure = least[(least >= bottoms[i]) & (most <= top)]
                    if len(sure) >= k:
                        bottoms[i] = np.partition(sure, -k)[-k]
                    alive |= (most >= bottoms[i]) & (least <= top)
                rows, score = rows[alive], score[alive]
        return rows, products(anchor[None], self.vectors[rows])[0]


def _search(vectors: DataFrame, anchors: dict[str, np.ndarray], bottoms: list[np.ndarray], tops: list[np.ndarray], k: int, same: bool) -> DataFrame:
    """``anchor, window, vec_id, score, rank``: the ``k`` best rows in each window of each anchor.

    Only rows with the anchor's label take part, or only others. Every task keeps its
    own best rows; at most ``k`` per window and task are put together.
    """
    ids, labels, units = anchors["vec_id"], anchors["label"], anchors["vector"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, dtype=np.int64)
        best = [[(nothing, nothing)] * len(top) for top in tops]
        for batch in batches:
            if not batch.num_rows:
                continue
            block = Block(batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2), units.shape[1]))
            for a, anchor in enumerate(units):
                if not len(tops[a]):
                    continue
                rows = np.flatnonzero(((block.labels == labels[a]) == same) & (block.ids != ids[a]))
                full = [scores[-1] if len(scores) == k else _LEAST for scores, _ in best[a]]
                rows, scores = block.scan(anchor, rows, np.maximum(bottoms[a], full), tops[a], k)
                for w, (held, held_ids) in enumerate(best[a]):
                    inside = (scores >= max(bottoms[a][w], full[w])) & (scores <= tops[a][w])
                    if inside.any():
                        found, found_ids = np.append(held, scores[inside]), np.append(held_ids, block.ids[rows[inside]])
                        first = best_first(found, found_ids, k)
                        best[a][w] = found[first], found_ids[first]
        for a, windows in enumerate(best):
            sizes = [len(scores) for scores, _ in windows]
            if sum(sizes):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(sum(sizes), a)), pa.array(np.repeat(np.arange(len(sizes)), sizes)),
                        pa.array(np.concatenate([found for _, found in windows])), pa.array(np.concatenate([scores for scores, _ in windows])),
                    ],
                    names=["anchor", "window", "vec_id", "score"],
                )

    found = vectors.mapInArrow(scan, "anchor bigint, window bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """The hardest negatives of each of ``anchors``' positives, from all of ``vectors``.

    Both have ``vec_id, label, embedding``; a score is the inner product of two vectors
    whose components are ``floor(scale * x)``. A negative's score is ``window`` percent
    of the positive's. Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``: the highest scores first, ties to the smaller id.

    Rows without id, label or vector, or with null or non-finite components, take no
    part. Shorter vectors count as if zeros followed. Rows that repeat an id each count,
    but never for an anchor of that id; of anchors that repeat an id, the smallest counts.
    Other columns are ignored, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = stored(whole_vectors(vectors, scale, "label").withColumn("label", F.col("label").cast("bigint")), "labelled-vectors")
    asked = whole_vectors(anchors, scale, "label").groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), "vector")).alias("own"))
    asked = stored(asked.select("vec_id", "own.*"), "anchors")
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    passes = -(-asked.count() // ANCHORS)
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    written = []
    for turn in range(passes):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == turn).toArrow().combine_chunks()
        if not part.num_rows:
            continue
        own = {"vec_id": part.column(0).to_numpy(), "label": part.column(1).to_numpy(), "vector": matrix(part.column(2).combine_chunks(), width)}
        everything = [np.array([_LEAST])] * part.num_rows, [np.array([_MOST])] * part.num_rows
        near = _search(usable, own, *everything, positives, same=True).orderBy("anchor", "rank").toPandas()
        pairs = [near[near.anchor == a] for a in range(part.num_rows)]
        bottoms = [np.array([-(-window[0] * int(s) // 100) for s in pair.score], dtype=np.int64) for pair in pairs]
        tops = [np.array([window[1] * int(s) // 100 for s in pair.score], dtype=np.int64) for pair in pairs]
        found = _search(usable, own, bottoms, tops, negatives, same=False)
        names = near.assign(window=near["rank"] - 1, anchor_id=own["vec_id"][near.anchor])[["anchor", "window", "anchor_id", "vec_id", "score"]]
        known = spark.createDataFrame(names, "anchor bigint, window bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
        path = new_folder(spark, "negatives")
        found.join(F.broadcast(known), ["anchor", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.parquet(path)
        written.append(path)
    return spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)
