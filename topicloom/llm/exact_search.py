"""The exact nearest vectors by inner product, with one cover tree for queries and data.

A cover tree has ever finer levels of centres; each centre covers the vectors below it
within a known radius. Two nodes' centres and radii bound the inner product of any query
below the one with any vector below the other. If that bound is lower than the worst
k-th best score that the queries below already have, the pair of nodes is skipped with
all that lies below.

The tree's centres come from a bounded sample. Every vector is then placed below its
nearest centre and the radii are measured over all of them, so the result is exact
whatever the sample holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.llm.storage import stored
from topicloom.llm.whole_vectors import best_first, matrix, products, whole_vectors

#: Vectors per centre of the finest level, and the most such centres.
LEAF, CENTRES = 1000, 1024
#: Each level's centres are this many times closer than those of the level above.
CLOSER = 1.2
#: Most promising leaves in which a query looks for its first results.
FIRST_LEAVES = 3
#: Vectors of a leaf that one group holds; larger leaves are dealt over several groups.
GROUP = 4096
#: Queries multiplied with a group at once.
QUERIES = 256
#: Relative error allowed for in bounds.
ROUNDING = 1e-9


class CoverTree:
    """Levels of centres: ``levels[i]`` has the first ``n`` centres, ``parents[i]`` their places in the level above."""

    def __init__(self, sample: np.ndarray, most: int):
        """Take centres from ``sample``, always the vector farthest from those taken before."""
        distance, taken, gaps = np.full(len(sample), np.inf), [], []
        while len(taken) < min(most, len(sample)) and distance.max() > 0:
            taken.append(int(distance.argmax()))
            gaps.append(distance[taken[-1]])
            distance = np.minimum(distance, np.linalg.norm(sample - sample[taken[-1]], axis=1))
        self.centres = sample[taken]
        self.norms = np.linalg.norm(self.centres, axis=1)
        self.levels, self.parents = [1], [np.zeros(1, dtype=np.int64)]
        gap = gaps[1] if len(gaps) > 1 else 0.0
        while self.levels[-1] < len(taken):
            gap /= CLOSER
            size = int(np.searchsorted(-np.array(gaps), -gap))
            if size > self.levels[-1]:
                above = self.centres[: self.levels[-1]]
                self.parents.append(self.nearest(self.centres[:size], above)[0])
                self.levels.append(size)

    @staticmethod
    def nearest(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each vector's nearest centre, and the distance to it."""
        squares = np.einsum("ij,ij->i", centres, centres)
        place = (squares - 2 * (vectors @ centres.T)).argmin(axis=1)
        return place, np.linalg.norm(vectors - centres[place], axis=1)

    def _upwards(self, leaves: np.ndarray, radius: bool = False) -> list[np.ndarray]:
        """Each level's largest value below its nodes; radii grow by the way to the parent."""
        values = [leaves]
        for size, parents in zip(self.levels[-2::-1], self.parents[:0:-1]):
            below = values[0]
            if radius:
                below = below + np.linalg.norm(self.centres[: len(parents)] - self.centres[parents], axis=1)
            above = np.full(size, -np.inf)
            np.maximum.at(above, parents, below)
            values.insert(0, above)
        return values

    def pairs(self, query_radius: np.ndarray, data_radius: np.ndarray, worst: np.ndarray) -> np.ndarray:
        """Which leaves (columns) may hold a result for the queries of which leaves (rows).

        A leaf without queries or vectors has the radius minus infinity. ``worst`` is the
        lowest score that a query of the leaf still has as its k-th best.
        """
        alive = np.ones((1, 1), dtype=bool)
        levels = zip(self.levels, self.parents, self._upwards(query_radius, True), self._upwards(data_radius, True), self._upwards(-worst))
        for size, parents, queries, data, least in levels:
            centres, norms = self.centres[:size], self.norms[:size]
            used = np.isfinite(queries)[:, None] & np.isfinite(data)
            queries, data = (np.where(np.isfinite(r), r, 0) for r in (queries, data))
            reach = (norms + queries)[:, None] * (norms + data)
            bound = centres @ centres.T + reach - np.outer(norms, norms) + ROUNDING * reach
            alive = alive[parents][:, parents] & used & (bound >= -least[:, None])
        return alive


def _place(vectors: DataFrame, tree: CoverTree) -> DataFrame:
    """Add each vector's leaf and its distance from the leaf's centre."""
    width = tree.centres.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, distance = tree.nearest(matrix(batch.column(1), width), tree.centres)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf), pa.array(distance)], names=["vec_id", "vector", "leaf", "distance"])

    return vectors.mapInArrow(place, "vec_id bigint, vector array<double>, leaf bigint, distance double")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of batches in which the first two columns stay the same."""
    for batch in batches:
        changes = np.zeros(max(batch.num_rows - 1, 0), dtype=bool)
        for i in (0, 1):
            changes |= np.diff(batch.column(i).to_numpy()) != 0
        cuts = [0, *(np.flatnonzero(changes) + 1), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _visit(data: DataFrame, asked: DataFrame, width: int, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the best ``k`` of each visited group for each visiting query.

    ``data`` has ``place, vec_id, vector`` and ``asked`` the same with ``least``, the
    lowest score of interest. A group's vectors come first, then its queries one after
    the other, so a task holds one group at a time however many queries visit it.
    """

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, parts, group = None, [], None
        for run in _runs(batches):
            if run.column(0)[0].as_py() != place:
                place, parts, group = run.column(0)[0].as_py(), [], None
            ids, vectors = run.column(2).to_numpy(), matrix(run.column(4), width)
            if run.column(1)[0].as_py() == 0:
                parts.append((ids, vectors))
                continue
            if not parts:
                continue
            group = group or tuple(map(np.concatenate, zip(*parts)))
            least = run.column(3).to_numpy()
            for begin in range(0, len(ids), QUERIES):
                here = slice(begin, begin + QUERIES)
                scores, found = products(vectors[here], group[1]), []
                for query, low, row in zip(ids[here], least[here], scores):
                    near = np.flatnonzero((row >= low) & (group[0] != query))
                    near = near[best_first(row[near], group[0][near], k)]
                    found.append((np.full(len(near), query), group[0][near], row[near]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    none = F.lit(np.iinfo(np.int64).min)
    rows = data.select("place", F.lit(0).alias("kind"), "vec_id", none.alias("least"), "vector").unionByName(
        asked.select("place", F.lit(1).alias("kind"), "vec_id", "least", "vector")
    )
    return rows.repartition("place").sortWithinPartitions("place", "kind").mapInArrow(visit, "query_id bigint, vec_id bigint, score bigint")


def exact_top(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id, embedding``; components count as ``floor(scale * x)``. Returns
    ``query_id, rank`` (from 1), ``vec_id, score``, ties to the smaller id. A query's own
    id is never among its results.

    Vectors that are null or hold null or non-finite components take no part. Shorter
    vectors count as if zeros followed. Rows that repeat an id each count; of queries
    that repeat one, the smallest counts. Other columns are ignored, and an empty table
    gives no rows.
    """
    usable = stored(whole_vectors(vectors, scale), "whole-vectors")
    count, width = usable.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    asked = whole_vectors(queries, scale).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    if not count or not width:
        return _numbered(asked.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0).cast("bigint").alias("score")).limit(0), k)
    sample = usable.select("vector").orderBy(F.xxhash64("vec_id"), "vector").limit(4 * CENTRES).toArrow().column(0).combine_chunks()
    tree = CoverTree(matrix(sample, width), min(CENTRES, -(-count // LEAF)))
    leaves = len(tree.centres)

    data, asked = stored(_place(usable, tree), "placed-vectors"), stored(_place(asked, tree), "placed-queries")
    held = data.groupBy("leaf").agg(F.count(F.lit(1)).alias("rows"), F.max("distance").alias("radius")).toPandas()
    data_radius, groups = np.full(leaves, -np.inf), np.zeros(leaves, dtype=np.int64)
    data_radius[held.leaf], groups[held.leaf] = held.radius, -(-held.rows // GROUP)
    first_group = np.cumsum(groups) - groups
    spread = F.pmod(F.xxhash64("vec_id"), F.array(*map(F.lit, map(int, np.maximum(groups, 1))))[F.col("leaf").cast("int")])
    placed = data.select((F.array(*map(F.lit, map(int, first_group)))[F.col("leaf").cast("int")] + spread).alias("place"), "vec_id", "vector")

    def visits(rows: DataFrame, pairs: np.ndarray | None) -> DataFrame:
        """Each query once per group that it visits: its first leaves, or all others that may matter."""

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                own, low = matrix(batch.column(1), width), batch.column(3).to_numpy()
                middle, norm = own @ tree.centres.T, np.linalg.norm(own, axis=1)[:, None]
                middle[:, groups == 0] = -np.inf
                first = np.zeros(middle.shape, dtype=bool)
                np.put_along_axis(first, np.argsort(-middle, axis=1, kind="stable")[:, :FIRST_LEAVES], True, axis=1)
                if pairs is not None:
                    reach = norm * np.where(groups > 0, data_radius, 0)
                    slack = ROUNDING * norm * (tree.norms + np.where(groups > 0, data_radius, 0))
                    first = ~first & pairs[batch.column(2).to_numpy()] & (middle + reach + slack >= low[:, None])
                query, leaf = np.nonzero(first & (groups > 0))
                times = groups[leaf]
                place = np.repeat(first_group[leaf], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                query = pa.array(np.repeat(query, times))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place), *(batch.column(i).take(query) for i in (0, 3, 1))], names=["place", "vec_id", "least", "vector"]
                )

        return rows.select("vec_id", "vector", "leaf", "least").mapInArrow(choose, "place bigint, vec_id bigint, least bigint, vector array<double>")

    nothing = F.lit(np.iinfo(np.int64).min)
    first = stored(_numbered(_visit(placed, visits(asked.withColumn("least", nothing), None), width, k), k), "first-results")
    last = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    known = asked.join(last, "vec_id", "left").withColumn("least", F.coalesce("least", nothing))
    below = known.groupBy("leaf").agg(F.max("distance").alias("radius"), F.min("least").alias("worst")).toPandas()
    query_radius, worst = np.full(leaves, -np.inf), np.full(leaves, np.inf)
    query_radius[below.leaf], worst[below.leaf] = below.radius, below.worst
    rest = _visit(placed, visits(known, tree.pairs(query_radius, data_radius, worst)), width, k)
    return _numbered(first.drop("rank").unionByName(rest), k)


def _numbered(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
