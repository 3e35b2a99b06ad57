"""Nearest-centre assignment as a vectorised per-partition kernel.

Every document is compared with every centre, so this is a nearest-neighbour
join against a small, bounded set: the centres (at most the number of seed
draws) travel to the executors as one broadcast matrix, and each task labels
its documents in Arrow batches with NumPy. Nothing document-sized passes
through Python rows or the driver, and no document-centre pairs are emitted.

Distances come from a matrix product first; every centre that could, within
the product's rounding error, tie with the best after rounding to
``decimals`` places is then recomputed exactly as the square root of summed
squared differences. The winner is the smallest rounded exact distance, ties
to the lowest centre id; the reported distance is the exact, unrounded one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.exact_sums import ExactSums

# Rows per NumPy block, chosen so a block's distance matrix stays near 32 MB.
_BLOCK_CELLS = 4_000_000
# Near ties whose differences are computed at once.
_TIES = 1 << 16

NO_CENTRE = -1


def valid_vectors(df: DataFrame, dim: int, col: str = "vector") -> DataFrame:
    """Rows whose vector is non-null, ``dim`` long and finite in every entry."""
    v = F.col(col)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return df.where(v.isNotNull() & (F.size(v) == dim) & ~bad)


def vector_matrix(column: pa.Array, rows: int, dim: int) -> np.ndarray:
    """An Arrow list column of ``rows`` vectors of length ``dim`` as a matrix."""
    if rows == 0:
        return np.zeros((0, dim))
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=np.float64).reshape(rows, dim)


def nearest(
    X: np.ndarray,
    C: np.ndarray,
    decimals: int = 9,
    exact: bool = True,
) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre row of ``C`` for every row of ``X``.

    Returns ``(index, distance)``. ``C`` rows must be in ascending centre-id
    order so the lowest index wins ties. With ``exact=False`` the product
    distance picks the centre (within float error of the best) and only the
    reported distance is exact.
    """
    m, k = X.shape[0], C.shape[0]
    best = np.empty(m, dtype=np.int64)
    dist = np.empty(m, dtype=np.float64)
    cc = np.einsum("ij,ij->i", C, C)
    step = max(1, _BLOCK_CELLS // max(k, 1))
    dim = X.shape[1]
    slack = 8.0 * max(dim, 1) * np.finfo(np.float64).eps
    tie = 10.0 ** (-decimals)
    for lo in range(0, m, step):
        Xb = X[lo : lo + step]
        xx = np.einsum("ij,ij->i", Xb, Xb)
        d2 = xx[:, None] + cc[None, :] - 2.0 * (Xb @ C.T)
        np.maximum(d2, 0.0, out=d2)
        if not exact:
            j = np.argmin(d2, axis=1)
            diff = Xb - C[j]
            best[lo : lo + len(Xb)] = j
            dist[lo : lo + len(Xb)] = np.sqrt(np.einsum("ij,ij->i", diff, diff))
            continue
        bound = slack * (xx[:, None] + cc[None, :])
        lower = np.sqrt(np.maximum(d2 - bound, 0.0))
        upper_best = np.sqrt((d2 + bound).min(axis=1))
        rows, cols = np.nonzero(lower <= (upper_best + tie)[:, None])
        d = np.empty(len(rows))
        for at in range(0, len(rows), _TIES):
            part = slice(at, at + _TIES)
            diff = Xb[rows[part]] - C[cols[part]]
            d[part] = np.sqrt(np.einsum("ij,ij->i", diff, diff))
        order = np.lexsort((cols, np.round(d, decimals), rows))
        r_sorted = rows[order]
        first = order[np.r_[True, r_sorted[1:] != r_sorted[:-1]]]
        best[lo : lo + len(Xb)] = cols[first]
        dist[lo : lo + len(Xb)] = d[first]
    return best, dist


class Centres:
    """A centre set in ascending id order, and what the one before it already settles.

    A document keeps its centre unless the centre is gone or a new one is nearer. By the
    triangle inequality no new centre can be nearer than its own if the two are more
    than twice the document's distance apart. ``clear`` is that bound for each centre.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, dim: int, decimals: int = 9, previous: np.ndarray | None = None):
        order = np.argsort(ids, kind="stable")
        self.ids = np.asarray(ids, dtype=np.int64)[order]
        self.vectors = np.asarray(vectors, dtype=np.float64).reshape(len(self.ids), dim)[order]
        self.decimals, self.known = decimals, previous is not None and len(self.ids) > 0
        if self.known:
            self.new = ~np.isin(self.ids, previous)
            self.clear = np.full(len(self.ids), np.inf)
            if self.new.any():
                nearest_new = nearest(self.vectors, self.vectors[self.new], decimals)[1]
                margin = 10.0 ** (1 - decimals) + 1e-12 * np.abs(self.vectors).max(initial=0.0)
                self.clear = nearest_new / 2 - margin

    def relabel(self, X: np.ndarray, label: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """``(place, distance, computed)``: the nearest centre's place for rows labelled by the centres before.

        The result is that of comparing every row with every centre; ``computed`` is how
        many distances it took.
        """
        place = np.minimum(np.searchsorted(self.ids, label), len(self.ids) - 1)
        kept = self.ids[place] == label
        distance = distance.copy()
        gone, new = np.flatnonzero(~kept), np.flatnonzero(self.new)
        place[gone], distance[gone] = nearest(X[gone], self.vectors, self.decimals)
        unsure = np.flatnonzero(kept & (distance > self.clear[place]))
        if len(unsure) and len(new):
            other, apart = nearest(X[unsure], self.vectors[new], self.decimals)
            other = new[other]
            ours, theirs = np.round(distance[unsure], self.decimals), np.round(apart, self.decimals)
            better = (theirs < ours) | ((theirs == ours) & (other < place[unsure]))
            place[unsure[better]], distance[unsure[better]] = other[better], apart[better]
        return place, distance, len(gone) * len(self.ids) + len(unsure) * len(new)


def assign_centres(
    docs: DataFrame,
    centre_ids: np.ndarray,
    centres: np.ndarray,
    dim: int,
    decimals: int = 9,
    exact: bool = True,
    keep_vector: bool = True,
    id_col: str = "id",
    with_sums: bool = False,
    previous: np.ndarray | None = None,
) -> DataFrame:
    """Label ``(id, vector)`` rows with their nearest centre.

    Output: ``id, [vector,] center, distance``. With no centres every label
    is -1 and the distance null. ``centre_ids`` and ``centres`` are the
    (at most draw-count many) centre ids and vectors, sent as one broadcast.

    If ``docs`` is labelled already (``center, distance``) by the centres ``previous``,
    only distances that may change a label are computed.

    With ``with_sums`` each task also folds its documents into one exact sum per
    centre while labelling them, and appends those partial sums as extra rows
    (``_sums`` true, ``id`` null, ``vector`` holding the encoded sum). The group
    means of the next update then need no second pass over the document vectors.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(Centres(centre_ids, centres, dim, decimals, previous))
    keep_vector = keep_vector or with_sums
    labelled = previous is not None

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        sums = ExactSums(dim)
        for batch in batches:
            rows = batch.num_rows
            if rows == 0:
                continue
            vec = batch.column(1)
            X = vector_matrix(vec, rows, dim) if (len(known.ids) or with_sums) else None
            if len(known.ids) == 0:
                centre, distance = np.full(rows, NO_CENTRE, dtype=np.int64), pa.nulls(rows, pa.float64())
            else:
                if known.known:
                    j, d, _ = known.relabel(X, batch.column(2).to_numpy(), batch.column(3).to_numpy(zero_copy_only=False))
                else:
                    j, d = nearest(X, known.vectors, decimals, exact)
                centre, distance = known.ids[j], pa.array(d, pa.float64())
            if with_sums:
                sums.add(centre, X)
            cols = [batch.column(0), *([vec] if keep_vector else []), pa.array(centre), distance]
            names = [id_col, *(["vector"] if keep_vector else []), "center", "distance"]
            if with_sums:
                cols.append(pa.array(np.zeros(rows, dtype=bool)))
                names.append("_sums")
            yield pa.RecordBatch.from_arrays(cols, names=names)
        if sums.slots:
            n = len(sums.slots)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(n, pa.int64()), sums.encoded(), pa.array(sums.keys()), pa.nulls(n, pa.float64()), pa.array(np.ones(n, dtype=bool))],
                names=[id_col, "vector", "center", "distance", "_sums"],
            )

    schema = f"{id_col} bigint, " + ("vector array<double>, " if keep_vector else "")
    schema += "center bigint, distance double"
    if with_sums:
        schema += ", _sums boolean"
    return docs.select(id_col, "vector", *(["center", "distance"] if labelled else [])).mapInArrow(label, schema)


def best_members(labelled: DataFrame, means: DataFrame, dim: int, update: str, decimals: int = 9) -> DataFrame:
    """``(center, id, distance, vector)``: the member of each group that becomes its next centre.

    ``means`` has ``center, vector`` and the exact ``sum`` of each group; there is at most
    one per centre, so they are sent to all tasks. With ``update`` ``nearest`` the member
    nearest the mean is chosen (rounded distance, ties to the lower id), with
    ``last_nonzero`` the highest id of those that aren't exactly on the mean. Each task
    hands on at most one member per group, with its vector.
    """
    rows = means.select("center", "vector", "sum").toArrow().combine_chunks()
    ids = rows.column(0).to_numpy()
    order = np.argsort(ids, kind="stable")
    matrix = vector_matrix(rows.column(1).combine_chunks(), len(ids), dim)[order]
    sums = ExactSums(dim)
    if len(ids):
        sums.add_partial(ids, rows.column(2).combine_chunks())
    shared = labelled.sparkSession.sparkContext.broadcast((ids[order], matrix, sums))

    def off_mean(X: np.ndarray, centre: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Rows whose unrounded distance to the exact mean is above zero."""
        sums = shared.value[2]
        off = distance > 1e-9 * (1 + np.abs(X).max(initial=0.0))
        close = np.flatnonzero(~off)
        for own in np.unique(centre[close]):
            members = close[centre[close] == own]
            off[members] = ~sums.is_mean(int(own), X[members])
        return off

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, means, _ = shared.value
        best: dict[int, tuple] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            X = vector_matrix(batch.column(1), batch.num_rows, dim)
            members, centre = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            diff = X - means[np.searchsorted(known, centre)]
            distance = np.sqrt(np.einsum("ij,ij->i", diff, diff))
            if update == "nearest":
                rank = np.round(distance, decimals)
                order = np.lexsort((members, rank, centre))
            else:
                rank = np.zeros(len(X))
                order = np.flatnonzero(off_mean(X, centre, distance))
                order = order[np.lexsort((-members[order], centre[order]))]
            own = centre[order]
            for i in order[np.flatnonzero(np.r_[True, own[1:] != own[:-1]][: len(order)])]:
                key = rank[i], members[i] if update == "nearest" else -members[i]
                if int(centre[i]) not in best or key < best[int(centre[i])][0]:
                    best[int(centre[i])] = key, int(members[i]), float(distance[i]), X[i]
        if best:
            _, found, apart, vectors = zip(*best.values())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(best), pa.int64()), pa.array(found, pa.int64()), pa.array(apart, pa.float64()), pa.array(list(vectors), pa.list_(pa.float64()))],
                names=["center", "id", "distance", "vector"],
            )

    found = labelled.select("id", "vector", "center").mapInArrow(measure, "center bigint, id bigint, distance double, vector array<double>")
    key = F.struct(F.round("distance", decimals), "id") if update == "nearest" else -F.col("id")
    return found.groupBy("center").agg(F.min_by(F.struct("id", "distance", "vector"), key).alias("best")).select("center", "best.*")
