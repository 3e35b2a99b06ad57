"""Approximate nearest neighbours by cosine, over neighbour graphs.

Vectors are dealt at random into shards that fit a task's memory, and NN-descent builds
a graph of each: every vector starts with neighbours found in small blocks of similar
vectors, then meets the neighbours of its neighbours and keeps the nearest, until few
neighbours change. A query walks the graph of every shard greedily, always opening the
nearest vectors it has not opened yet, until none of the nearest is left to open.
How many that are is settled by comparing a sample of queries with every vector.

Equal vectors are one node, named by the smallest id, so that a vector which a large
part of all rows share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.llm.grouped import whole_groups
from topicloom.llm.storage import Rounds, stored

#: Nodes of a shard at most (about), and those worth a task of their own.
SHARD, SMALL_SHARD = 32_768, 8_192
#: Neighbours that a node keeps, and how many of them meet each other in a round.
DEGREE, MEETING = 32, 16
#: Orders by random planes, planes in each, and vectors compared with each other at the start.
ORDERS, PLANES, BLOCK = 8, 16, 2048
#: Descent ends when less than this part of the neighbours that meet is new.
CHANGING = 0.02
#: Nearest nodes that a query opens in each shard at first, how many per step, and nodes to start from for each.
BEAM, OPENED, STARTS = 200, 32, 16
#: Nodes and queries that are worked on at once.
NODES_AT_ONCE, QUERIES_AT_ONCE = 64, 128
#: Queries compared with every vector, and the part of their nearest that the search must find.
SAMPLE, FOUND = 200, 0.95
#: Bound for the error of a distance's root that comes from 32-bit vectors.
ROUNDING = 2.0**-21
#: No neighbour, among neighbours as whole numbers: a distance's 32 bits, then 32 of a place in the shard.
_NONE = np.int64(0x7FFFFFFF7FFFFFFF)
_PLACE = np.int64(0xFFFFFFFF)


def vector_nodes(vectors: DataFrame, k: int) -> DataFrame:
    """``node, vector, unit, members``: distinct usable vectors of ``vec_id, embedding``.

    ``members`` are the ``k`` + 1 smallest ids that share the vector, ``unit`` the
    normalised vector as 32-bit floats. Vectors that are null, zero or hold null or
    non-finite components are left out.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = usable.withColumn("rank", rank).where(F.col("rank") <= k + 1).groupBy("vector").agg(
        F.array_sort(F.collect_set("vec_id")).alias("members")
    )

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [(v / np.linalg.norm(v)).astype("<f4").tobytes() for v in (x.values.to_numpy() for x in batch.column(1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(units, type=pa.binary())], names=["node", "vector", "members", "unit"])

    return members.select(F.col("members")[0].alias("node"), "vector", "members").mapInArrow(
        normalise, "node bigint, vector array<double>, members array<bigint>, unit binary"
    )


def _matrix(units: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    """One row per vector; the vectors of a table have one length."""
    data = b"".join(units.to_pylist())
    return np.frombuffer(data, dtype="<f4").reshape(len(units), -1).astype(kind)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Half the squared distance of each row of ``a`` to each of ``b``: 1 - cosine, without its rounding."""
    squares = [np.einsum("ij,ij->i", x, x) / 2 for x in (a, b)]
    return np.maximum(squares[0][:, None] + squares[1] - a @ b.T, 0)


def _packed(distances: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Neighbours as whole numbers that sort by distance."""
    return np.abs(distances).astype(np.float32).view(np.int32).astype(np.int64) << 32 | places


def _nearest(lists: np.ndarray) -> np.ndarray:
    """The nearest ``DEGREE`` different neighbours in each row, nearest first."""
    by_place = np.sort((lists & _PLACE) << 32 | lists >> 32, axis=1)
    again = by_place[:, 1:] >> 32 == by_place[:, :-1] >> 32
    found = (by_place & _PLACE) << 32 | by_place >> 32
    found[:, 1:][again] = _NONE
    return np.sort(found, axis=1)[:, :DEGREE]


def _block_neighbours(units: np.ndarray, orders: int, block: int) -> np.ndarray:
    """Nearest neighbours within blocks of vectors on the same side of random planes."""
    random = np.random.default_rng(7)
    lists = np.full((len(units), DEGREE), _NONE)
    for _ in range(orders if len(units) > block else 1):
        sides = (units @ random.standard_normal((units.shape[1], PLANES)).astype(np.float32) > 0) @ (1 << np.arange(PLANES))
        order = np.lexsort((random.random(len(units)), sides))
        for own in np.array_split(order, -(-len(order) // block)):
            k = min(DEGREE, len(own) - 1)
            if k > 0:
                distances = 1 - units[own] @ units[own].T
                np.fill_diagonal(distances, np.inf)
                best = np.argpartition(distances, k - 1, axis=1)[:, :k]
                found = _packed(np.take_along_axis(distances, best, axis=1), own[best])
                lists[own] = _nearest(np.concatenate([lists[own], found], axis=1))
    return lists


def _hosts(near: np.ndarray) -> np.ndarray:
    """For each node the neighbours ``near`` it and the nearest nodes that have it as theirs; itself fills gaps."""
    own = np.arange(len(near))[:, None]
    places = np.where(near == _NONE, own, near & _PLACE)
    order = np.argsort((places << 32 | near >> 32).ravel())
    node = places.ravel()[order]
    rank = np.arange(len(node)) - np.searchsorted(node, node)
    back = np.repeat(own, near.shape[1], axis=1)
    back[node[rank < near.shape[1]], rank[rank < near.shape[1]]] = order[rank < near.shape[1]] // near.shape[1]
    return np.concatenate([places, back], axis=1)


def _descend(units: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, float]:
    """One round of descent: ``lists`` after nodes met their neighbours' neighbours, and the new part of them."""
    hosts, better, new = _hosts(lists[:, :MEETING]), lists.copy(), 0
    for begin in range(0, len(units), NODES_AT_ONCE):
        own = np.arange(begin, min(begin + NODES_AT_ONCE, len(units)))
        met = hosts[hosts[own], :MEETING].reshape(len(own), -1)
        found = _packed(1 - (units[met] @ units[own][:, :, None])[:, :, 0], met)
        found[(met == own[:, None]) | (found >= lists[own, -1:])] = _NONE
        better[own] = _nearest(np.concatenate([lists[own], found], axis=1))
        now, before = better[own, :MEETING] & _PLACE, lists[own] & _PLACE
        new += np.count_nonzero(~(now[:, :, None] == before[:, None, :]).any(axis=2))
    return better, new / (len(units) * MEETING)


def neighbour_lists(units: np.ndarray, orders: int = ORDERS, block: int = BLOCK) -> np.ndarray:
    """Places of each vector's nearest known neighbours, nearest first; its own place fills short lists."""
    lists, new = _block_neighbours(units, orders, block), 1.0
    while len(units) > block and new > CHANGING:
        lists, new = _descend(units, lists)
    return np.where(lists == _NONE, np.arange(len(units))[:, None], lists & _PLACE).astype(np.int32)


def walk(units: np.ndarray, near: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nearest nodes that each query finds on the graph ``near``, as sorted packed numbers."""
    n, beam = len(units), min(beam, len(units))
    first = np.linspace(0, n - 1, min(n, STARTS * beam)).astype(np.int64)
    seen, opened = np.zeros((2, len(queries), n), dtype=bool)

    def measured(query: np.ndarray, place: np.ndarray) -> np.ndarray:
        apart = units[place] - queries[query]
        return _packed(np.einsum("ij,ij->i", apart, apart) / 2, place)

    begin = first[np.argpartition(-(queries @ units[first].T), beam - 1, axis=1)[:, :beam]]
    rows = np.arange(len(queries))
    seen[rows[:, None], begin] = True
    held = np.sort(measured(np.repeat(rows, beam), begin.ravel()).reshape(-1, beam), axis=1)
    while len(rows):
        places = held[rows] & _PLACE
        closed = opened[rows[:, None], places]
        going = ~closed.all(axis=1)
        rows, places, closed = rows[going], places[going], closed[going]
        row, column = np.nonzero(~closed & (np.cumsum(~closed, axis=1) <= OPENED))
        place = places[row, column]
        opened[rows[row], place] = True
        pairs = (row[:, None] * n + near[place]).ravel()
        pairs = np.sort(pairs[~seen[rows[pairs // n], pairs % n]])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        row, place = pairs // n, pairs % n
        seen[rows[row], place] = True
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        found = np.full((len(rows), rank.max(initial=-1) + 1), _NONE)
        found[row, rank] = measured(rows[row], place)
        held[rows] = np.sort(np.concatenate([held[rows], found], axis=1), axis=1)[:, :beam]
    return held


def neighbour_graph(nodes: DataFrame, shards: int) -> DataFrame:
    """``shard, node, unit, near``: ``near`` holds places (32-bit) among the shard's nodes in order of ``node, unit``."""
    orders, block = ORDERS, BLOCK

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins, ends in whole_groups(batches, keys=1):
            for a, b in zip(begins, ends):
                near = neighbour_lists(_matrix(table.column(2).slice(a, b - a), np.float32), orders, block)
                lists = pa.array([x.tobytes() for x in near], type=pa.binary())
                yield from table.slice(a, b - a).append_column("near", lists).combine_chunks().to_batches()

    dealt = nodes.select(F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"), "node", "unit")
    return dealt.repartitionById(shards, "shard").sortWithinPartitions("shard", "node", "unit").mapInArrow(
        build, "shard int, node bigint, unit binary, near binary"
    )


def _true_bounds(nodes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query, bound``: for a sample of queries, the distance of the ``k``-th nearest of all other nodes."""
    sample = queries.orderBy(F.xxhash64("query"), "query").limit(SAMPLE).toArrow()
    names = sample.column(0).to_numpy()
    units = _matrix(sample.column(1)) if len(names) else None

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(names), k), np.inf)
        for batch in batches:
            if batch.num_rows and len(names):
                distances = _distances(units, _matrix(batch.column(1)))
                distances[names[:, None] == batch.column(0).to_numpy()] = np.inf
                best = np.partition(np.concatenate([best, distances], axis=1), k - 1, axis=1)[:, :k]
        row, col = np.nonzero(best < np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(names[row]), pa.array(best[row, col])], names=["query", "distance"])

    found = nodes.select("node", "unit").mapInArrow(nearest, "query bigint, distance double")
    lists = found.groupBy("query").agg(F.slice(F.array_sort(F.collect_list("distance")), 1, k).alias("best"))
    return lists.select("query", F.element_at("best", -1).alias("bound"), F.size("best").alias("wanted"))


def _within(distance: Column, bound: Column) -> Column:
    """Is ``distance`` at most ``bound``, as far as 32-bit vectors can tell?"""
    return F.sqrt(distance) <= F.sqrt(bound) + ROUNDING


def _walked(graph: DataFrame, queries: DataFrame, shards: int, k: int, beam: int) -> DataFrame:
    """``query, node, distance``: the nearest nodes that each query finds in each shard."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins, ends in whole_groups(batches, keys=1):
            for a, b in zip(begins, ends):
                shard = table.slice(a, b - a)
                n = len(shard) - shard.column(3).null_count
                ids, units = shard.column(1).to_numpy(), _matrix(shard.column(2), np.float32)
                near = np.frombuffer(b"".join(shard.column(3).slice(0, n).to_pylist()), np.int32).reshape(n, -1)
                for begin in range(n, len(shard) if n else 0, QUERIES_AT_ONCE):
                    asking = slice(begin, begin + QUERIES_AT_ONCE)
                    held = walk(units[:n], near, units[asking], beam)
                    distances = (held >> 32).astype(np.int32).view(np.float32)
                    # Every node that rounding may have put behind the nearest stays.
                    last = distances[:, min(k, held.shape[1] - 1)].astype(np.float64)
                    row, column = np.nonzero(np.sqrt(distances.astype(np.float64)) <= np.sqrt(last)[:, None] + ROUNDING)
                    columns = [ids[asking][row], ids[held[row, column] & _PLACE], distances[row, column]]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["query", "node", "distance"])

    everywhere = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.col("query").alias("node"), "unit", F.lit(None).cast("binary").alias("near")
    )
    rows = graph.unionByName(everywhere).repartitionById(shards, "shard")
    return rows.sortWithinPartitions("shard", F.col("near").isNull(), "node", "unit").mapInArrow(search, "query bigint, node bigint, distance float")


def greedy_search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, shards: int, k: int) -> DataFrame:
    """``query, node, distance``: the nearest nodes that greedy search finds for ``queries`` (``query, unit``).

    The search is repeated with twice as many nodes until it has found enough of the
    ``k`` nearest of a sample of queries, or starts from every node.
    """
    kept = Rounds(graph.sparkSession, "search")
    bounds = stored(_true_bounds(nodes, queries, k), "bounds")
    wanted, size, beam = bounds.agg(F.sum("wanted")).first()[0] or 0, nodes.count(), BEAM
    while True:
        held = kept.store(_walked(graph, queries, shards, k, beam))
        hits = held.where(F.col("node") != F.col("query")).join(F.broadcast(bounds), "query").where(_within(F.col("distance"), F.col("bound")))
        found = hits.groupBy("query", "wanted").count().agg(F.sum(F.least("count", "wanted"))).first()[0] or 0
        if found >= FOUND * wanted or beam * STARTS >= size:
            break
        beam *= 2
    kept.keep_last()
    return held


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, itself left out.

    Both have ``vec_id, embedding``; queries are rows of ``vectors``.
    Returns ``query_id, rank`` (from 1), ``vec_id, score``: cosine in
    double precision of the vectors as given, ties to the smaller id. Unusable vectors
    (null, zero, with null or non-finite components) take no part, rows that repeat an
    id count once, and an empty table gives no rows. Other columns are ignored.
    """
    nodes = stored(vector_nodes(vectors, k), "vector-nodes")
    size = nodes.count()
    shards = max(1, -(-size // SHARD), min(nodes.sparkSession.sparkContext.defaultParallelism, size // SMALL_SHARD))
    graph = stored(neighbour_graph(nodes, shards), "neighbours")
    asked = stored(
        queries.select(F.col("vec_id").cast("bigint").alias("query_id"), F.col("embedding").cast("array<double>").alias("vector"))
        .distinct().join(nodes.select("vector", "node", "unit"), "vector").select("query_id", "node", "unit"), "queries"
    )
    held = greedy_search(graph, nodes, asked.select(F.col("node").alias("query"), "unit").dropDuplicates(["query"]), shards, k)
    nearest = Window.partitionBy("query").orderBy("distance", "node")
    # Every node that rounding may have put behind the nearest is scored too.
    last = F.max(F.when(F.col("n") <= k + 1, F.col("distance"))).over(Window.partitionBy("query"))
    close = held.withColumn("n", F.row_number().over(nearest)).withColumn("last", last).where(_within(F.col("distance"), F.col("last"))).select("query", "node")
    own = nodes.select(F.col("node").alias("query"), F.col("vector").alias("query_vector"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(*([x.values.to_numpy() for x in batch.column(i)] for i in (2, 3)))
            cosines = [float(a @ b) / float(np.sqrt(a @ a) * np.sqrt(b @ b)) for a, b in pairs]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cosines, type=pa.float64())], names=["query", "members", "score"])

    rows = close.join(nodes.select("node", "members", "vector"), "node").join(own, "query")
    scored = rows.select("query", "members", "vector", "query_vector").mapInArrow(score, "query bigint, members array<bigint>, score double")
    first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    # One more than asked for: the query itself may be among them.
    best = scored.select("query", "score", F.explode("members").alias("vec_id")).withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    lists = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("best"))
    answers = asked.select("query_id", F.col("node").alias("query")).join(lists, "query")
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("at", "found")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "found.vec_id", "found.score"
    )
