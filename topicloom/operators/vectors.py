"""Word vectors to document vectors.

A document vector is the element-wise mean of the model vectors of the
document's content-word occurrences that the model knows: repeats add weight,
unknown words are left out of both sum and count, and a document with no
known word has no vector. Sums are exact, so articles with equal words get equal
vectors, however their words are dealt out over tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.text import letter_runs
from topicloom.operators.assign import vector_matrix
from topicloom.operators.exact_sums import ExactSums, SplitRows
from topicloom.operators.joins import lookup_join
from topicloom.operators.partitions import partition_by_id
from topicloom.operators.tokens import content_word_condition, tag_tokens
from topicloom.session import work_root

#: Model words that are sent to the tasks at once, if their vectors have ``SHARD_DIM`` doubles
#: (80 MB). Of shorter vectors more are sent. Larger models are cut into shards that are sent in turn.
SHARD_WORDS, SHARD_DIM = 50_000, 200
#: Documents whose vectors a task computes at once.
LISTS = 1024


def _shard_count(model: DataFrame, dim: int = SHARD_DIM) -> int:
    return max(1, -(-model.count() // (SHARD_WORDS * max(1, SHARD_DIM // dim))))


def fits_one_shard(model: DataFrame, dim: int) -> bool:
    return _shard_count(model, dim) == 1


def _shard_of(word: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(shards)).cast("int")


def _shard(model: DataFrame, shards: int, turn: int) -> DataFrame:
    rows = model.select("word", "vector")
    return rows if shards == 1 else rows.where(_shard_of("word", shards) == turn)


def attach_vectors(words: DataFrame, model: DataFrame) -> DataFrame:
    """``(id, token_no, word, vector)`` for occurrences whose word is known.

    An inner equi-join on ``word``. Occurrences stay where they are, however large the
    model is: each of its shards is broadcast, and every occurrence meets its word in
    one of them.
    """
    shards = _shard_count(model)
    if shards > 1:
        work_root(words.sparkSession)
        words = words.select("id", "token_no", "word").checkpoint(eager=True)
    parts = [words.join(F.broadcast(_shard(model, shards, turn)), "word") for turn in range(shards)]
    return reduce(DataFrame.unionByName, parts).select("id", "token_no", "word", "vector")


def _task_sums(key: str, dim: int):
    """Arrow kernel for few keys: one exact sum per key and task.

    State is one sum per distinct key seen by the task, so use it only where keys are
    bounded (cluster centres).
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = ExactSums(dim)
        for batch in batches:
            if batch.num_rows:
                sums.add(*_columns(batch, dim))
        if sums.slots:
            yield pa.RecordBatch.from_arrays([pa.array(sums.keys()), sums.encoded()], names=[key, "_s"])

    return fold


def _columns(batch: pa.RecordBatch, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = batch.column(0).to_numpy(zero_copy_only=False)
    return keys, vector_matrix(batch.column(2), batch.num_rows, dim), batch.column(1).to_numpy(zero_copy_only=False)


def _run_sums(key: str, dim: int):
    """Arrow kernel for rows sorted by key: one exact sum per run of a key.

    The last key of a batch stays open for the next one, so a task holds the sums of
    one batch at a time.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = ExactSums(dim)
        for batch in batches:
            if batch.num_rows:
                keys, vectors, weights = _columns(batch, dim)
                sums.add(keys, vectors, weights)
                last = sums.split_off(int(keys[-1]))
                if sums.slots:
                    yield pa.RecordBatch.from_arrays([pa.array(sums.keys()), sums.encoded()], names=[key, "_s"])
                sums = last
        if sums.slots:
            yield pa.RecordBatch.from_arrays([pa.array(sums.keys()), sums.encoded()], names=[key, "_s"])

    return fold


def mean_vectors(
    rows: DataFrame,
    key: str,
    dim: int,
    count_col: str | None = None,
    weight_col: str | None = None,
    per_row_keys: bool = False,
    sum_col: str | None = None,
) -> DataFrame:
    """``(key, vector[, count])``: element-wise (weighted) mean of ``vector`` per ``key``.

    Each task first folds its rows into exact sums, a map-side combine; the partial sums
    of a key are then merged. Since sums are exact, the same rows give the same mean
    however they are ordered and dealt out. Weights are whole numbers.

    * Few keys (the default, e.g. cluster centres): a task keeps one sum per key and
      emits them at its end.
    * ``per_row_keys`` (e.g. one key per article): rows are sorted by key within their
      partitions, and a task emits each key's sum as it streams past.

    ``count`` is the total weight, and ``sum_col`` keeps the exact sum.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    narrow = rows.select(F.col(key).cast("bigint").alias(key), weight.cast("bigint").alias("_w"), "vector")
    if per_row_keys:
        partial = narrow.sortWithinPartitions(key).mapInArrow(_run_sums(key, dim), f"{key} bigint, _s array<double>")
    else:
        partial = narrow.mapInArrow(_task_sums(key, dim), f"{key} bigint, _s array<double>")
    return merge_partial_sums(partial, key, dim, count_col, sum_col)


def merge_partial_sums(
    partial: DataFrame, key: str, dim: int, count_col: str | None = None, sum_col: str | None = None
) -> DataFrame:
    """Means from partial sums ``(key, _s)`` as ``ExactSums`` encodes them.

    Whole arrays are merged in a stream sorted by key, one batch at a time, so a key with
    many partial sums needs no more memory than others. ``sum_col`` keeps the exact sum.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(sums: ExactSums) -> pa.RecordBatch:
            means = pa.FixedSizeListArray.from_arrays(pa.array(sums.means().ravel()), dim).cast(pa.list_(pa.float64()))
            weights = sums.weights[list(sums.slots.values())]
            columns = [pa.array(sums.keys()), means, pa.array(weights), *([sums.encoded()] if sum_col else [])]
            return pa.RecordBatch.from_arrays(columns, names=[key, "vector", "_n", *([sum_col] if sum_col else [])])

        sums = ExactSums(dim)
        for batch in batches:
            if batch.num_rows:
                keys = batch.column(0).to_numpy(zero_copy_only=False)
                sums.add_partial(keys, batch.column(1))
                last = sums.split_off(int(keys[-1]))
                if sums.slots:
                    yield finished(sums)
                sums = last
        if sums.slots:
            yield finished(sums)

    schema = f"{key} bigint, vector array<double>, _n bigint" + (f", {sum_col} array<double>" if sum_col else "")
    merged = partial.select(key, "_s").repartition(key).sortWithinPartitions(key).mapInArrow(merge, schema)
    return merged.select(
        key, *([F.col("_n").alias(count_col)] if count_col else []), "vector", *([sum_col] if sum_col else [])
    )


def _word_sums(shared: Broadcast, dim: int):
    """Arrow kernel over ``(id, place, count)`` sorted by id: the exact sum of each article's word vectors."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = SplitRows(shared.value), ExactSums(dim)
        for batch in batches:
            if batch.num_rows:
                ids, places, counts = (column.to_numpy() for column in batch.columns)
                sums.add(ids, vectors, counts, places)
                last = sums.split_off(int(ids[-1]))
                if sums.slots:
                    yield pa.RecordBatch.from_arrays([pa.array(sums.keys()), sums.encoded()], names=["id", "_s"])
                sums = last
        if sums.slots:
            yield pa.RecordBatch.from_arrays([pa.array(sums.keys()), sums.encoded()], names=["id", "_s"])

    return fold


class WordMatrix:
    """Some model words' vectors as a matrix that every task has.

    ``names`` has each ``word`` and its place (``_place``) in the matrix, to be broadcast.
    """

    def __init__(self, model: DataFrame, dim: int):
        known = model.select("word", "vector").toArrow().combine_chunks()
        rows = known.num_rows
        vectors = vector_matrix(known.column(1).combine_chunks(), rows, dim) if rows else np.zeros((0, dim))
        spark = model.sparkSession
        self.names = spark.createDataFrame(pa.table({"word": known.column(0), "_place": np.arange(rows)}), "word string, _place bigint")
        self.shared = spark.sparkContext.broadcast(vectors)


def place_means(places: pa.Array, vectors: SplitRows, dim: int) -> np.ndarray:
    """The exact mean of the matrix rows that each list of ``places`` names, repeats counted."""
    owner = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
    both = np.stack([owner, places.flatten().to_numpy()])
    order = np.lexsort(both[::-1])
    both = both[:, order]
    starts = np.flatnonzero(np.r_[True, (both[:, 1:] != both[:, :-1]).any(axis=0)])
    sums = ExactSums(dim)
    sums.add(both[0, starts], vectors, np.diff(starts, append=len(owner)), both[1, starts])
    return sums.means()


def _list_means(shared: Broadcast, dim: int):
    """Arrow kernel over ``(id, places)``: the mean vector of each row's places."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = SplitRows(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, LISTS):
                part = batch.slice(at, LISTS)
                means = place_means(part.column(1), vectors, dim)
                column = pa.FixedSizeListArray.from_arrays(pa.array(means.ravel()), dim).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column(0), column], names=["id", "vector"])

    return fold


def doc_vectors(words: DataFrame, model: DataFrame, dim: int) -> DataFrame:
    """``(id, vector)`` from content-word rows and a ``(word, vector)`` model.

    Each occurrence gets its word's place in the model's matrix, which every task has, and
    a document's places become its mean in one task. Nothing is shuffled when ``words`` is
    partitioned by id, and vectors never are.

    A larger model than ``SHARD_WORDS`` is sent in shards, one after the other. Words are
    then stored by shard, so each shard reads only its own, and documents' partial sums are
    kept in between.
    """
    # Counted and then read, perhaps in several parts: a model that is itself a result is computed once.
    model = model.select("word", "vector").persist(StorageLevel.MEMORY_AND_DISK)
    shards = _shard_count(model, dim)
    if shards == 1:
        matrix = WordMatrix(model, dim)
        model.unpersist()
        found = words.join(F.broadcast(matrix.names), "word").select(F.col("id").cast("bigint").alias("id"), "_place")
        return found.groupBy("id").agg(F.collect_list("_place")).mapInArrow(_list_means(matrix.shared, dim), "id bigint, vector array<double>")

    counts = words.groupBy("id", "word").agg(F.count(F.lit(1)).alias("_count"))
    folder = f"{work_root(words.sparkSession)}/topicloom/words-by-shard/{uuid.uuid4().hex}"
    counts.withColumn("_shard", _shard_of("word", shards)).write.partitionBy("_shard").parquet(folder)
    stored = words.sparkSession.read.schema(f"{counts.select('id', 'word').schema.toDDL()}, _count bigint, _shard int").parquet(folder)
    partial = []
    for turn in range(shards):
        matrix = WordMatrix(_shard(model, shards, turn), dim)
        own = stored.where(F.col("_shard") == turn).join(F.broadcast(matrix.names), "word")
        sums = own.select(F.col("id").cast("bigint").alias("id"), "_place", "_count").sortWithinPartitions("id")
        partial.append(sums.mapInArrow(_word_sums(matrix.shared, dim), "id bigint, _s array<double>").checkpoint(eager=True))
        matrix.shared.unpersist()
    model.unpersist()
    return merge_partial_sums(reduce(DataFrame.unionByName, partial), "id", dim)


def model_coverage(pages: DataFrame, lexicon: DataFrame, model: DataFrame) -> DataFrame:
    """``(id, kept, known)`` per article with a body, in one pass.

    ``kept`` counts content-word occurrences and ``known`` those whose word
    the model holds; an article has a document vector exactly when
    ``known > 0``. Bodies are partitioned by id once; an article without
    tokens keeps its row through an outer explode, so no join back to the
    article table is needed.
    """
    base = partition_by_id(pages.where(F.col("body").isNotNull()).select("id", "body"))
    tokens = base.select("id", F.posexplode_outer(letter_runs(F.col("body"))).alias("token_no", "surface"))
    tagged = tag_tokens(tokens, lexicon)
    vocab = model.select("word", F.lit(1).alias("_known"))
    flagged = lookup_join(
        tagged.withColumn("word", F.col("lemma")), vocab, "word", how="left", max_broadcast_rows=5_000_000
    )
    content = F.col("surface").isNotNull() & content_word_condition()
    return flagged.groupBy("id").agg(
        F.count(F.when(content, 1)).cast("bigint").alias("kept"),
        F.count(F.when(content & F.col("_known").isNotNull(), 1)).cast("bigint").alias("known"),
    )
