"""Summaries: the sentences of an article that lie nearest to the meaning of the whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.vectors import euclidean_distance
from topicloom.operators.assign import vector_matrix
from topicloom.operators.exact_sums import SplitRows
from topicloom.operators.partitions import partition_by_id
from topicloom.operators.sentences import filter_sentence_length, split_sentences
from topicloom.operators.tokens import explode_tokens, filter_content_words, tag_tokens
from topicloom.operators.vectors import LISTS, WordMatrix, doc_vectors, fits_one_shard, place_means
from topicloom.session import work_root

#: What names a sentence. Its text's hash tells apart the sentences of articles that share an id.
SENTENCE = ["id", "sentence_no", "line_hash"]


def _distances(words: DataFrame, docs: DataFrame, model: DataFrame, dim: int) -> DataFrame:
    """``SENTENCE`` and ``distance`` of each sentence's mean word vector to its article's vector.

    The vectors of sentences never leave their task: there are many more sentences than articles.
    """
    matrix = WordMatrix(model, dim)
    placed = words.join(F.broadcast(matrix.names), "word", "left").groupBy(*SENTENCE).agg(
        F.count(F.lit(1)).alias("words"), F.collect_list("_place").alias("places")
    )
    shared = matrix.shared

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = SplitRows(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, LISTS):
                part = batch.slice(at, LISTS)
                apart = place_means(part.column(3), vectors, dim) - vector_matrix(part.column(4), part.num_rows, dim)
                distance = pa.array(np.sqrt(np.einsum("ij,ij->i", apart, apart)))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], distance], names=[*SENTENCE, "distance"])

    known = placed.where((F.col("words") >= 2) & (F.size("places") > 0)).join(docs.select("id", "vector"), "id")
    return known.select(*SENTENCE, "places", "vector").mapInArrow(measure, "id bigint, sentence_no int, line_hash bigint, distance double")


def _distances_in_shards(words: DataFrame, docs: DataFrame, model: DataFrame, dim: int) -> DataFrame:
    """As ``_distances``, for a model that no task can hold: sentences get vectors like documents."""
    counted = words.groupBy(*SENTENCE).agg(F.count(F.lit(1)).alias("words")).where(F.col("words") >= 2)
    numbered = counted.select(*SENTENCE, F.monotonically_increasing_id().alias("sentence")).checkpoint(eager=True)
    vectors = doc_vectors(words.join(numbered, SENTENCE).select(F.col("sentence").alias("id"), "word"), model, dim)
    placed = numbered.join(vectors.select(F.col("id").alias("sentence"), F.col("vector").alias("sentence_vector")), "sentence")
    return placed.join(docs, "id").select(*SENTENCE, euclidean_distance(F.col("sentence_vector"), F.col("vector")).alias("distance"))


def summarise(pages: DataFrame, docs: DataFrame, lexicon: DataFrame, model: DataFrame, dim: int, k: int = 3) -> DataFrame:
    """``(id, rank, sentence_no, line)``: the ``k`` sentences of each page nearest to its vector.

    ``pages`` has ``id, body`` and ``docs`` the pages' vectors ``id, vector``. Only sentences
    that word-vector training would use count, and of equal ones the first. Distances are
    compared to 9 decimals, ties go to the earlier sentence. A page without such a sentence
    or without a vector has no rows.
    """
    work_root(pages.sparkSession)
    bodies = partition_by_id(pages.where(F.col("body").isNotNull()).select("id", "body"))
    lines = filter_sentence_length(split_sentences(bodies)).groupBy("id", "line").agg(F.min("sentence_no").alias("sentence_no"))
    sentences = lines.withColumn("line_hash", F.xxhash64("line"))
    words = filter_content_words(tag_tokens(explode_tokens(sentences, "line", SENTENCE), lexicon)).select(*SENTENCE, F.col("lemma").alias("word"))
    near = (_distances if fits_one_shard(model, dim) else _distances_in_shards)(words, docs, model, dim)
    order = Window.partitionBy("id").orderBy(F.round("distance", 9), "sentence_no")
    best = near.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    # Joined by id alone, so that the sentences' text stays where it is.
    chosen = best.groupBy("id").agg(F.collect_list(F.struct("rank", "sentence_no", "line_hash")).alias("best"))
    same = F.filter("best", lambda x: (x["sentence_no"] == F.col("sentence_no")) & (x["line_hash"] == F.col("line_hash")))
    found = sentences.join(chosen, "id").withColumn("same", same).where(F.size("same") > 0)
    return found.select("id", F.col("same")[0]["rank"].alias("rank"), "sentence_no", "line")
