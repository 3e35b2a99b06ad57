"""Streaming jobs: keep per-article results current as articles arrive.

Each job reads ``source`` (a folder articles are appended to, or one file)
as a stream, processes every micro-batch with the same operators as the
batch jobs, stores the batch's rows exactly once, and returns everything
stored so far. Because each article's rows depend only on that article,
arrival order, batch sizes, late rows and repeated crawls leave the final
result equal to the batch job over the whole table.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators import sentences as sent
from topicloom.operators import terms, tokens, training
from topicloom.operators import vectors as vec
from topicloom.operators.assign import assign_centres
from topicloom.plans.workspace import fingerprint
from topicloom.session import work_root
from topicloom.sources import fs
from topicloom.streaming.batches import BatchSink, read_article_stream, run_per_batch

MODEL_DIM = 200


def stream_folder(spark: SparkSession, source: str, name: str, *inputs: DataFrame) -> str:
    """Where a stream keeps its state: a folder per source, job and contents of its lexicon and model."""
    key = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    known = f"-{fingerprint(*inputs)}" if inputs else ""
    return posixpath.join(work_root(spark), "topicloom", "streams", f"{name}-{key}{known}")


def stream_rows(
    spark: SparkSession,
    source: str,
    name: str,
    schema: str,
    transform: Callable[[DataFrame], DataFrame],
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    inputs: tuple[DataFrame, ...] = (),
) -> DataFrame:
    """Store ``transform`` of every arriving batch once; returns all rows stored so far.

    ``inputs`` are the other tables it uses: with other contents the stream starts anew.
    """
    base = state_dir or stream_folder(spark, source, name, *inputs)
    sink = BatchSink(spark, posixpath.join(base, "out"), schema)
    stream = read_article_stream(spark, source, max_files_per_trigger)
    query = run_per_batch(stream, transform, sink, posixpath.join(base, "checkpoint"))
    query.awaitTermination()
    return sink.read()


def stream_sentences(spark, source, lexicon=None, state_dir=None, max_files_per_trigger=None):
    """Sentences of arriving articles: ``(id, sentence_no, line)``."""
    return stream_rows(spark, source, "sentences", "id bigint, sentence_no int, line string",
                lambda b: sent.split_sentences(b.select("id", "body")), state_dir, max_files_per_trigger)


def stream_term_frequency(spark, source, lexicon, state_dir=None, max_files_per_trigger=None):
    """Term frequencies of arriving articles: ``(id, word, occurrences, tf)``."""

    def transform(batch: DataFrame) -> DataFrame:
        return terms.term_frequency(tokens.doc_words(batch, lexicon, co_partition=True))

    return stream_rows(spark, source, "term_frequency", "id bigint, word string, occurrences bigint, tf double",
                transform, state_dir, max_files_per_trigger, (lexicon,))


def stream_training_corpus(spark, source, lexicon, state_dir=None, max_files_per_trigger=None):
    """Word2vec training rows of arriving articles: ``(id, sentence_no, words)``."""
    return stream_rows(spark, source, "training_corpus", "id bigint, sentence_no int, words array<string>",
                lambda b: training.training_corpus(b, lexicon), state_dir, max_files_per_trigger, (lexicon,))


def stream_doc_vectors(spark, source, lexicon, model, dim=MODEL_DIM, state_dir=None, max_files_per_trigger=None):
    """Document vectors of arriving articles from a fixed model: ``(id, vector)``."""

    def transform(batch: DataFrame) -> DataFrame:
        return vec.doc_vectors(tokens.doc_words(batch, lexicon, co_partition=True), model, dim)

    return stream_rows(spark, source, "doc_vectors", "id bigint, vector array<double>",
                transform, state_dir, max_files_per_trigger, (lexicon, model))


def stream_stage_counts(spark, source, lexicon, model, dim=MODEL_DIM, state_dir=None, max_files_per_trigger=None):
    """One row: articles read so far and how many of them got a vector.

    Each batch stores its own two counts; the running totals are their sums.
    """

    def transform(batch: DataFrame) -> DataFrame:
        docs = vec.doc_vectors(tokens.doc_words(batch, lexicon, co_partition=True), model, dim)
        stages = batch.select(F.lit(1).alias("a"), F.lit(0).alias("v")).unionByName(
            docs.select(F.lit(0).alias("a"), F.lit(1).alias("v"))
        )
        return stages.agg(F.sum("a").cast("bigint").alias("articles"),
                          F.sum("v").cast("bigint").alias("vectorised_articles"))

    per_batch = stream_rows(spark, source, "stage_counts", "articles bigint, vectorised_articles bigint",
                     transform, state_dir, max_files_per_trigger, (lexicon, model))
    return per_batch.agg(
        F.coalesce(F.sum("articles"), F.lit(0)).cast("bigint").alias("articles"),
        F.coalesce(F.sum("vectorised_articles"), F.lit(0)).cast("bigint").alias("vectorised_articles"),
    )


def stored_once(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Rows stored once below ``folder``; ``make`` runs only if none are stored.

    Each attempt writes a new ``attempt=<id>`` folder; the first committed one
    (with ``_SUCCESS``) is used, so a start stopped while storing them simply
    stores them again.
    """
    for name in fs.list_subfolders(spark, folder):
        path = posixpath.join(folder, name)
        if name.startswith("attempt=") and fs.is_finished(spark, path):
            return spark.read.parquet(path)
    attempt = posixpath.join(folder, f"attempt={uuid.uuid4().hex}")
    make().write.mode("errorifexists").parquet(attempt)
    return spark.read.parquet(attempt)


def stream_assign_centers(
    spark, source, lexicon, model, centres: Callable[[], DataFrame], dim=MODEL_DIM,
    state_dir=None, max_files_per_trigger=None,
):
    """``(id, center, distance)`` of arriving articles against fixed centres.

    ``centres`` builds ``(id, vector)`` rows; they are stored with the
    stream's state on its first start, so a restarted stream keeps the
    same centres.
    """
    base = state_dir or stream_folder(spark, source, "assign_centers", lexicon, model)
    rows = stored_once(spark, posixpath.join(base, "centres"), centres).collect()
    rows.sort(key=lambda r: r["id"])
    c_ids = np.array([r["id"] for r in rows], dtype=np.int64)
    c_vecs = np.array([r["vector"] for r in rows], dtype=np.float64).reshape(len(rows), dim)

    def transform(batch: DataFrame) -> DataFrame:
        docs = vec.doc_vectors(tokens.doc_words(batch, lexicon, co_partition=True), model, dim)
        return assign_centres(docs, c_ids, c_vecs, dim, keep_vector=False)

    return stream_rows(spark, source, "assign_centers", "id bigint, center bigint, distance double",
                transform, base, max_files_per_trigger)
