"""Streaming jobs over the article table of a tables folder.

The article table (or a folder receiving appended article files) is the
stream source; lexicon, word model and centres are fixed when the stream
starts. Each call processes what has arrived and returns all rows so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.plans.cluster_jobs import final_centres
from topicloom.plans.workspace import lexicon, stored_model, table_path
from topicloom.streaming import jobs as sj


def _source(tables_dir: str) -> str:
    return table_path(tables_dir, "articles")


def stream_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of arriving articles."""
    return sj.stream_sentences(spark, _source(tables_dir))


def stream_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term frequencies of arriving articles."""
    return sj.stream_term_frequency(spark, _source(tables_dir), lexicon(spark, tables_dir))


def stream_training_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows of arriving articles."""
    return sj.stream_training_corpus(spark, _source(tables_dir), lexicon(spark, tables_dir))


def stream_doc_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document vectors of arriving articles from the stored word model."""
    return sj.stream_doc_vectors(
        spark, _source(tables_dir), lexicon(spark, tables_dir), stored_model(spark, tables_dir)
    )


def stream_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of articles read and articles with a document vector."""
    return sj.stream_stage_counts(
        spark, _source(tables_dir), lexicon(spark, tables_dir), stored_model(spark, tables_dir)
    )


def stream_assign_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving articles against the final centres of the working-set clustering."""
    return sj.stream_assign_centers(
        spark,
        _source(tables_dir),
        lexicon(spark, tables_dir),
        stored_model(spark, tables_dir),
        centres=lambda: final_centres(spark, tables_dir),
    )
