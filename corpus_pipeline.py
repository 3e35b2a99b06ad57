"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the stage before it kept. Toxic documents go; then
lines that a site repeats on many pages; then all but one document of each group of
near duplicates. What stays is repeated until the quality classes have their parts
of the tokens, and packed into sequences of 1,024 tokens.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from topicloom.llm import jobs
from topicloom.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, doesn't reject."""
    return jobs.without_toxic(docs, jobs.table(spark, tables_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without their source's boilerplate lines; ``n_chars`` follows the text."""
    return jobs.without_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return jobs.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, as often as the mix of quality classes asks for."""
    return jobs.repeated_for_mix(docs, jobs.table(spark, tables_dir, "labels"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in the training sequences."""
    return jobs.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing the result of each."""
    docs = spark.read.parquet(posixpath.join(tables_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
