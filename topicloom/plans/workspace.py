"""Where jobs keep what they store, and how inputs are recognised.

Stored outputs live below ``<spark.checkpoint.dir>/topicloom/<key>/`` where
``key`` identifies the tables folder, so runs over different inputs never
share state. Content fingerprints additionally key state that may only be
reused for identical input (a trained model, a resumable clustering run).
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.schemas import LEXICON_COLUMNS, conform
from topicloom.session import work_root
from topicloom.sources.models import read_stored_model
from topicloom.sources.pages import read_pages

MODEL_DIM = 200


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article table with the declared page types."""
    return read_pages(spark, table_path(tables_dir, "articles"))


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(tables_dir, "lexicon")), LEXICON_COLUMNS)


def stored_model(spark: SparkSession, tables_dir: str, dim: int = MODEL_DIM) -> DataFrame:
    """The stored word model, unwrapped; vectors not ``dim`` long are rejected."""
    return read_stored_model(spark, table_path(tables_dir, "word_vectors"), dim)


def folder(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder below the shared work root for outputs derived from ``tables_dir``."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return posixpath.join(work_root(spark), "topicloom", key, *parts)


def fingerprint(*frames: DataFrame) -> str:
    """A content fingerprint: row count and two order-free hash sums per frame."""
    parts = []
    for df in frames:
        row = df.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.pmod(F.xxhash64(*df.columns), F.lit(2147483647))).alias("a"),
            F.sum(F.pmod(F.hash(*df.columns), F.lit(2147483647))).alias("b"),
        ).first()
        parts.append(f"{row['n']}:{row['a']}:{row['b']}")
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]
