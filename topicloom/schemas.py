"""Declared table layouts.

The crawler's ``page`` table and the clustering working set (``sample_page``)
have fixed columns. Tables are always read by column name and cast to these
types, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# page: the crawled article table; every column is declared non-null.
PAGE_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("url", "string"),
    ("urlhash", "string"),
    ("date", "bigint"),
    ("title", "string"),
    ("body", "string"),
    ("paragraph", "string"),
]

# The five page columns the jobs use.
PROJECTED_PAGE_COLUMNS = ["id", "url", "date", "title", "body"]

# sample_page: the stored working set; source_id keeps the crawl id.
SAMPLE_PAGE_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("source_id", "bigint"),
    ("url", "string"),
    ("date", "bigint"),
    ("title", "string"),
    ("body", "string"),
    ("type", "int"),
]

LEXICON_COLUMNS: list[tuple[str, str]] = [
    ("surface", "string"),
    ("lemma", "string"),
    ("pos", "string"),
]

# Stored word model, one JSON object or row per word.
MODEL_DDL = "word string, vector struct<type: bigint, values: array<double>>"

# Tags whose tokens count as content words.
CONTENT_TAGS = ("Noun", "ProperNoun")


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` by name and cast each to its declared type."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns)
