"""Stored tables: the working set (``sample_page``) and quarantine tables.

A table target is either a folder (Parquet) or a JDBC connection. In a folder,
replacing a table writes a new version beside the old ones, and readers take the
newest finished one: a stopped write changes nothing, and results that were read
from an older version stay readable. Old versions are for the owner to remove.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from topicloom.schemas import SAMPLE_PAGE_COLUMNS, conform
from topicloom.sources.fs import is_finished, list_subfolders


@dataclass(frozen=True)
class JdbcTable:
    """A table in a database reached through JDBC."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)


def replace_table(df: DataFrame, target: str | JdbcTable) -> None:
    """Replace every row of ``target`` with the rows of ``df``."""
    if isinstance(target, JdbcTable):
        writer = df.write.mode("overwrite").format("jdbc")
        writer = writer.option("url", target.url).option("dbtable", target.table)
        for key, value in target.properties.items():
            writer = writer.option(key, value)
        writer.save()
    else:
        df.write.parquet(f"{target.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def current_version(spark: SparkSession, target: str) -> str:
    """The newest finished version of the table in folder ``target``."""
    target = target.rstrip("/")
    finished = [v for v in list_subfolders(spark, target) if v.startswith("v") and is_finished(spark, f"{target}/{v}")]
    if not finished:
        raise FileNotFoundError(f"no finished table in {target}")
    return f"{target}/{max(finished)}"


def read_table(
    spark: SparkSession, target: str | JdbcTable, columns: list[tuple[str, str]]
) -> DataFrame:
    """Read ``target`` by column name and cast to ``columns``."""
    if isinstance(target, JdbcTable):
        reader = spark.read.format("jdbc").option("url", target.url)
        reader = reader.option("dbtable", target.table)
        for key, value in target.properties.items():
            reader = reader.option(key, value)
        raw = reader.load()
    else:
        raw = spark.read.parquet(current_version(spark, target))
    return conform(raw, columns)


def store_sample(sample: DataFrame, target: str | JdbcTable) -> None:
    """Replace the ``sample_page`` table with the working set."""
    replace_table(conform(sample, SAMPLE_PAGE_COLUMNS), target)


def load_sample(spark: SparkSession, target: str | JdbcTable) -> DataFrame:
    """Read the stored working set with the ``sample_page`` types."""
    return read_table(spark, target, SAMPLE_PAGE_COLUMNS)
