"""The crawled article (page) table: scan, projection and schema checks."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.selection import global_rank
from topicloom.schemas import PAGE_COLUMNS, PROJECTED_PAGE_COLUMNS, conform


def read_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an article table by column name with the declared page types.

    Ids are 64-bit; values, nulls, case, white space and Unicode form are
    kept as stored. Only the columns later selected are read from storage.
    """
    return conform(spark.read.format(fmt).load(path), PAGE_COLUMNS)


def id_ranges(pages: DataFrame, parts: int, id_col: str = "id") -> list[tuple[int, int, int]]:
    """``(range_no, first_id, last_id)`` of at most ``parts`` id ranges with equally many rows.

    The row at position ``p`` of ``n`` in id order belongs to range ``parts * p / n``,
    rounded down. Only ids are read, and ranked without gathering them in one task.
    """
    ranked = global_rank(pages.select(F.col(id_col).cast("bigint").alias("id")).where(F.col("id").isNotNull()), ["id"])
    rows = ranked.count()
    number = F.expr(f"{parts}L * (rank - 1) div {max(rows, 1)}L")
    bounds = ranked.groupBy(number.cast("int").alias("range_no")).agg(F.min("id"), F.max("id")).collect()
    return sorted(tuple(row) for row in bounds)


def range_conditions(ranges: list[tuple[int, int, int]], id_col: str = "id") -> list[str]:
    """One SQL condition per range; every row meets exactly one of them.

    Each range begins after the last id of the one before it. The first one also has the
    rows without an id, and ids outside of all ranges (rows that came later) are at the ends.
    """
    ends = [last for _, _, last in ranges]
    if len(ends) < 2:
        return ["1 = 1"]
    middle = [f"{id_col} > {a} AND {id_col} <= {b}" for a, b in zip(ends, ends[1:-1])]
    return [f"{id_col} <= {ends[0]} OR {id_col} IS NULL", *middle, f"{id_col} > {ends[-2]}"]


def read_in_ranges(read: Callable[[str], DataFrame], ranges: list[tuple[int, int, int]]) -> DataFrame:
    """All rows with their ``range_no``: ``read`` is called with each range's condition, and all are read at once."""
    conditions = range_conditions(ranges)
    numbers = [number for number, _, _ in ranges] or [0]
    parts = [read(condition).withColumn("range_no", F.lit(number)) for number, condition in zip(numbers, conditions)]
    return reduce(DataFrame.unionByName, parts)


def read_pages_jdbc(
    spark: SparkSession, url: str, table: str = "page", properties: dict[str, str] | None = None, id_col: str = "id", parts: int = 16
) -> DataFrame:
    """Read the page table from a database, in ``parts`` queries at a time.

    The table's own ids are read first and cut into ranges of equal row count, so no
    bounds need to be given and uneven ids don't leave one query with most rows. Filters
    and column selection are pushed into each query.
    """
    options = properties or {}
    ids = spark.read.jdbc(url, f"(SELECT {id_col} FROM {table}) ids", properties=options)
    conditions = range_conditions(id_ranges(ids, parts, id_col), id_col)
    return conform(spark.read.jdbc(url, table, predicates=conditions, properties=options), PAGE_COLUMNS)


def project_pages(pages: DataFrame) -> DataFrame:
    """Keep the five columns the jobs use: id, url, date, title, body."""
    return pages.select(*PROJECTED_PAGE_COLUMNS)


def filter_ids_below(pages: DataFrame, bound: int) -> DataFrame:
    """Articles whose id is below ``bound``; pushed down to the scan."""
    return pages.where(F.col("id") < F.lit(bound))


def null_columns(columns: list[str]) -> F.Column:
    """Names of the null columns of a row, in the given order."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return F.filter(flags, lambda name: name.isNotNull())


def check_page_schema(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those complete under the page schema and violations.

    The page schema declares every column non-null. Returns ``(complete,
    violations)``; ``violations`` keeps each offending row whole and adds
    ``null_columns``, the names of its null columns in schema order. Empty
    strings and white space are values, not nulls.
    """
    names = [name for name, _ in PAGE_COLUMNS]
    checked = pages.withColumn("null_columns", null_columns(names))
    complete = checked.where(F.size("null_columns") == 0).drop("null_columns")
    violations = checked.where(F.size("null_columns") > 0)
    return complete, violations
