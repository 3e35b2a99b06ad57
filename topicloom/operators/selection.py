"""Choosing and renumbering the working set of articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.schemas import PROJECTED_PAGE_COLUMNS
from topicloom.session import work_root

DEFAULT_SAMPLE_SIZE = 5000


def earliest(pages: DataFrame, n: int = DEFAULT_SAMPLE_SIZE) -> DataFrame:
    """The ``n`` earliest rows by ``date``, ties broken by the smaller id.

    The last ``(date, id)`` to keep is found first, from these two columns alone.
    It then filters the scan, so no task sees more whole rows than are kept
    (and those that repeat the last one).
    """
    order = [F.col("date").asc(), F.col("id").asc()]
    keys = pages.select("date", "id").orderBy(*order).limit(n)
    last = keys.agg(F.max(F.struct("date", "id")).alias("last")).first()["last"]
    if last is None:
        return pages.limit(0)
    early = F.col("date").isNull()
    if last["date"] is not None:
        early = early | (F.col("date") <= last["date"])
    kinds = pages.schema
    bound = F.struct(
        F.lit(last["date"]).cast(kinds["date"].dataType).alias("date"), F.lit(last["id"]).cast(kinds["id"].dataType).alias("id")
    )
    return pages.where(early & (F.struct("date", "id") <= bound)).orderBy(*order).limit(n)


def rank_by_date(pages: DataFrame) -> DataFrame:
    """``(id, rank)``: 1-based position of every article by date, then id.

    The ranking is distributed: rows are range-partitioned on ``(date, id)``,
    numbered inside each sorted partition, and shifted by the sizes of the
    earlier partitions, so no single task sees every row.
    """
    keyed = pages.select("id", "date")
    return global_rank(keyed, ["date", "id"]).select("id", "rank")


def number_in_ranges(df: DataFrame, order: list[str]) -> DataFrame:
    """Range-partition and sort ``df``; add each row's partition and place in it."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33))
    )


def global_rank(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``: the 1-based position of each row in ``order`` (a total order).

    Rows are range-partitioned and sorted inside each partition; the sizes of
    the earlier partitions (one small row per partition) give a partition's
    offset. The partitioning is checkpointed, because Spark samples the rows to
    choose the ranges: rows and sizes must come from one and the same choice.
    Pass only the columns that the order needs.
    """
    work_root(df.sparkSession)
    ranged = number_in_ranges(df, order).checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return ranged.join(F.broadcast(offsets), "_part").withColumn(
        "rank", (F.col("_local") + F.col("_offset") + 1).cast("bigint")
    ).drop("_part", "_local", "_offset")


def renumber_earliest(pages: DataFrame, n: int = DEFAULT_SAMPLE_SIZE) -> DataFrame:
    """The working set: the ``n`` earliest articles numbered 1..N.

    ``id`` becomes the new number and ``source_id`` keeps the crawl id. The
    top-k runs first, so numbering touches at most ``n`` rows.
    """
    chosen = earliest(pages.select(*PROJECTED_PAGE_COLUMNS), n)
    numbered = chosen.withColumn(
        "_rank", F.row_number().over(Window.orderBy(F.col("date").asc(), F.col("id").asc()))
    )
    return numbered.select(
        F.col("_rank").cast("bigint").alias("id"),
        F.col("id").alias("source_id"),
        "url",
        "date",
        "title",
        "body",
    )


def with_sample_type(df: DataFrame, type_value: int = 0) -> DataFrame:
    """Add the ``type`` column of the sample_page shape (0 for every row)."""
    return df.withColumn("type", F.lit(type_value).cast("int"))
