"""One current row per page address, kept up to date as crawls arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATEST_COLUMNS = ["id", "urlhash", "date", "title", "body", "paragraph"]
#: Stored with each page: its latest crawl's row, its first id, its number of crawls,
#: and the number of the crawl that changed it last.
CURRENT_PAGE_COLUMNS = [
    ("url", "string"), ("id", "bigint"), ("urlhash", "string"), ("date", "bigint"), ("title", "string"), ("body", "string"),
    ("paragraph", "string"), ("first_id", "bigint"), ("crawls", "bigint"), ("last_crawl", "int"),
]


def fold_crawl(pages: DataFrame, crawl: int) -> DataFrame:
    """The pages of one crawl: per ``url`` the row with the largest id, unchanged.

    Rows that share url and id count as crawls of their own; the largest by content is
    kept. Each task folds its rows first, so an address with very many rows does no harm.
    """
    folded = pages.groupBy("url").agg(
        F.max(F.struct(*LATEST_COLUMNS)).alias("latest"), F.min("id").alias("first_id"), F.count(F.lit(1)).alias("crawls")
    )
    return folded.select("url", "latest.*", "first_id", "crawls", F.lit(crawl).alias("last_crawl"))


def merge_crawl(current: DataFrame, pages: DataFrame, crawl: int) -> DataFrame:
    """``current`` with the rows of ``pages``, which were crawled later, as crawl number ``crawl``.

    Crawls are merged in ascending order. A page that already had this crawl or a later
    one stays as it is, so merging a crawl again changes nothing.
    """
    old, new = current.alias("old"), fold_crawl(pages, crawl).alias("new")
    joined = old.join(new, F.col("old.url").eqNullSafe(F.col("new.url")), "full")
    arrived = F.col("new.crawls").isNotNull() & (F.coalesce("old.last_crawl", F.lit(-1)) < crawl)

    def newest(name: str):
        return F.when(arrived, F.col(f"new.{name}")).otherwise(F.col(f"old.{name}")).alias(name)

    known = F.col("old.crawls").isNotNull()
    return joined.select(
        newest("url"),
        *map(newest, LATEST_COLUMNS),
        F.when(known, F.col("old.first_id")).otherwise(F.col("new.first_id")).alias("first_id"),
        (F.coalesce("old.crawls", F.lit(0)) + F.when(arrived, F.col("new.crawls")).otherwise(0)).alias("crawls"),
        newest("last_crawl"),
    )
