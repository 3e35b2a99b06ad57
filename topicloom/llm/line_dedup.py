"""Removing lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.storage import stored, with_lookup

#: A line on more than this part of a site's pages is boilerplate.
MAX_RATIO = 0.05
#: A line counts as repeated from its second page on, however small the site is.
MIN_PAGES = 2


def _line_key(line: Column) -> Column:
    """128 bits for a line: two hashes of its trimmed text, the second from another seed."""
    text = F.trim(line)
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def boilerplate_lines(docs: DataFrame, site: str, max_ratio: float, min_pages: int) -> DataFrame:
    """``(site, lines)``: keys of the lines on more than ``max_ratio`` of the site's pages.

    Pages with the same text count once, so copies of a page don't make its lines
    boilerplate. A site has at most (lines per page / ``max_ratio``) such lines.
    """
    pages = docs.where(F.col(site).isNotNull() & F.col("text").isNotNull()).select(
        F.col(site).alias("site"), F.xxhash64("text").alias("page"), F.split("text", "\n").alias("lines")
    )
    totals = pages.groupBy("site").agg(F.count_distinct("page").alias("pages"))
    lines = pages.select("site", "page", F.explode("lines").alias("line")).where(F.trim("line") != "")
    counts = lines.select("site", "page", _line_key(F.col("line")).alias("key")).groupBy("site", "key").agg(
        F.count_distinct("page").alias("on_pages")
    )
    common = counts.where(F.col("on_pages") >= min_pages).join(totals, "site")
    return common.where(F.col("on_pages") > max_ratio * F.col("pages")).groupBy("site").agg(
        F.collect_list("key").alias("boilerplate")
    )


def remove_boilerplate(
    docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``docs`` with every boilerplate line of its site left out of ``text``.

    Adds ``lines_removed``. All other columns and rows stay as they are, whatever
    their names. A null text stays null; a document without a site, blank lines and
    empty texts stay whole; repeated rows are treated alike. A page that has nothing but
    such lines keeps its row, with an empty text.
    """
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    common = stored(boilerplate_lines(docs, site, max_ratio, min_pages), "boilerplate")
    keyed = inner.withColumn("site", F.col("row")[site])
    joined = with_lookup(keyed, common, ["site"])
    lines = F.split(F.col("row.text"), "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("boilerplate"), _line_key(line)))
    marked = F.col("boilerplate").isNotNull() & F.col("row.text").isNotNull()
    cleaned = joined.select(
        "row",
        F.when(marked, F.array_join(kept, "\n")).otherwise(F.col("row.text")).alias("text"),
        F.when(marked, F.size(lines) - F.size(kept)).otherwise(0).alias("removed"),
    )
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "lines_removed"]
    return cleaned.select(*columns, F.col("removed").cast("int").alias("lines_removed"))
