"""Words whose use rises from one publication week to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEK_MS = 7 * 24 * 3600 * 1000
#: Monday, 5 January 1970, 00:00 UTC.
FIRST_MONDAY_MS = 4 * 24 * 3600 * 1000


def week_start(date: Column) -> Column:
    """The Monday, 00:00 UTC, of the week that holds ``date`` (all in epoch milliseconds)."""
    return date - F.pmod(date - FIRST_MONDAY_MS, F.lit(WEEK_MS))


def _with_earlier(counts: DataFrame, keys: list[str], weeks: int) -> DataFrame:
    """``(week_start, *keys, n, earlier)``: ``earlier`` sums ``n`` over the ``weeks`` before.

    Each count is also dealt to the weeks that follow it, so one grouping does it all.
    """
    dealt = counts.select("week_start", *keys, "n", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("lag"))
    return dealt.groupBy((F.col("week_start") + F.col("lag") * F.lit(WEEK_MS).cast("bigint")).alias("week_start"), *keys).agg(
        F.sum(F.when(F.col("lag") == 0, F.col("n")).otherwise(0)).alias("n"),
        F.sum(F.when(F.col("lag") > 0, F.col("n")).otherwise(0)).alias("earlier"),
    )


def trending_words(article_words: DataFrame, k: int = 10, weeks: int = 4) -> DataFrame:
    """``(week_start, rank, word, share, earlier_share)``: the ``k`` words that rise most per week.

    ``article_words`` has a row ``(week_start, words)`` for each article, with its distinct
    words. ``share`` is the part of the week's articles that hold the word, and
    ``earlier_share`` the same over the ``weeks`` before. A week without articles in that
    period has no rows. Rises are compared to 9 decimals, ties go to the smaller word.
    """
    by_word = article_words.select("week_start", F.explode("words").alias("word")).groupBy("week_start", "word")
    counts = _with_earlier(by_word.agg(F.count(F.lit(1)).alias("n")), ["word"], weeks)
    by_week = article_words.groupBy("week_start").agg(F.count(F.lit(1)).alias("n"))
    totals = _with_earlier(by_week, [], weeks).where("n > 0 AND earlier > 0")
    totals = totals.select("week_start", F.col("n").alias("articles"), F.col("earlier").alias("earlier_articles"))
    shares = counts.where("n > 0").join(totals, "week_start").select(
        "week_start", "word", (F.col("n") / F.col("articles")).alias("share"), (F.col("earlier") / F.col("earlier_articles")).alias("earlier_share")
    )
    rising = shares.withColumn("rise", F.round(F.col("share") - F.col("earlier_share"), 9)).where("rise > 0")
    order = Window.partitionBy("week_start").orderBy(F.col("rise").desc(), "word")
    ranked = rising.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("week_start", F.col("rank").cast("int").alias("rank"), "word", "share", "earlier_share")
