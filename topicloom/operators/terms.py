"""Word statistics over content words: term frequency, postings, top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.operators.joins import lookup_join


def term_frequency(words: DataFrame) -> DataFrame:
    """``(id, word, occurrences, tf)`` from ``(id, token_no, word)`` rows.

    ``tf`` is the word's share of the article's content-word occurrences, so
    it sums to 1 per article. Counting is partially aggregated map-side; when
    ``words`` is already partitioned by id the per-article total reuses that
    partitioning and adds no shuffle.
    """
    counts = words.groupBy("id", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    total = F.sum("occurrences").over(Window.partitionBy("id"))
    return counts.select(
        "id",
        "word",
        "occurrences",
        (F.col("occurrences") / total).cast("double").alias("tf"),
    )


def lookup_term(tf: DataFrame, word: str) -> DataFrame:
    """The term-frequency rows of one exact word."""
    return tf.where(F.col("word") == F.lit(word))


def most_widespread_word(tf: DataFrame) -> DataFrame:
    """One row: the word with the most term-frequency rows (ties: smallest)."""
    return (
        tf.groupBy("word")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("word").asc())
        .limit(1)
        .select("word")
    )


def word_postings(words: DataFrame) -> DataFrame:
    """``(word, ids, occurrences)``: every article id of every occurrence.

    Repeats inside an article are first folded to ``(word, id, n)`` map-side,
    so the shuffle carries distinct pairs, not occurrences; the sorted list is
    expanded back to one entry per occurrence at the end. A word's list is a
    single row by definition, so a very common word makes a long row;
    ``word_posting_counts`` gives the same information as bounded rows.
    """
    pairs = word_posting_counts(words)
    return pairs.groupBy("word").agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("id", "n"))),
                lambda p: F.array_repeat(p["id"], p["n"].cast("int")),
            )
        ).alias("ids"),
        F.sum("n").cast("bigint").alias("occurrences"),
    )


def word_posting_counts(words: DataFrame) -> DataFrame:
    """``(word, id, n)``: occurrences of each word in each article."""
    return words.groupBy("word", "id").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_words(words: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the number of distinct words."""
    return words.agg(F.approx_count_distinct("word", rsd=rsd).cast("double").alias("distinct_words"))


def top_words(words: DataFrame, k: int = 100) -> DataFrame:
    """``(word, occurrences)`` for the ``k`` most frequent words.

    Counting is exact and map-side combined, so a hot word costs one partial
    row per task; the top ``k`` are taken without a full sort. Ties at the
    cut go to the smaller word.
    """
    counts = words.groupBy("word").agg(F.count(F.lit(1)).cast("double").alias("occurrences"))
    return counts.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(k)


def keywords(tf: DataFrame, k: int = 10) -> DataFrame:
    """``(id, rank, word, score)``: the ``k`` words that best set each article apart.

    ``score`` is ``tf * ln(articles / articles with the word)``, where only articles
    with a content word count. Scores are compared to 9 decimals, ties go to the
    smaller word. ``tf`` is read three times, so pass a stored one.
    """
    articles = tf.select("id").distinct().count()
    spread = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    scored = lookup_join(tf, spread, "word").withColumn("score", F.col("tf") * F.log(F.lit(articles) / F.col("df")))
    order = Window.partitionBy("id").orderBy(F.round("score", 9).desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("id", F.col("rank").cast("int").alias("rank"), "word", "score")
