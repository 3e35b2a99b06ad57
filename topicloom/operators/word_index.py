"""A stored inverted index: which articles hold a word, and how often.

The index is a folder of Parquet tables. ``postings`` has one row per word and article,
sorted by word, so that a word's rows lie together in few row groups; value ranges and
Bloom filters let a reader skip the others. A very common word spans many row groups
and tasks, and its list is never held as a whole. ``words`` has each word's number of
articles and ``totals`` those of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.operators.selection import global_rank
from topicloom.sources.fs import is_finished

#: Bytes of a row group of the postings.
ROW_GROUP = 4 << 20
#: How fast repeats of a word stop to count, and how much long articles are held back.
SATURATION, LENGTH_PART = 1.2, 0.75


def write_index(words: DataFrame, path: str) -> None:
    """Index content words (``id, word``, one row per occurrence) in the new folder ``path``.

    The totals are written last, so an index that was stopped part-way isn't finished.
    """
    spark = words.sparkSession
    counts = words.groupBy("id", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    length = F.sum("occurrences").over(Window.partitionBy("id"))
    postings = counts.select("word", "id", "occurrences", length.alias("length"))
    writer = postings.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write
    writer.option("parquet.bloom.filter.enabled#word", "true").option("parquet.block.size", str(ROW_GROUP)).parquet(f"{path}/postings")
    stored = spark.read.parquet(f"{path}/postings")
    stored.groupBy("word").agg(F.count(F.lit(1)).alias("articles")).repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{path}/words")
    stored.agg(F.count_distinct("id").alias("articles"), F.sum("occurrences").alias("occurrences")).coalesce(1).write.parquet(f"{path}/totals")


def has_index(spark: SparkSession, path: str) -> bool:
    return is_finished(spark, f"{path}/totals")


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """``(id, word, occurrences, tf)`` of one word, read from the row groups that may hold it."""
    rows = spark.read.parquet(f"{path}/postings").where(F.col("word") == word)
    return rows.select("id", "word", "occurrences", (F.col("occurrences") / F.col("length")).alias("tf"))


def most_widespread(spark: SparkSession, path: str, k: int, most: float = 1.0) -> list[str]:
    """The ``k`` words in the most articles (ties: smallest), of those in at most the part ``most`` of all."""
    articles = spark.read.parquet(f"{path}/totals").first()["articles"]
    words = spark.read.parquet(f"{path}/words").where(F.col("articles") <= most * articles)
    return [row["word"] for row in words.orderBy(F.desc("articles"), "word").limit(k).collect()]


def search(spark: SparkSession, path: str, words: list[str]) -> DataFrame:
    """``(id, rank, score)`` of every article that holds one of ``words``, best first (BM25).

    Scores are compared to 9 decimals, ties go to the lower id. Words that no article
    holds add nothing. Only the index is read.
    """
    totals = spark.read.parquet(f"{path}/totals").first()
    wanted = F.col("word").isin(sorted(set(words)))
    spread = spark.read.parquet(f"{path}/words").where(wanted)
    rarity = F.log(1 + (totals["articles"] - F.col("articles") + 0.5) / (F.col("articles") + 0.5))
    weights = spread.select("word", rarity.alias("weight"))
    mean = totals["occurrences"] / totals["articles"] if totals["articles"] else 1.0
    held_back = SATURATION * (1 - LENGTH_PART + LENGTH_PART * F.col("length") / mean)
    score = F.col("weight") * (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + held_back)
    # One row per word asked for, so it can be sent to every task.
    found = spark.read.parquet(f"{path}/postings").where(wanted).join(F.broadcast(weights), "word")
    scored = found.groupBy("id").agg(F.sum(score).alias("score")).withColumn("order", -F.round("score", 9))
    return global_rank(scored, ["order", "id"]).select("id", F.col("rank").cast("int").alias("rank"), "score")
