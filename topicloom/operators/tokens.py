"""Tokenising text against a lexicon, and the content-word filter.

A token is a lower-cased maximal run of Unicode letters. The lexicon maps a
surface form to its lemma and part-of-speech tag; an unlisted token is its own
lemma and counts as a noun. Content words are nouns and proper nouns whose
surface is longer than one code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.text import letter_runs
from topicloom.operators.joins import lookup_join
from topicloom.operators.partitions import partition_by_id
from topicloom.schemas import CONTENT_TAGS

# Lexicon sizes up to this many rows are broadcast to every task.
LEXICON_BROADCAST_ROWS = 2_000_000


def prepare_lexicon(lexicon: DataFrame) -> DataFrame:
    """The lexicon rows a token can match.

    Tokens are letter runs, so surfaces holding anything else (a trailing
    space, a digit) can never match and are left out of the join.
    """
    return lexicon.select(
        F.col("surface").cast("string").alias("surface"),
        F.col("lemma").cast("string").alias("lex_lemma"),
        F.col("pos").cast("string").alias("lex_pos"),
    ).where(F.col("surface").rlike(r"^\p{L}+$"))


def explode_tokens(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """One row per letter-run token of ``text_col``: ``keep + (token_no, surface)``."""
    return df.select(
        *keep, F.posexplode(letter_runs(F.col(text_col))).alias("token_no", "surface")
    )


def tag_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``lemma`` and ``pos`` to token rows from the lexicon."""
    joined = lookup_join(
        tokens,
        prepare_lexicon(lexicon),
        "surface",
        how="left",
        max_broadcast_rows=LEXICON_BROADCAST_ROWS,
    )
    return joined.withColumn("lemma", F.coalesce("lex_lemma", "surface")).withColumn(
        "pos", F.coalesce("lex_pos", F.lit("Noun"))
    ).drop("lex_lemma", "lex_pos")


def tokenize(pages: DataFrame, lexicon: DataFrame, id_col: str = "id", text_col: str = "body") -> DataFrame:
    """``(id, token_no, surface, lemma, pos)`` for every token of every body."""
    tokens = explode_tokens(pages, text_col, [F.col(id_col).alias("id")])
    return tag_tokens(tokens, lexicon).select("id", "token_no", "surface", "lemma", "pos")


def content_word_condition() -> F.Column:
    return F.col("pos").isin(*CONTENT_TAGS) & (F.length("surface") > 1)


def filter_content_words(tokens: DataFrame) -> DataFrame:
    """Keep nouns and proper nouns whose surface is longer than one code point."""
    return tokens.where(content_word_condition())


def doc_words(
    pages: DataFrame,
    lexicon: DataFrame,
    id_col: str = "id",
    text_col: str = "body",
    co_partition: bool = False,
) -> DataFrame:
    """``(id, token_no, word)``: each article's content words in text order.

    ``word`` is the lemma; repeats each get a row. With ``co_partition`` the
    narrow ``(id, body)`` projection is hash-partitioned by id first, so a
    later grouping by id (term frequency, document vectors) needs no second
    shuffle: the bodies move once instead of the far more numerous tokens.
    """
    base = pages.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    base = base.where(F.col("body").isNotNull())
    if co_partition:
        base = partition_by_id(base)
    tagged = tokenize(base, lexicon)
    return filter_content_words(tagged).select("id", "token_no", F.col("lemma").alias("word"))
