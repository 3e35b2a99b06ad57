"""Jobs over article text: scans, sentences, tokens and word statistics.

Each function reads the tables of ``tables_dir`` and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators import sentences as sent
from topicloom.operators import terms, tokens, training, word_index
from topicloom.operators.partitions import partition_by_id
from topicloom.operators.selection import (
    DEFAULT_SAMPLE_SIZE,
    earliest,
    rank_by_date,
    with_sample_type,
)
from topicloom.plans.workspace import articles, folder, lexicon
from topicloom.session import work_root
from topicloom.sources.pages import check_page_schema, filter_ids_below, id_ranges, project_pages, read_in_ranges
from topicloom.sources.tables import current_version, replace_table

# Default id bound for selecting a slice of the crawl.
DEFAULT_ID_BOUND = 5_000_020_000


def page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored article rows, read by column name with the page types."""
    return articles(spark, tables_dir)


def page_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles projected onto id, url, date, title and body."""
    return project_pages(articles(spark, tables_dir))


def page_id_filter(spark: SparkSession, tables_dir: str, bound: int = DEFAULT_ID_BOUND) -> DataFrame:
    """Articles whose id is below ``bound`` (the filter reaches the scan)."""
    return filter_ids_below(articles(spark, tables_dir), bound)


def sample_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles in the sample_page shape, with ``type`` 0."""
    return with_sample_type(project_pages(articles(spark, tables_dir)))


def earliest_n(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SAMPLE_SIZE) -> DataFrame:
    """The ``n`` earliest articles by date, then id; all seven columns."""
    return earliest(articles(spark, tables_dir), n)


def renumber(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, rank)``: every article's 1-based position by date, then id."""
    return rank_by_date(articles(spark, tables_dir))


def page_schema_check(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """``(id, null_columns)`` for articles breaking the all-non-null page schema.

    The offending rows are written whole to the quarantine table, the complete
    ones to a table beside it (``<quarantine>_passed``) for later jobs to read.
    """
    complete, violations = check_page_schema(articles(spark, tables_dir))
    target = quarantine or folder(spark, tables_dir, "tables", "page_quarantine")
    replace_table(violations, target)
    replace_table(complete, f"{target}_passed")
    return spark.read.parquet(current_version(spark, target)).select("id", "null_columns")


def page_read_ranges(spark: SparkSession, tables_dir: str, parts: int = 16) -> DataFrame:
    """``(range_no, first_id, last_id, pages)``: the article table read in ``parts`` id ranges of equal row count.

    The ranges come from the ids themselves, so gaps and jumps don't matter. The table is
    then read by them, each in tasks of its own, and what was read is counted.
    """
    pages = articles(spark, tables_dir)
    read = read_in_ranges(lambda condition: pages.where(condition), id_ranges(pages, parts))
    return read.groupBy("range_no").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count(F.lit(1)).alias("pages"))


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, sentence_no, line)`` for every article body."""
    return sent.split_sentences(articles(spark, tables_dir).select("id", "body"))


def sentence_length_filter(spark: SparkSession, tables_dir: str, min_chars: int = 5) -> DataFrame:
    """Sentences of at least ``min_chars`` code points, untrimmed."""
    return sent.filter_sentence_length(split_sentences(spark, tables_dir), min_chars)


def article_sentence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, sentences)`` per article with a body."""
    return sent.count_sentences(articles(spark, tables_dir).select("id", "body"))


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, token_no, surface, lemma, pos)`` for every token of every body."""
    pages = articles(spark, tables_dir).select("id", "body")
    return tokens.tokenize(pages, lexicon(spark, tables_dir))


def noun_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The content-word tokens: nouns and proper nouns over one code point."""
    return tokens.filter_content_words(tokenize_corpus(spark, tables_dir))


def doc_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, token_no, word)``: each article's content words in order."""
    return tokens.doc_words(articles(spark, tables_dir), lexicon(spark, tables_dir))


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, word, occurrences, tf)`` for every article and content word."""
    words = tokens.doc_words(articles(spark, tables_dir), lexicon(spark, tables_dir), co_partition=True)
    return terms.term_frequency(words)


def article_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> str:
    """The folder of the articles' word index; one is built unless ``index_dir`` holds a finished one."""
    path = index_dir or folder(spark, tables_dir, "word-indexes", uuid.uuid4().hex)
    if not word_index.has_index(spark, path):
        words = tokens.doc_words(articles(spark, tables_dir), lexicon(spark, tables_dir), co_partition=True)
        word_index.write_index(words, path)
    return path


def search_articles(spark: SparkSession, tables_dir: str, words: list[str] | None = None, index_dir: str | None = None) -> DataFrame:
    """``(id, rank, score)``: the articles that hold one of ``words``, best match first.

    Answers come from a stored word index. With ``index_dir`` it is kept there for
    further searches. By default the three most widespread words are searched that at
    most a tenth of the articles hold.
    """
    path = article_index(spark, tables_dir, index_dir)
    return word_index.search(spark, path, word_index.most_widespread(spark, path, 3, 0.1) if words is None else words)


def term_lookup(spark: SparkSession, tables_dir: str, word: str | None = None, index_dir: str | None = None) -> DataFrame:
    """Term-frequency rows of ``word``; by default the most widespread word.

    With ``index_dir`` they are read from the word index there (built if it is missing),
    which needs a few row groups instead of the whole corpus.
    """
    if index_dir:
        path = article_index(spark, tables_dir, index_dir)
        word = word or next(iter(word_index.most_widespread(spark, path, 1)), "")
        return word_index.look_up(spark, path, word)
    tf = term_frequency(spark, tables_dir)
    if word is None:
        top = terms.most_widespread_word(tf).first()
        if top is None:
            return tf.limit(0)
        word = top["word"]
    return terms.lookup_term(tf, word).select("id", "word", "occurrences", "tf")


def word_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, ids, occurrences)``: the article of every occurrence of a word."""
    return terms.word_postings(doc_words(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the estimated number of distinct content words."""
    return terms.approx_distinct_words(doc_words(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent content words and their totals."""
    return terms.top_words(doc_words(spark, tables_dir), k)


def training_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, sentence_no, words)``: the word2vec training rows."""
    return training.training_corpus(articles(spark, tables_dir), lexicon(spark, tables_dir))


def min_tokens_filter(spark: SparkSession, tables_dir: str, min_tokens: int = 2) -> DataFrame:
    """Training sentences with at least ``min_tokens`` content words."""
    pages = articles(spark, tables_dir).select("id", "body").where(F.col("body").isNotNull())
    lines = sent.filter_sentence_length(sent.split_sentences(partition_by_id(pages)))
    arrays = training.sentence_word_arrays(lines, lexicon(spark, tables_dir))
    return training.filter_min_tokens(arrays, min_tokens)


def training_vocabulary(spark: SparkSession, tables_dir: str, min_count: int = 3) -> DataFrame:
    """``(word, occurrences)`` for training words seen at least ``min_count`` times."""
    return training.training_vocabulary(training_corpus(spark, tables_dir), min_count)


def korean_stemming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, token_no, surface, stem, pos)``: rule-based Korean stemming of bodies."""
    from topicloom.operators.stemming import stem_tokens

    return stem_tokens(articles(spark, tables_dir).select("id", "body"), lexicon(spark, tables_dir))


def article_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``(id, rank, word, score)``: the ``k`` words that best set each article apart."""
    work_root(spark)
    return terms.keywords(term_frequency(spark, tables_dir).checkpoint(eager=True), k)
