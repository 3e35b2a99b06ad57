import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import duck, mismatches
from topicloom.operators import word_index
from topicloom.plans import reference_sql as R
from topicloom.plans import text_jobs


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_search_matches_sql(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    assert mismatches(text_jobs.search_articles(spark, folder), R.SEARCH_ARTICLES, duck(folder)) == []


def test_lookups_come_from_the_stored_index_alone(spark, data_dir, scratch):
    tables, index = f"{data_dir}/sf0.001", f"{scratch}/index"
    assert mismatches(text_jobs.term_lookup(spark, tables, index_dir=index), R.TERM_LOOKUP, duck(tables)) == []
    # There are no tables in this folder: only the index can answer.
    word = word_index.most_widespread(spark, index, 1)[0]
    found = text_jobs.term_lookup(spark, f"{scratch}/none", word, index_dir=index)
    assert found.count() == text_jobs.search_articles(spark, f"{scratch}/none", [word, "no such word"], index_dir=index).count() > 0
    assert text_jobs.search_articles(spark, f"{scratch}/none", ["no such word"], index_dir=index).count() == 0


def test_a_word_lies_in_few_row_groups(spark, scratch, monkeypatch):
    """A word on every article, and 20,000 words on five each."""
    monkeypatch.setattr(word_index, "ROW_GROUP", 1 << 14)
    hot = spark.range(50_000).select("id", F.lit("common").alias("word"))
    rare = spark.range(100_000).select("id", F.concat(F.lit("w"), F.col("id") % 20_000).alias("word"))
    path = f"{scratch}/index"
    word_index.write_index(hot.unionByName(rare), path)
    assert word_index.look_up(spark, path, "w123").count() == 5
    holding = groups = common = 0
    for file in pq.ParquetDataset(f"{path}/postings").files:
        meta = pq.ParquetFile(file).metadata
        ranges = [meta.row_group(i).column(0).statistics for i in range(meta.num_row_groups)]
        groups += len(ranges)
        holding += sum(r.min <= "w123" <= r.max for r in ranges)
        common += sum(r.min <= "common" <= r.max for r in ranges)
    assert holding <= 2 < groups and common > 2
    plan = word_index.look_up(spark, path, "w123")._jdf.queryExecution().toString()
    assert "EqualTo(word,w123)" in plan


def test_an_empty_corpus_has_an_empty_index(spark, scratch):
    word_index.write_index(spark.createDataFrame([], "id long, word string"), f"{scratch}/index")
    assert word_index.most_widespread(spark, f"{scratch}/index", 3) == []
    assert word_index.search(spark, f"{scratch}/index", ["a"]).count() == 0
