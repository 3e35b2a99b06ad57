"""Jobs without tests of their own elsewhere, compared with their reference SQL."""

import pytest

from tests.compare import duck, mismatches
from topicloom.plans import cluster_jobs
from topicloom.plans import reference_sql as R
from topicloom.plans.workspace import lexicon
from topicloom.streaming import jobs as streams


@pytest.mark.parametrize("job,sql", [
    (cluster_jobs.cluster_distinct_seeds, R.CLUSTER_DISTINCT_SEEDS),
    (cluster_jobs.cluster_all_articles, R.CLUSTER_ALL_ARTICLES), (cluster_jobs.assign_all_articles, R.ASSIGN_ALL_ARTICLES),
])
def test_jobs_match_sql(spark, data_dir, job, sql):
    tables = f"{data_dir}/sf0.001"
    assert mismatches(job(spark, tables), sql, duck(tables)) == []


def test_a_stream_starts_anew_with_another_lexicon(spark, data_dir):
    source = f"{data_dir}/sf0.001/articles.parquet"
    whole = lexicon(spark, f"{data_dir}/sf0.001")
    first = streams.stream_term_frequency(spark, source, whole)
    other = streams.stream_term_frequency(spark, source, whole.limit(0))
    assert other.count() > 0
    assert other.select("word").distinct().count() != first.select("word").distinct().count()
    assert streams.stream_term_frequency(spark, source, whole).count() == first.count()
