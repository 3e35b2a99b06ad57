"""Jobs over the later crawl, compared with their reference SQL."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import duck, mismatches
from topicloom.plans import cluster_jobs, reference_sql, text_jobs


@pytest.mark.parametrize("job,sql", [
    (text_jobs.article_keywords, reference_sql.ARTICLE_KEYWORDS),
    (cluster_jobs.article_summaries, reference_sql.ARTICLE_SUMMARIES),
])
def test_jobs_match_reference_sql(spark, data_dir, job, sql):
    tables = f"{data_dir}/sf0.001"
    assert mismatches(job(spark, tables), sql, duck(tables)) == []
