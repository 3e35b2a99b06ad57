import pytest

from tests.compare import duck, mismatches
from topicloom.plans import reference_sql as R
from topicloom.plans import text_jobs

CASES = [
    ("One. Two? Three!", ["One", " Two", " Three"]),
    ("a..b", ["a", "", "b"]),
    (".a", ["", "a"]),
    ("...", []),
    ("", [""]),
    ("\n", [""]),
    ("ab\ncd. ", ["abcd", " "]),
    ("pi is 3.14", ["pi is 3", "14"]),
    ("a.\r\n", ["a", "\r"]),
    ("a.\r", ["a", "\r"]),
    ("끝?!", ["끝"]),
    (None, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sentences_match_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    con = duck(tables)
    assert mismatches(text_jobs.split_sentences(spark, tables), R.SENTENCES, con) == []
    assert mismatches(text_jobs.article_sentence_counts(spark, tables), R.ARTICLE_SENTENCE_COUNTS, con) == []


def test_split_is_narrow(spark, data_dir):
    plan = text_jobs.split_sentences(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
