import pytest
from pyspark.sql import functions as F

from tests.compare import duck, mismatches
from topicloom.plans import reference_sql as R
from topicloom.plans import text_jobs
from topicloom.sources.pages import id_ranges, range_conditions, read_in_ranges


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_ranges_match_sql(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    assert mismatches(text_jobs.page_read_ranges(spark, folder), R.PAGE_READ_RANGES, duck(folder)) == []


@pytest.mark.parametrize("ids", [[], [7], [None, 5, 5, 5, 5], [1, 2, 3, 2**40, 2**40 + 1, None, *range(100, 160)]])
def test_every_row_is_read_once(spark, ids):
    """Few rows, repeated and missing ids, and gaps."""
    pages = spark.createDataFrame([(i, "x") for i in ids], "id long, body string")
    ranges = id_ranges(pages, 16)
    read = read_in_ranges(lambda condition: pages.where(condition), ranges)
    assert sorted(str(r["id"]) for r in read.collect()) == sorted(map(str, ids))
    if len(set(ids)) > 50:
        sizes = [r["count"] for r in read.where(F.col("id").isNotNull()).groupBy("range_no").count().collect()]
        assert len(sizes) == 16 and max(sizes) - min(sizes) <= 1


def test_rows_that_came_later_are_read_too(spark):
    conditions = range_conditions([(0, 10, 20), (1, 30, 40), (2, 50, 60)])
    rows = spark.range(0, 100, 7)
    assert sum(rows.where(condition).count() for condition in conditions) == rows.count()
