from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import duck, mismatches
from topicloom.operators.selection import earliest, global_rank, number_in_ranges, rank_by_date, renumber_earliest, with_sample_type
from topicloom.functions.hashing import seed_key
from topicloom.operators.seeding import draw_with_replacement
from topicloom.plans import cluster_jobs, text_jobs
from topicloom.plans import reference_sql as R
from topicloom.sources.tables import current_version, load_sample


def test_working_set_fixture(spark):
    pages = spark.createDataFrame(
        [(10, 300), (11, 100), (12, 200), (13, 100), (14, 200)], "id long, date long"
    ).selectExpr("id", "'u' AS url", "date", "'t' AS title", "'b' AS body")
    got = with_sample_type(renumber_earliest(pages, 3)).select("id", "source_id", "type").collect()
    assert sorted(tuple(r) for r in got) == [(1, 11, 0), (2, 13, 0), (3, 12, 0)]
    assert [r["id"] for r in earliest(pages, 2).collect()] == [11, 13]


def test_rank_is_distributed_and_exact(spark):
    rows = [(i, (i * 7919) % 37) for i in range(1, 2001)]
    pages = spark.createDataFrame(rows, "id long, date long").repartition(7)
    got = {r["id"]: r["rank"] for r in rank_by_date(pages).collect()}
    want = {i: k + 1 for k, (i, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == want
    plan = number_in_ranges(pages, ["date", "id"])._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan


@pytest.mark.parametrize("name,sql", [
    ("page_scan", R.PAGE_SCAN), ("page_project", R.PAGE_PROJECT), ("page_id_filter", R.PAGE_ID_FILTER),
    ("sample_project", R.SAMPLE_PROJECT), ("earliest_n", R.EARLIEST_N), ("renumber", R.RENUMBER),
    ("page_schema_check", R.PAGE_SCHEMA_CHECK),
])
def test_page_jobs_match_sql(spark, data_dir, name, sql):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_dir}/{folder}"
        assert mismatches(getattr(text_jobs, name)(spark, tables), sql, duck(tables)) == [], folder


def test_sample_table_is_replaced(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    con = duck(tables)
    target = f"{scratch}/sample_page"
    first = cluster_jobs.build_sample(spark, tables, target=target)
    assert mismatches(first, R.BUILD_SAMPLE, con) == []
    second = cluster_jobs.build_sample(spark, tables, n=10, target=target)
    assert second.count() == 10
    assert mismatches(first, R.BUILD_SAMPLE, con) == []  # an earlier result stays readable
    (folder := Path(target, "v99999999999999999999-stopped")).mkdir()  # made up: a write that never finished
    (folder / "part-0.parquet").write_text("")
    assert load_sample(spark, target).count() == 10
    assert [f for f, _ in [(c, 0) for c in second.columns]] == [
        "id", "source_id", "url", "date", "title", "body", "type"]


def test_id_filter_reaches_the_scan(spark, data_dir):
    plan = text_jobs.page_id_filter(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), LessThan(id,5000020000)]" in plan
    projected = text_jobs.page_project(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "urlhash" not in projected.split("ReadSchema:")[1].split("\n")[0]


def test_schema_check_quarantines_whole_rows(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    report = text_jobs.page_schema_check(spark, tables, quarantine=f"{scratch}/quarantine")
    stored = spark.read.parquet(current_version(spark, f"{scratch}/quarantine"))
    assert stored.count() == report.count() > 0
    assert set(stored.columns) >= {"id", "url", "urlhash", "date", "title", "body", "paragraph", "null_columns"}
    from topicloom.sources.pages import check_page_schema

    complete, violations = check_page_schema(text_jobs.page_scan(spark, tables))
    assert complete.count() + violations.count() == text_jobs.page_scan(spark, tables).count()
    passed = spark.read.parquet(current_version(spark, f"{scratch}/quarantine_passed"))
    assert sorted(r["id"] for r in passed.select("id").collect()) == sorted(r["id"] for r in complete.select("id").collect())


def test_ranks_hold_where_ranges_are_sampled(spark):
    """With this many rows Spark samples only some to choose the ranges."""
    n = 60_000
    ids = spark.range(n).select((F.col("id") * 3 + 7).alias("id"), F.lit("x" * 40).alias("wide")).repartition(5)
    wrong = global_rank(ids.select("id"), ["id"]).where("id != (rank - 1) * 3 + 7")
    assert wrong.count() == 0
    drawn = draw_with_replacement(ids.sort("id"), 500)
    expected = drawn.select("id", (F.pmod(seed_key(42, F.col("draw").cast("long")), F.lit(n)) * 3 + 7).alias("want"))
    assert drawn.count() == 500 and expected.where("id != want").count() == 0


def test_earliest_reads_whole_rows_only_up_to_the_last_date(spark, data_dir):
    pages = text_jobs.page_scan(spark, f"{data_dir}/sf0.01")
    plan = earliest(pages, 5)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(date" in plan
