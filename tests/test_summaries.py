from topicloom.operators import vectors as vec
from topicloom.plans import cluster_jobs


def test_summaries_shuffle_no_sentence_vectors_and_hold_for_models_in_shards(spark, data_dir, monkeypatch):
    tables = f"{data_dir}/sf0.001"
    summaries = cluster_jobs.article_summaries(spark, tables)
    assert "sentence_vector" not in summaries._jdf.queryExecution().executedPlan().toString()
    whole = sorted(summaries.collect())
    monkeypatch.setattr(vec, "SHARD_WORDS", 1000)
    assert whole and sorted(cluster_jobs.article_summaries(spark, tables).collect()) == whole
