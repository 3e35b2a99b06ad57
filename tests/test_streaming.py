import pyarrow.parquet as pq

from tests.compare import duck, mismatches
from topicloom.plans import reference_sql as R
from topicloom.plans.workspace import lexicon, stored_model
from topicloom.streaming import jobs as sj


def _arrive(source_rows, folder, parts):
    """Write article rows as separate files, in a shuffled crawl order."""
    import pyarrow as pa

    for k, chunk in parts:
        pq.write_table(pa.Table.from_pylist(chunk, schema=source_rows.schema), f"{folder}/part-{k}.parquet")


def test_streams_resume_without_loss_or_repeats(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    table = pq.read_table(f"{tables}/articles.parquet")
    rows = table.to_pylist()
    # Late rows: the crawl order is reversed against ids in the second half.
    first, second = rows[: len(rows) // 2], list(reversed(rows[len(rows) // 2:]))
    source = f"{scratch}/incoming"
    import os

    os.makedirs(source)
    _arrive(table, source, [(0, first[:100]), (1, first[100:])])
    lex = lexicon(spark, tables)
    model = stored_model(spark, tables)
    state = f"{scratch}/state"
    partial = sj.stream_term_frequency(spark, source, lex, state_dir=f"{state}/tf", max_files_per_trigger=1)
    assert partial.select("id").distinct().count() <= len(first)
    _arrive(table, source, [(2, second[:50]), (3, second[50:])])
    con = duck(tables)
    tf = sj.stream_term_frequency(spark, source, lex, state_dir=f"{state}/tf", max_files_per_trigger=1)
    assert mismatches(tf, R.TERM_FREQUENCY, con) == []
    again = sj.stream_term_frequency(spark, source, lex, state_dir=f"{state}/tf")
    assert again.count() == tf.count()
    assert mismatches(sj.stream_sentences(spark, source, state_dir=f"{state}/s"), R.SENTENCES, con) == []
    assert mismatches(sj.stream_training_corpus(spark, source, lex, state_dir=f"{state}/t"),
                      R.TRAINING_CORPUS, con) == []
    assert mismatches(sj.stream_doc_vectors(spark, source, lex, model, state_dir=f"{state}/v"),
                      R.DOC_VECTORS, con) == []
    assert mismatches(sj.stream_stage_counts(spark, source, lex, model, state_dir=f"{state}/c",
                                             max_files_per_trigger=2),
                      R.STREAM_STAGE_COUNTS, con) == []


def test_assign_stream_keeps_its_centres(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    lex, model = lexicon(spark, tables), stored_model(spark, tables)
    calls = []

    def make():
        calls.append(1)
        return spark.sql("SELECT CAST(id AS BIGINT) AS id, array_repeat(CAST(0.0 AS DOUBLE), 200) AS vector FROM range(1)")

    state = f"{scratch}/assign"
    out = sj.stream_assign_centers(spark, f"{tables}/articles.parquet", lex, model, make, state_dir=state)
    again = sj.stream_assign_centers(spark, f"{tables}/articles.parquet", lex, model, make, state_dir=state)
    assert calls == [1]
    assert {r["center"] for r in out.collect()} == {0}
    assert again.count() == out.count()


def test_batch_sink_is_exactly_once(spark, scratch):
    from topicloom.streaming.batches import BatchSink

    sink = BatchSink(spark, f"{scratch}/sink", "id bigint")
    rows = spark.createDataFrame([(1,), (2,)], "id bigint")
    sink.write(rows, 0)
    sink.write(rows, 0)  # a replayed batch is skipped
    # A batch stopped part-way: a data file but no _SUCCESS marker.
    import os

    import pyarrow as pa

    stopped = f"{scratch}/sink/batch=000000000001/attempt=stopped"
    os.makedirs(stopped)
    pq.write_table(pa.table({"id": pa.array([99], pa.int64())}), f"{stopped}/part-00000.parquet")
    assert sorted(r["id"] for r in sink.read().collect()) == [1, 2]
    sink.write(spark.createDataFrame([(3,)], "id bigint"), 1)
    assert sorted(r["id"] for r in sink.read().collect()) == [1, 2, 3]
