import pytest
from pyspark.sql import functions as F

from tests.compare import duck, mismatches
from topicloom.operators import terms, tokens
from topicloom.plans import reference_sql as R
from topicloom.plans import text_jobs

LEXICON = [("the", "the", "Determiner"), ("ran", "run", "Verb"), ("cats", "cat", "Noun"),
           ("seoul", "seoul", "ProperNoun"), ("Upper", "upper", "Noun"), ("space ", "space", "Verb")]


def _lexicon(spark):
    return spark.createDataFrame(LEXICON, "surface string, lemma string, pos string")


def test_words_and_term_frequency(spark):
    body4 = " ".join(["광해"] * 12 + ["기사"] * 151)
    pages = spark.createDataFrame(
        [(1, "The cats ran. Cat x Seoul dog"), (2, "the x ran"), (3, None), (4, body4),
         (5, "SPACE space Upper upper")],
        "id long, body string",
    )
    words = tokens.doc_words(pages, _lexicon(spark))
    got = {}
    for r in words.collect():
        got.setdefault(r["id"], []).append((r["token_no"], r["word"]))
    assert [w for _, w in sorted(got[1])] == ["cat", "cat", "seoul", "dog"]
    assert 2 not in got and 3 not in got
    # Lexicon surfaces with upper case or a trailing space never match a token.
    assert [w for _, w in sorted(got[5])] == ["space", "space", "upper", "upper"]
    tf = {(r["id"], r["word"]): (r["occurrences"], r["tf"]) for r in terms.term_frequency(words).collect()}
    assert tf[(1, "cat")] == (2, 0.5)
    assert tf[(1, "seoul")] == (1, 0.25)
    assert tf[(4, "광해")] == (12, 12 / 163)
    assert tf[(4, "기사")] == (151, 151 / 163)


def test_letters_split_on_marks_digits_and_symbols(spark):
    pages = spark.createDataFrame([(1, "ab1cd e_f g-h 한국́어 x😀y")], "id long, body string")
    surfaces = [r["surface"] for r in tokens.tokenize(pages, _lexicon(spark)).orderBy("token_no").collect()]
    assert surfaces == ["ab", "cd", "e", "f", "g", "h", "한국", "어", "x", "y"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tokens_and_tf_match_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    con = duck(tables)
    assert mismatches(text_jobs.tokenize_corpus(spark, tables), R.TOKENS, con) == []
    assert mismatches(text_jobs.term_frequency(spark, tables), R.TERM_FREQUENCY, con) == []
    assert mismatches(text_jobs.word_postings(spark, tables), R.WORD_POSTINGS, con) == []


def test_tf_sums_to_one(spark, data_dir):
    tf = text_jobs.term_frequency(spark, f"{data_dir}/sf0.01")
    worst = tf.groupBy("id").agg(F.abs(F.sum("tf") - 1).alias("e")).agg(F.max("e")).first()[0]
    assert worst < 1e-9


def test_term_lookup_defaults_to_most_widespread_word(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    assert mismatches(text_jobs.term_lookup(spark, tables), R.TERM_LOOKUP, duck(tables)) == []
    assert text_jobs.term_lookup(spark, tables, word="없는단어없음").count() == 0


def test_approximate_word_statistics(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    con = duck(tables)
    exact = con.execute(R.APPROX_DISTINCT_WORDS).fetchall()[0][0]
    estimate = text_jobs.approx_distinct_words(spark, tables).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact
    totals = dict(con.execute(f"SELECT word, count(*) FROM ({R.DOC_WORDS}) GROUP BY word").fetchall())
    top = text_jobs.approx_top_words(spark, tables).collect()
    cut = sorted(totals.values(), reverse=True)[99]
    assert len(top) == 100
    for r in top:
        assert abs(r["occurrences"] - totals[r["word"]]) <= 0.01 * totals[r["word"]]
        assert totals[r["word"]] >= 0.99 * cut
    chosen = {r["word"] for r in top}
    assert all(w in chosen for w, n in totals.items() if n > 1.01 * cut)


def test_lexicon_is_broadcast_and_bodies_move_once(spark, data_dir):
    plan = text_jobs.term_frequency(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan


def test_lookup_join_falls_back_to_a_shuffle_join(spark):
    from topicloom.operators.joins import lookup_join

    big = spark.createDataFrame([(i, f"w{i % 5}") for i in range(100)], "id long, word string")
    small = spark.createDataFrame([(f"w{i}", i) for i in range(3)], "word string, v long")
    broadcast = sorted(map(tuple, lookup_join(big, small, "word", how="left", max_broadcast_rows=10).collect()))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = lookup_join(big, small, "word", how="left", max_broadcast_rows=2)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        rows = sorted(map(tuple, shuffled.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastExchange" not in plan and "SortMergeJoin" in plan
    assert rows == broadcast
    assert sum(1 for r in rows if r[2] is None) == 40
