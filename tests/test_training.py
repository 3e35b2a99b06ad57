from tests.compare import duck, mismatches
from topicloom.plans import reference_sql as R
from topicloom.plans import text_jobs

LEXICON = [("the", "the", "Determiner"), ("ran", "run", "Verb"), ("cats", "cat", "Noun"),
           ("seoul", "seoul", "ProperNoun")]


def test_training_corpus_matches_sql(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    con = duck(tables)
    assert mismatches(text_jobs.training_corpus(spark, tables), R.TRAINING_CORPUS, con) == []
    assert mismatches(text_jobs.min_tokens_filter(spark, tables), R.TRAINING_CORPUS, con) == []
    assert mismatches(text_jobs.training_vocabulary(spark, tables), R.TRAINING_VOCABULARY, con) == []
