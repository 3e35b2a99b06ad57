import unicodedata

from topicloom.operators.stemming import particles, stem_tokens


def test_stems_listed_and_unlisted_tokens(spark):
    lexicon = spark.createDataFrame(
        [("사과를", "사과", "Noun"), ("배는", "배", "Noun"), ("먹었다", "먹다", "Verb"), ("에서", "에서", "Josa")]
        + [(f"명사{i}를", f"명사{i}", "Noun") for i in range(12)]
        + [(f"명사{i}는", f"명사{i}", "Noun") for i in range(12)],
        "surface string, lemma string, pos string",
    )
    assert particles(lexicon, min_forms=10) == ["에서", "는", "를"]
    decomposed = unicodedata.normalize("NFD", "사과를")
    pages = spark.createDataFrame([(1, f"{decomposed} 학교에서 먹었다 바다는 는 A1")], "id long, body string")
    got = [(r["surface"], r["stem"], r["pos"]) for r in stem_tokens(pages, lexicon).orderBy("token_no").collect()]
    assert got == [
        ("사과를", "사과", "Noun"),
        ("학교에서", "학교", "Noun"),
        ("먹었다", "먹다", "Verb"),
        ("바다는", "바다", "Noun"),
        ("는", "는", "Noun"),
        ("a", "a", "Noun"),
    ]
