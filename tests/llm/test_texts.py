import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents
from topicloom.llm import chat, merkle, mixing, toxicity
from topicloom.llm.neighbours import nearest_neighbours


def test_chat_windows_round_trip(spark):
    """Made-up turns, some of which hold the template's own marks."""
    odd = ["<|end|>\n", "<||end|>", "<|user|>\n<", "|>\n", "", None, "\\<|", "é🙂" * 30]
    rows = [(1, t, ["user", "assistant"][t % 2], f"{t} {odd[t % 8] or ''} " + "word " * (t % 90)) for t in range(1, 1200)]
    rows += [(1, 0, "system", "be brief"), (2, 0, "user", None), (2, 1, "assistant", "long " * 3000), (3, 5, None, "x"), (4, 0, "assistant", "<|"), (4, 0, "assistant", "<|")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("window", F.lit("w"))
    windows = chat.format_windows(turns).cache()
    back = sorted(chat.read_windows(windows).collect(), key=lambda r: (r["conv_id"], r["part"], r["window"]))
    for conv in (1, 2, 3, 4):
        want = [(role or "", text or "") for c, _, role, text in sorted(rows, key=lambda r: (r[0], r[1])) if c == conv]
        own = [r for r in back if r["conv_id"] == conv]
        assert [tuple(t) for r in own for t in r["turns"]] == want
        assert [t for r in own for t in r["targets"]] == [text for role, text in want if role == "assistant"]
    long = windows.where("conv_id = 1").collect()
    assert len(long) > 20 and all("be brief" in r["text"] and len(r["text"].encode()) <= 3 * chat.MAX_TOKENS for r in long)
    assert sum(r["repeated"] > 1 for r in long) > len(long) / 2
    assert chat.format_windows(turns.limit(0)).count() == 0


def test_fingerprints_tell_texts_apart_and_find_edits(spark):
    text = "\n\n".join("\n".join(f"Line {s}.{p} begins. It goes on! Does it end?" for p in range(4)) for s in range(3))
    edited = text.replace("2.1 begins", "2.1 started")
    plain, other = (" ".join(f"{w}{i}" for i in range(60)) for w in ("word", "other"))
    same = "Ing " * 50
    rows = [(6, same, same[:100] + other[:100], other), (5, plain, plain[: len(plain) // 2] + other[: len(plain) // 2], other), (1, text, edited, text), (2, "", None, "a"), (3, "a. b", "a.  b", "a. b"), (4, "a\n\nb", "a\nb", "a\n\n\nb")]
    got = {r["doc_id"]: r for r in merkle.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, next string")).collect()}
    assert got[1]["fingerprint"] != got[1]["edited_fingerprint"] and 0.9 < got[1]["near_edited"] < 1 == got[1]["near_next"]
    assert got[1]["first_change"] == 9
    assert 0.3 < got[5]["near_edited"] < 0.7 and got[5]["near_next"] == 0
    assert got[6]["near_edited"] > got[6]["near_next"] == 0
    assert got[2]["fingerprint"] == got[2]["edited_fingerprint"] and got[2]["first_change"] is None
    assert got[3]["fingerprint"] != got[3]["edited_fingerprint"] and got[4]["fingerprint"] != got[4]["edited_fingerprint"]


def test_mixing_meets_targets(spark):
    texts = [(i, "good words all differ " + " ".join(f"w{i}x{j}" for j in range(30)), "1") for i in range(60)]
    texts += [(100 + i, "spam " * 40, "0") for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, mark string").withColumn("rate", F.lit("r"))
    labelled = docs.where("doc_id % 2 = 0").select("doc_id", F.col("mark").alias("domain"))
    for least in (0.0, 1.0):
        mixed = mixing.mix(docs, labelled, {"0": 0.25, "1": 0.75}, min_rate=least).toPandas()
        read = mixed.tokens * mixed.rate
        assert abs(read[mixed.mark == "1"].sum() / read.sum() - 0.75) < 0.03 and mixed.rate.min() >= least
        assert abs(mixed.copies.mean() - mixed.rate.mean()) < 0.2
    odd = documents(spark)
    assert mixing.mix(odd, labelled.limit(0), {"0": 1.0, "1": 1.0}).count() == odd.count()
    assert mixing.mix(docs.limit(0), labelled, {"0": 1.0}).count() == 0


def test_toxicity_features_leave_in_small_batches():
    """However many texts arrive at once, only some are held as features, in 4 bytes each."""
    texts = [" ".join("abcdefghij"[(i * j) % 10 :] * (j % 40 + 1) for j in range(i % 300)) for i in range(2000)]
    given = pa.record_batch([pa.array(range(2000)), pa.array(range(2000)), pa.array([0] * 2000), pa.array(texts)], names=["place", "doc_id", "label", "text"])
    got = list(toxicity.extract(iter([given])))
    found = [np.frombuffer(x.as_py(), ">u4") for batch in got for x in batch.column(3)]
    assert all(np.array_equal(a, toxicity.features(b)) for a, b in zip(found, texts, strict=True))
    assert max(batch.nbytes for batch in got) < 4 * sum(map(len, found)) / 5


def test_toxicity_learns_held_out_words(spark):
    """Made-up insults mark one text in four."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(900):
        words = [f"w{'abcdefgh'[x % 8]}{'klmnopqrst'[x % 10]}{'uvxyz'[x % 5]}" for x in rng.integers(0, 400, 40)]
        if i % 4 == 0:
            words[int(rng.integers(0, 40))] = rng.choice(["grobble", "snarfle"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    texts = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train(texts.where("doc_id < 600"), texts.where("doc_id < 700"))
    scored = toxicity.add_score(texts.where("doc_id >= 600"), model).toPandas()
    assert ((scored.score >= toxicity.THRESHOLD) == (scored.label == 1)).mean() > 0.97
    odd = toxicity.add_score(documents(spark), model, "odd_score").toPandas()
    assert odd.odd_score.between(0, 1).all() and len(odd) == 120
    none = toxicity.train(texts, texts.limit(0))
    assert toxicity.add_score(texts.limit(3), none).select("score").distinct().collect()[0]["score"] == pytest.approx(0.5)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((700, 12)).astype(np.float32)
    vectors[100:300] = vectors[7]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 12), (1002, [1.0, None] * 6), (1003, [float("nan")] * 12), (50, rows[50][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("node", F.lit("n"))
    got: dict[int, list] = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    exact = vectors.astype(np.float64)
    norms = np.sqrt((exact * exact).sum(axis=1))
    hits = 0
    assert sorted(got) == list(range(0, 700, 50))
    for query, found in got.items():
        cosine = exact @ exact[query] / (norms * norms[query])
        best = [i for i in np.lexsort((np.arange(700), -cosine.round(12))) if i != query][:5]
        assert [rank for rank, _, _ in sorted(found)] == [1, 2, 3, 4, 5]
        assert all(abs(score - cosine[i]) < 1e-12 for _, i, score in found)
        hits += len({i for _, i, _ in found} & set(best))
    assert hits >= 0.9 * 5 * len(got)
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
