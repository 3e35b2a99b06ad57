"""Small document tables with odd rows, shared by the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, row string, score string, slice string, tokens string"


def documents(spark, n: int = 120, seed: int = 1):
    """Made-up texts: random words, copies, near copies, nulls, blanks and one very long text.

    The last columns have names that the operators use for their own.
    """
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgéü", k=rng.randint(2, 9))) for _ in range(900)]
    texts = ["\n".join(" ".join(rng.choices(words, k=rng.randint(4, 15))) + "." for _ in range(rng.randint(1, 8))) for _ in range(n)]
    for i in range(0, n - 10, 10):
        texts[i + 1] = texts[i]
        texts[i + 2] = texts[i] + " " + rng.choice(words)
        texts[i + 3] = rng.choice(words) + " x\n" + texts[i][len(texts[i]) // 3 :]
    texts[5:11] = [None, "", "   ", "  two   spaces \n\n and\ttabs  ", "ß🙂" * 40, " ".join(rng.choices(words, k=9000))]
    rows = [(i * 3, t, "en", "big" if i % 3 else f"site{i % 5}", None if t is None else len(t), "a", "b", "c", "d", "e") for i, t in enumerate(texts)]
    rows[20] = (60, texts[20], None, None, None, None, None, None, None, None)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def texts_by_id(docs) -> list[tuple[int, str]]:
    return sorted((r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect())
