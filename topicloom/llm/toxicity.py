"""Scoring texts for toxicity with a sparse linear model.

The model is logistic regression trained with FTRL-proximal: every weight has a
learning rate of its own, and L1 keeps all but the telling ones at zero. Its
inputs are hashed words, word pairs and skip-grams (pairs with one word between),
each counted once per text. Words are runs of letters in lower case; longer ones
also count by their stem (first letters), so inflected forms share a weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 22
STEM_LETTERS = (4, 5)
#: Most labelled texts that a model is fitted on: those with the smallest hash of their id.
TRAINING_ROWS = 16_000
#: Texts whose features a task holds at once before it hands them on.
EXTRACTED_ROWS = 256
PASSES = 3
ALPHA, BETA, L1, L2 = 0.3, 1.0, 3.0, 1.0
THRESHOLD = 0.3

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Multipliers of a word's first 64 letters; later ones share the last.
_POWERS = np.cumprod(np.full(64, 0x100000001B3, dtype=np.uint64))
#: By code point: part of a word? Beyond the table all are.
_LETTER = np.zeros(0x3041, dtype=bool)
_LETTER[[*range(ord("a"), ord("z") + 1)]] = True
_LETTER[0xC0:0x2000] = True
_LETTER[0x2070:0x3000] = True
_LETTER[0x3040] = True


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def buckets(text: str | None) -> np.ndarray:
    """Buckets of a text's words, stems, pairs and skip-grams, with repeats."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    at = np.flatnonzero(_LETTER[np.minimum(codes, 0x3040)])
    if not len(at):
        return np.empty(0, dtype=np.int64)
    begins = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    lengths = np.diff(begins, append=len(at))
    place = np.arange(len(at)) - np.repeat(begins, lengths)
    terms = codes[at] * _POWERS[np.minimum(place, 63)]
    words = _mixed(np.add.reduceat(terms, begins))
    grams = [words]
    for letters in STEM_LETTERS:
        stems = np.add.reduceat(np.where(place < letters, terms, np.uint64(0)), begins)
        grams.append(_mixed(stems[lengths > letters] + np.uint64(letters)))
    for gap in (1, 2):
        grams.append(_mixed(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:]))
    return (np.concatenate(grams) % np.uint64(BUCKETS)).astype(np.int64)


def features(text: str | None) -> np.ndarray:
    """Sorted distinct buckets of a text."""
    return np.unique(buckets(text))


def _probability(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def fit(rows: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray, float]:
    """FTRL-proximal over ``(features, label)`` rows: ``(buckets, weights, bias)``."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        strength = np.where(at == BUCKETS, 0.0, L1)  # the bias isn't shrunk
        return np.where(
            np.abs(z[at]) <= strength, 0.0, -(z[at] - np.sign(z[at]) * strength) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        )

    for _ in range(PASSES):
        for found, label in rows:
            at = np.append(found, BUCKETS)
            w = weights(at)
            gradient = _probability(w.sum()) - label
            rate = (np.sqrt(n[at] + gradient * gradient) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - rate * w
            n[at] += gradient * gradient
    used = np.flatnonzero(np.abs(z[:BUCKETS]) > L1)
    return used, weights(used), float(weights(np.array([BUCKETS]))[0])


def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``place, doc_id, label, found`` from ``place, doc_id, label, text``, a few rows at a time.

    ``found`` holds the text's features in 4 bytes each; they sort as the features do.
    """
    for batch in batches:
        for begin in range(0, batch.num_rows, EXTRACTED_ROWS):
            part = batch.slice(begin, EXTRACTED_ROWS)
            found = pa.array([features(text.as_py()).astype(">u4").tobytes() for text in part.column(3)], type=pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns[:3], found], names=["place", "doc_id", "label", "found"])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, label``) marks.

    With more than ``max_rows`` labelled documents, those with the smallest hash of
    their id are taken. They are chosen by id alone; only their texts are then read,
    turned into features where they lie, and fitted in one task, so that only the
    non-zero weights reach Spark's driver. Rows without a label are left out; without
    any row every text scores one half.
    """
    order = F.xxhash64("doc_id")
    marked = labels.where(F.col("label").isNotNull()).select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = docs.select("doc_id").distinct().join(marked, "doc_id").orderBy(order, "doc_id", "label").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (np.frombuffer(found.as_buffer(), ">u4").astype(np.int32), label.as_py())
            for batch in batches for found, label in zip(batch.column(3), batch.column(2))
        ]
        found, weights, bias = fit(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found, BUCKETS)), pa.array(np.append(weights, bias))], names=["bucket", "weight"]
        )

    extracted = texts.select(order.alias("place"), "doc_id", "label", "text").mapInArrow(
        extract, "place bigint, doc_id bigint, label int, found binary"
    )
    together = extracted.repartition(1).sortWithinPartitions("place", "doc_id", "label", "found")
    fitted = together.mapInArrow(fit_task, "bucket bigint, weight double").toPandas()
    fitted = fitted.groupby("bucket", as_index=False)["weight"].sum().sort_values("bucket")
    bias = float(fitted.loc[fitted.bucket == BUCKETS, "weight"].sum())
    own = fitted[fitted.bucket < BUCKETS]
    return own.bucket.to_numpy(), own.weight.to_numpy(), bias


def score_column(model: tuple[np.ndarray, np.ndarray, float]):
    """A column function: the probability that a text is toxic (null counts as empty)."""
    found, weights, bias = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros(BUCKETS, dtype=np.float32)
        dense[found] = weights

        def one(text: str | None) -> float:
            found = buckets(text)
            return _probability(dense[np.unique(found[dense[found] != 0])].sum() + bias)

        for texts in batches:
            yield pd.Series([one(text) for text in texts], dtype="float64")

    return score


def add_score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], column: str = "score") -> DataFrame:
    """``docs`` with each whole text's score in ``column``; every row and other column stays."""
    return docs.withColumn(column, score_column(model)(F.col("text").cast("string")))
