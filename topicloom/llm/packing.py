"""Packing whole documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.llm.bin_plan import plan_sequences
from topicloom.llm.storage import stored, with_lookup
from topicloom.llm.tokens import END_ID, word_encoder

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, nth bigint"
#: Tokenised bytes after which a task hands its pieces on.
BATCH_BYTES = 8 << 20


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = END_ID) -> DataFrame:
    """Tokenise every document whole and cut those longer than ``capacity``.

    The first piece of a cut document takes the remainder, the others are full.
    ``nth`` numbers the pieces of one length within the ``task`` that made them.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        rows, held = [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids", "task", "nth"]
            return pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder.each(batch.column(1))):
                ids = found + end
                n = len(ids) // 4
                begins = [0, *range(n % capacity or capacity, n, capacity)]
                for piece, (a, b) in enumerate(zip(begins, [*begins[1:], n])):
                    rows.append((doc_id, piece, a, b - a, ids[4 * a : 4 * b], task, int(seen[b - a])))
                    seen[b - a] += 1
                held += len(ids)
                if held > BATCH_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = END_ID) -> DataFrame:
    """Pack all ``docs`` into few sequences of at most ``capacity`` tokens.

    Returns a row for each piece: ``doc_id, piece, start`` (the document's ids
    before it), ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and
    ``offset`` (place in the sequence, without gaps).

    A null or empty text is the end id alone. Rows that repeat a ``doc_id``, or
    have none, are packed like any other; other columns are ignored, and an empty
    table gives no rows.

    Only the number of pieces per length reaches Spark's driver (at most
    ``capacity`` rows); the plan made from it is as bounded. Each piece finds its
    place by its rank among the pieces of its length, which is its number within
    its task plus the pieces of earlier tasks.
    """
    pieces = stored(cut_pieces(docs, tokenizer, capacity, end_id), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    totals = by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()
    plan = plan_sequences({row["length"]: row["n"] for row in totals}, capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequences, offsets = plan.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequences, "offset": offsets})

    ranked = with_lookup(pieces, before, ["task", "length"])
    placed = ranked.withColumn("place", place("length", F.col("nth") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
