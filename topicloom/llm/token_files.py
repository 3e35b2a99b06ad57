"""Token files: documents' token ids as Simple-8b words in ascending document order.

A file set is a Parquet folder; each row is a run of whole documents:

* ``shard``, ``run``: the run's place; shards and runs follow document order
* ``doc_ids``, ``lengths``: the documents and how many ids each has
* ``words``: little-endian 64-bit Simple-8b words; ``escaped``: values too wide for them
* ``block_starts``: the word at which each block of 1,024 ids begins

Spark's commit protocol writes the files, so a lost or repeated task leaves
neither gaps nor repeats, on any store that Spark can write to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.llm import simple8b
from topicloom.llm.storage import with_lookup
from topicloom.llm.tokens import END_ID, word_encoder

FILE_SCHEMA = (
    "shard int, run int, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "words binary, escaped binary, block_starts array<bigint>"
)
#: Ids after which a run is closed.
RUN_IDS = 1 << 18


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every ``text`` of ``docs`` whole, add ``end_id`` and write to ``path``.

    Documents are range-partitioned by ``doc_id`` (nulls first; rows that repeat
    an id follow each other, in order of text). A null or empty text gives the end
    id alone; other columns are ignored, and an empty table gives an empty file set.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, run = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0

        def close() -> pa.RecordBatch:
            values = np.frombuffer(b"".join(ids), dtype="<u4")
            words, starts, escaped = simple8b.encode(values)
            row = [shard, run, len(values), doc_ids, [len(x) // 4 for x in ids], words.astype("<u8").tobytes(), escaped.astype("<u8").tobytes(), starts]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.int64())]
            names = ["shard", "run", "n_ids", "doc_ids", "lengths", "words", "escaped", "block_starts"]
            return pa.RecordBatch.from_arrays([pa.array([x], type=k) for x, k in zip(row, kinds)], names=names)

        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder.each(batch.column(1))):
                doc_ids.append(doc_id)
                ids.append(found + end)
                held += len(ids[-1]) // 4
                if held >= RUN_IDS:
                    yield close()
                    doc_ids, ids, held, run = [], [], 0, run + 1
        if ids:
            yield close()

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode_shard, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    runs = files.select("shard", "run", "n_ids")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = runs.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")
    )
    in_shard = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.withColumn("run_start", F.coalesce(F.sum("n_ids").over(in_shard), F.lit(0))).join(shards, "shard").select(
        "shard", "run", (F.col("shard_start") + F.col("run_start")).alias("first")
    )

    def decode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, doc_ids, lengths, words, escaped in zip(*(batch.column(i) for i in range(5))):
                ids = simple8b.decode(np.frombuffer(words.as_py(), "<u8"), np.frombuffer(escaped.as_py(), "<u8")).astype("<u4")
                ends = np.cumsum(lengths.values.to_numpy()) if len(lengths) else np.empty(0, np.int64)
                begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                data = ids.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(begins + first.as_py()), pa.array([data[4 * a : 4 * b] for a, b in zip(begins, ends)], type=pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    placed = with_lookup(files, starts, ["shard", "run"]).select("first", "doc_ids", "lengths", "words", "escaped")
    return placed.mapInArrow(decode_runs, "doc_id bigint, start bigint, ids binary")
