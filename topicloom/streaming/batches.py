"""Exactly-once micro-batch output without overwriting anything.

Every result of the per-article jobs depends only on the article itself, so
each micro-batch can be processed by the batch operators and its rows
stored on their own. ``BatchSink`` stores batch ``b`` in
``<sink>/batch=<b>/attempt=<id>/``. A batch whose folder already holds a
committed attempt (one with ``_SUCCESS``) is skipped when Spark replays it
after a restart; an attempt stopped part-way is never committed and is
ignored by readers. Nothing is deleted or overwritten, and every batch is
read exactly once.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from topicloom.schemas import PAGE_COLUMNS, conform, ddl
from topicloom.sources import fs


class BatchSink:
    """A folder of committed micro-batch outputs."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema

    def _batch_dir(self, batch_id: int) -> str:
        return posixpath.join(self.folder, f"batch={batch_id:012d}")

    def committed(self, batch_id: int) -> str | None:
        base = self._batch_dir(batch_id)
        for name in fs.list_subfolders(self.spark, base):
            path = posixpath.join(base, name)
            if name.startswith("attempt=") and fs.is_finished(self.spark, path):
                return path
        return None

    def write(self, rows: DataFrame, batch_id: int) -> None:
        if self.committed(batch_id):
            return
        attempt = posixpath.join(self._batch_dir(batch_id), f"attempt={uuid.uuid4().hex}")
        rows.write.mode("errorifexists").parquet(attempt)

    def read(self) -> DataFrame:
        paths = []
        for name in fs.list_subfolders(self.spark, self.folder):
            if name.startswith("batch="):
                done = self.committed(int(name.split("=")[1]))
                if done:
                    paths.append(done)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def read_article_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Articles appended to ``source`` (a folder of Parquet files) as a stream."""
    reader = spark.readStream.schema(ddl(PAGE_COLUMNS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(fs.stream_glob(spark, source)), PAGE_COLUMNS)


def run_per_batch(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    sink: BatchSink,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Apply ``transform`` to every micro-batch and store it in ``sink``.

    With ``available_now`` the query processes everything that has arrived
    and stops (the caller may wait on it); otherwise it keeps running on a
    ``processing_time`` trigger. Offsets are tracked in ``checkpoint``, so a
    restarted query continues after the last committed batch.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        sink.write(transform(batch), batch_id)

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
