"""Streaming reads of Parquet folders with declared schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_stream(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over ``source`` (a folder, or a glob of files)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def publish_batches(
    df: DataFrame, checkpoint: str, publish: Callable[[DataFrame, int], None], output_mode: str = "append"
) -> StreamingQuery:
    """Hand every micro-batch of a streaming ``df`` that has rows to
    ``publish(batch, epoch)`` and stop when all present data is processed.

    Every use of a batch runs the stream's state operators again, so
    ``publish`` should write or persist it first if it needs it more than once.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        if not batch.isEmpty():
            publish(batch, epoch)

    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything present."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
