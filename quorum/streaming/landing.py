"""Ingesting landing files as they arrive.

Each micro-batch runs the same ingestion as the batch job, with the epoch as
batch id: files already in the ledger are skipped, and a replayed epoch
overwrites its own output, so stops and restarts add nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quorum.plans.ingest import committed, ingest
from quorum.sources.schemas import TABLE_SCHEMAS
from quorum.streaming.sources import read_stream


def start_landing_ingest(
    spark: SparkSession, source: str, target: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    files = read_stream(spark, source, TABLE_SCHEMAS["landing_files"], max_files_per_trigger)

    def publish(batch: DataFrame, epoch: int) -> None:
        ingest(spark, batch, target, f"stream-{epoch}")

    return (
        files.writeStream.option("checkpointLocation", f"{target}/_checkpoint")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def ingested_scores(spark: SparkSession, target: str) -> DataFrame:
    return committed(spark, target, "scores")


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    return committed(spark, target, "quarantine")
