"""Exactly-once ingestion of landed score files into a score table and a
quarantine, shared by the batch job and the streaming job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.operators import landing
from quorum.sources import new_run_dir, read_table
from quorum.sources.storage import read_written


LEDGER_SCHEMA = "path string, file_id bigint, landed_at timestamp, batch string"
LINE_SCHEMA = (
    "path string, line_no int, line string, party string, name string, score bigint, recorded_at timestamp, "
    "reason string, batch string, status string"
)


def ingest(spark: SparkSession, files: DataFrame, target: str, batch_id: str | None = None) -> None:
    """Add the parsed lines of ``files`` to ``target``, skipping paths that an
    earlier committed batch already ingested.

    Good lines and the quarantine are written in one pass to
    ``lines/batch=<id>/status=good|bad``; the ledger of ingested paths is
    written last and is the commit. Readers only see batches in the ledger.
    Each call is a batch of its own unless it names one: re-running a
    ``batch_id`` overwrites its own output, so a replay adds nothing twice.
    ``files`` must read the same rows each time it is evaluated (a table, or a
    stream's micro-batch).
    """
    batch_id = batch_id or f"run-{uuid.uuid4().hex}"
    done = read_written(spark, f"{target}/ingested", LEDGER_SCHEMA).filter(F.col("batch") != batch_id)
    first = landing.earliest_deliveries(files).join(done.select("path"), "path", "left_anti")
    parsed = landing.parse_lines(landing.file_lines(first))
    status = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad"))
    parsed.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(
        f"{target}/lines/batch={batch_id}"
    )
    first.select("path", "file_id", "landed_at").write.mode("overwrite").parquet(f"{target}/ingested/batch={batch_id}")


def committed(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Good lines (``table="scores"``) or quarantined lines
    (``table="quarantine"``) of committed batches only."""
    good = table == "scores"
    batches = read_written(spark, f"{target}/ingested", LEDGER_SCHEMA).select("batch").distinct()
    rows = read_written(spark, f"{target}/lines", LINE_SCHEMA).filter(F.col("status") == ("good" if good else "bad"))
    return rows.join(batches, "batch", "left_semi").select(*(landing.GOOD_COLUMNS if good else landing.BAD_COLUMNS))


def ingest_landing_files(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Ingest every landed file once into a score table and a quarantine."""
    target = target or new_run_dir(spark, "landing_ingest")
    ingest(spark, read_table(spark, tables_dir, "landing_files"), target)
    return committed(spark, target, "scores")
