"""Counters kept up to date from a stream of counter events.

Deliveries can be late by any time and repeat events, so the ids of all events
seen are kept as exact state, without a watermark: no first delivery is lost
and no event counts twice. Each micro-batch brings the new events, applies
them to the stored totals and commits both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quorum.operators.ordering import running_sum
from quorum.sources.schemas import TABLE_SCHEMAS
from quorum.sources.storage import read_written
from quorum.streaming.sources import publish_batches, read_stream
from quorum.streaming.tables import VersionedTable

TOTALS_SCHEMA = "counter_id string, value bigint, events bigint"
RUNNING_SCHEMA = "event_id bigint, counter_id string, value bigint, epoch bigint"


def distinct_event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    events = read_stream(spark, source, TABLE_SCHEMAS["counter_events"], max_files_per_trigger)
    return events.dropDuplicates(["event_id"])


def _sums(events: DataFrame) -> DataFrame:
    return events.groupBy("counter_id").agg(F.sum("delta").alias("_sum"), F.count(F.lit(1)).alias("_n"))


def _updated_totals(sums: DataFrame, totals: DataFrame, starts: DataFrame) -> DataFrame:
    """Totals of the counters in ``sums``: what is stored, or else the start
    value, plus the sums of their new deltas."""
    stored = totals.select("counter_id", F.col("value").alias("_value"), F.col("events").alias("_events"))
    first = starts.select("counter_id", F.col("initial").alias("_initial"))
    value = F.coalesce("_value", "_initial", F.lit(0)) + F.coalesce("_sum", F.lit(0))
    return (
        sums.join(stored, "counter_id", "left")
        .join(first, "counter_id", "left")
        .select("counter_id", value.alias("value"), (F.coalesce("_events", F.lit(0)) + F.col("_n")).alias("events"))
    )


def start_counter_totals(
    spark: SparkSession, source: str, starts: DataFrame, state_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep ``value = start + Σ deltas`` and ``events`` per counter in ``state_dir/totals``."""
    table = VersionedTable(spark, f"{state_dir}/totals", TOTALS_SCHEMA)

    def publish(batch: DataFrame, epoch: int) -> None:
        table.upsert(_sums(batch), ["counter_id"], epoch, lambda sums, stored: _updated_totals(sums, stored, starts))

    events = distinct_event_stream(spark, source, max_files_per_trigger)
    return publish_batches(events, f"{state_dir}/checkpoint", publish)


def counter_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest published counter totals."""
    return VersionedTable(spark, f"{state_dir}/totals", TOTALS_SCHEMA).latest()


def start_running_counters(
    spark: SparkSession, source: str, starts: DataFrame, state_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Emit each counter's value after every distinct event, applied in
    arrival order: batch by batch, and by ``arrival_time, seq, event_id``
    within one.

    A batch's values start from the stored totals and are summed over range
    partitions, so a hot counter is spread over tasks. They are written to
    ``state_dir/running`` before the totals, whose commit makes them visible.
    """
    table = VersionedTable(spark, f"{state_dir}/totals", TOTALS_SCHEMA)

    def publish(batch: DataFrame, epoch: int) -> None:
        new = batch.persist()

        def merge(sums: DataFrame, totals: DataFrame) -> DataFrame:
            stored = totals.select("counter_id", F.col("value").alias("_value"))
            before = starts.join(stored, "counter_id", "full_outer").select(
                "counter_id", F.coalesce("_value", "initial").alias("initial")
            )
            order = ["arrival_time", "seq", "event_id"]
            values = running_sum(new, "counter_id", order, "delta", "value", start=before)
            values.select("event_id", "counter_id", "value").write.mode("overwrite").parquet(
                f"{state_dir}/running/epoch={epoch}"
            )
            return _updated_totals(sums, totals, starts)

        table.upsert(_sums(new), ["counter_id"], epoch, merge)
        new.unpersist()

    events = distinct_event_stream(spark, source, max_files_per_trigger)
    return publish_batches(events, f"{state_dir}/checkpoint", publish)


def last_running_epoch(spark: SparkSession, state_dir: str) -> int:
    """The last batch whose values are published; -1 before any."""
    return VersionedTable(spark, f"{state_dir}/totals", TOTALS_SCHEMA).last_version()


def running_counters(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rows emitted so far by the running-counter stream, with the ``epoch`` of their batch."""
    rows = read_written(spark, f"{state_dir}/running", RUNNING_SCHEMA)
    return rows.filter(F.col("epoch") <= last_running_epoch(spark, state_dir))
