"""Score snapshots and per-party statistics kept up to date from a stream.

Score records may arrive in any order and batching, so exact
de-duplication of record ids needs state for every id seen (put it in a
RocksDB state store on a cluster). The per-key aggregates live in the
streaming state; every micro-batch upserts the keys it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quorum.functions import clean_party
from quorum.operators import snapshots
from quorum.sources.schemas import SCORE_SCHEMA
from quorum.streaming.sources import publish_batches, read_stream
from quorum.streaming.tables import VersionedTable

SNAPSHOT_SCHEMA = "party string, name string, score bigint, recorded_at timestamp, record_id bigint, records bigint"
STATS_SCHEMA = "party string, score_count bigint, mean_score double, max_score bigint, min_score bigint"


def start_score_snapshot(
    spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Upsert the latest score per (cleaned party, name) into ``state_dir/snapshot``.

    Record ids are de-duplicated in state, so an id delivered again in a
    later batch counts once; the winner is the max of (recorded_at,
    record_id), so an older record arriving late changes nothing.
    """
    rec = read_stream(spark, source, SCORE_SCHEMA, max_files_per_trigger).dropDuplicates(["record_id"])
    agg = snapshots.eligible_records(rec).groupBy(*snapshots.KEY).agg(
        F.max(snapshots.winner_struct()).alias("_w"), F.count(F.lit(1)).alias("records")
    )
    table = VersionedTable(spark, f"{state_dir}/snapshot", SNAPSHOT_SCHEMA)

    def publish(batch: DataFrame, epoch: int) -> None:
        table.upsert(snapshots._flatten(batch), snapshots.KEY, epoch)

    return publish_batches(agg, f"{state_dir}/checkpoint", publish, "update")


def score_snapshot(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest published snapshot."""
    return VersionedTable(spark, f"{state_dir}/snapshot", SNAPSHOT_SCHEMA).latest()


def start_score_stats(
    spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Per cleaned party: count, mean, max and min of scores, every row counting."""
    rec = read_stream(spark, source, SCORE_SCHEMA, max_files_per_trigger)
    agg = rec.select(clean_party("party").alias("party"), "score").groupBy("party").agg(
        F.count("score").alias("score_count"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
        F.min("score").alias("min_score"),
    )
    table = VersionedTable(spark, f"{state_dir}/stats", STATS_SCHEMA)

    def publish(batch: DataFrame, epoch: int) -> None:
        table.upsert(batch.withColumn("score_count", F.col("score_count").cast("bigint")), ["party"], epoch)

    return publish_batches(agg, f"{state_dir}/checkpoint", publish, "update")


def score_stats(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest published per-party statistics."""
    return VersionedTable(spark, f"{state_dir}/stats", STATS_SCHEMA).latest()
