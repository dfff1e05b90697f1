"""Per-round weighted gradient means kept up to date as reports stream in.

Re-delivered reports are exact copies and can come at any time, so the ids of
all reports seen are kept as exact state, without a watermark. A report that
arrives after later rounds updates its own round's sums in the state, and the
round is published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quorum.sources.schemas import TABLE_SCHEMAS
from quorum.streaming.sources import publish_batches, read_stream
from quorum.streaming.tables import VersionedTable

ROUND_MEAN_SCHEMA = "job_id bigint, round int, position int, value double, parties bigint, total_samples bigint"
KEY = ["job_id", "round", "position"]


def start_round_aggregate(
    spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep ``Σ n·g``, ``Σ n`` and the report count per (job, round, position)."""
    rep = read_stream(spark, source, TABLE_SCHEMAS["gradient_reports"], max_files_per_trigger)
    distinct = rep.dropDuplicates(["report_id"])
    counting = distinct.filter(
        F.col("gradient").isNotNull() & F.col("num_samples").isNotNull() & (F.col("num_samples") > 0)
    )
    el = counting.select("job_id", "round", "num_samples", F.posexplode("gradient").alias("position", "g"))
    sums = el.groupBy(*KEY).agg(
        F.sum(F.col("num_samples") * F.col("g")).alias("_wsum"),
        F.sum("num_samples").alias("total_samples"),
        F.count(F.lit(1)).alias("parties"),
    )
    table = VersionedTable(spark, f"{state_dir}/round_means", ROUND_MEAN_SCHEMA)

    def publish(batch: DataFrame, epoch: int) -> None:
        upd = batch.select(
            "job_id",
            "round",
            F.col("position").cast("int"),
            (F.col("_wsum") / F.col("total_samples")).alias("value"),
            F.col("parties").cast("bigint"),
            F.col("total_samples").cast("bigint"),
        )
        table.upsert(upd, KEY, epoch)

    return publish_batches(sums, f"{state_dir}/checkpoint", publish, "update")


def round_means(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest published per-round weighted means."""
    return VersionedTable(spark, f"{state_dir}/round_means", ROUND_MEAN_SCHEMA).latest()
