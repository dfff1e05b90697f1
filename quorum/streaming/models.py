"""The parties' joint linear model, kept up to date as labeled samples stream in.

A least-squares fit needs only the sums ``XᵀX`` and ``Xᵀy`` of all samples so far.
Each micro-batch adds its own to the stored ones and solves for the weights, so
the stored model always equals one fitted to all samples at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quorum.operators import federated, samples
from quorum.sources.schemas import TABLE_SCHEMAS
from quorum.streaming.sources import publish_batches, read_stream
from quorum.streaming.tables import VersionedTable

SUMS_SCHEMA = "feature_dim int, i int, j int, value double, n bigint"
MODEL_SCHEMA = "feature_dim int, position int, weight double, samples bigint"
SUMS_KEY = ["feature_dim", "i", "j"]


def _added(new: DataFrame, stored: DataFrame) -> DataFrame:
    old = stored.select(*SUMS_KEY, F.col("value").alias("_value"), F.col("n").alias("_n"))
    value, n = F.coalesce("_value", F.lit(0.0)) + F.col("value"), F.coalesce("_n", F.lit(0)) + F.col("n")
    return new.join(old, SUMS_KEY, "left").select(*SUMS_KEY, value.alias("value"), n.alias("n"))


def start_model_fit(
    spark: SparkSession, source: str, registry: DataFrame, state_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep one model per ``feature_dim`` in ``state_dir/model``.

    A sample counts once, also if it comes again after a restart: the ids of all
    samples seen are kept as exact state.
    """
    sums = VersionedTable(spark, f"{state_dir}/sums", SUMS_SCHEMA)
    model = VersionedTable(spark, f"{state_dir}/model", MODEL_SCHEMA)

    def publish(batch: DataFrame, epoch: int) -> None:
        usable = samples.finite_samples(samples.valid_samples(batch, registry, require_label=True), "label")
        grouped = usable.withColumn("party_id", F.col("feature_dim").cast("string"))
        sums.upsert(federated.party_moments(grouped, "label").drop("party_id"), SUMS_KEY, epoch, _added)
        # After a stop between the two commits, only the model is left to do.
        model.upsert(federated.fitted_weights(sums.latest()), ["feature_dim", "position"], epoch)

    stream = read_stream(spark, source, TABLE_SCHEMAS["party_samples"], max_files_per_trigger)
    return publish_batches(stream.dropDuplicates(["sample_id"]), f"{state_dir}/checkpoint", publish)


def fitted_model(spark: SparkSession, state_dir: str) -> DataFrame:
    """The model after the last published batch."""
    return VersionedTable(spark, f"{state_dir}/model", MODEL_SCHEMA).latest()
