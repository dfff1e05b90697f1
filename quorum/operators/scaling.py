"""Bringing all parties' features to one common scale.

No party's samples are needed to find the scale, only a summary per position:
count, mean, sum of squared deviations, least and greatest value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def position_summaries(valid: DataFrame) -> DataFrame:
    """Each party's summary of every feature position."""
    elements = valid.select("party_id", "feature_dim", F.posexplode("features").alias("position", "x"))
    return elements.groupBy("party_id", "feature_dim", "position").agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        (F.var_pop("x") * F.count("x")).alias("squares"),
        F.min("x").alias("least"),
        F.max("x").alias("greatest"),
    )


def common_scale(summaries: DataFrame) -> DataFrame:
    """``(feature_dim, position, n, mean, sd)`` over all parties of equal
    ``feature_dim``; ``sd`` is 0 exactly where all values are equal."""
    key = ["feature_dim", "position"]
    means = summaries.groupBy(*key).agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("common"))
    # Squares around the common mean: those around a party's own, plus its distance.
    squares = F.col("squares") + F.col("n") * F.pow(F.col("mean") - F.col("common"), 2)
    sd = F.when(F.min("least") == F.max("greatest"), 0.0).otherwise(F.sqrt(F.sum(squares) / F.sum("n")))
    return summaries.join(means, key).groupBy(*key).agg(
        F.sum("n").alias("n"), F.first("common").alias("mean"), sd.alias("sd")
    )


def standardize(valid: DataFrame, scale: DataFrame) -> DataFrame:
    """Samples with every feature as ``(x − mean) / sd``, or 0 where ``sd`` is 0."""
    per_dim = scale.groupBy("feature_dim").agg(F.sort_array(F.collect_list(F.struct("position", "mean", "sd"))).alias("_s"))
    scaled = F.zip_with("features", "_s", lambda x, s: F.when(s["sd"] == 0, 0.0).otherwise((x - s["mean"]) / s["sd"]))
    # One row per feature_dim, as wide as a sample.
    return valid.join(F.broadcast(per_dim), "feature_dim").select("sample_id", "party_id", scaled.alias("features"), "label")
