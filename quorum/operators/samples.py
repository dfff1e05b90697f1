"""Party training samples: validation against the registry, and shapes.

Samples are ``(sample_id, party_id, features array<double>, label)``.
Re-delivered samples are exact copies and count once. A sample is valid when
its party is registered and ``features`` is present, has exactly the party's
``feature_dim`` elements, and holds no null element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.functions import index_weighted_sum

# The registry lists parties, not samples; beyond this many rows it is joined
# by a shuffle instead of a broadcast.
MAX_BROADCAST_REGISTRY_ROWS = 100_000


# Per-party validation counts, in output order.
COUNT_COLUMNS = ["valid_rows", "unregistered", "null_features", "bad_length", "null_elements"]


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_REGISTRY_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per ``sample_id``: copies are exact, so a whole-row
    ``distinct`` (a hash aggregate) drops them."""
    return samples.distinct()


def classify_samples(samples: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct samples with the party's ``feature_dim`` and a ``reason``
    (``unregistered``, ``null_features``, ``bad_length``, ``null_elements``,
    or null when valid)."""
    reg = small_side(registry.select("party_id", "feature_dim"))
    s = distinct_samples(samples).join(reg, "party_id", "left")
    reason = (
        F.when(F.col("feature_dim").isNull(), F.lit("unregistered"))
        .when(F.col("features").isNull(), F.lit("null_features"))
        .when(F.size("features") != F.col("feature_dim"), F.lit("bad_length"))
        .when(F.exists("features", lambda v: v.isNull()), F.lit("null_elements"))
    )
    return s.withColumn("reason", reason)


def valid_samples(
    samples: DataFrame, registry: DataFrame, dim: int | None = None, require_label: bool = False
) -> DataFrame:
    """Valid distinct samples, optionally only of parties with ``feature_dim
    == dim`` and with a present label."""
    reg = registry.select("party_id", "feature_dim")
    if dim is not None:
        reg = reg.filter(F.col("feature_dim") == F.lit(dim))
    s = samples.join(small_side(reg), "party_id", "inner")
    if require_label:
        s = s.filter(F.col("label").isNotNull())
    ok = (
        F.col("features").isNotNull()
        & (F.size("features") == F.col("feature_dim"))
        & ~F.exists("features", lambda v: v.isNull())
    )
    # Copies are dropped last, so that only usable samples are shuffled.
    return distinct_samples(s.filter(ok))


def finite_samples(valid: DataFrame, *columns: str) -> DataFrame:
    """Valid samples whose features, and the named ``columns``, are all finite."""

    def finite(v: F.Column) -> F.Column:
        return ~F.isnan(v) & (F.abs(v) != float("inf"))

    for c in columns:
        valid = valid.filter(finite(F.col(c)))
    return valid.filter(F.forall("features", finite))


def validation_counts(samples: DataFrame, registry: DataFrame) -> DataFrame:
    """Per party in the samples: valid rows, rejected rows by reason, and
    stored repeats."""
    stored = samples.groupBy("party_id").agg(F.count(F.lit(1)).alias("_stored"))
    c = classify_samples(samples, registry)
    per_party = c.groupBy("party_id").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_rows"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in
          ["unregistered", "null_features", "bad_length", "null_elements"]],
        F.count(F.lit(1)).alias("_distinct"),
    )
    out = per_party.join(stored, "party_id")
    return out.select(
        "party_id",
        *[F.col(c).cast("bigint") for c in COUNT_COLUMNS],
        (F.col("_stored") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
    )


def party_shapes(samples: DataFrame) -> DataFrame:
    """Per party: distinct samples, null feature vectors, and the shortest
    and longest vector length among the rest."""
    s = distinct_samples(samples.select("sample_id", "party_id", "features"))
    n = F.when(F.col("features").isNotNull(), F.size("features"))
    return s.groupBy("party_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("features").isNull(), 1)).cast("bigint").alias("null_features"),
        F.min(n).cast("int").alias("min_len"),
        F.max(n).cast("int").alias("max_len"),
    )


def predict_index_weights(samples: DataFrame) -> DataFrame:
    """``Σ_j j · x_j`` (1-based j) for every distinct sample."""
    return distinct_samples(samples.select("sample_id", "party_id", "features")).select(
        "sample_id", "party_id", index_weighted_sum("features").alias("prediction")
    )


def run_participants(runs: DataFrame, registry: DataFrame, samples: DataFrame) -> DataFrame:
    """Per training run and party whose ``feature_dim`` is the run's ``dim``:
    settings of both, the party's valid ``samples`` and its ``share`` of the
    run's, null if the run has none."""
    counts = valid_samples(samples, registry).groupBy("party_id").agg(F.count(F.lit(1)).alias("samples"))
    parties = registry.join(small_side(counts), "party_id", "left").na.fill(0, ["samples"])
    totals = parties.groupBy(F.col("feature_dim").alias("dim")).agg(F.sum("samples").alias("total"))
    return (
        parties.join(small_side(runs), parties["feature_dim"] == runs["dim"])
        .join(small_side(totals), "dim")
        .select(
            "run_id", "party_id", "num_rounds", "threshold", "initial_weights", "joined_at", "tags", "settings", "samples",
            F.when(F.col("total") > 0, F.col("samples") / F.col("total")).alias("share"),
        )
    )
