"""Declared schemas of the collaboration tables.

Reading with a declared schema avoids inference and fails fast on drift.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CONTACT = _s(("team", StringType()), ("email_domain", StringType()), ("quota_cpus", IntegerType()))

TABLE_SCHEMAS: dict[str, StructType] = {
    "party_registry": _s(
        ("party_id", StringType()),
        ("display_name", StringType()),
        ("region", StringType()),
        ("feature_dim", IntegerType()),
        ("joined_at", TimestampType()),
        ("tags", ArrayType(StringType())),
        ("settings", MapType(StringType(), StringType())),
        ("contact", CONTACT),
    ),
    "training_runs": _s(
        ("run_id", LongType()),
        ("dim", IntegerType()),
        ("num_rounds", IntegerType()),
        ("learning_rate", DoubleType()),
        ("initial_weights", ArrayType(DoubleType())),
        ("threshold", DoubleType()),
        ("max_rounds", IntegerType()),
        ("noise_sd", DoubleType()),
    ),
    "sweep_params": _s(("param_id", LongType()), ("multiplier", DoubleType()), ("task_offset", LongType())),
    "counter_events": _s(
        ("event_id", LongType()),
        ("counter_id", StringType()),
        ("seq", LongType()),
        ("delta", LongType()),
        ("event_time", TimestampType()),
        ("arrival_time", TimestampType()),
    ),
    "counter_starts": _s(("counter_id", StringType()), ("initial", LongType()), ("created_at", TimestampType())),
    "score_records": _s(
        ("record_id", LongType()),
        ("party", StringType()),
        ("name", StringType()),
        ("score", LongType()),
        ("recorded_at", TimestampType()),
    ),
    "landing_files": _s(
        ("file_id", LongType()),
        ("path", StringType()),
        ("format", StringType()),
        ("body", StringType()),
        ("landed_at", TimestampType()),
    ),
    "party_samples": _s(
        ("sample_id", LongType()),
        ("party_id", StringType()),
        ("features", ArrayType(DoubleType())),
        ("label", DoubleType()),
    ),
    "gradient_reports": _s(
        ("report_id", LongType()),
        ("job_id", LongType()),
        ("round", IntegerType()),
        ("party_id", StringType()),
        ("gradient", ArrayType(DoubleType())),
        ("num_samples", LongType()),
        ("submitted_at", TimestampType()),
    ),
}

SCORE_SCHEMA = TABLE_SCHEMAS["score_records"]
