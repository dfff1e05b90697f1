"""Stream queries: each runs its stream over a table's files until all
present data is processed, with fresh state, and returns the final result.

A restart reuses ``state_dir``: pass the same folder to resume from the
saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quorum.sources import new_run_dir, read_table, table_path
from quorum.streaming import counters, landing, models, rounds, scores
from quorum.streaming.sources import run_to_completion


def table_glob(tables_dir: str, name: str) -> str:
    """A stream source path matching the table's file or folder."""
    path = table_path(tables_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def stream_counter_totals(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each counter's start plus its distinct events' deltas, kept by a stream over the events."""
    state_dir = state_dir or new_run_dir(spark, "stream_counter_totals")
    starts = read_table(spark, tables_dir, "counter_starts")
    run_to_completion(counters.start_counter_totals(spark, table_glob(tables_dir, "counter_events"), starts, state_dir))
    return counters.counter_totals(spark, state_dir)


def stream_counter_running(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each counter's value after every distinct event, applied in arrival order."""
    state_dir = state_dir or new_run_dir(spark, "stream_counter_running")
    starts = read_table(spark, tables_dir, "counter_starts")
    run_to_completion(counters.start_running_counters(spark, table_glob(tables_dir, "counter_events"), starts, state_dir))
    return counters.running_counters(spark, state_dir).drop("epoch")


def stream_score_snapshot(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The latest score per (party, name), upserted batch by batch from a stream of records."""
    state_dir = state_dir or new_run_dir(spark, "stream_score_snapshot")
    source = table_glob(tables_dir, "score_records")
    run_to_completion(scores.start_score_snapshot(spark, source, state_dir))
    return scores.score_snapshot(spark, state_dir)


def score_stats_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-party count, mean, max and min of scores, kept by a stream over the records."""
    state_dir = state_dir or new_run_dir(spark, "score_stats_stream")
    source = table_glob(tables_dir, "score_records")
    run_to_completion(scores.start_score_stats(spark, source, state_dir))
    return scores.score_stats(spark, state_dir)


def stream_round_aggregate(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Sample-weighted mean gradient per (job, round, position), kept by a stream over reports."""
    state_dir = state_dir or new_run_dir(spark, "stream_round_aggregate")
    source = table_glob(tables_dir, "gradient_reports")
    run_to_completion(rounds.start_round_aggregate(spark, source, state_dir))
    return rounds.round_means(spark, state_dir)


def stream_model_fit(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The parties' joint linear model per feature_dim, kept by a stream over their samples."""
    state_dir = state_dir or new_run_dir(spark, "stream_model_fit")
    registry = read_table(spark, tables_dir, "party_registry")
    run_to_completion(models.start_model_fit(spark, table_glob(tables_dir, "party_samples"), registry, state_dir))
    return models.fitted_model(spark, state_dir)


def stream_ingest_landing_files(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Landed files ingested as they arrive; returns the committed good rows."""
    target = target or new_run_dir(spark, "stream_landing_ingest")
    source = table_glob(tables_dir, "landing_files")
    run_to_completion(landing.start_landing_ingest(spark, source, target))
    return landing.ingested_scores(spark, target)
