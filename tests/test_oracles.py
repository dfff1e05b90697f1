"""Queries whose result SQL can state, checked against DuckDB on the same tables."""

import pytest

from quorum.plans import counters, federated, gradients, jobs, scores, sources, streams
from tests.conftest import tables
from tests.helpers import assert_matches_sql, duck

CASES = [
    (counters.count_rows, counters.COUNT_ROWS_SQL),
    (counters.counter_values, counters.COUNTER_VALUES_SQL),
    (counters.row_add, counters.ROW_ADD_SQL),
    (counters.running_counters, counters.COUNTER_RUNNING_SQL),
    (counters.counter_daily_close, counters.COUNTER_DAILY_CLOSE_SQL),
    (jobs.counter_job, counters.COUNTER_RUNNING_SQL),
    (gradients.weighted_gradient_mean, gradients.WEIGHTED_GRADIENT_MEAN_SQL),
    (gradients.simple_gradient_mean, gradients.SIMPLE_GRADIENT_MEAN_SQL),
    (gradients.gradient_norms, gradients.GRADIENT_NORMS_SQL),
    (gradients.round_party_weights, gradients.ROUND_PARTY_WEIGHTS_SQL),
    (gradients.round_weight_changes, gradients.ROUND_WEIGHT_CHANGES_SQL),
    (gradients.vector_step, gradients.VECTOR_STEP_SQL),
    (gradients.validate_gradient_reports, gradients.VALIDATE_GRADIENT_REPORTS_SQL),
    (jobs.validate_gradient_reports, gradients.VALIDATE_GRADIENT_REPORTS_SQL),
    (scores.party_mean_score, scores.PARTY_MEAN_SCORE_SQL),
    (scores.party_score_stats, scores.PARTY_SCORE_STATS_SQL),
    (scores.party_score_sums, scores.PARTY_SCORE_SUMS_SQL),
    (scores.party_record_counts, scores.PARTY_RECORD_COUNTS_SQL),
    (scores.distinct_parties, scores.DISTINCT_PARTIES_SQL),
    (scores.top_scores, scores.TOP_SCORES_SQL),
    (scores.sort_scores, scores.SORT_SCORES_SQL),
    (scores.score_features, scores.SCORE_FEATURES_SQL),
    (scores.score_features_bool, scores.SCORE_FEATURES_BOOL_SQL),
    (scores.doubled_scores, scores.DOUBLED_SCORES_SQL),
    (scores.high_score_rows, scores.HIGH_SCORE_ROWS_SQL),
    (scores.score_square_factor, scores.SCORE_SQUARE_FACTOR_SQL),
    (scores.party_registry_join, scores.PARTY_REGISTRY_JOIN_SQL),
    (scores.latest_score_snapshot, scores.LATEST_SCORE_SNAPSHOT_SQL),
    (jobs.latest_score_snapshot, scores.LATEST_SCORE_SNAPSHOT_SQL),
    (scores.schema_report, scores.SCHEMA_REPORT_SQL),
    (scores.read_parquet, scores.READ_PARQUET_SQL),
    (jobs.score_preprocessing_job, jobs.SCORE_PREPROCESSING_JOB_SQL),
    (jobs.shared_value_job, jobs.SHARED_VALUE_JOB_SQL),
    (federated.party_shapes, federated.PARTY_SHAPES_SQL),
    (federated.linear_predict, federated.LINEAR_PREDICT_SQL),
    (federated.sample_validation_counts, federated.VALIDATE_PARTY_SAMPLES_SQL),
    (jobs.validate_party_samples, federated.VALIDATE_PARTY_SAMPLES_SQL),
    (federated.nested_record_roundtrip, federated.NESTED_RECORD_ROUNDTRIP_SQL),
    (federated.sample_quarantine, federated.SAMPLE_QUARANTINE_SQL),
    (gradients.report_quarantine, gradients.REPORT_QUARANTINE_SQL),
    (sources.derive_labels, sources.DERIVE_LABELS_SQL),
    (sources.range_tensor, sources.RANGE_TENSOR_SQL),
    (sources.from_generator, sources.FROM_GENERATOR_SQL),
    (sources.map_rows, sources.MAP_ROWS_SQL),
    (streams.stream_counter_totals, counters.COUNTER_TOTALS_SQL),
    (streams.stream_counter_running, counters.ARRIVAL_ORDER_RUNNING_SQL),
    (streams.stream_score_snapshot, scores.LATEST_SCORE_SNAPSHOT_SQL),
    (streams.score_stats_stream, scores.PARTY_SCORE_STATS_SQL),
    (streams.stream_round_aggregate, gradients.WEIGHTED_GRADIENT_MEAN_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.rsplit('.', 1)[-1]}.{q.__name__}" for q, _ in CASES])
def test_matches_sql(spark, dataset, query, sql):
    d = tables(dataset)
    assert_matches_sql(query(spark, d), duck(d), sql)


def test_range_rows_matches_sql(spark, small):
    df = sources.range_rows(spark, small)
    stats = df.agg({"id": "sum"}).first()[0], df.count()
    assert stats == (499_999_500_000, 1_000_000)
