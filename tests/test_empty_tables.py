"""Every query on tables with no rows: empty results, or a clear error where
there is nothing to train on."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from quorum.plans import counters, federated, gradients, ingest, jobs, scores, sources, streams


@pytest.fixture(scope="module")
def empty(small, tmp_path_factory):
    d = tmp_path_factory.mktemp("empty")
    for f in glob.glob(os.path.join(small, "*.parquet")):
        t = pq.read_table(f)
        pq.write_table(t.slice(0, 0), os.path.join(d, os.path.basename(f)))
    return str(d)


EMPTY_RESULTS = [
    counters.counter_values, counters.row_add, counters.running_counters,
    gradients.weighted_gradient_mean, gradients.simple_gradient_mean, gradients.custom_combiner,
    gradients.round_weight_changes, gradients.validate_gradient_reports,
    scores.party_score_stats, scores.top_scores, scores.sort_scores, scores.sample_score_rows,
    scores.latest_score_snapshot, scores.party_registry_join,
    federated.party_shapes, federated.linear_predict, federated.local_gradients, federated.random_features,
    jobs.score_preprocessing_job, jobs.counter_job, jobs.validate_party_samples, jobs.validate_gradient_reports,
    jobs.latest_score_snapshot, ingest.ingest_landing_files, sources.union_score_feeds, sources.map_rows,
    streams.stream_counter_totals, streams.stream_score_snapshot, streams.stream_ingest_landing_files,
]


@pytest.mark.parametrize("query", EMPTY_RESULTS, ids=[f"{q.__module__.rsplit('.', 1)[-1]}.{q.__name__}" for q in EMPTY_RESULTS])
def test_empty_tables_give_empty_results(spark, empty, query):
    assert query(spark, empty).count() == 0


def test_counts_on_empty_tables(spark, empty):
    assert tuple(counters.count_rows(spark, empty).first()) == (0, 0)
    assert tuple(scores.sampled_row_count(spark, empty).first()) == (0, 0)


@pytest.mark.parametrize("query", [jobs.federated_training_job, federated.round_diagnostics, jobs.federated_train_labeled])
def test_training_without_samples_fails_clearly(spark, empty, query):
    with pytest.raises(ValueError, match="no valid samples"):
        query(spark, empty)
