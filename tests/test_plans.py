"""The physical plans are the ones wanted at scale: filters and columns
reach the scan, aggregations combine map-side, hot keys are spread."""

import contextlib
import io

import pytest

from quorum.operators import federated
from quorum.plans import counters, federated as fplans, gradients, scores, sources
from tests.helpers import duck, spark_rows


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_threshold_filter_reaches_the_scan(spark, small):
    p = plan(scores.high_score_rows(spark, small))
    assert "GreaterThanOrEqual(score,80)" in p


def test_summaries_read_only_needed_columns(spark, small):
    p = plan(scores.party_score_stats(spark, small))
    assert "ReadSchema: struct<party:string,score:bigint>" in p
    assert "partial_count" in p and "partial_avg" in p


def test_weighted_mean_combines_map_side(spark, small):
    p = plan(gradients.weighted_gradient_mean(spark, small))
    assert "partial_sum" in p


def test_local_gradient_pass_has_no_explode(spark, small):
    valid = fplans.valid_samples(spark, small, dim=5)
    p = plan(federated.local_gradients(valid, [1.0] * 5, 0.1, 1, 1))
    assert "Generate" not in p and "partial_sum" in p
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p


def test_counter_values_aggregate_before_join(spark, small):
    p = plan(counters.counter_values(spark, small))
    assert "partial_sum" in p


def test_running_counters_window_is_keyed_by_range_partition(spark, small):
    p = plan(counters.running_counters(spark, small))
    assert "hashpartitioning(counter_id" in p and "_range_part" in p
    assert "Window" in p


def test_doubled_score_threshold_reaches_the_scan(spark, small):
    from quorum.operators import scores as ops
    from quorum.sources import read_table

    p = plan(ops.score_pipeline(read_table(spark, small, "score_records")))
    assert "GreaterThanOrEqual(score,40)" in p


@pytest.mark.parametrize("size", ["1", "7", "10000"])
def test_score_features_do_not_depend_on_batches(spark, small, size):
    want = duck(small).sql(scores.SCORE_FEATURES_SQL).fetchall()
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    try:
        got = spark_rows(scores.score_features(spark, small))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_generated_tables_take_the_stored_types(spark, tmp_path):
    spark.createDataFrame([], "record_id int, party string, name string, score smallint").write.parquet(
        str(tmp_path / "score_records.parquet")
    )
    d = str(tmp_path)
    assert dict(sources.range_rows(spark, d).dtypes) == {"id": "int"}
    assert dict(sources.derive_labels(spark, d).dtypes)["score"] == "smallint"
    assert [r.data_type for r in scores.schema_report(spark, d).collect()] == ["int", "string", "string", "smallint"]
