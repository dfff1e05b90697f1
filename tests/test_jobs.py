"""The tables each job writes hold what the matching queries return."""

from pyspark.sql import functions as F

from quorum.plans import counters, federated, gradients, jobs, scores
from tests.helpers import assert_same_rows, spark_rows


def _t(spark, out, name):
    return spark.read.parquet(out.tables[name])


def test_score_preprocessing_outputs(spark, small, tmp_path):
    out = jobs.run_score_preprocessing(spark, small, str(tmp_path / "pre"))
    assert_same_rows(spark_rows(_t(spark, out, "party_stats")), spark_rows(scores.party_score_stats(spark, small)))
    assert_same_rows(spark_rows(_t(spark, out, "party_mean")), spark_rows(scores.party_mean_score(spark, small)))
    assert_same_rows(spark_rows(_t(spark, out, "parties")), spark_rows(scores.distinct_parties(spark, small)))
    assert_same_rows(spark_rows(_t(spark, out, "top5")), spark_rows(scores.top_scores(spark, small)))
    assert_same_rows(spark_rows(_t(spark, out, "sample_count")), spark_rows(scores.sampled_row_count(spark, small)))
    assert_same_rows(spark_rows(_t(spark, out, "schema")), spark_rows(scores.schema_report(spark, small)))
    feats = _t(spark, out, "features")
    stored = scores.read_parquet(spark, small)
    assert feats.count() == stored.filter(F.col("score") >= 40).count()
    assert feats.filter(F.col("passed") != 1).count() == 0


def test_counter_job_outputs(spark, small, tmp_path):
    out = jobs.run_counter_job(spark, small, str(tmp_path / "cj"))
    assert_same_rows(spark_rows(_t(spark, out, "current_values")), spark_rows(counters.counter_values(spark, small)))
    assert_same_rows(spark_rows(_t(spark, out, "running_values")), spark_rows(counters.running_counters(spark, small)))


def test_validation_outputs(spark, small, tmp_path):
    out = jobs.run_sample_validation(spark, small, str(tmp_path / "sv"))
    valid = _t(spark, out, "valid_samples")
    assert_same_rows(
        spark_rows(valid.select("sample_id")), spark_rows(federated.valid_samples(spark, small).select("sample_id"))
    )
    quarantine = _t(spark, out, "quarantine").select("sample_id", "party_id", "reason")
    assert_same_rows(spark_rows(quarantine), spark_rows(federated.sample_quarantine(spark, small)))
    rep = jobs.run_report_validation(spark, small, str(tmp_path / "rv"))
    rq = _t(spark, rep, "quarantine").select("report_id", "job_id", "round", "party_id", "copies", "reason")
    assert_same_rows(spark_rows(rq), spark_rows(gradients.report_quarantine(spark, small)))


def test_training_job_outputs(spark, medium, tmp_path):
    out = jobs.run_federated_training(spark, medium, str(tmp_path / "ft"))
    hist = _t(spark, out, "history")
    assert sorted(r["round"] for r in hist.select("round").distinct().collect()) == [1, 2, 3]
    assert _t(spark, out, "weights").count() == 5
    assert _t(spark, out, "plain_mean_gradient").count() == 5
    conv = _t(spark, out, "convergence").orderBy("round").collect()
    assert 1 <= len(conv) <= 10 and all(r["step_norm"] >= 0 for r in conv)
