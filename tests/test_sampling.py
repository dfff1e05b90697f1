"""Bernoulli samples: repeatable however the table is split, and of the
right size."""

import math

from pyspark.sql import functions as F

from quorum.plans import scores
from tests.helpers import spark_rows


def test_sample_repeatable_across_splits(spark, medium):
    a = sorted(spark_rows(scores.sample_score_rows(spark, medium)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
        b = sorted(spark_rows(scores.sample_score_rows(spark, medium)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert a == b


def test_sample_size_within_bounds(spark, medium):
    r = scores.sampled_row_count(spark, medium).first()
    n, f = r["total_rows"], 0.1
    assert abs(r["sampled_rows"] - n * f) <= 6 * math.sqrt(n * f * (1 - f))
    assert scores.sample_score_rows(spark, medium).count() == r["sampled_rows"]


def test_sampled_means_within_bounds(spark, medium):
    full = scores.read_parquet(spark, medium).select(
        F.upper(F.regexp_replace("party", r"^\s+|\s+$", "")).alias("party"), "score"
    ).withColumn("party", F.when(F.col("party") == "", None).otherwise(F.col("party")))
    truth = {r["party"]: r for r in full.groupBy("party").agg(
        F.count("score").alias("n"), F.avg("score").alias("m"), F.stddev_pop("score").alias("s"),
        F.min("score").alias("lo"), F.max("score").alias("hi")).collect()}
    for r in scores.sampled_party_mean(spark, medium).collect():
        t = truth[r["party"]]
        if t["n"] < 100:
            assert t["lo"] <= r["est_mean"] <= t["hi"]
        else:
            assert abs(r["est_mean"] - t["m"]) <= 6 * t["s"] * math.sqrt(0.9 / (0.1 * t["n"])) + 1


def test_copies_are_drawn_independently(spark, tmp_path):
    # 2,000 copies of one made-up row: about 10% of them are kept, not all or none.
    rows = [(1, "P1", "a", 5, None)] * 2000
    spark.createDataFrame(rows, "record_id bigint, party string, name string, score bigint, recorded_at timestamp") \
        .coalesce(1).write.parquet(str(tmp_path / "score_records.parquet"))
    kept = scores.sample_score_rows(spark, str(tmp_path)).count()
    assert 100 < kept < 300


def test_sample_does_not_depend_on_the_files(spark, medium, tmp_path):
    records = scores.read_parquet(spark, medium)
    records.repartition(5).write.parquet(str(tmp_path / "five" / "score_records.parquet"))
    records.repartition(1).write.parquet(str(tmp_path / "one" / "score_records.parquet"))
    samples = [sorted(spark_rows(scores.sample_score_rows(spark, str(d)))) for d in (medium, tmp_path / "five", tmp_path / "one")]
    assert samples[0] == samples[1] == samples[2]
