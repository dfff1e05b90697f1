"""Small exact cases: gradient combining, score features, counters, row maps."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quorum.operators import counters, federated, gradients, scores, sweeps
from quorum.plans import sources
from tests.helpers import spark_rows

REPORT_SCHEMA = "report_id bigint, job_id bigint, round int, party_id string, gradient array<double>, num_samples bigint"


def _reports(spark, rows):
    return spark.createDataFrame(
        [(i, 1, 1, p, g, n) for i, (p, g, n) in enumerate(rows)], REPORT_SCHEMA
    )


def _vector(df, col="value"):
    return [r[col] for r in df.orderBy("position").collect()]


@pytest.mark.parametrize(
    "rows,weighted,plain",
    [
        ([("a", [1.0, 1.0], 100), ("b", [3.0, 3.0], 300)], [2.5, 2.5], [2.0, 2.0]),
        ([("a", [10.0, 0.0], 100), ("b", [0.0, 10.0], 900)], [1.0, 9.0], [5.0, 5.0]),
        ([("a", [2.0, -1.0, 0.5], 1000)], [2.0, -1.0, 0.5], [2.0, -1.0, 0.5]),
    ],
)
def test_weighted_and_plain_means(spark, rows, weighted, plain):
    df = _reports(spark, rows)
    np.testing.assert_allclose(_vector(gradients.weighted_mean_by_round(df)), weighted, rtol=1e-7)
    np.testing.assert_allclose(_vector(gradients.plain_mean_by_round(df)), plain, rtol=1e-7)
    combined = gradients.combine_rounds(df).first()
    np.testing.assert_allclose(combined["combined"], plain, rtol=1e-7)
    assert combined["norm"] == pytest.approx(float(np.linalg.norm(plain)))


def test_scaling_counts_leaves_weighted_mean(spark):
    a = _reports(spark, [("a", [1.0, 4.0], 10), ("b", [3.0, 0.0], 30)])
    b = _reports(spark, [("a", [1.0, 4.0], 70), ("b", [3.0, 0.0], 210)])
    np.testing.assert_allclose(
        _vector(gradients.weighted_mean_by_round(a)), _vector(gradients.weighted_mean_by_round(b)), rtol=1e-12
    )


def test_no_counting_report_gives_no_rows(spark):
    df = _reports(spark, [("a", None, 10), ("b", [1.0], 0), ("c", [1.0], None)])
    assert gradients.weighted_mean_by_round(df).count() == 0


def test_repeated_reports_count_once(spark):
    rows = [(1, 1, 1, "a", [1.0], 1), (1, 1, 1, "a", [1.0], 1), (2, 1, 1, "b", [4.0], 3)]
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    r = gradients.weighted_mean_by_round(df).first()
    assert (r["value"], r["parties"], r["total_samples"]) == (pytest.approx(3.25), 2, 4)


def test_training_on_nothing_raises():
    with pytest.raises(ValueError):
        federated.train([], [0.0, 0.0], 0.1, num_rounds=1)


def test_exact_two_party_round(spark):
    # Party A has rows [1, 0] and [0, 2]; party B has [1, 1]; weights [1, 1].
    samples = spark.createDataFrame(
        [("A", 1, [1.0, 0.0]), ("A", 2, [0.0, 2.0]), ("B", 3, [1.0, 1.0])],
        "party_id string, sample_id bigint, features array<double>",
    )
    local = {r["party_id"]: r for r in federated.local_gradients(samples, [1.0, 1.0]).collect()}
    np.testing.assert_allclose(local["A"]["gradient"], [0.5, 2.0])
    np.testing.assert_allclose(local["B"]["gradient"], [2.0, 2.0])
    step = federated.weighted_step(federated.local_gradients(samples, [1.0, 1.0]), [1.0, 1.0], 0.1)
    np.testing.assert_allclose(_vector(step, "weight"), [0.9, 0.8])
    stats = federated.party_statistics(samples, 2)
    res = federated.train(stats, [1.0, 1.0], 0.1, num_rounds=1)
    np.testing.assert_allclose(res.weights, [0.9, 0.8])


def test_score_fixture(spark):
    # The preprocessing demo's two parties: A scores 50 + i % 50, B 30 + i % 70.
    demo = sources.generators.labelled_parties(spark, 100, sources.DEMO_PARTIES)
    stats = {r["party"]: r for r in scores.party_stats(demo).collect()}
    assert (stats["A"]["score_count"], stats["A"]["mean_score"], stats["A"]["min_score"], stats["A"]["max_score"]) == (
        100, 74.5, 50, 99)
    assert (stats["B"]["score_count"], stats["B"]["mean_score"], stats["B"]["min_score"], stats["B"]["max_score"]) == (
        100, 58.5, 30, 99)
    sums = {r["party"]: r["score_sum"] for r in scores.party_sums(demo).collect()}
    assert sums == {"A": 7450, "B": 5850}
    passed = scores.add_score_features(demo).groupBy("party").agg(F.sum("passed").alias("p"))
    assert {r["party"]: r["p"] for r in passed.collect()} == {"A": 80, "B": 40}
    kept = scores.score_pipeline(demo).groupBy("party").count()
    assert {r["party"]: r["count"] for r in kept.collect()} == {"A": 100, "B": 80}
    assert [r["score"] for r in demo.orderBy(F.desc("score")).limit(5).collect()] == [99, 99, 99, 98, 98]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_counter_fixture(spark, partitions):
    events = spark.createDataFrame(
        [(i, "c0", i, d) for i, d in enumerate([1, 2, 3, 4, 5])]
        + [(10 + i, "c10", i, d) for i, d in enumerate([1, 2, 3])]
        + [(20 + i, f"k{i}", 0, 1) for i in range(3)],
        "event_id bigint, counter_id string, seq bigint, delta bigint",
    )
    starts = spark.createDataFrame(
        [("c0", 0), ("c10", 10), ("k0", 0), ("k1", 0), ("k2", 0), ("idle", 20)], "counter_id string, initial bigint"
    )
    run = counters.running_counter_values(events, starts, num_partitions=partitions)
    got = {r["event_id"]: r["value"] for r in run.collect()}
    assert [got[i] for i in range(5)] == [1, 3, 6, 10, 15]
    assert [got[10 + i] for i in range(3)] == [11, 13, 16]
    assert [got[20 + i] for i in range(3)] == [1, 1, 1]
    cur = {r["counter_id"]: r["value"] for r in counters.counter_values(events, starts).collect()}
    assert cur == {"c0": 15, "c10": 16, "k0": 1, "k1": 1, "k2": 1, "idle": 20}


def test_row_maps(spark):
    pairs = spark.createDataFrame([(i, i, i + 1) for i in range(8)], "event_id bigint, seq bigint, delta bigint")
    assert [r["total"] for r in counters.add_columns(pairs).orderBy("event_id").collect()] == list(range(1, 17, 2))
    xs = spark.createDataFrame([(i, i) for i in range(5)], "record_id bigint, score bigint")
    assert [r["value"] for r in scores.square_times(xs, factor=1).orderBy("record_id").collect()] == [0, 1, 4, 9, 16]
    assert [r["value"] for r in scores.square_times(xs.limit(4), factor=2).orderBy("record_id").collect()] == [
        0, 2, 8, 18]


def test_shared_value_sweeps(spark):
    values = spark.range(1_000_000).withColumnRenamed("id", "score")
    params = spark.createDataFrame([(m, float(m), 0) for m in range(1, 5)], "param_id bigint, multiplier double, task_offset bigint")
    got = {r["param_id"]: r["scaled_sum"] for r in sweeps.sweep(values, params).collect()}
    assert got == {m: 499_999_500_000.0 * m for m in range(1, 5)}
    small = spark.range(100).withColumnRenamed("id", "score")
    offs = spark.createDataFrame([(i, 1.0, i) for i in range(5)], "param_id bigint, multiplier double, task_offset bigint")
    assert sorted(r["offset_count"] for r in sweeps.sweep(small, offs).collect()) == [100, 101, 102, 103, 104]


def test_nested_record_roundtrip(spark, tmp_path):
    rows = [([1, 2, 3], ["a", "b"], {"k": "v"}, 42)]
    df = spark.createDataFrame(rows, "array array<bigint>, list array<string>, dict map<string,string>, scalar bigint")
    df.write.parquet(str(tmp_path / "nested"))
    assert spark_rows(spark.read.parquet(str(tmp_path / "nested"))) == spark_rows(df)


def test_combine_weighted_on_the_driver(spark):
    assert gradients.combine_weighted(_reports(spark, [("a", [1.0, 1.0], 100), ("b", [3.0, 3.0], 300)])) == [2.5, 2.5]
    with pytest.raises(ValueError):
        gradients.combine_weighted(spark.createDataFrame([], REPORT_SCHEMA))
    with pytest.raises(ValueError):
        gradients.combine_weighted(_reports(spark, [("a", [1.0], 0)]))


def test_python_row_functions_match_built_ins(spark):
    from quorum.operators import batch_udfs, landing

    # Made-up file bodies: CRLF, Unicode, no final newline, empty.
    files = spark.createDataFrame(
        [(1, "a", "x\r\ny\n"), (2, "b", "zoë"), (3, "c", "")], "file_id bigint, path string, body string"
    )

    def lines(body):
        return body.count("\n") + (1 if body and not body.endswith("\n") else 0)

    mapped = batch_udfs.map_rows(files, lines, "bigint", ["body"], "py_lines")
    prof = landing.file_profile(files).join(mapped.select("file_id", "py_lines"), "file_id")
    assert all(r["lines"] == r["py_lines"] for r in prof.collect())
    kept = batch_udfs.filter_rows(scores.add_score_features(
        spark.createDataFrame([(1, 90), (2, 50), (3, None)], "record_id bigint, score bigint")),
        lambda f: f["score"] >= 80, ["score"])
    assert [r["record_id"] for r in kept.collect()] == [1]


def test_tagged_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(1,)], "x int")
    out = scores.union_tagged({"t": a, "f": b})
    assert sorted(tuple(r) for r in out.collect()) == [("f", 1), ("t", 1), ("t", 1)]


def test_frames_from_pandas_and_arrow(spark):
    import pandas as pd
    import pyarrow as pa

    from quorum.sources import generators

    pdf = pd.DataFrame({"a": [1, 2], "b": ["x", None]})
    assert spark_rows(generators.from_pandas(spark, pdf, "a bigint, b string")) == [(1, "x"), (2, None)]
    assert spark_rows(generators.from_arrow(spark, pa.Table.from_pandas(pdf))) == [(1, "x"), (2, None)]
