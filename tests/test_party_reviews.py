"""Held-out parties, training participation, daily closes and in-memory tables
against plain Python over the same rows."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from quorum.operators import counters, federated, gradients, samples
from quorum.plans import gradients as gradient_plans
from quorum.plans import jobs
from quorum.sources import TABLE_SCHEMAS, generators, read_table
from tests.conftest import tables


def labeled_samples(spark, d):
    dims = {r.party_id: r.feature_dim for r in read_table(spark, d, "party_registry").collect()}
    rows = {r.sample_id: r for r in read_table(spark, d, "party_samples").collect()}
    out = defaultdict(lambda: ([], []))
    for r in rows.values():
        x = r.features
        if x is not None and None not in x and len(x) == dims.get(r.party_id) and r.label is not None:
            out[r.party_id][0].append(x)
            out[r.party_id][1].append(r.label)
    return {p: (np.array(x), np.array(y)) for p, (x, y) in out.items()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_holdout_matches_a_fit_per_party(spark, dataset, tmp_path):
    parties = labeled_samples(spark, tables(dataset))
    got = {r.party_id: r for r in jobs.party_holdout_eval(spark, tables(dataset), str(tmp_path)).collect()}
    assert got.keys() == parties.keys()
    for party, (x, y) in parties.items():
        group = [p for p in parties if parties[p][0].shape[1] == x.shape[1]]
        r = got[party]
        for members, mse in (([p for p in group if p != party], r.mse_others), (group, r.mse_all)):
            n = sum(len(parties[p][1]) for p in members)
            if n <= x.shape[1]:
                assert mse is None
                continue
            w = np.linalg.lstsq(*(np.concatenate([parties[p][i] for p in members]) for i in (0, 1)), rcond=None)[0]
            assert mse == pytest.approx(np.mean((x @ w - y) ** 2), rel=1e-9)
        assert (r.feature_dim, r.samples, r.other_samples) == (x.shape[1], len(y), sum(len(parties[p][1]) for p in group) - len(y))
    written = spark.read.parquet(f"{tmp_path}/weights")
    assert written.count() == len(parties) and "weights_others" in written.columns


def test_weights_that_samples_do_not_determine(spark):
    rng = np.random.default_rng(1)
    one_line = [("a", [v, 2 * v], float(v)) for v in rng.standard_normal(9).tolist()]
    free = [("b", rng.standard_normal(2).tolist(), 1.0) for _ in range(9)] + [("c", [0.5, 1.5, 2.5], 1.0)]
    df = spark.createDataFrame(one_line + free, "party_id string, features array<double>, label double")
    got = {r.party_id: r for r in federated.holdout_errors(df, federated.holdout_weights(df)).collect()}
    # b's others lie on one line; c has no others, and too few samples.
    assert got["a"].mse_others is not None and got["b"].mse_others is None and got["b"].mse_all is not None
    assert (got["c"].samples, got["c"].other_samples, got["c"].mse_others, got["c"].mse_all) == (1, 0, None, None)


def test_wide_statistics_match_numpy(spark):
    rng = np.random.default_rng(2)
    x, y = rng.standard_normal((300, 60)), rng.standard_normal(300)
    rows = [("ab"[i % 2], v.tolist(), float(t)) for i, (v, t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "party_id string, features array<double>, label double").repartition(5)
    for k, s in enumerate(federated.party_statistics(df, 60, "label")):
        own = slice(k, None, 2)
        assert s.n == 150 and np.allclose(s.xtx, x[own].T @ x[own]) and np.allclose(s.xty, x[own].T @ y[own])


def participation(rows):
    rows = list({r.report_id: r for r in rows}.values())
    good = [r for r in rows if r.gradient is not None and None not in r.gradient and (r.num_samples or 0) > 0]
    out = {}
    for job, party in {(r.job_id, r.party_id) for r in rows}:
        of_job = [r for r in good if r.job_id == job]
        own = [r for r in of_job if r.party_id == party]
        joined, total, cosines = {r.round for r in own}, sum(r.num_samples for r in of_job), []
        late = sum(any(o.round > r.round and o.submitted_at < r.submitted_at for o in of_job) for r in own)
        for r in own:
            others = [np.array(o.gradient) * o.num_samples for o in of_job if o.round == r.round and o.party_id != party]
            mean, g = sum(others), np.array(r.gradient)
            if others and np.linalg.norm(mean) * np.linalg.norm(g) > 0:
                cosines.append(g @ mean / np.linalg.norm(mean) / np.linalg.norm(g))
        share = sum(r.num_samples for r in own) / total if total else None
        out[job, party] = (len(joined), len({r.round for r in of_job}) - len(joined), late, share, np.mean(cosines) if cosines else None)
    return out


def assert_participation(got, expected):
    got = {(r.job_id, r.party_id): tuple(r)[2:] for r in got}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert [v is None for v in got[key]] == [v is None for v in row], (key, got[key], row)
        assert [v or 0 for v in got[key]] == pytest.approx([v or 0 for v in row], rel=1e-9, abs=1e-12), key


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_participation_matches_plain_python(spark, dataset):
    rows = read_table(spark, tables(dataset), "gradient_reports").collect()
    assert_participation(gradient_plans.training_participation(spark, tables(dataset)).collect(), participation(rows))


def test_participation_of_odd_reports(spark):
    at = dt.datetime(2026, 1, 5)
    rows = [
        (1, 1, 1, "a", [1.0, 0.0], 5, at), (1, 1, 1, "a", [1.0, 0.0], 5, at), (2, 1, 1, "b", [0.0, 0.0], 5, at),
        (3, 1, 2, "a", [0.1, 0.2], 3, at), (4, 1, 2, "a", [0.3, 0.1], 1, at), (5, 1, 2, "b", [0.2, 0.2], 2, at),
        (6, 1, 1, "c", [1.0, 1.0], 2, at + dt.timedelta(days=1)), (7, 1, 2, "d", None, 9, at), (8, 2, 1, "a", [1.0, None], 9, at),
        (9, 3, 1, "a", [1.0, 2.0], 9, at),
    ]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["gradient_reports"])
    assert_participation(gradients.participation(df).collect(), participation(df.collect()))


def test_daily_close_in_any_time_zone(spark):
    at = [dt.datetime(2026, 3, d, h, 30, tzinfo=dt.timezone.utc) for d, h in ((8, 23), (9, 0), (11, 12))]
    events = [(1, "c", 1, 5, at[0], at[1]), (2, "c", 2, None, at[1], at[1]), (3, "c", 3, 7, at[1], at[2]), (3, "c", 3, 7, at[1], at[2])]
    df = spark.createDataFrame(events, TABLE_SCHEMAS["counter_events"])
    starts = spark.createDataFrame([("c", 10, at[0])], TABLE_SCHEMAS["counter_starts"])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(map(tuple, counters.daily_close(df, starts).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [("c", dt.date(2026, 3, 8), 1, 5, 15, 10, 5), ("c", dt.date(2026, 3, 9), 2, 7, 22, 15, 7)]


def test_typed_frames_keep_nulls_and_large_keys(spark):
    schema = TABLE_SCHEMAS["training_runs"]
    rows = [(2**62 + 1, 5, None, 0.5, None, None, 7, 0.0), (3, 3, 4, 0.1, [0.0, 1.5, 2.0], 0.01, None, 0.1)]
    frame = pd.DataFrame(rows, columns=schema.fieldNames())
    assert frame["num_rounds"].dtype == float
    assert list(map(tuple, generators.from_typed_pandas(spark, frame, schema).collect())) == rows
    with pytest.raises(ValueError, match="num_rounds"):
        generators.from_typed_pandas(spark, frame.assign(num_rounds=1.5), schema)


def test_participants_add_up(spark, medium):
    runs, registry, rows = (read_table(spark, medium, t) for t in ("training_runs", "party_registry", "party_samples"))
    loaded = generators.from_arrow(spark, registry.toArrow(), TABLE_SCHEMAS["party_registry"])
    assert sorted(map(str, loaded.collect())) == sorted(map(str, registry.collect()))
    got = samples.run_participants(runs, loaded, rows).collect()
    counts = {r.party_id: r["count"] for r in samples.valid_samples(rows, registry).groupBy("party_id").count().collect()}
    dims = defaultdict(list)
    for r in registry.collect():
        dims[r.feature_dim].append(r.party_id)
    expected = {(r.run_id, p): counts.get(p, 0) for r in runs.collect() for p in dims[r.dim]}
    assert {(r.run_id, r.party_id): r.samples for r in got} == expected and len(got) == len(expected)
    for run in {r.run_id for r in got}:
        assert sum(r.share for r in got if r.run_id == run) == pytest.approx(1)


def test_a_run_without_samples_stops_no_other(spark, small, tmp_path):
    d = tmp_path / "tables"
    for name in ("party_registry", "party_samples"):
        read_table(spark, small, name).write.parquet(f"{d}/{name}.parquet")
    runs = read_table(spark, small, "training_runs")
    lone = spark.createDataFrame([(999, 77, 2, 0.1, None, None, None, 0.0)], runs.schema)
    runs.union(lone).write.parquet(f"{d}/training_runs.parquet")
    out = jobs.run_training_runs(spark, str(d), str(tmp_path / "out"))
    trained = {r.run_id for r in spark.read.parquet(out.tables["final_weights"]).collect()}
    assert trained == {r.run_id for r in runs.collect()}
    assert [tuple(r) for r in spark.read.parquet(out.tables["untrained_runs"]).collect()] == [(999, 77)]
