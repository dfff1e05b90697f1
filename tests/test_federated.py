"""Federated training checked by a direct NumPy computation on the same valid samples."""

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from quorum.operators import federated
from quorum.plans import federated as plans
from tests.conftest import tables


def valid_pandas(tables_dir, dim=None, require_label=False):
    """Valid samples by an independent pandas reading of the rules."""
    s = pq.read_table(os.path.join(tables_dir, "party_samples.parquet")).to_pandas()
    reg = pq.read_table(os.path.join(tables_dir, "party_registry.parquet")).to_pandas()[["party_id", "feature_dim"]]
    s = s.drop_duplicates("sample_id").merge(reg, on="party_id")
    ok = s["features"].map(lambda f: f is not None) & s.apply(
        lambda r: r["features"] is not None and len(r["features"]) == r["feature_dim"]
        and not any(pd.isna(v) for v in r["features"]), axis=1)
    s = s[ok]
    if dim is not None:
        s = s[s["feature_dim"] == dim]
    if require_label:
        s = s[s["label"].notna()]
    return s


def numpy_gd(s, start, rate, rounds, label=False):
    x = np.vstack(s["features"].to_numpy())
    y = s["label"].to_numpy(dtype=float) if label else np.zeros(len(s))
    w = np.asarray(start, dtype=float)
    for _ in range(rounds):
        w = w - rate * x.T @ (x @ w - y) / len(x)
    return w


@pytest.fixture(scope="module")
def data():
    return tables("sf0.01")


def test_stats_training_equals_per_round_passes(spark, data):
    valid = plans.valid_samples(spark, data, dim=5)
    w = np.array([0.3, -0.2, 0.1, 0.0, 0.5])
    stats = federated.party_statistics(valid, 5)
    via_stats = federated.train(stats, w, 0.1, num_rounds=3).weights
    cur = w.copy()
    for r in range(3):
        step = federated.weighted_step(federated.local_gradients(valid, list(cur), round_no=r + 1), list(cur), 0.1)
        cur = np.array([x["weight"] for x in step.orderBy("position").collect()])
    np.testing.assert_allclose(via_stats, cur, rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(via_stats, numpy_gd(valid_pandas(data, 5), w, 0.1, 3), rtol=1e-9, atol=1e-12)


def test_pooled_gradient_law(spark, data):
    rows = plans.pooled_gradient(spark, data).orderBy("position").collect()
    s = valid_pandas(data, 5)
    x = np.vstack(s["features"].to_numpy())
    noiseless = x.T @ (x @ np.arange(1.0, 6.0)) / len(x)
    for r in rows:
        assert r["fed_value"] == pytest.approx(r["value"], rel=1e-9)
        j = r["position"]
        assert abs(r["value"] - noiseless[j]) <= 0.6 * np.sqrt((x[:, j] ** 2).sum()) / len(x)


def test_local_gradients_within_noise(spark, data):
    got = {r["party_id"]: r for r in plans.local_gradients(spark, data).collect()}
    s = valid_pandas(data, 5)
    assert set(got) == set(s["party_id"])
    for pid, g in s.groupby("party_id"):
        x = np.vstack(g["features"].to_numpy())
        exact = x.T @ (x @ np.arange(1.0, 6.0)) / len(x)
        assert got[pid]["num_samples"] == len(x)
        bound = 0.6 * np.sqrt((x**2).sum(axis=0)) / len(x)
        assert np.all(np.abs(np.array(got[pid]["gradient"]) - exact) <= bound)


def test_federated_round_within_noise(spark, data):
    got = np.array([r["weight"] for r in plans.federated_round(spark, data).orderBy("position").collect()])
    s = valid_pandas(data, 3)
    x = np.vstack(s["features"].to_numpy())
    exact = numpy_gd(s, [0.5, -0.5, 0.0], 0.2, 1)
    assert np.all(np.abs(got - exact) <= 0.12 * np.sqrt((x**2).sum(axis=0)) / len(x))


def test_training_job_weights_near_zero(spark, data):
    from quorum.plans import jobs

    w = np.array([r["weight"] for r in jobs.federated_training_job(spark, data).orderBy("position").collect()])
    n = len(valid_pandas(data, 5))
    assert len(w) == 5 and np.all(np.abs(w) <= 0.2 / np.sqrt(n))


def test_round_diagnostics_bounds(spark, data):
    rows = plans.round_diagnostics(spark, data).collect()
    s = valid_pandas(data, 5)
    r_all = np.sqrt(sum(float(np.dot(f, f)) for f in s["features"]))
    assert {r["round"] for r in rows} == {1, 2}
    for r in rows:
        g = s[s["party_id"] == r["party_id"]]
        rp = np.sqrt(sum(float(np.dot(f, f)) for f in g["features"]))
        assert r["num_samples"] == len(g)
        assert r["grad_norm"] <= 0.6 * rp / len(g)
        assert r["weight_norm"] <= 0.15 * r_all / len(s)


def test_convergence_rules(spark, data):
    res = plans.converge_from_random_start(spark, data)
    assert 1 <= res.rounds <= 10
    tested = [rec for rec in res.history if rec.round >= 2]
    if res.rounds < 10:
        assert not res.history[-1].kept and res.history[-1].step_norm < 1e-3
        assert all(rec.step_norm >= 1e-3 for rec in tested[:-1])
    s = valid_pandas(data, 5)
    x = np.vstack(s["features"].to_numpy())
    exact = numpy_gd(s, res.start, 0.6, res.rounds)
    assert np.all(np.abs(res.weights - exact) <= np.sqrt((x**2).sum(axis=0)) / len(x))


def test_train_runs_against_numpy(spark, data):
    runs = pq.read_table(os.path.join(data, "training_runs.parquet")).to_pandas().set_index("run_id")
    got = plans.federated_train_runs(spark, data).toPandas()
    for run_id, g in got.groupby("run_id"):
        cfg = runs.loc[run_id]
        s = valid_pandas(data, int(cfg["dim"]))
        start = cfg["initial_weights"] if cfg["initial_weights"] is not None else np.zeros(int(cfg["dim"]))
        rounds = int(g["rounds"].iloc[0])
        if not pd.isna(cfg["num_rounds"]):
            assert rounds == int(cfg["num_rounds"])
        exact = numpy_gd(s, start, cfg["learning_rate"], rounds)
        w = g.sort_values("position")["weight"].to_numpy()
        if cfg["noise_sd"] == 0:
            np.testing.assert_allclose(w, exact, rtol=1e-9, atol=1e-12)
        else:
            tol = 6 * cfg["learning_rate"] * cfg["noise_sd"] * rounds / np.sqrt(len(s))
            assert np.all(np.abs(w - exact) <= tol)


def test_training_runs_job_writes_its_tables(spark, data, tmp_path):
    from quorum.plans import jobs

    out = jobs.run_training_runs(spark, data, str(tmp_path / "runs"))
    final = spark.read.parquet(out.tables["final_weights"]).toPandas()
    assert sorted(map(tuple, final[["run_id", "position"]].to_numpy())) == sorted(
        map(tuple, plans.federated_train_runs(spark, data).toPandas()[["run_id", "position"]].to_numpy()))
    rounds = spark.read.parquet(out.tables["round_weights"]).toPandas()
    assert rounds.groupby("run_id")["round"].max().to_dict() == final.groupby("run_id")["rounds"].first().to_dict()
    q = spark.read.parquet(out.tables["quarantine"])
    assert q.count() > 0 and q.filter("reason is null").count() == 0


def test_history_ends_at_final_weights(spark, data):
    final = plans.federated_train_runs(spark, data).toPandas()
    hist = plans.run_round_history(spark, data).toPandas()
    for run_id, h in hist.groupby("run_id"):
        last = h.sort_values("round").iloc[-1]
        w = final[final.run_id == run_id].sort_values("position")["weight"].to_numpy()
        np.testing.assert_allclose(last["weights"], w)
        assert h["delta_norm"].isna().sum() == 1


def test_labeled_training_reaches_least_squares(spark, data):
    w = np.array([r["weight"] for r in plans.federated_train_labeled(spark, data).orderBy("position").collect()])
    s = valid_pandas(data, 5, require_label=True)
    x = np.vstack(s["features"].to_numpy())
    ls = np.linalg.lstsq(x, s["label"].to_numpy(dtype=float), rcond=None)[0]
    assert np.all(np.abs(w - ls) <= 0.02)
    mse = {r["party_id"]: r for r in plans.federated_model_eval(spark, data).collect()}
    for pid, g in s.groupby("party_id"):
        xg = np.vstack(g["features"].to_numpy())
        ref = float(np.mean((xg @ ls - g["label"].to_numpy()) ** 2))
        assert mse[pid]["samples"] == len(g)
        assert abs(mse[pid]["mse"] - ref) <= 0.02 + 0.02 * ref


def test_random_features_statistics_and_repeatability(spark, data):
    a = plans.random_features(spark, data)
    pdf = a.toPandas()
    reg = pq.read_table(os.path.join(data, "party_registry.parquet")).to_pandas()
    assert len(pdf) == 1000 * len(reg)
    dims = dict(zip(reg["party_id"], reg["feature_dim"]))
    assert all(len(f) == dims[p] for p, f in zip(pdf["party_id"], pdf["features"]))
    vals = np.concatenate(pdf["features"].to_numpy())
    m = len(vals)
    assert abs(vals.mean()) <= 6 / np.sqrt(m)
    assert abs(vals.var() - 1) <= 6 * np.sqrt(2 / m)
    b = a.repartition(13).toPandas().sort_values(["party_id", "sample_id"])
    pdf = pdf.sort_values(["party_id", "sample_id"])
    assert all(np.array_equal(x, y) for x, y in zip(pdf["features"], b["features"]))


def test_wide_gradients_equal_the_narrow_ones(spark):
    # Made-up samples of three parties, one without a name.
    rng = np.random.default_rng(5)
    rows = [(i, ["a", "b", None][i % 3], [float(v) for v in rng.normal(size=4)]) for i in range(50)]
    df = spark.createDataFrame(rows, "sample_id bigint, party_id string, features array<double>").repartition(4)
    for noise in (0.0, 0.1):
        wide, narrow = (
            {r.party_id: (r.num_samples, r.gradient) for r in f(df, [1.0, -2.0, 0.5, 3.0], noise, 7, 2).collect()}
            for f in (federated.wide_local_gradients, federated.local_gradients)
        )
        assert set(wide) == set(narrow) == {"a", "b", None}
        for party, (n, gradient) in narrow.items():
            assert wide[party][0] == n
            np.testing.assert_allclose(wide[party][1], gradient, rtol=1e-12)
