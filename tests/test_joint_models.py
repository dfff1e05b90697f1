"""Models and scales over all parties, against NumPy over the same rows."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from quorum.plans import jobs
from quorum.sources import read_table
from quorum.streaming import models
from quorum.streaming.sources import run_to_completion
from tests.conftest import tables
from tests.test_streaming import restarted, staged


def usable(spark, d, labeled=True):
    """``{feature_dim: {party: [(sample_id, features, label)]}}``"""
    dims = {r.party_id: r.feature_dim for r in read_table(spark, d, "party_registry").collect()}
    out = defaultdict(lambda: defaultdict(list))
    for r in {r.sample_id: r for r in read_table(spark, d, "party_samples").collect()}.values():
        x, ok = r.features, not labeled or (r.label is not None and math.isfinite(r.label))
        if ok and x is not None and len(x) == dims.get(r.party_id) and all(v is not None and math.isfinite(v) for v in x):
            out[len(x)][r.party_id].append((r.sample_id, x, r.label))
    return out


def fit(parties, weigh):
    x = np.concatenate([np.array([s[1] for s in p]) * weigh(len(p)) for p in parties.values()])
    y = np.concatenate([np.array([s[2] for s in p]) * weigh(len(p)) for p in parties.values()])
    w, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    return w if len(x) > x.shape[1] == rank else None


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_both_averages(spark, dataset, tmp_path):
    got = {r.party_id: r for r in jobs.averaging_comparison(spark, tables(dataset), str(tmp_path)).collect()}
    groups = usable(spark, tables(dataset))
    assert got.keys() == {p for g in groups.values() for p in g}
    for dim, parties in groups.items():
        fits = fit(parties, lambda n: 1.0), fit(parties, lambda n: n**-0.5)
        for party, rows in parties.items():
            r = got[party]
            assert (r.feature_dim, r.samples) == (dim, len(rows))
            for w, mse in zip(fits, (r.mse_weighted, r.mse_plain)):
                want = None if w is None else np.mean([(np.dot(x, w) - y) ** 2 for _, x, y in rows])
                assert mse == (want if want is None else pytest.approx(want, rel=1e-8))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_standardized_samples(spark, dataset, tmp_path):
    got = {r.sample_id: r for r in jobs.standardize_party_samples(spark, tables(dataset), str(tmp_path)).collect()}
    groups, seen = usable(spark, tables(dataset), labeled=False), 0
    for parties in groups.values():
        rows = [s for p in parties.values() for s in p]
        x = np.array([s[1] for s in rows])
        equal = x.min(axis=0) == x.max(axis=0)
        want = np.where(equal, 0, (x - x.mean(axis=0)) / np.where(equal, 1, x.std(axis=0)))
        np.testing.assert_allclose([got[s[0]].features for s in rows], want, rtol=1e-9, atol=1e-9)
        seen += len(rows)
    assert len(got) == seen
    assert set(os.listdir(tmp_path)) == {"party_summaries", "scale"}


def test_streamed_model_equals_one_fit(spark, tmp_path):
    d, state = tables("sf0.01"), str(tmp_path / "state")
    source, land_rest = staged(tmp_path, d, "party_samples", "sample_id", parts=4)
    registry = read_table(spark, d, "party_registry")
    restarted(lambda src, st: models.start_model_fit(spark, src, registry, st, max_files_per_trigger=1), source, land_rest, state)
    run_to_completion(models.start_model_fit(spark, source, registry, state))
    got = {(r.feature_dim, r.position): r for r in models.fitted_model(spark, state).collect()}
    groups = usable(spark, d)
    assert len(got) == sum(groups)
    for dim, parties in groups.items():
        w = fit(parties, lambda n: 1.0)
        for i in range(dim):
            assert got[dim, i].samples == sum(map(len, parties.values()))
            assert got[dim, i].weight == (None if w is None else pytest.approx(w[i], rel=1e-7, abs=1e-9))
