"""Queries without a SQL statement, checked against plain Python on the
same tables or against the laws their results must obey."""

import csv
import datetime as dt
import json
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from quorum.plans import gradients, ingest, scores, sources
from tests.conftest import tables
from tests.helpers import spark_rows

FIELDS = ["party", "name", "score", "recorded_at"]
_EDGE = re.compile(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$")


def _party(p):
    if p is None:
        return None
    p = _EDGE.sub("", p).upper()
    return p or None


def _score(v):
    """(ok, value) for a raw score."""
    if v is None:
        return True, None
    if isinstance(v, bool):
        return False, None
    if isinstance(v, int):
        return True, v
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        return True, int(v)
    return False, None


def _time(v):
    if v is None:
        return True, None
    if not isinstance(v, str):
        return False, None
    try:
        t = dt.datetime.fromisoformat(v)
    except ValueError:
        return False, None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return True, round(t.timestamp() * 1_000_000)


def parse_file(path, fmt, body):
    """(good rows, bad line numbers) of one landed file, by plain Python."""
    if body.startswith("﻿"):
        body = body[1:]
    good, bad = [], []
    header_done = fmt != "csv"
    for no, raw in enumerate(body.split("\n"), 1):
        line = raw[:-1] if raw.endswith("\r") else raw
        if line.strip() == "":
            continue
        if not header_done:
            header_done = True
            continue
        if fmt == "csv":
            try:
                vals = next(csv.reader([line], strict=True))
            except csv.Error:
                bad.append(no)
                continue
            if len(vals) != 4:
                bad.append(no)
                continue
            rec = dict(zip(FIELDS, [v if v != "" else None for v in vals]))
        else:
            try:
                rec = json.loads(line, strict=False)
            except ValueError:
                bad.append(no)
                continue
            if not isinstance(rec, dict) or set(rec) != set(FIELDS):
                bad.append(no)
                continue
        ok_s, score = _score(rec["score"])
        ok_t, ts = _time(rec["recorded_at"])
        if not (ok_s and ok_t):
            bad.append(no)
            continue
        good.append((path, no, _party(rec["party"]), rec["name"], score, ts))
    return good, bad


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_ingestion_matches_python_parser(spark, dataset, tmp_path):
    d = tables(dataset)
    lf = pq.read_table(os.path.join(d, "landing_files.parquet")).to_pandas()
    first = lf.sort_values(["landed_at", "file_id"]).drop_duplicates("path")
    good, bad = [], []
    for r in first.itertuples():
        g, b = parse_file(r.path, r.format, r.body)
        good += g
        bad += [(r.path, n) for n in b]
    got = ingest.ingest_landing_files(spark, d, str(tmp_path / "target"))
    assert sorted(spark_rows(got), key=lambda t: (t[0], t[1])) == sorted(good, key=lambda t: (t[0], t[1]))
    quarantined = ingest.committed(spark, str(tmp_path / "target"), "quarantine")
    assert sorted((r["path"], r["line_no"]) for r in quarantined.collect()) == sorted(bad)


def test_custom_combiner_is_the_plain_mean(spark, medium):
    combined = {(r["job_id"], r["round"]): r for r in gradients.custom_combiner(spark, medium).collect()}
    plain = {}
    for r in gradients.simple_gradient_mean(spark, medium).collect():
        plain.setdefault((r["job_id"], r["round"]), {})[r["position"]] = (r["value"], r["parties"])
    assert set(combined) == set(plain)
    for key, r in combined.items():
        vec = [plain[key][j][0] for j in sorted(plain[key])]
        np.testing.assert_allclose(r["combined"], vec, rtol=1e-12)
        assert r["norm"] == pytest.approx(float(np.linalg.norm(vec)))
        assert r["parties"] == plain[key][0][1]


def test_union_feeds_count(spark, medium, tmp_path):
    u = sources.union_score_feeds(spark, medium)
    counts = {r["source"]: r["count"] for r in u.groupBy("source").count().collect()}
    assert counts["table"] == scores.read_parquet(spark, medium).count()
    assert counts["file"] == ingest.ingest_landing_files(spark, medium, str(tmp_path / "t")).count()


def test_take_rows_are_stored_rows(spark, medium):
    stored = set(spark_rows(scores.read_parquet(spark, medium)))
    taken = spark_rows(scores.take_rows(spark, medium))
    assert len(taken) == 5 and all(t in stored for t in taken)


def test_sample_is_a_sub_multiset(spark, medium):
    from collections import Counter

    stored = Counter(spark_rows(scores.read_parquet(spark, medium)))
    sample = Counter(spark_rows(scores.sample_score_rows(spark, medium)))
    assert all(stored[row] >= n for row, n in sample.items())


def test_landing_quarantine_matches_ingest(spark, medium, tmp_path):
    ingest.ingest_landing_files(spark, medium, str(tmp_path / "t"))
    a = sorted(spark_rows(sources.landing_quarantine(spark, medium)))
    b = sorted(spark_rows(ingest.committed(spark, str(tmp_path / "t"), "quarantine")))
    assert a == b and len(a) > 0


def test_convergence_history_agrees_with_final(spark, medium):
    from quorum.plans import federated

    hist = federated.convergence_history(spark, medium).orderBy("round").collect()
    final = federated.train_until_converged(spark, medium).first()
    assert sum(1 for r in hist if r["kept"]) == final["rounds"]
