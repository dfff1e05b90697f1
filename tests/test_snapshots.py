"""Snapshot merges: any split, any order, merged twice: same snapshot."""

import pytest
from pyspark.sql import functions as F

from quorum.plans import jobs, scores
from quorum.streaming.tables import VersionedTable
from tests.helpers import assert_same_rows, spark_rows


def test_merge_in_splits_and_twice(spark, medium, tmp_path):
    recs = scores.read_parquet(spark, medium)
    part = F.pmod(F.xxhash64("record_id"), F.lit(3))
    splits = [recs.filter(part == i) for i in (2, 0, 1)]
    for split in [*splits, recs, splits[0]]:
        out = jobs.merge_into_snapshot(spark, str(tmp_path / "snap"), split)
    assert_same_rows(spark_rows(out), spark_rows(scores.latest_score_snapshot(spark, medium)))


def test_a_merge_stopped_between_its_writes_loses_nothing(spark, small, tmp_path, monkeypatch):
    recs = scores.read_parquet(spark, small)
    half = F.pmod(F.xxhash64("record_id"), F.lit(2))
    d = str(tmp_path / "snap")
    jobs.merge_into_snapshot(spark, d, recs.filter(half == 0))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(VersionedTable, "replace", stop)
        jobs.merge_into_snapshot(spark, d, recs.filter(half == 1))
    out = jobs.merge_into_snapshot(spark, d, recs.filter(half == 1))
    assert_same_rows(spark_rows(out), spark_rows(scores.latest_score_snapshot(spark, small)))
