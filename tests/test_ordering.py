"""Skew-safe running sums, global positions and top-k against brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quorum.operators import ordering


@pytest.fixture(scope="module")
def hot_events(spark):
    # One key holds most rows, as a hot counter would; copies of some events.
    rng = np.random.default_rng(7)
    n = 3000
    keys = np.where(rng.random(n) < 0.7, "hot", rng.choice(["a", "b", "c", "d"], n))
    seq = rng.integers(0, 10_000, n)
    delta = rng.integers(-50, 50, n).astype(object)
    delta[rng.random(n) < 0.05] = None
    pdf = pd.DataFrame({"event_id": np.arange(n), "counter_id": keys, "seq": seq, "delta": delta})
    pdf = pd.concat([pdf, pdf.sample(100, random_state=1)], ignore_index=True)
    df = spark.createDataFrame(pdf, "event_id bigint, counter_id string, seq bigint, delta bigint")
    return df, pdf


def _brute_force(pdf, starts):
    d = pdf.drop_duplicates("event_id").sort_values(["counter_id", "seq", "event_id"])
    d = d.assign(inc=pd.to_numeric(d["delta"]).fillna(0).astype("int64"))
    d["value"] = d.groupby("counter_id")["inc"].cumsum() + d["counter_id"].map(starts).fillna(0).astype("int64")
    return dict(zip(d["event_id"], d["value"]))


@pytest.mark.parametrize("partitions", [2, 16, 64])
def test_running_sum_matches_brute_force(spark, hot_events, partitions):
    df, pdf = hot_events
    starts = spark.createDataFrame([("hot", 100), ("a", None)], "counter_id string, initial bigint")
    got = ordering.running_sum(
        df, "counter_id", ["seq", "event_id"], "delta", "value", start=starts, dedupe_on="event_id",
        num_partitions=partitions,
    )
    rows = {r["event_id"]: r["value"] for r in got.collect()}
    assert rows == _brute_force(pdf, {"hot": 100})


def test_hot_key_is_spread_over_partitions(spark, hot_events):
    df, _ = hot_events
    ranged = ordering.range_partition_checkpoint(df, [F.col("counter_id"), F.col("seq"), F.col("event_id")], 16)
    per_part = ranged.filter(F.col("counter_id") == "hot").groupBy("_range_part").count().collect()
    assert len(per_part) >= 8
    assert max(r["count"] for r in per_part) < 0.3 * sum(r["count"] for r in per_part)


@pytest.mark.parametrize("partitions", [1, 5, 32])
def test_global_position_is_dense_and_ordered(spark, partitions):
    rng = np.random.default_rng(3)
    score = rng.integers(0, 20, 2000).astype(object)
    score[rng.random(2000) < 0.05] = None
    pdf = pd.DataFrame({"record_id": rng.integers(0, 1500, 2000), "score": score})
    df = spark.createDataFrame(pdf, "record_id bigint, score bigint")
    order = [F.col("score").desc_nulls_last(), F.col("record_id").asc()]
    out = ordering.global_position(df, order, "position", partitions).toPandas()
    assert sorted(out["position"]) == list(range(1, 2001))
    out = out.sort_values("position")
    expect = pdf.assign(s=pdf["score"].astype("float").fillna(-1)).sort_values(
        ["s", "record_id"], ascending=[False, True]
    )
    assert list(out["record_id"]) == list(expect["record_id"])


def test_top_k_distinct_with_many_copies(spark):
    # Record 1 is stored 50 times with the top score: it must count once.
    rows = [(1, 100)] * 50 + [(i, 100 - i) for i in range(2, 40)]
    df = spark.createDataFrame(rows, "record_id bigint, score bigint")
    top = ordering.top_k_distinct(df, 5, [F.col("score").desc(), F.col("record_id").asc()], "record_id")
    assert [(r["rank"], r["record_id"]) for r in top.orderBy("rank").collect()] == [
        (1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


def test_top_k_with_fewer_rows_than_k(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (2, 3)], "record_id bigint, score bigint")
    top = ordering.top_k_distinct(df, 5, [F.col("score").desc(), F.col("record_id").asc()], "record_id")
    assert [r["record_id"] for r in top.orderBy("rank").collect()] == [1, 2]
