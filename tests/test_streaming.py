"""Streams equal their batch counterparts across many micro-batches and a
stop/restart from the saved progress."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quorum.plans import counters, gradients, ingest, scores
from quorum.sources import TABLE_SCHEMAS, table_path
from quorum.streaming import counters as scount
from quorum.streaming import landing as sland
from quorum.streaming import rounds as srounds
from quorum.streaming import scores as sscores
from quorum.streaming.sources import run_to_completion
from quorum.streaming.tables import VersionedTable
from tests.conftest import tables
from tests.helpers import assert_same_rows, spark_rows


def split_into_files(tables_dir, name, order_col, parts, out_dir):
    """The table sorted by ``order_col`` and cut into ``parts`` files."""
    t = pq.read_table(table_path(tables_dir, name)).sort_by(order_col)
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = out_dir / f"part-{i:03d}.parquet"
        pq.write_table(chunk, p)
        paths.append(p)
    return paths


def staged(tmp_path, tables_dir, name, order_col, parts=6):
    """A source folder holding the first half of the table's files, and a
    function that lands the rest. Files land with increasing modification
    times, the order in which a file stream picks them up."""
    files = split_into_files(tables_dir, name, order_col, parts, tmp_path)
    src = tmp_path / "inbox"
    src.mkdir()

    def land(batch):
        for i, f in batch:
            target = src / f.name
            target.write_bytes(f.read_bytes())
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))

    indexed = list(enumerate(files))
    land(indexed[: parts // 2])
    return str(src), lambda: land(indexed[parts // 2 :])


def restarted(start, source, land_rest, state):
    """Run over the files present, stop, land the rest, and resume with the same state."""
    run_to_completion(start(source, state))
    land_rest()
    run_to_completion(start(source, state))


@pytest.fixture(scope="module")
def data():
    return tables("sf0.01")


def test_counter_totals_across_restart(spark, data, tmp_path):
    source, land_rest = staged(tmp_path, data, "counter_events", "arrival_time")
    starts = spark.read.parquet(table_path(data, "counter_starts"))
    state = str(tmp_path / "state")
    restarted(lambda src, st: scount.start_counter_totals(spark, src, starts, st, max_files_per_trigger=1),
              source, land_rest, state)
    # Re-running over the same files adds nothing.
    run_to_completion(scount.start_counter_totals(spark, source, starts, state, max_files_per_trigger=1))
    batch = counters.counter_values(spark, data).filter(F.col("events") > 0).select("counter_id", "value", "events")
    assert_same_rows(spark_rows(scount.counter_totals(spark, state)), spark_rows(batch))


def test_running_counters_in_arrival_order(spark, data, tmp_path):
    source, land_rest = staged(tmp_path, data, "counter_events", "arrival_time")
    starts = spark.read.parquet(table_path(data, "counter_starts"))
    state = str(tmp_path / "state")
    restarted(lambda src, st: scount.start_running_counters(spark, src, starts, st, max_files_per_trigger=1),
              source, land_rest, state)
    got = scount.running_counters(spark, state)
    assert got.count() == got.select("event_id").distinct().count()
    ev = spark.read.parquet(table_path(data, "counter_events")).dropDuplicates(["event_id"])
    assert got.count() == ev.count()
    # The last value of each counter is its current value.
    last = got.join(ev.select("event_id", "arrival_time", "seq"), "event_id")
    w = __import__("pyspark.sql.window", fromlist=["Window"]).Window.partitionBy("counter_id").orderBy(
        F.desc("arrival_time"), F.desc("seq"), F.desc("event_id"))
    final = last.withColumn("rn", F.row_number().over(w)).filter("rn = 1").select("counter_id", "value")
    cur = counters.counter_values(spark, data).filter(F.col("events") > 0).select("counter_id", "value")
    assert_same_rows(spark_rows(final), spark_rows(cur))


def test_snapshot_stream_in_any_order(spark, data, tmp_path):
    # Split by record_id, not by time: older records can arrive after newer ones.
    source, land_rest = staged(tmp_path, data, "score_records", "record_id")
    state = str(tmp_path / "state")
    restarted(lambda src, st: sscores.start_score_snapshot(spark, src, st, max_files_per_trigger=1), source, land_rest, state)
    assert_same_rows(spark_rows(sscores.score_snapshot(spark, state)),
                     spark_rows(scores.latest_score_snapshot(spark, data)))


def test_stats_stream(spark, data, tmp_path):
    source, land_rest = staged(tmp_path, data, "score_records", "record_id")
    state = str(tmp_path / "state")
    restarted(lambda src, st: sscores.start_score_stats(spark, src, st, max_files_per_trigger=2), source, land_rest, state)
    assert_same_rows(spark_rows(sscores.score_stats(spark, state)), spark_rows(scores.party_score_stats(spark, data)))


def test_round_aggregate_with_late_reports(spark, data, tmp_path):
    source, land_rest = staged(tmp_path, data, "gradient_reports", "submitted_at")
    state = str(tmp_path / "state")
    restarted(lambda src, st: srounds.start_round_aggregate(spark, src, st, max_files_per_trigger=1), source, land_rest, state)
    assert_same_rows(spark_rows(srounds.round_means(spark, state)),
                     spark_rows(gradients.weighted_gradient_mean(spark, data)))


def test_landing_stream_equals_batch(spark, data, tmp_path):
    source, land_rest = staged(tmp_path, data, "landing_files", "landed_at", parts=4)
    target = str(tmp_path / "target")
    restarted(lambda src, st: sland.start_landing_ingest(spark, src, st, max_files_per_trigger=1), source, land_rest, target)
    batch = ingest.ingest_landing_files(spark, data, str(tmp_path / "batch"))
    got = sland.ingested_scores(spark, target)
    assert_same_rows(spark_rows(got), spark_rows(batch))
    assert got.count() == got.select("path", "line_no").distinct().count()


def test_batch_ingest_twice_adds_nothing(spark, data, tmp_path):
    target = str(tmp_path / "target")
    files = spark.read.parquet(table_path(data, "landing_files"))
    ingest.ingest(spark, files, target, "a")
    n = ingest.committed(spark, target, "scores").count()
    ingest.ingest(spark, files, target, "b")
    assert ingest.committed(spark, target, "scores").count() == n
    assert ingest.committed(spark, target, "quarantine").count() > 0


def data_files(table):
    return {f for f in table.latest().inputFiles()}


def test_upserts_rewrite_only_the_buckets_they_touch(spark, tmp_path):
    schema = "k string, v bigint"
    table = VersionedTable(spark, str(tmp_path / "t"), schema)
    table.upsert(spark.range(200).selectExpr("cast(id as string) k", "id v"), ["k"], 0)
    before, reader = data_files(table), table.latest()
    table.upsert(spark.createDataFrame([("7", -7), (None, 1)], schema), ["k"], 1)
    assert len(before) == 8
    assert 6 <= len(before & data_files(table)) < 8
    table.upsert(spark.createDataFrame([(None, 2)], schema), ["k"], 2)
    table.upsert(spark.createDataFrame([("7", 0)], schema), ["k"], 2)  # committed before: ignored
    want = {str(i): i for i in range(200)} | {"7": -7, None: 2}
    assert {r.k: r.v for r in table.latest().collect()} == want
    assert table.latest().count() == 201
    # A query that began two commits ago still finds its files.
    assert {r.k: r.v for r in reader.collect()} == {str(i): i for i in range(200)}


def test_replaced_files_go_and_full_buckets_split(spark, tmp_path):
    schema = "k bigint, v bigint"
    table = VersionedTable(spark, str(tmp_path / "t"), schema, rows_per_bucket=10, keep_seconds=0)
    for version in range(4):
        table.upsert(spark.range(60 * version, 60 * version + 90).selectExpr("id k", f"{version} v"), ["k"], version)
        assert len(os.listdir(tmp_path / "t" / "commits")) <= 2
    want = {k: min(k // 60, 3) for k in range(270)}
    assert {r.k: r.v for r in table.latest().collect()} == want
    assert len(data_files(table)) == 32
    stored = {str(p) for p in (tmp_path / "t" / "data").rglob("*.parquet")}
    assert stored == {f.removeprefix("file://") for f in data_files(table)}


def test_a_stopped_upsert_changes_nothing(spark, tmp_path):
    schema = "k string, v bigint"
    table = VersionedTable(spark, str(tmp_path / "t"), schema)
    table.upsert(spark.createDataFrame([("a", 1), ("b", 2)], schema), ["k"], 0)

    def stop(changes, stored):
        return changes.withColumn("v", F.raise_error(F.lit("stopped for this test")).cast("bigint"))

    with pytest.raises(Exception, match="stopped for this test"):
        table.upsert(spark.createDataFrame([("a", 9)], schema), ["k"], 1, stop)
    again = VersionedTable(spark, str(tmp_path / "t"), schema)
    assert sorted(map(tuple, again.latest().collect())) == [("a", 1), ("b", 2)]
    again.upsert(spark.createDataFrame([("a", 9)], schema), ["k"], 1)
    assert sorted(map(tuple, again.latest().collect())) == [("a", 9), ("b", 2)]
    with pytest.raises(ValueError, match="keyed by"):
        again.upsert(spark.createDataFrame([("a", 9)], schema), ["v"], 2)


def test_an_event_weeks_late_still_counts(spark, tmp_path):
    # Made-up deliveries: the second holds older events and one event again.
    def land(name, rows, order):
        events = [(e, "c", e, d, dt.datetime(2026, 1, day), dt.datetime(2026, 1, day)) for e, d, day in rows]
        table = spark.createDataFrame(events, TABLE_SCHEMAS["counter_events"]).toPandas()
        (tmp_path / "inbox").mkdir(exist_ok=True)
        table.astype({"delta": "Int64", "event_time": "datetime64[us]", "arrival_time": "datetime64[us]"}).to_parquet(tmp_path / "inbox" / name)
        os.utime(tmp_path / "inbox" / name, (order, order))

    starts = spark.createDataFrame([("c", 100)], "counter_id string, initial bigint")
    source = str(tmp_path / "inbox")
    for order, (name, rows) in enumerate({"a": [(1, 1, 25), (2, 2, 26)], "b": [(3, 4, 2), (2, 2, 26), (4, None, 3)]}.items()):
        land(name, rows, 1_700_000_000 + order)
        run_to_completion(scount.start_counter_totals(spark, source, starts, str(tmp_path / "totals")))
        run_to_completion(scount.start_running_counters(spark, source, starts, str(tmp_path / "running")))
    assert [tuple(r) for r in scount.counter_totals(spark, str(tmp_path / "totals")).collect()] == [("c", 107, 4)]
    got = {r.event_id: r.value for r in scount.running_counters(spark, str(tmp_path / "running")).collect()}
    assert got == {1: 101, 2: 103, 3: 107, 4: 107}


def test_two_ingests_into_one_target_keep_both(spark, data, tmp_path):
    files = spark.read.parquet(table_path(data, "landing_files"))
    half = F.pmod(F.xxhash64("path"), F.lit(2))
    for i in range(2):
        ingest.ingest(spark, files.filter(half == i), str(tmp_path / "target"))
    whole = ingest.ingest_landing_files(spark, data, str(tmp_path / "whole"))
    assert_same_rows(spark_rows(ingest.committed(spark, str(tmp_path / "target"), "scores")), spark_rows(whole))


def test_an_unreadable_table_is_not_taken_for_an_empty_one(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "k string, v bigint")
    assert table.latest().count() == 0
    table.upsert(spark.createDataFrame([("a", 1)], "k string, v bigint"), ["k"], 0)
    (tmp_path / "t" / "commits").rename(tmp_path / "away")
    (tmp_path / "t" / "commits").mkdir()
    (tmp_path / "t" / "commits" / "part-0.parquet").write_bytes(b"damaged on purpose for this test")
    with pytest.raises(Exception, match="(?i)parquet"):
        table.upsert(spark.createDataFrame([("b", 2)], "k string, v bigint"), ["k"], 1)
