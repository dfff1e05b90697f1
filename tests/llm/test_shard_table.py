"""Shard placement: balance, stability and odd keys."""

import pytest

from quorum.llm.shard_table import assign_shards, fill_table, write_shards

NAMES = [f"s{i}" for i in range(8)]


def test_table_is_balanced_and_stable():
    table = fill_table(NAMES, 6007)
    shares = [table.count(n) for n in NAMES]
    assert max(shares) - min(shares) <= 1
    fewer = fill_table(NAMES[:-1], 6007)
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != NAMES[-1])
    assert moved < 0.15 * len(table)
    with pytest.raises(ValueError):
        fill_table(["a", "a"])


def test_written_shards_hold_every_row_once(spark, tmp_path):
    # Made-up rows: unique keys, a key repeated often, and many rows without one.
    rows = [(i, f"t{i}", "old") for i in range(3000)] + [(7, "t7", "old")] * 500 + [(None, f"n{i}", "old") for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    write_shards(df, f"{tmp_path}/out", "doc_id", NAMES, 6007)
    back = spark.read.parquet(f"{tmp_path}/out").select("doc_id", "text", "shard").collect()
    assert sorted((str(r.doc_id), r.text) for r in back) == sorted((str(d), t) for d, t, _ in rows)
    assert len({r.shard for r in back if r.doc_id == 7}) == 1
    without = [r.shard for r in back if r.doc_id is None]
    assert {without.count(n) > 100 for n in NAMES} == {True}
    assert assign_shards(df.limit(0), "doc_id", NAMES, 6007).count() == 0
