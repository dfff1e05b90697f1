"""A party's rows leave every table, and nothing else does."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from quorum.plans import gradients, withdrawal
from quorum.sources import table_path
from tests.conftest import tables
from tests.helpers import assert_same_rows, norm, spark_rows


def owner(table, row):
    if table == "landing_files":
        parts = (row["path"] or "").split("/")
        return parts[1] if len(parts) > 2 else None
    return row["party" if table == "score_records" else "party_id"]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_a_party_leaves_every_table(spark, dataset, tmp_path):
    out = str(tmp_path / "out")
    got = {r.table_name: r for r in withdrawal.withdraw_party(spark, tables(dataset), "p017 ", out).collect()}
    assert len(got) == 5
    for table, r in got.items():
        rows = pq.read_table(table_path(tables(dataset), table)).to_pylist()
        kept = [x for x in rows if (owner(table, x) or "").strip().upper() != "P017"]
        assert (r.rows_before, r.rows_removed, r.rows_after) == (len(rows), len(rows) - len(kept), len(kept))
        key = [c for c in rows[0] if c.endswith("_id")]
        left = spark.read.parquet(table_path(out, table)).select(key).collect()
        assert Counter(tuple(norm(v) for v in x) for x in left) == Counter(tuple(norm(x[c]) for c in key) for x in kept)
    again = withdrawal.withdraw_party(spark, out, "P017", str(tmp_path / "again")).collect()
    assert {r.rows_removed for r in again} == {0}
    assert_same_rows(spark_rows(spark.read.parquet(f"{out}/round_means")), spark_rows(gradients.weighted_gradient_mean(spark, out)))
