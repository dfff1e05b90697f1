"""Removing a party that leaves from every stored table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.functions import clean_party
from quorum.operators import gradients
from quorum.sources import new_run_dir, read_table, table_path

# The party that a row belongs to, by table. A landed file is named <folder>/<party>/<file>.
OWNERS = {
    "party_registry": "party_id",
    "score_records": "party",
    "landing_files": "regexp_extract(path, '^[^/]*/([^/]*)/', 1)",
    "party_samples": "party_id",
    "gradient_reports": "party_id",
}


def _belongs(table: str, party: str) -> Column:
    return F.coalesce(clean_party(F.expr(OWNERS[table])) == clean_party(F.lit(party)), F.lit(False))


def withdraw_party(spark: SparkSession, tables_dir: str, party: str, out_dir: str | None = None) -> DataFrame:
    """Write every table without the rows of ``party`` (``<table>.parquet``, so the
    result can be read like the tables it came from) and each training round's mean
    gradient without it (``round_means``); returns the rows before, removed and
    left per table. The stored tables are not changed.

    Ids are compared without surrounding white space and in upper case. Rows
    without a party stay.
    """
    out = out_dir or new_run_dir(spark, "party_withdrawal")
    counts = []
    for table in OWNERS:
        df = read_table(spark, tables_dir, table)
        # Fails if the table exists, so stored tables can't be overwritten.
        df.filter(~_belongs(table, party)).write.parquet(table_path(out, table))
        removed = df.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(_belongs(table, party)).alias("rows_removed"))
        left = read_table(spark, out, table).agg(F.count(F.lit(1)).alias("rows_after"))
        counts.append(removed.crossJoin(left).select(F.lit(table).alias("table_name"), "*"))  # one row each
    gradients.weighted_mean_by_round(read_table(spark, out, "gradient_reports")).write.parquet(f"{out}/round_means")
    return reduce(DataFrame.unionAll, counts)


def party_withdrawal(spark: SparkSession, tables_dir: str, party: str = "P017") -> DataFrame:
    """What the stored tables lose when one party leaves."""
    return withdraw_party(spark, tables_dir, party)
