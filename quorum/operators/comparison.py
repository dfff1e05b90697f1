"""Comparing two versions of a table record by record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_records(table: DataFrame, export: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` whose record is not the same on both sides: ``status``
    (``missing`` from the export, ``extra`` in it, or ``changed``) and
    ``changed_columns``, in table order and empty unless changed.

    Keys must be unique on each side and not null. Null equals only null. If ``table``
    was dealt by its key, as in ``repartition(n, key)``, the export is dealt alike and
    ``n`` tasks compare them.
    """
    columns = [c for c in table.columns if c != key]
    sides = [
        side.select(key, F.struct(*columns).alias(name)) for side, name in ((table, "_stored"), (export, "_exported"))
    ]
    both = sides[0].join(sides[1], key, "full_outer")
    names = [F.when(~F.col("_stored")[c].eqNullSafe(F.col("_exported")[c]), F.lit(c)) for c in columns]
    changed = F.array_compact(F.array(*names))
    status = F.when(F.col("_exported").isNull(), "missing").when(F.col("_stored").isNull(), "extra").otherwise("changed")
    rows = both.select(key, status.alias("status"), changed.alias("changed_columns"))
    none = F.array().cast("array<string>")
    return rows.filter((F.col("status") != "changed") | (F.size("changed_columns") > 0)).withColumn(
        "changed_columns", F.when(F.col("status") == "changed", F.col("changed_columns")).otherwise(none)
    )
