"""Latest score per party member, and upserts into a snapshot.

Keyed by (cleaned party, exact name). The row with the latest
``recorded_at`` wins, ties to the larger ``record_id``; rows with null or
blank party, null name or null score are ignored; repeated record ids count
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.functions import clean_party

KEY = ["party", "name"]
SNAPSHOT_COLUMNS = ["party", "name", "score", "recorded_at", "record_id", "records"]


def eligible_records(records: DataFrame) -> DataFrame:
    """Cleaned records that may enter the snapshot."""
    return records.select(
        clean_party("party").alias("party"), "name", "score", "recorded_at", "record_id"
    ).filter(F.col("party").isNotNull() & F.col("name").isNotNull() & F.col("score").isNotNull())


def winner_struct() -> F.Column:
    """Ordering struct: the max is the latest (recorded_at, record_id)."""
    return F.struct("recorded_at", "record_id", "score")


def latest_scores(records: DataFrame) -> DataFrame:
    """The snapshot of a whole table in one aggregation.

    Spark plans the distinct count with the max as a single shuffle on the
    key, de-duplicating record ids map-side.
    """
    agg = eligible_records(records).groupBy(*KEY).agg(
        F.max(winner_struct()).alias("_w"), F.count_distinct("record_id").alias("records")
    )
    return _flatten(agg)


def _flatten(agg: DataFrame) -> DataFrame:
    return agg.select(
        *KEY,
        F.col("_w.score").alias("score"),
        F.col("_w.recorded_at").alias("recorded_at"),
        F.col("_w.record_id").alias("record_id"),
        F.col("records").cast("bigint"),
    )


def upsert(snapshot: DataFrame, updates: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Replace the rows of ``snapshot`` whose key is in ``updates``, and add
    the new keys: a MERGE on a table format that has none. Keys match
    null-safely, so a null key is replaced like any other."""
    keys = updates.select(*[F.col(k).alias(f"_k_{k}") for k in key])
    cond = [snapshot[k].eqNullSafe(keys[f"_k_{k}"]) for k in key]
    keep = snapshot.join(keys, cond, "left_anti")
    return keep.unionByName(updates)


def merge_records(snapshot: DataFrame, seen: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge score records into a snapshot: ``(new snapshot, newly seen ids)``.

    ``seen`` holds the ``(party, name, record_id)`` already merged. A key's
    winner becomes the later of its current winner and the records' winner;
    ``records`` grows by the ids not seen before. Merging the same records
    again, or a table in any split and order, gives the same snapshot.
    """
    # Records merged before already count in the snapshot's winners and counts.
    unseen = eligible_records(records).join(seen.select(*KEY, "record_id"), [*KEY, "record_id"], "left_anti")
    agg = unseen.groupBy(*KEY).agg(
        F.max(winner_struct()).alias("_b"), F.count_distinct("record_id").alias("_add")
    )
    new_ids = unseen.select(*KEY, "record_id").distinct()
    old = snapshot.select(
        *KEY, F.struct("recorded_at", "record_id", "score").alias("_a"), F.col("records").alias("_old")
    )
    merged = old.join(agg, KEY, "full_outer")
    w = F.when(F.col("_a").isNull(), F.col("_b")).when(F.col("_b").isNull(), F.col("_a")).otherwise(
        F.greatest("_a", "_b")
    )
    out = merged.select(
        *KEY,
        w.alias("_w"),
        (F.coalesce("_old", F.lit(0)) + F.coalesce("_add", F.lit(0))).alias("records"),
    )
    return _flatten(out), new_ids
