"""One shared summary applied to many parameter rows.

The summary is computed once as a one-row frame and crossed with the
parameter table; a one-row side is the one broadcast whose size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_summary(scores: DataFrame) -> DataFrame:
    """One row: ``total`` = Σ non-null scores, ``n`` = stored rows."""
    return scores.agg(F.coalesce(F.sum("score"), F.lit(0)).alias("total"), F.count(F.lit(1)).alias("n"))


def sweep(scores: DataFrame, params: DataFrame) -> DataFrame:
    """Per parameter row: ``total × multiplier`` and ``n + task_offset``."""
    one = F.broadcast(shared_summary(scores))
    return params.crossJoin(one).select(
        "param_id",
        (F.col("total").cast("double") * F.col("multiplier")).alias("scaled_sum"),
        (F.col("n") + F.col("task_offset")).cast("bigint").alias("offset_count"),
    )
