"""Counters kept as event tables: ``(counter_id, seq, delta)`` plus start values.

An event is identified by ``event_id``; re-delivered events are exact copies
and count once. A counter starts at its ``initial`` value (0 when missing or
null) and a null ``delta`` adds 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.functions import utc_date

from quorum.operators.ordering import running_sum


def count_rows_and_events(events: DataFrame) -> DataFrame:
    """One row: stored rows (copies included) and distinct ``event_id``s."""
    return events.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct("event_id").alias("distinct_events")
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (copies dropped).

    Rows with the same ``event_id`` are exact copies, so a whole-row
    ``distinct`` is one row per id; it runs as a hash aggregate, where
    ``dropDuplicates`` needs a sort-based first-value aggregate."""
    return events.distinct()


def counter_values(events: DataFrame, starts: DataFrame) -> DataFrame:
    """Current value of every counter seen in ``starts`` or ``events``.

    ``value`` = start + Σ non-null deltas, ``events`` = distinct events,
    ``last_seq`` = largest seq (null if none). The event side is aggregated
    per counter (map-side partial sums, so a hot counter costs no more than
    any other) before the full outer join with the start values.
    """
    per_counter = (
        distinct_events(events.select("event_id", "counter_id", "seq", "delta"))
        .groupBy("counter_id")
        .agg(
            F.coalesce(F.sum("delta"), F.lit(0)).alias("_sum"),
            F.count(F.lit(1)).alias("events"),
            F.max("seq").alias("last_seq"),
        )
    )
    st = starts.select("counter_id", F.coalesce("initial", F.lit(0)).alias("_start"))
    joined = per_counter.join(st, "counter_id", "full_outer")
    return joined.select(
        "counter_id",
        (F.coalesce("_start", F.lit(0)) + F.coalesce("_sum", F.lit(0))).cast("bigint").alias("value"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.col("last_seq").cast("bigint"),
    )


def running_counter_values(events: DataFrame, starts: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Value of each counter after every distinct event, applied in
    ``(seq, event_id)`` order from the counter's start value.

    Uses the skew-safe ``running_sum``: a hot counter is spread over many
    range partitions instead of one window task.
    """
    ev = events.select("event_id", "counter_id", "seq", "delta")
    out = running_sum(
        ev,
        key="counter_id",
        order=["seq", "event_id"],
        value="delta",
        out="value",
        start=starts,
        start_col="initial",
        dedupe_on="event_id",
        num_partitions=num_partitions,
    )
    return out.select("event_id", "counter_id", "seq", "delta", "value")


def last_values(running: DataFrame, starts: DataFrame) -> DataFrame:
    """The result of ``counter_values`` taken from written running values."""
    last = running.groupBy("counter_id").agg(
        F.max_by("value", F.struct("seq", "event_id")).alias("_value"),
        F.count(F.lit(1)).alias("events"),
        F.max("seq").alias("last_seq"),
    )
    return last.join(starts.select("counter_id", "initial"), "counter_id", "full_outer").select(
        "counter_id",
        F.coalesce("_value", "initial", F.lit(0)).alias("value"),
        F.coalesce("events", F.lit(0)).alias("events"),
        "last_seq",
    )


def add_columns(events: DataFrame, left: str = "seq", right: str = "delta", out: str = "total") -> DataFrame:
    """Row-wise sum of two integer columns, for every row (copies included)."""
    return events.select("event_id", (F.col(left) + F.col(right)).cast("bigint").alias(out))


def daily_close(events: DataFrame, starts: DataFrame) -> DataFrame:
    """Per counter and UTC day with events: their number and ``change``, the
    ``closing`` value of the day, the value ``known`` by its end, and by how
    much events that arrived later ``restated`` it.

    An event is part of the closing value from the day it happened on, and is
    known from the later of that day and the day it arrived. Both are summed
    per day first, so a counter's running totals go over days, not events, and
    the events of a hot counter are summed by all tasks.
    """
    distinct = events.select("event_id", "counter_id", "delta", "event_time", "arrival_time").distinct()
    happened = utc_date("event_time")
    delta = F.coalesce("delta", F.lit(0))
    dated = distinct.select("counter_id", delta.alias("delta"), happened.alias("day"), utc_date("arrival_time").alias("arrived"))
    moves = dated.select(
        "counter_id",
        F.expr(
            """inline(array(
                struct(day, 1L as events, delta as change, 0L as known),
                struct(greatest(day, arrived) as day, 0L as events, 0L as change, delta as known)))"""
        ),
    )
    days = moves.groupBy("counter_id", "day").agg(*[F.sum(c).alias(c) for c in ("events", "change", "known")])
    so_far = "sum({}) over (partition by counter_id order by day)"
    running = days.withColumns({"closing": F.expr(so_far.format("change")), "known": F.expr(so_far.format("known"))})
    start = F.coalesce("initial", F.lit(0))
    return (
        running.filter("events > 0")
        .join(starts.select("counter_id", "initial"), "counter_id", "left")
        .select(
            "counter_id", "day", "events", "change", (start + F.col("closing")).alias("closing"),
            (start + F.col("known")).alias("known"), (F.col("closing") - F.col("known")).alias("restated"),
        )
    )
