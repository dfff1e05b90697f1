"""Queries over counter events and start values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quorum.operators import counters
from quorum.sources import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "counter_events")


COUNT_ROWS_SQL = """
SELECT count(*)::BIGINT AS total_rows, count(DISTINCT event_id)::BIGINT AS distinct_events FROM counter_events
"""


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and distinct events of the counter event table."""
    return counters.count_rows_and_events(_events(spark, tables_dir).select("event_id"))


COUNTER_VALUES_SQL = """
WITH e AS (SELECT DISTINCT event_id, counter_id, seq, delta FROM counter_events),
agg AS (SELECT counter_id, coalesce(sum(delta), 0) AS s, count(*) AS n, max(seq) AS last_seq FROM e GROUP BY 1)
SELECT coalesce(agg.counter_id, st.counter_id) AS counter_id,
       (coalesce(st.initial, 0) + coalesce(agg.s, 0))::BIGINT AS value,
       coalesce(agg.n, 0)::BIGINT AS events, agg.last_seq::BIGINT AS last_seq
FROM agg FULL OUTER JOIN counter_starts st ON agg.counter_id = st.counter_id
"""


def counter_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every counter, with or without events."""
    return counters.counter_values(_events(spark, tables_dir), read_table(spark, tables_dir, "counter_starts"))


COUNTER_CURRENT_VALUES_SQL = f"SELECT counter_id, value FROM ({COUNTER_VALUES_SQL})"


def counter_current_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value each counter has now, with or without events."""
    return counter_values(spark, tables_dir).select("counter_id", "value")


ROW_ADD_SQL = "SELECT event_id, (seq + delta)::BIGINT AS total FROM counter_events"


def row_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq + delta`` for every stored event row."""
    return counters.add_columns(_events(spark, tables_dir), "seq", "delta", "total")


COUNTER_RUNNING_SQL = """
WITH e AS (SELECT DISTINCT event_id, counter_id, seq, delta FROM counter_events)
SELECT e.event_id, e.counter_id, e.seq, e.delta,
       (coalesce(st.initial, 0) + sum(coalesce(e.delta, 0)) OVER (
           PARTITION BY e.counter_id ORDER BY e.seq, e.event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS value
FROM e LEFT JOIN counter_starts st ON e.counter_id = st.counter_id
"""


def running_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counter's value after every distinct event in (seq, event_id) order."""
    return counters.running_counter_values(
        _events(spark, tables_dir), read_table(spark, tables_dir, "counter_starts")
    )


COUNTER_TOTALS_SQL = """
WITH e AS (SELECT DISTINCT event_id, counter_id, delta FROM counter_events),
agg AS (SELECT counter_id, coalesce(sum(delta), 0) AS s, count(*) AS n FROM e GROUP BY 1)
SELECT agg.counter_id, (coalesce(st.initial, 0) + agg.s)::BIGINT AS value, agg.n::BIGINT AS events
FROM agg LEFT JOIN counter_starts st ON agg.counter_id = st.counter_id
"""

# Events applied in arrival order, as the running-counter stream does when the
# stream delivers events in arrival_time order.
ARRIVAL_ORDER_RUNNING_SQL = """
WITH e AS (SELECT DISTINCT event_id, counter_id, seq, delta, arrival_time FROM counter_events)
SELECT e.event_id, e.counter_id,
       (coalesce(st.initial, 0) + sum(coalesce(e.delta, 0)) OVER (
           PARTITION BY e.counter_id ORDER BY e.arrival_time, e.seq, e.event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS value
FROM e LEFT JOIN counter_starts st ON e.counter_id = st.counter_id
"""


COUNTER_DAILY_CLOSE_SQL = """
WITH e AS (
    SELECT DISTINCT event_id, counter_id, coalesce(delta, 0) AS delta, event_time::DATE AS day,
           greatest(event_time::DATE, arrival_time::DATE) AS known_day FROM counter_events),
days AS (SELECT counter_id, day, count(*) AS events, sum(delta) AS change FROM e GROUP BY ALL),
closed AS (
    SELECT d.counter_id, d.day, d.events, d.change, sum(e.delta) AS total,
           coalesce(sum(e.delta) FILTER (e.known_day <= d.day), 0) AS known
    FROM days d JOIN e ON e.counter_id = d.counter_id AND e.day <= d.day GROUP BY ALL)
SELECT c.counter_id, c.day, c.events::BIGINT AS events, c.change::BIGINT AS change,
       (coalesce(s.initial, 0) + c.total)::BIGINT AS closing, (coalesce(s.initial, 0) + c.known)::BIGINT AS known,
       (c.total - c.known)::BIGINT AS restated
FROM closed c LEFT JOIN counter_starts s USING (counter_id)
"""


def counter_daily_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counter's value at the end of each day with events, and how much
    of it was not known yet."""
    return counters.daily_close(_events(spark, tables_dir), read_table(spark, tables_dir, "counter_starts"))
