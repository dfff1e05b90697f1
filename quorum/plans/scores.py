"""Queries over the parties' score records.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over tables named as in the folder; tests compare both.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.functions import clean_party
from quorum.operators import batch_udfs, ordering, scores, snapshots
from quorum.sources import read_table, stored_schema

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20260105

# Cleaned party id in SQL: trimmed, upper-cased, blank as null.
_PARTY_SQL = r"nullif(upper(regexp_replace(party, '^\s+|\s+$', '', 'g')), '')"


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_records")


# ---------------------------------------------------------------- summaries
PARTY_MEAN_SCORE_SQL = f"""
SELECT {_PARTY_SQL} AS party, avg(score)::DOUBLE AS mean_score
FROM score_records GROUP BY 1
"""


def party_mean_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stored score per cleaned party."""
    return scores.party_mean(_scores(spark, tables_dir))


PARTY_SCORE_STATS_SQL = f"""
SELECT {_PARTY_SQL} AS party, count(score)::BIGINT AS score_count, avg(score)::DOUBLE AS mean_score,
       max(score)::BIGINT AS max_score, min(score)::BIGINT AS min_score
FROM score_records GROUP BY 1
"""


def party_score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, max and min of the stored score per cleaned party."""
    return scores.party_stats(_scores(spark, tables_dir))


PARTY_SCORE_SUMS_SQL = f"""
SELECT {_PARTY_SQL} AS party, sum(score)::BIGINT AS score_sum FROM score_records GROUP BY 1
"""


def party_score_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of stored scores per cleaned party."""
    return scores.party_sums(_scores(spark, tables_dir))


PARTY_RECORD_COUNTS_SQL = f"""
SELECT {_PARTY_SQL} AS party, count(*)::BIGINT AS records FROM score_records GROUP BY 1
"""


def party_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per cleaned party, null scores and repeats included."""
    return scores.party_counts(_scores(spark, tables_dir))


DISTINCT_PARTIES_SQL = f"SELECT DISTINCT {_PARTY_SQL} AS party FROM score_records"


def distinct_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned parties."""
    return scores.distinct_parties(_scores(spark, tables_dir))


# ---------------------------------------------------------------- orders
TOP_SCORES_SQL = f"""
WITH d AS (SELECT DISTINCT record_id, party, name, score FROM score_records WHERE score IS NOT NULL)
SELECT (row_number() OVER (ORDER BY score DESC, record_id))::INTEGER AS rank, record_id,
       {_PARTY_SQL} AS party, name, score
FROM d ORDER BY score DESC, record_id LIMIT 5
"""


def top_scores(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` highest-scoring distinct records, ties by record id."""
    df = _scores(spark, tables_dir).filter(F.col("score").isNotNull())
    top = ordering.top_k_distinct(df, k, [F.col("score").desc(), F.col("record_id").asc()], "record_id")
    return top.select("rank", "record_id", clean_party("party").alias("party"), "name", "score")


SORT_SCORES_SQL = """
SELECT (row_number() OVER (ORDER BY score DESC NULLS LAST, record_id))::BIGINT AS position,
       record_id, party, name, score, recorded_at
FROM score_records
"""


def sort_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record in (score desc nulls last, record_id) order with its
    1-based position; positions come from range partitions, not one task."""
    df = _scores(spark, tables_dir)
    order = [F.col("score").desc_nulls_last(), F.col("record_id").asc()]
    out = ordering.global_position(df, order, "position")
    return out.select("position", "record_id", "party", "name", "score", "recorded_at")


def take_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in whatever order they come."""
    return _scores(spark, tables_dir).limit(n)


# ---------------------------------------------------------------- samples
def sample_score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable Bernoulli sample of about 10% of the stored rows."""
    df = _scores(spark, tables_dir)
    return scores.bernoulli_sample(df, SAMPLE_FRACTION, SAMPLE_SEED)


def sampled_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and the size of a 10% sample, in one pass."""
    df = _scores(spark, tables_dir)
    return scores.sampled_count(df, SAMPLE_FRACTION, SAMPLE_SEED)


def sampled_party_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned party, the mean score of a 10% sample."""
    df = _scores(spark, tables_dir)
    return scores.sampled_party_mean(df, SAMPLE_FRACTION, SAMPLE_SEED)


# ---------------------------------------------------------------- row maps
SCORE_FEATURES_SQL = """
SELECT record_id, party, name, score, score * score AS score_squared,
       CASE WHEN score IS NULL THEN NULL WHEN score >= 60 THEN 1 ELSE 0 END::TINYINT AS passed
FROM score_records
"""


def _numpy_features(cols: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    score = cols["score"]
    out = dict(cols)
    out["score_squared"] = score * score
    out["passed"] = (score >= 60).astype(np.int8)
    return out


def score_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared score and 0/1 pass flag, computed per Arrow batch in NumPy."""
    df = _scores(spark, tables_dir).select("record_id", "party", "name", "score")
    schema = "record_id bigint, party string, name string, score bigint, score_squared bigint, passed tinyint"
    return batch_udfs.map_numpy_batches(df, _numpy_features, schema)


SCORE_FEATURES_BOOL_SQL = """
SELECT record_id, party, name, score, score * score AS score_squared, score >= 60 AS passed
FROM score_records
"""


def _pandas_features(pdf: pd.DataFrame) -> pd.DataFrame:
    score = pdf["score"].astype("Int64")
    out = pdf.assign(score_squared=score * score, passed=(score >= 60).astype("boolean"))
    return out


def score_features_bool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared score and boolean pass flag, computed per pandas batch."""
    df = _scores(spark, tables_dir).select("record_id", "party", "name", "score")
    schema = "record_id bigint, party string, name string, score bigint, score_squared bigint, passed boolean"
    return batch_udfs.map_pandas_batches(df, _pandas_features, schema)


DOUBLED_SCORES_SQL = "SELECT record_id, party, name, score * 2 AS score, recorded_at FROM score_records"


def doubled_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its score doubled."""
    return scores.scale_column(_scores(spark, tables_dir), "score", 2)


HIGH_SCORE_ROWS_SQL = "SELECT * FROM score_records WHERE score >= 80"


def high_score_rows(spark: SparkSession, tables_dir: str, threshold: int = 80) -> DataFrame:
    """Records whose stored score is at least the threshold (pushed into the scan)."""
    return scores.filter_at_least(_scores(spark, tables_dir), "score", threshold)


SCORE_SQUARE_FACTOR_SQL = "SELECT record_id, (2 * score * score)::BIGINT AS value FROM score_records"


def score_square_factor(spark: SparkSession, tables_dir: str, factor: int = 2) -> DataFrame:
    """``factor × score²`` per record."""
    return scores.square_times(_scores(spark, tables_dir), "score", factor, "value").select("record_id", "value")


# ---------------------------------------------------------------- joins and snapshots
PARTY_REGISTRY_JOIN_SQL = f"""
SELECT s.record_id, r.party_id, r.display_name, r.region, s.name, s.score
FROM score_records s JOIN party_registry r ON {_PARTY_SQL.replace('party', 's.party')} = r.party_id
"""


def party_registry_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records joined to their party's registry entry."""
    return scores.attach_party_details(_scores(spark, tables_dir), read_table(spark, tables_dir, "party_registry"))


LATEST_SCORE_SNAPSHOT_SQL = f"""
WITH c AS (
  SELECT DISTINCT {_PARTY_SQL} AS party, name, score, recorded_at, record_id FROM score_records
), e AS (SELECT * FROM c WHERE party IS NOT NULL AND name IS NOT NULL AND score IS NOT NULL)
SELECT party, name,
       arg_max(score, (recorded_at, record_id)) AS score,
       max(recorded_at) AS recorded_at,
       arg_max(record_id, (recorded_at, record_id)) AS record_id,
       count(DISTINCT record_id)::BIGINT AS records
FROM e GROUP BY party, name
"""


def latest_score_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest score per (cleaned party, name)."""
    return snapshots.latest_scores(_scores(spark, tables_dir))


# ---------------------------------------------------------------- schema and plain reads
def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and SQL types of the score table as stored."""
    fields = stored_schema(spark, tables_dir, "score_records").fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


READ_PARQUET_SQL = "SELECT * FROM score_records"


def read_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score table's Parquet files read with the declared schema."""
    return _scores(spark, tables_dir)


SCHEMA_REPORT_SQL = """
SELECT * FROM (VALUES (1, 'record_id', 'bigint'), (2, 'party', 'string'), (3, 'name', 'string'),
                      (4, 'score', 'bigint'), (5, 'recorded_at', 'timestamp')) t(position, column_name, data_type)
"""
