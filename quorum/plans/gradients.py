"""Queries over the gradient reports that parties send to an aggregator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.operators import gradients
from quorum.sources import read_table


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gradient_reports")


_COUNTING = """
  SELECT DISTINCT report_id, job_id, round, party_id, gradient, num_samples FROM gradient_reports
  WHERE gradient IS NOT NULL AND num_samples IS NOT NULL AND num_samples > 0
"""

WEIGHTED_GRADIENT_MEAN_SQL = f"""
WITH r AS ({_COUNTING}),
e AS (SELECT job_id, round, num_samples, unnest(range(len(gradient))) AS position,
             unnest(gradient) AS g FROM r)
SELECT job_id, round, position::INTEGER AS position, sum(num_samples * g) / sum(num_samples) AS value,
       count(*)::BIGINT AS parties, sum(num_samples)::BIGINT AS total_samples
FROM e GROUP BY job_id, round, position
"""


def weighted_gradient_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample-weighted mean gradient per (job, round, position)."""
    return gradients.weighted_mean_by_round(_reports(spark, tables_dir))


SIMPLE_GRADIENT_MEAN_SQL = """
WITH r AS (SELECT DISTINCT report_id, job_id, round, gradient FROM gradient_reports WHERE gradient IS NOT NULL),
e AS (SELECT job_id, round, unnest(range(len(gradient))) AS position, unnest(gradient) AS g FROM r)
SELECT job_id, round, position::INTEGER AS position, avg(g) AS value, count(*)::BIGINT AS parties
FROM e GROUP BY job_id, round, position
"""


def simple_gradient_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain element-wise mean gradient per (job, round, position)."""
    return gradients.plain_mean_by_round(_reports(spark, tables_dir))


def custom_combiner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user combiner (here the plain mean) applied to each round's reports."""
    return gradients.combine_rounds(_reports(spark, tables_dir), gradients.plain_mean_combiner)


GRADIENT_NORMS_SQL = """
WITH r AS (SELECT DISTINCT report_id, job_id, round, party_id, gradient FROM gradient_reports)
SELECT report_id, job_id, round, party_id,
       sqrt(list_sum(list_transform(gradient, lambda x: x * x)))::DOUBLE AS norm
FROM r
"""


def gradient_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euclidean norm of every distinct report's gradient."""
    return gradients.report_norms(_reports(spark, tables_dir))


def vector_step(spark: SparkSession, tables_dir: str, rate: float = 0.1) -> DataFrame:
    """One descent step from all-ones weights per distinct report."""
    return gradients.step_from_ones(_reports(spark, tables_dir), rate)


ROUND_PARTY_WEIGHTS_SQL = f"""
WITH r AS ({_COUNTING})
SELECT job_id, round, party_id, report_id, num_samples,
       num_samples::DOUBLE / sum(num_samples) OVER (PARTITION BY job_id, round) AS share
FROM r
"""


def round_party_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counting report's share of its round's samples."""
    return gradients.party_shares(_reports(spark, tables_dir))


def round_weight_changes(spark: SparkSession, tables_dir: str, rate: float = 0.1) -> DataFrame:
    """Weight norm and step norm per round when each job's rounds are replayed from zero."""
    return gradients.replay_rounds(_reports(spark, tables_dir), rate)


VALIDATE_GRADIENT_REPORTS_SQL = """
WITH c AS (
  SELECT job_id, round, report_id, count(*) AS copies, any_value(party_id) AS party_id,
         bool_or(gradient IS NULL) AS null_g, bool_or(num_samples IS NULL OR num_samples <= 0) AS bad_n
  FROM gradient_reports GROUP BY job_id, round, report_id
)
SELECT job_id, round, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS reports,
       (sum(copies) - count(*))::BIGINT AS repeated,
       count(*) FILTER (WHERE null_g)::BIGINT AS null_gradient,
       count(*) FILTER (WHERE NOT null_g AND bad_n)::BIGINT AS bad_samples,
       count(*) FILTER (WHERE NOT null_g AND NOT bad_n)::BIGINT AS usable,
       count(DISTINCT party_id) FILTER (WHERE NOT null_g AND NOT bad_n)::BIGINT AS parties
FROM c GROUP BY job_id, round
"""


def validate_gradient_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round: stored rows, distinct reports, repeats, rejects and usable reports."""
    return gradients.round_validation(gradients.classify_reports(_reports(spark, tables_dir)))


VECTOR_STEP_SQL = """
WITH r AS (SELECT DISTINCT report_id, gradient FROM gradient_reports)
SELECT report_id, list_transform(gradient, lambda g: 1.0 - 0.1 * g) AS new_weights FROM r
"""

ROUND_WEIGHT_CHANGES_SQL = f"""
WITH r AS ({_COUNTING}),
e AS (SELECT job_id, round, num_samples, unnest(range(len(gradient))) AS position, unnest(gradient) AS g FROM r),
m AS (SELECT job_id, round, position, sum(num_samples * g) / sum(num_samples) AS v FROM e GROUP BY ALL),
w AS (SELECT job_id, round, position,
             -0.1 * sum(v) OVER (PARTITION BY job_id, position ORDER BY round
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS w,
             -0.1 * v AS d FROM m),
n AS (SELECT job_id, round, sqrt(sum(w * w)) AS weight_norm, sqrt(sum(d * d)) AS step FROM w GROUP BY ALL)
SELECT job_id, round, weight_norm,
       CASE WHEN row_number() OVER (PARTITION BY job_id ORDER BY round) > 1 THEN step END AS delta_norm
FROM n
"""


REPORT_QUARANTINE_SQL = """
WITH c AS (
  SELECT report_id, any_value(job_id) AS job_id, any_value(round) AS round, any_value(party_id) AS party_id,
         count(*)::BIGINT AS copies, bool_or(gradient IS NULL) AS null_g,
         bool_or(num_samples IS NULL OR num_samples <= 0) AS bad_n
  FROM gradient_reports GROUP BY report_id
)
SELECT report_id, job_id, round, party_id, copies,
       CASE WHEN null_g THEN 'null_gradient' ELSE 'bad_samples' END AS reason
FROM c WHERE null_g OR bad_n
"""


def report_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reports the aggregator rejects, with stored copies and the reason."""
    c = gradients.classify_reports(_reports(spark, tables_dir))
    return c.filter(F.col("reason").isNotNull()).select(
        "report_id", "job_id", "round", "party_id", "copies", "reason"
    )


def training_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each party took part in every training job."""
    return gradients.participation(read_table(spark, tables_dir, "gradient_reports"))
