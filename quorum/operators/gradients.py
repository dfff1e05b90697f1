"""Per-party gradient reports and how an aggregator combines them.

Reports are ``(report_id, job_id, round, party_id, gradient, num_samples)``.
Re-delivered reports are exact copies and count once. A report *counts* for
the weighted mean when its gradient is present and ``num_samples > 0``.
Rounds hold one report per party, so per-round groups stay small however
large the table grows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from quorum.functions import l2_norm, vector_step

ROUND = ["job_id", "round"]


def distinct_reports(reports: DataFrame) -> DataFrame:
    """One row per ``report_id``: copies are exact, so a whole-row
    ``distinct`` (a hash aggregate) drops them."""
    return reports.distinct()


def counting_reports(reports: DataFrame) -> DataFrame:
    """Distinct reports usable by the weighted mean."""
    return distinct_reports(reports).filter(
        F.col("gradient").isNotNull() & F.col("num_samples").isNotNull() & (F.col("num_samples") > 0)
    )


def _elements(reports: DataFrame, *extra: str) -> DataFrame:
    return reports.select(*ROUND, *extra, F.posexplode("gradient").alias("position", "g"))


def weighted_mean_by_round(reports: DataFrame) -> DataFrame:
    """Per (job, round, position): ``Σ n·g / Σ n`` over counting reports,
    with the number of reports and their total samples."""
    el = _elements(counting_reports(reports), "num_samples")
    return el.groupBy(*ROUND, "position").agg(
        (F.sum(F.col("num_samples") * F.col("g")) / F.sum("num_samples")).alias("value"),
        F.count(F.lit(1)).alias("parties"),
        F.sum("num_samples").alias("total_samples"),
    ).select(*ROUND, F.col("position").cast("int"), "value", "parties", "total_samples")


def plain_mean_by_round(reports: DataFrame) -> DataFrame:
    """Per (job, round, position): plain mean of the present gradients,
    ignoring sample counts."""
    el = _elements(distinct_reports(reports).filter(F.col("gradient").isNotNull()))
    return el.groupBy(*ROUND, "position").agg(
        F.avg("g").alias("value"), F.count(F.lit(1)).alias("parties")
    ).select(*ROUND, F.col("position").cast("int"), "value", "parties")


def report_norms(reports: DataFrame) -> DataFrame:
    """Euclidean norm of every distinct report's gradient (null if absent)."""
    return distinct_reports(reports).select(
        "report_id", "job_id", "round", "party_id", l2_norm("gradient").alias("norm")
    )


def step_from_ones(reports: DataFrame, rate: float = 0.1) -> DataFrame:
    """``1 − rate · gradient`` per distinct report (null gradient → null)."""
    ones = F.transform("gradient", lambda g: F.lit(1.0))
    return distinct_reports(reports).select(
        "report_id", vector_step(ones, "gradient", rate).alias("new_weights")
    )


def party_shares(reports: DataFrame) -> DataFrame:
    """Each counting report's share ``n / Σ n`` of its round."""
    w = Window.partitionBy(*ROUND)
    return counting_reports(reports).select(
        *ROUND,
        "party_id",
        "report_id",
        "num_samples",
        (F.col("num_samples").cast("double") / F.sum("num_samples").over(w)).alias("share"),
    )


def replay_rounds(reports: DataFrame, rate: float = 0.1) -> DataFrame:
    """Replay each job's weighted-mean rounds as descent steps from zeros.

    With ``w_0 = 0``, ``w_r = −rate · Σ_{r' ≤ r} G_r'``: a running sum over
    rounds per (job, position), then norms per (job, round).
    """
    g = weighted_mean_by_round(reports).select(*ROUND, "position", "value")
    upto = Window.partitionBy("job_id", "position").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    steps = g.select(
        *ROUND,
        (F.lit(-rate) * F.sum("value").over(upto)).alias("w"),
        (F.lit(-rate) * F.col("value")).alias("d"),
    )
    per_round = steps.groupBy(*ROUND).agg(
        F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("weight_norm"),
        F.sqrt(F.sum(F.col("d") * F.col("d"))).alias("_step"),
    )
    first = Window.partitionBy("job_id").orderBy("round")
    return per_round.select(
        *ROUND,
        "weight_norm",
        F.when(F.row_number().over(first) > 1, F.col("_step")).alias("delta_norm"),
    )


def classify_reports(reports: DataFrame) -> DataFrame:
    """Distinct reports with ``copies`` (stored rows) and ``reason``:
    ``null_gradient``, ``bad_samples`` or null for a usable report."""
    cols = ["report_id", "job_id", "round", "party_id", "gradient", "num_samples", "submitted_at"]
    # Copies are exact, so grouping by the whole row counts them in one hash aggregate.
    per_report = reports.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    reason = (
        F.when(F.col("gradient").isNull(), F.lit("null_gradient"))
        .when(F.col("num_samples").isNull() | (F.col("num_samples") <= 0), F.lit("bad_samples"))
    )
    return per_report.withColumn("reason", reason)


def round_validation(classified: DataFrame) -> DataFrame:
    """Per (job, round): rows, distinct reports, repeats and the outcome counts."""
    usable = F.col("reason").isNull()
    return classified.groupBy(*ROUND).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("reports"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated"),
        F.count(F.when(F.col("reason") == "null_gradient", 1)).alias("null_gradient"),
        F.count(F.when(F.col("reason") == "bad_samples", 1)).alias("bad_samples"),
        F.count(F.when(usable, 1)).alias("usable"),
        F.count_distinct(F.when(usable, F.col("party_id"))).alias("parties"),
    ).select(*ROUND, *[F.col(c).cast("bigint") for c in
                        ["rows", "reports", "repeated", "null_gradient", "bad_samples", "usable", "parties"]])


# ------------------------------------------------------------ custom combiners
COMBINED_SCHEMA = StructType(
    [
        StructField("job_id", LongType()),
        StructField("round", IntegerType()),
        StructField("combined", ArrayType(DoubleType())),
        StructField("norm", DoubleType()),
        StructField("parties", LongType()),
    ]
)


def plain_mean_combiner(gradients: np.ndarray, num_samples: np.ndarray) -> np.ndarray:
    """Element-wise arithmetic mean, ignoring sample counts."""
    return gradients.mean(axis=0)


def combine_rounds(
    reports: DataFrame, combiner: Callable[[np.ndarray, np.ndarray], np.ndarray] = plain_mean_combiner
) -> DataFrame:
    """Apply a user ``combiner(gradients[k, d], num_samples[k]) -> vector[d]``
    to each round's reports (present gradients, one per report_id).

    Runs per round in ``applyInPandas``; a round holds one report per party,
    so a group is bounded by the number of parties. Reports are sorted by
    ``report_id`` first so the combiner sees them in a fixed order.
    """

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("report_id")
        grads = np.vstack([np.asarray(g, dtype=float) for g in pdf["gradient"]])
        counts = pdf["num_samples"].to_numpy(dtype=float, na_value=np.nan)
        vec = np.asarray(combiner(grads, counts), dtype=float)
        return pd.DataFrame(
            {
                "job_id": [int(pdf["job_id"].iloc[0])],
                "round": [int(pdf["round"].iloc[0])],
                "combined": [vec.tolist()],
                "norm": [float(np.sqrt(np.sum(vec * vec)))],
                "parties": [len(pdf)],
            }
        )

    present = distinct_reports(reports).filter(F.col("gradient").isNotNull())
    return present.select(*ROUND, "report_id", "gradient", "num_samples").groupBy(*ROUND).applyInPandas(
        apply, COMBINED_SCHEMA
    )


def combine_weighted(reports: DataFrame) -> list[float]:
    """The sample-weighted mean of a set of reports as a vector on the driver
    (one aggregation; only the vector's elements are collected).

    Raises ``ValueError`` when no report counts or the total weight is zero.
    """
    el = reports.filter(F.col("gradient").isNotNull() & F.col("num_samples").isNotNull()).select(
        "num_samples", F.posexplode("gradient").alias("position", "g")
    )
    rows = (
        el.groupBy("position")
        .agg(F.sum(F.col("num_samples") * F.col("g")).alias("wsum"), F.sum("num_samples").alias("n"))
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError("no reports to combine")
    if any(r["n"] == 0 for r in rows):
        raise ValueError("total sample weight is zero")
    return [r["wsum"] / r["n"] for r in rows]


def participation(reports: DataFrame) -> DataFrame:
    """Per job and party with any report: its ``joined_rounds``,
    ``missed_rounds`` and ``late_reports``, its ``sample_share``, and the
    ``agreement`` of its gradients with the others'.

    A report is usable if its gradient has no null and its sample count is
    positive. It is late if a usable report of a later round came before it.
    Agreement is the mean cosine between a report and the weighted mean of the
    other parties' reports of its round. That mean comes from running sums over
    the parties before and after it, so reports are never compared in pairs.
    """
    good = "gradient is not null and not exists(gradient, g -> g is null) and num_samples > 0"
    distinct = distinct_reports(reports).withColumn("usable", F.coalesce(F.expr(good), F.lit(False)))
    usable = distinct.filter("usable")
    rounds = usable.groupBy(*ROUND).agg(F.min("submitted_at").alias("first_at"), F.sum("num_samples").alias("round_samples"))
    later = Window.partitionBy("job_id").orderBy(F.desc("round")).rowsBetween(Window.unboundedPreceding, -1)
    job = Window.partitionBy("job_id")
    rounds = rounds.withColumns(
        {
            "later_at": F.min("first_at").over(later),
            "job_rounds": F.count(F.lit(1)).over(job),
            "job_samples": F.sum("round_samples").over(job),
        }
    )
    counted = (
        distinct.join(rounds, ROUND, "left")
        .groupBy("job_id", "party_id")
        .agg(
            F.count_distinct(F.when(F.col("usable"), F.col("round"))).alias("joined_rounds"),
            F.count(F.when(F.col("usable") & (F.col("submitted_at") > F.col("later_at")), 1)).alias("late_reports"),
            F.sum(F.when(F.col("usable"), F.col("num_samples"))).alias("samples"),
        )
    )
    jobs = rounds.select("job_id", "job_rounds", "job_samples").distinct()
    total = F.coalesce("job_rounds", F.lit(0))
    return (
        counted.join(jobs, "job_id", "left")
        .join(_agreement(usable), ["job_id", "party_id"], "left")
        .select(
            "job_id", "party_id", "joined_rounds", (total - F.col("joined_rounds")).alias("missed_rounds"), "late_reports",
            (F.when(F.col("job_samples") > 0, F.coalesce("samples", F.lit(0))) / F.col("job_samples")).alias("sample_share"),
            "agreement",
        )
    )


def _agreement(usable: DataFrame) -> DataFrame:
    """``(job_id, party_id, agreement)`` for parties with a report that can be
    compared with the others of its round."""
    place = [*ROUND, "position"]
    elements = _elements(usable, "report_id", "party_id", "num_samples")
    own = elements.groupBy(*place, "party_id").agg(F.sum(F.col("num_samples") * F.col("g")).alias("own"))
    # The sums of the parties before and after one leave no rounding error of its own behind.
    sides = [
        F.coalesce(F.sum("own").over(Window.partitionBy(*place).orderBy(o).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        for o in (F.asc("party_id"), F.desc("party_id"))
    ]
    others = own.select(*place, "party_id", (sides[0] + sides[1]).alias("others"))
    squares = [F.sqrt(F.sum(F.col(c) * F.col(c))) for c in ("g", "others")]
    cosine = F.sum(F.col("g") * F.col("others")) / F.nullif(squares[0] * squares[1], F.lit(0.0))
    return (
        elements.join(others, [*place, "party_id"])
        .groupBy("job_id", "party_id", "report_id")
        .agg(cosine.alias("cosine"))
        .groupBy("job_id", "party_id")
        .agg(F.avg("cosine").alias("agreement"))
    )
