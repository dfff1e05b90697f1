"""Multi-step jobs that write tables, each returning its main result.

Every job writes under a folder it is given (by default a fresh one under
the session's shared checkpoint folder) and reads its main output back from
there, so the returned DataFrame has a short lineage and survives lost
executors.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.functions import clean_party
from quorum.operators import counters, federated, gradients, ordering, samples, scaling, scores, snapshots, sweeps
from quorum.plans import federated as fed_plans
from quorum.sources import SCORE_SCHEMA, new_run_dir, read_table, table_path
from quorum.sources.storage import read_written
from quorum.streaming.tables import VersionedTable


@dataclass
class JobOutputs:
    """Where a job wrote its tables, by name."""

    root: str
    tables: dict[str, str] = field(default_factory=dict)

    def add(self, name: str) -> str:
        path = f"{self.root}/{name}"
        self.tables[name] = path
        return path


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _write_all(outputs: list[tuple[DataFrame, str]]) -> None:
    """Write independent outputs as concurrent Spark jobs (one thread each),
    so small summary jobs overlap instead of queueing."""
    with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
        for f in [pool.submit(_write, df, path) for df, path in outputs]:
            f.result()


# ------------------------------------------------------------ score preprocessing
SCORE_PREPROCESSING_JOB_SQL = r"""
SELECT record_id, nullif(upper(regexp_replace(party, '^\s+|\s+$', '', 'g')), '') AS party, name,
       score * 2 AS score, (score * 2) * (score * 2) AS score_squared,
       (CASE WHEN score * 2 >= 60 THEN 1 ELSE 0 END)::TINYINT AS passed
FROM score_records WHERE score * 2 >= 80
"""


def run_score_preprocessing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> JobOutputs:
    """Clean, double, featurise and filter the score records, and publish the
    summaries of the stored scores."""
    out = JobOutputs(out_dir or new_run_dir(spark, "score_preprocessing"))
    src = spark.read.schema(SCORE_SCHEMA).parquet(table_path(tables_dir, "score_records"))
    feats = scores.score_pipeline(scores.with_clean_party(src)).select(
        "record_id", "party", "name", "score", "score_squared", "passed"
    )
    top = ordering.top_k_distinct(
        src.filter(F.col("score").isNotNull()), 5, [F.col("score").desc(), F.col("record_id").asc()], "record_id"
    )
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(src.schema.fields)]
    _write_all(
        [
            (feats, out.add("features")),
            (scores.party_stats(src), out.add("party_stats")),
            (top.select("rank", "record_id", clean_party("party").alias("party"), "name", "score"), out.add("top5")),
            (scores.sampled_count(src, 0.1, 20260105), out.add("sample_count")),
            (spark.createDataFrame(fields, "position int, column_name string, data_type string"), out.add("schema")),
        ]
    )
    # The per-party mean and the distinct parties come from the (small) stats table.
    stats = spark.read.parquet(out.tables["party_stats"])
    _write_all(
        [
            (stats.select("party", "mean_score"), out.add("party_mean")),
            (stats.select("party"), out.add("parties")),
        ]
    )
    return out


def score_preprocessing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filtered feature rows written by the preprocessing job."""
    out = run_score_preprocessing(spark, tables_dir)
    return spark.read.parquet(out.tables["features"])


# ------------------------------------------------------------ counters
def run_counter_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> JobOutputs:
    """Running value after every distinct event, and every counter's current value."""
    out = JobOutputs(out_dir or new_run_dir(spark, "counter_job"))
    events = read_table(spark, tables_dir, "counter_events")
    starts = read_table(spark, tables_dir, "counter_starts")
    _write(counters.running_counter_values(events, starts), out.add("running_values"))
    running = spark.read.parquet(out.tables["running_values"])
    _write(counters.last_values(running, starts), out.add("current_values"))
    return out


def counter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running values written by the counter job."""
    out = run_counter_job(spark, tables_dir)
    return spark.read.parquet(out.tables["running_values"])


# ------------------------------------------------------------ shared value sweep
SHARED_VALUE_JOB_SQL = """
WITH s AS (SELECT coalesce(sum(score), 0) AS total, count(*) AS n FROM score_records)
SELECT p.param_id, s.total::DOUBLE * p.multiplier AS scaled_sum, (s.n + p.task_offset)::BIGINT AS offset_count
FROM sweep_params p CROSS JOIN s
"""


def shared_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled score sum and offset row count per sweep parameter."""
    return sweeps.sweep(read_table(spark, tables_dir, "score_records"), read_table(spark, tables_dir, "sweep_params"))


# ------------------------------------------------------------ sample validation
def _write_by_status(classified: DataFrame, path: str) -> tuple[str, str]:
    """Write classified rows once, split into ``status=valid`` and
    ``status=quarantine`` folders by whether ``reason`` is null. A status
    without rows gets an empty table, so both folders can always be read."""
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    classified.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(path)
    spark = classified.sparkSession
    try:
        written = {r["status"] for r in spark.read.parquet(path).select("status").distinct().collect()}
    except AnalysisException:  # no rows at all: nothing was written
        written = set()
    for st in ("valid", "quarantine"):
        if st not in written:
            spark.createDataFrame([], classified.schema).write.mode("overwrite").parquet(f"{path}/status={st}")
    return f"{path}/status=valid", f"{path}/status=quarantine"


def run_sample_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> JobOutputs:
    """Write valid samples (one per sample id) and the quarantine with reasons
    in one pass, then the per-party counts."""
    out = JobOutputs(out_dir or new_run_dir(spark, "sample_validation"))
    raw = read_table(spark, tables_dir, "party_samples")
    reg = read_table(spark, tables_dir, "party_registry")
    valid_path, quarantine_path = _write_by_status(samples.classify_samples(raw, reg), out.add("classified"))
    out.tables["valid_samples"], out.tables["quarantine"] = valid_path, quarantine_path
    classified = spark.read.parquet(out.tables["classified"])
    stored = raw.groupBy("party_id").agg(F.count(F.lit(1)).alias("_stored"))
    per_party = classified.groupBy("party_id").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_rows"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in
          ["unregistered", "null_features", "bad_length", "null_elements"]],
        F.count(F.lit(1)).alias("_distinct"),
    )
    counts = per_party.join(stored, "party_id").select(
        "party_id",
        *[F.col(c).cast("bigint") for c in samples.COUNT_COLUMNS],
        (F.col("_stored") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
    )
    _write(counts, out.add("counts"))
    return out


def validate_party_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-party sample validation counts; valid rows and quarantine are written."""
    out = run_sample_validation(spark, tables_dir)
    return spark.read.parquet(out.tables["counts"])


# ------------------------------------------------------------ gradient report validation
def run_report_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> JobOutputs:
    """Quarantine rejected reports with the reason and count outcomes per round."""
    out = JobOutputs(out_dir or new_run_dir(spark, "report_validation"))
    classified = gradients.classify_reports(read_table(spark, tables_dir, "gradient_reports"))
    usable_path, quarantine_path = _write_by_status(classified, out.add("classified"))
    out.tables["usable"], out.tables["quarantine"] = usable_path, quarantine_path
    _write(gradients.round_validation(spark.read.parquet(out.tables["classified"])), out.add("round_counts"))
    return out


def validate_gradient_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-round report validation counts; rejects are quarantined."""
    out = run_report_validation(spark, tables_dir)
    return spark.read.parquet(out.tables["round_counts"])


# ------------------------------------------------------------ federated training
def run_federated_training(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    dim: int = 5,
    rounds: int = 3,
    rate: float = 0.1,
    noise_sd: float = 0.1,
) -> JobOutputs:
    """Validate samples, train ``rounds`` FedSGD rounds from zero weights and
    write weights, history, the plain-mean gradient at the final weights and
    a convergence run from a random start."""
    out = JobOutputs(out_dir or new_run_dir(spark, "federated_training"))
    val = run_sample_validation(spark, tables_dir, out.add("validation"))
    valid = spark.read.parquet(val.tables["valid_samples"]).filter(F.col("feature_dim") == dim)
    stats = federated.party_statistics(valid, dim)
    if not stats:
        raise ValueError(f"no valid samples of dimension {dim}")
    res = federated.train(stats, np.zeros(dim), rate, num_rounds=rounds, noise_sd=noise_sd, seed=fed_plans.NOISE_SEED)
    w = [float(v) for v in res.weights]
    hist = [
        (rec.round, p, rec.party_samples[p], rec.party_grad_norms[p], float(np.linalg.norm(rec.weights)))
        for rec in res.history
        for p in sorted(rec.party_grad_norms)
    ]
    local = federated.local_gradients(valid, w, noise_sd, fed_plans.NOISE_SEED, rounds + 1)
    plain = local.agg(*[F.avg(F.col("gradient").getItem(j)).alias(f"g{j}") for j in range(dim)]).select(
        F.inline(F.array(*[F.struct(F.lit(j).alias("position"), F.col(f"g{j}").alias("value")) for j in range(dim)]))
    )
    start = np.random.default_rng(fed_plans.NOISE_SEED).standard_normal(dim)
    conv = federated.train(
        stats, start, 0.6, threshold=1e-3, max_rounds=10, noise_sd=noise_sd, seed=fed_plans.NOISE_SEED
    )
    conv_rows = [(rec.round, rec.step_norm, rec.kept) for rec in conv.history]
    _write_all(
        [
            (spark.createDataFrame(list(enumerate(w)), "position int, weight double"), out.add("weights")),
            (
                spark.createDataFrame(
                    hist, "round int, party_id string, num_samples bigint, grad_norm double, weight_norm double"
                ),
                out.add("history"),
            ),
            (plain, out.add("plain_mean_gradient")),
            (spark.createDataFrame(conv_rows, "round int, step_norm double, kept boolean"), out.add("convergence")),
        ]
    )
    return out


def federated_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final weights of three FedSGD rounds over the dim-5 parties."""
    out = run_federated_training(spark, tables_dir)
    return spark.read.parquet(out.tables["weights"])


# ------------------------------------------------------------ score snapshot merges
SNAPSHOT_SCHEMA = "party string, name string, score bigint, recorded_at timestamp, record_id bigint, records bigint"


def merge_into_snapshot(spark: SparkSession, snapshot_dir: str, records: DataFrame) -> DataFrame:
    """Upsert ``records`` into the snapshot kept in ``snapshot_dir`` (a newer
    recorded_at wins; ties to the larger record_id) and return it.

    Every merge is a new version. The ids it adds are written first, to
    ``seen/version=<v>``, then the snapshot with its commit record. Ids count
    as merged only up to the committed version, so a merge that stopped
    half-way is done again in full, and records merged twice count once.
    """
    table = VersionedTable(spark, f"{snapshot_dir}/snapshot", SNAPSHOT_SCHEMA)
    version = table.last_version() + 1
    seen_schema = "party string, name string, record_id bigint, version bigint"
    seen = read_written(spark, f"{snapshot_dir}/seen", seen_schema).filter(F.col("version") < version)
    merged, new_ids = snapshots.merge_records(table.latest(), seen.drop("version"), records)
    _write(new_ids, f"{snapshot_dir}/seen/version={version}")
    table.replace(merged, snapshots.KEY, version)
    return table.latest()


def latest_score_snapshot(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The snapshot after merging the whole score table into it; a new snapshot unless one is named."""
    snapshot_dir = snapshot_dir or new_run_dir(spark, "score_snapshot")
    return merge_into_snapshot(spark, snapshot_dir, read_table(spark, tables_dir, "score_records"))


# ------------------------------------------------------------ configured training runs
def run_training_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> JobOutputs:
    """Train every configured run; write per-run sample quarantines, the
    weights after every kept round, the final weights, and the runs that have no
    sample to train on."""
    out = JobOutputs(out_dir or new_run_dir(spark, "training_runs"))
    runs = read_table(spark, tables_dir, "training_runs").select("run_id", "dim")
    classified = samples.classify_samples(
        read_table(spark, tables_dir, "party_samples"), read_table(spark, tables_dir, "party_registry")
    )
    # Samples of a run's parties (feature_dim = dim) that the run cannot use.
    misfits = classified.filter(F.col("reason").isNotNull()).join(
        runs, classified["feature_dim"] == runs["dim"]
    ).select("run_id", "sample_id", "party_id", "reason")
    trained = fed_plans.train_all_runs(spark, tables_dir)
    history = [row for r, res in trained for row in fed_plans.history_rows(int(r["run_id"]), res)]
    final = [
        (int(r["run_id"]), j, float(res.weights[j]), res.rounds)
        for r, res in trained
        for j in range(len(res.weights))
    ]
    _write_all(
        [
            (misfits, out.add("quarantine")),
            (runs.filter(~F.col("run_id").isin([r["run_id"] for r, _ in trained])), out.add("untrained_runs")),
            (
                spark.createDataFrame(
                    history, "run_id bigint, round int, weights array<double>, weight_norm double, delta_norm double"
                ),
                out.add("round_weights"),
            ),
            (
                spark.createDataFrame(final, "run_id bigint, position int, weight double, rounds int"),
                out.add("final_weights"),
            ),
        ]
    )
    return out


def federated_train_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final weights of every configured run, as written by the training-runs job."""
    return spark.read.parquet(run_training_runs(spark, tables_dir).tables["final_weights"])


def train_wide(
    samples_: DataFrame, start: np.ndarray, rate: float, rounds: int, noise_sd: float, out_dir: str | None = None
) -> DataFrame:
    """Fixed-round training on wide ``(sample_id, party_id, features)`` rows;
    writes the weights after every round and returns the last.

    Every round is one pass over the samples, and one gradient per party
    reaches the driver.
    """
    spark = samples_.sparkSession
    out = JobOutputs(out_dir or new_run_dir(spark, "wide_training"))
    path, w = out.add("round_weights"), np.asarray(start, dtype=float)
    for number in range(1, rounds + 1):
        local = federated.wide_local_gradients(samples_, w, noise_sd, fed_plans.NOISE_SEED, number).collect()
        if not local:
            raise ValueError("there is no sample to train on")
        counts = np.array([r["num_samples"] for r in local], dtype=float)
        w = w - rate * (counts @ np.array([r["gradient"] for r in local])) / counts.sum()
        _write(spark.createDataFrame([(j, float(v)) for j, v in enumerate(w)], "position int, weight double"), f"{path}/round={number}")
    return spark.read.parquet(f"{path}/round={rounds}")


def party_holdout_eval(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well a model fitted without a party predicts that party's labels,
    beside one fitted with it; the weights are written as a table."""
    out = JobOutputs(out_dir or new_run_dir(spark, "party_holdout"))
    labeled = samples.valid_samples(
        read_table(spark, tables_dir, "party_samples"), read_table(spark, tables_dir, "party_registry"), require_label=True
    )
    _write(labeled.select("party_id", "features", "label"), out.add("labeled_samples"))
    labeled = spark.read.parquet(out.tables["labeled_samples"])
    _write(federated.holdout_weights(labeled), out.add("weights"))
    return federated.holdout_errors(labeled, spark.read.parquet(out.tables["weights"]))


def averaging_comparison(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well the models that sample-weighted and plain averaging of gradients
    lead to serve every party; writes both models' weights."""
    out = JobOutputs(out_dir or new_run_dir(spark, "averaging_comparison"))
    valid = samples.valid_samples(
        read_table(spark, tables_dir, "party_samples"), read_table(spark, tables_dir, "party_registry"), require_label=True
    )
    usable = samples.finite_samples(valid, "label").select("party_id", "feature_dim", "features", "label")
    _write(usable, out.add("labeled_samples"))
    labeled = spark.read.parquet(out.tables["labeled_samples"])
    _write(federated.averaging_models(labeled), out.add("weights"))
    return federated.averaging_errors(labeled, spark.read.parquet(out.tables["weights"]))


def standardize_party_samples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All usable samples on one scale per feature position; writes each party's
    summaries and the common scale, by which later samples can be scaled alike."""
    out = JobOutputs(out_dir or new_run_dir(spark, "standardized_samples"))
    usable = samples.finite_samples(
        samples.valid_samples(read_table(spark, tables_dir, "party_samples"), read_table(spark, tables_dir, "party_registry"))
    )
    _write(scaling.position_summaries(usable), out.add("party_summaries"))
    _write(scaling.common_scale(spark.read.parquet(out.tables["party_summaries"])), out.add("scale"))
    return scaling.standardize(usable, spark.read.parquet(out.tables["scale"]))


def federated_train_labeled(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the labels and write the weights as a model table."""
    out = JobOutputs(out_dir or new_run_dir(spark, "labeled_model"))
    w = fed_plans.train_labeled(spark, tables_dir).weights
    model = spark.createDataFrame([(j, float(v)) for j, v in enumerate(w)], "position int, weight double")
    _write(model, out.add("model"))
    return spark.read.parquet(out.tables["model"])


def train_until_converged(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The random-start convergence loop; writes each round's weight-change
    norm (``step_norms``) beside the start and final weights."""
    out = JobOutputs(out_dir or new_run_dir(spark, "convergence"))
    res = fed_plans.converge_from_random_start(spark, tables_dir)
    norms = [(rec.round, rec.step_norm, rec.kept) for rec in res.history]
    weights = [(j, float(res.start[j]), float(res.weights[j]), res.rounds) for j in range(len(res.weights))]
    _write_all(
        [
            (spark.createDataFrame(norms, "round int, step_norm double, kept boolean"), out.add("step_norms")),
            (
                spark.createDataFrame(weights, "position int, start_weight double, weight double, rounds int"),
                out.add("weights"),
            ),
        ]
    )
    return spark.read.parquet(out.tables["weights"])
