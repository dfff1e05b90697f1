"""Queries over party samples: validation, shapes, gradients and training.

Training runs read the samples once: per-party sufficient statistics are
aggregated in Spark, and the rounds are iterated on those few numbers (see
``quorum.operators.federated``). Single-round queries draw noise per sample
inside Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quorum.functions import standard_normal
from quorum.operators import batch_udfs, federated, samples
from quorum.sources import read_table

NOISE_SEED = 20260105
PREDICT_WEIGHTS = [1.0, 2.0, 3.0, 4.0, 5.0]


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "party_samples")


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "party_registry")


def valid_samples(
    spark: SparkSession, tables_dir: str, dim: int | None = None, require_label: bool = False
) -> DataFrame:
    """Valid distinct samples of parties with ``feature_dim == dim``."""
    return samples.valid_samples(_samples(spark, tables_dir), _registry(spark, tables_dir), dim, require_label)


# ---------------------------------------------------------------- sample checks
PARTY_SHAPES_SQL = """
WITH s AS (SELECT DISTINCT sample_id, party_id, features FROM party_samples)
SELECT party_id, count(*)::BIGINT AS samples, count(*) FILTER (WHERE features IS NULL)::BIGINT AS null_features,
       min(len(features))::INTEGER AS min_len, max(len(features))::INTEGER AS max_len
FROM s GROUP BY party_id
"""


def party_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples, null vectors and vector length range per party."""
    return samples.party_shapes(_samples(spark, tables_dir))


LINEAR_PREDICT_SQL = """
WITH s AS (SELECT DISTINCT sample_id, party_id, features FROM party_samples)
SELECT sample_id, party_id,
       CASE WHEN features IS NULL OR list_count(features) < len(features) THEN NULL
            ELSE list_sum(list_transform(features, lambda x, i: x * i))::DOUBLE END AS prediction
FROM s
"""


def linear_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``Σ_j j · x_j`` per distinct sample."""
    return samples.predict_index_weights(_samples(spark, tables_dir))


VALIDATE_PARTY_SAMPLES_SQL = """
WITH stored AS (SELECT party_id, count(*) AS n FROM party_samples GROUP BY party_id),
d AS (SELECT DISTINCT sample_id, party_id, features FROM party_samples),
c AS (
  SELECT d.party_id,
    CASE WHEN r.party_id IS NULL THEN 'unregistered'
         WHEN d.features IS NULL THEN 'null_features'
         WHEN len(d.features) <> r.feature_dim THEN 'bad_length'
         WHEN list_count(d.features) < len(d.features) THEN 'null_elements' END AS reason
  FROM d LEFT JOIN party_registry r ON d.party_id = r.party_id
)
SELECT c.party_id,
  count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid_rows,
  count(*) FILTER (WHERE reason = 'unregistered')::BIGINT AS unregistered,
  count(*) FILTER (WHERE reason = 'null_features')::BIGINT AS null_features,
  count(*) FILTER (WHERE reason = 'bad_length')::BIGINT AS bad_length,
  count(*) FILTER (WHERE reason = 'null_elements')::BIGINT AS null_elements,
  (any_value(stored.n) - count(*))::BIGINT AS repeated_rows
FROM c JOIN stored ON c.party_id = stored.party_id GROUP BY c.party_id
"""


def sample_validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per party: valid samples and rejects by reason."""
    return samples.validation_counts(_samples(spark, tables_dir), _registry(spark, tables_dir))


NESTED_RECORD_ROUNDTRIP_SQL = """
SELECT party_id, tags, settings, contact, len(tags)::INTEGER AS tag_count,
       settings['tier'] AS tier, contact.quota_cpus AS quota_cpus
FROM party_registry
"""


def nested_record_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry's list, map and record columns with a few fields taken out."""
    reg = _registry(spark, tables_dir)
    return reg.select(
        "party_id",
        "tags",
        "settings",
        "contact",
        F.when(F.col("tags").isNotNull(), F.size("tags")).cast("int").alias("tag_count"),
        F.try_element_at("settings", F.lit("tier")).alias("tier"),
        F.col("contact.quota_cpus").alias("quota_cpus"),
    )


def random_features(spark: SparkSession, tables_dir: str, per_party: int = 1000, seed: int = NOISE_SEED) -> DataFrame:
    """Per registered party, ``per_party`` standard-normal vectors of its
    ``feature_dim``; each value is a hash of (seed, party, sample, position),
    so it does not depend on how the work is split."""
    reg = samples.small_side(_registry(spark, tables_dir).select("party_id", "feature_dim"))
    ids = spark.range(per_party).withColumnRenamed("id", "sample_id")
    rows = ids.crossJoin(reg)
    feats = F.transform(
        F.sequence(F.lit(0), F.col("feature_dim") - 1),
        lambda j: standard_normal(seed, F.col("party_id"), F.col("sample_id"), j),
    )
    return rows.select("party_id", "sample_id", feats.alias("features"))


# ---------------------------------------------------------------- one round
def local_gradients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dim-5 party's gradient at weights (1..5), noise sd 0.1 per sample."""
    valid = valid_samples(spark, tables_dir, dim=5)
    return federated.local_gradients(valid, PREDICT_WEIGHTS, 0.1, NOISE_SEED, 1)


def pooled_gradient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled gradient and the sample-weighted federated mean with the same noise."""
    valid = valid_samples(spark, tables_dir, dim=5)
    return federated.pooled_and_federated(valid, PREDICT_WEIGHTS, 0.1, NOISE_SEED, 1)


def federated_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One FedSGD round over the dim-3 parties from (0.5, −0.5, 0) at rate 0.2."""
    start = [0.5, -0.5, 0.0]
    valid = valid_samples(spark, tables_dir, dim=3)
    local = federated.local_gradients(valid, start, 0.1, NOISE_SEED, 1)
    return federated.weighted_step(local, start, 0.2)


# ---------------------------------------------------------------- training
def _stats(spark: SparkSession, tables_dir: str, dim: int, label: str | None = None) -> list[federated.PartyStats]:
    valid = valid_samples(spark, tables_dir, dim=dim, require_label=label is not None)
    stats = federated.party_statistics(valid, dim, label)
    if not stats:
        raise ValueError(f"no valid samples of dimension {dim}")
    return stats


def round_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round and party: samples, local gradient norm, new weight norm
    (dim 5, 2 rounds, rate 0.1, zero start, noise sd 0.1)."""
    result = federated.train(
        _stats(spark, tables_dir, 5), np.zeros(5), 0.1, num_rounds=2, noise_sd=0.1, seed=NOISE_SEED
    )
    rows = [
        (rec.round, p, rec.party_samples[p], rec.party_grad_norms[p], float(np.linalg.norm(rec.weights)))
        for rec in result.history
        for p in sorted(rec.party_grad_norms)
    ]
    return spark.createDataFrame(
        rows, "round int, party_id string, num_samples bigint, grad_norm double, weight_norm double"
    )


def converge_from_random_start(spark: SparkSession, tables_dir: str) -> federated.TrainResult:
    """Random standard-normal start, rate 0.6, at most 10 rounds, threshold 0.001."""
    start = np.random.default_rng(NOISE_SEED).standard_normal(5)
    return federated.train(
        _stats(spark, tables_dir, 5), start, 0.6, threshold=1e-3, max_rounds=10, noise_sd=0.1, seed=NOISE_SEED
    )


def train_until_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, final weight and kept rounds per position of the convergence loop."""
    res = converge_from_random_start(spark, tables_dir)
    rows = [(j, float(res.start[j]), float(res.weights[j]), res.rounds) for j in range(len(res.weights))]
    return spark.createDataFrame(rows, "position int, start_weight double, weight double, rounds int")


def _run_configs(spark: SparkSession, tables_dir: str) -> list:
    # A configuration table: one row per run.
    return read_table(spark, tables_dir, "training_runs").orderBy("run_id").collect()


def train_all_runs(spark: SparkSession, tables_dir: str) -> list[tuple[object, federated.TrainResult]]:
    """Every configured run, from one statistics pass over the samples. A run
    of a length that no valid sample has is left out."""
    runs = _run_configs(spark, tables_dir)
    if not runs:
        return []
    max_dim = max(int(r["dim"]) for r in runs)
    valid = valid_samples(spark, tables_dir)
    by_party = {s.party_id: s for s in federated.party_statistics(valid, max_dim)}
    out = []
    for r in runs:
        dim = int(r["dim"])
        stats = [s for s in by_party.values() if s.xtx.shape[0] == dim]
        if not stats:
            continue
        start = r["initial_weights"] if r["initial_weights"] is not None else np.zeros(dim)
        res = federated.train(
            stats,
            start,
            float(r["learning_rate"]),
            num_rounds=r["num_rounds"],
            threshold=r["threshold"],
            max_rounds=r["max_rounds"],
            noise_sd=float(r["noise_sd"]),
            seed=NOISE_SEED + int(r["run_id"]) % 1_000_003,
        )
        out.append((r, res))
    return out


def federated_train_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final weights and kept rounds of every configured run."""
    rows = [
        (int(r["run_id"]), j, float(res.weights[j]), res.rounds)
        for r, res in train_all_runs(spark, tables_dir)
        for j in range(len(res.weights))
    ]
    return spark.createDataFrame(rows, "run_id bigint, position int, weight double, rounds int")


def history_rows(run_id: int, res: federated.TrainResult) -> list[tuple]:
    """(run_id, round, weights, weight_norm, delta_norm) for the kept rounds."""
    rows, prev = [], res.start
    for rec in res.history:
        if not rec.kept:
            break
        w = rec.weights
        delta = float(np.linalg.norm(w - prev)) if rec.round > 1 else None
        rows.append((run_id, rec.round, [float(v) for v in w], float(np.linalg.norm(w)), delta))
        prev = w
    return rows


def run_round_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights after every kept round of every configured run."""
    rows = [row for r, res in train_all_runs(spark, tables_dir) for row in history_rows(int(r["run_id"]), res)]
    return spark.createDataFrame(
        rows, "run_id bigint, round int, weights array<double>, weight_norm double, delta_norm double"
    )


def train_labeled(spark: SparkSession, tables_dir: str, dim: int = 5) -> federated.TrainResult:
    """Fit the labels: rate 0.1, noise sd 0.1, stop below 1e-5 or at 300 rounds."""
    stats = _stats(spark, tables_dir, dim, label="label")
    return federated.train(stats, np.zeros(dim), 0.1, threshold=1e-5, max_rounds=300, noise_sd=0.1, seed=NOISE_SEED)


def federated_train_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the labeled model, close to the pooled least-squares fit."""
    w = train_labeled(spark, tables_dir).weights
    return spark.createDataFrame([(j, float(v)) for j, v in enumerate(w)], "position int, weight double")


def federated_model_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error of the labeled model on each party's own samples."""
    w = train_labeled(spark, tables_dir).weights
    valid = valid_samples(spark, tables_dir, dim=5, require_label=True)
    return federated.mean_squared_error(valid, [float(v) for v in w])


SAMPLE_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT sample_id, party_id, features, label FROM party_samples),
c AS (
  SELECT d.sample_id, d.party_id,
    CASE WHEN r.party_id IS NULL THEN 'unregistered'
         WHEN d.features IS NULL THEN 'null_features'
         WHEN len(d.features) <> r.feature_dim THEN 'bad_length'
         WHEN list_count(d.features) < len(d.features) THEN 'null_elements' END AS reason
  FROM d LEFT JOIN party_registry r ON d.party_id = r.party_id
)
SELECT sample_id, party_id, reason FROM c WHERE reason IS NOT NULL
"""


def sample_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct samples that training rejects, with the reason."""
    c = samples.classify_samples(_samples(spark, tables_dir), _registry(spark, tables_dir))
    return c.filter(F.col("reason").isNotNull()).select("sample_id", "party_id", "reason")


def convergence_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round of the random-start convergence loop: the weight-change norm
    and whether the step was kept (the step that met the threshold is not)."""
    res = converge_from_random_start(spark, tables_dir)
    rows = [(rec.round, rec.step_norm, rec.kept) for rec in res.history]
    return spark.createDataFrame(rows, "round int, step_norm double, kept boolean")


INLYING_SAMPLES_SQL = """
SELECT * FROM party_samples
WHERE label IS NOT NULL AND features IS NOT NULL
  AND len(list_filter(features, lambda x: x IS NULL OR NOT (x BETWEEN -3 AND 3))) = 0
"""


def _inlying(row: Row) -> bool:
    return (
        row.label is not None
        and row.features is not None
        and all(x is not None and -3 <= x <= 3 for x in row.features)
    )


def inlying_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled samples whose features all lie within three standard
    deviations, screened by a Python predicate on the whole row."""
    return batch_udfs.filter_by(read_table(spark, tables_dir, "party_samples"), _inlying)
