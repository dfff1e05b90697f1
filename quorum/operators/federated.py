"""Federated linear least squares: per-party gradients and their
sample-weighted average (FedSGD: one full-batch step per round).

Per party p with valid samples x and optional labels y::

    g_p(w) = (1 / N_p) Σ x (x·w − y + e),   e ~ Normal(0, noise_sd²)
    G      = Σ N_p g_p / Σ N_p
    w     ← w − rate · G

Two ways to evaluate it, both single Spark passes:

* ``local_gradients`` draws ``e`` per sample (a hash of seed, sample id and
  round) and sums ``x_j · residual`` per party with map-side partial
  aggregation: a round shuffles only ``parties × dim`` numbers.
* ``party_statistics`` sums ``XᵀX``, ``Xᵀy`` and ``N`` per party once. As the
  gradient is linear in ``w``, every later round is exact arithmetic on those
  few numbers; the per-sample noise sum ``Xᵀe`` is drawn from its exact
  distribution ``Normal(0, noise_sd² · XᵀX)``. Training loops use this, so a
  run of many rounds reads the samples once instead of once per round.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.functions import dot_with_weights, standard_normal


# ----------------------------------------------------------- per-sample form
def local_gradients(
    valid: DataFrame,
    weights: Sequence[float],
    noise_sd: float = 0.0,
    seed: int = 0,
    round_no: int = 1,
    label: str | None = None,
) -> DataFrame:
    """``(party_id, num_samples, gradient)`` at ``weights`` for valid samples
    of length ``len(weights)``."""
    d = len(weights)
    resid = dot_with_weights("features", weights)
    if label is not None:
        resid = resid - F.col(label)
    if noise_sd:
        resid = resid + F.lit(float(noise_sd)) * standard_normal(seed, F.col("sample_id"), F.lit(int(round_no)))
    x = F.col("features")
    per_party = valid.select("party_id", "features", resid.alias("_r")).groupBy("party_id").agg(
        F.count(F.lit(1)).alias("num_samples"),
        *[F.sum(x.getItem(j) * F.col("_r")).alias(f"_s{j}") for j in range(d)],
    )
    grad = F.array(*[F.col(f"_s{j}") / F.col("num_samples") for j in range(d)])
    return per_party.select("party_id", grad.alias("gradient"), "num_samples")


# Samples multiplied at once by ``wide_local_gradients``.
_ROWS_AT_ONCE = 1024


def wide_local_gradients(
    valid: DataFrame, weights: Sequence[float], noise_sd: float = 0.0, seed: int = 0, round_no: int = 1
) -> DataFrame:
    """``local_gradients`` for vectors of thousands of elements.

    Each task multiplies its samples by the weights with NumPy and sends one
    partial sum per party, which Spark adds up element by element.
    """
    w = np.asarray(weights, dtype=float)
    noise = F.lit(float(noise_sd)) * standard_normal(seed, F.col("sample_id"), F.lit(int(round_no)))

    def partial_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str | None, list] = {}
        for frame in frames:
            for at in range(0, len(frame), _ROWS_AT_ONCE):
                part = frame.iloc[at : at + _ROWS_AT_ONCE]
                x = np.stack(part["features"].to_list())
                residual = x @ w + part["noise"].to_numpy()
                party, names = pd.factorize(part["party_id"], use_na_sentinel=False)
                for i, name in enumerate(names):
                    own = party == i
                    total = sums.setdefault(None if pd.isna(name) else name, [0, np.zeros(len(w))])
                    total[0] += int(own.sum())
                    total[1] += residual[own] @ x[own]
        if sums:
            yield pd.DataFrame([(k, n, g) for k, (n, g) in sums.items()], columns=["party_id", "n", "total"])

    parts = valid.select("party_id", "features", noise.alias("noise")).mapInPandas(
        partial_sums, "party_id string, n bigint, total array<double>"
    )
    elements = parts.select("party_id", "n", F.posexplode("total").alias("position", "value"))
    sums = elements.groupBy("party_id", "position").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    ordered = F.array_sort(F.collect_list(F.struct("position", (F.col("value") / F.col("n")).alias("value"))))
    return sums.groupBy("party_id").agg(ordered.alias("_g"), F.max("n").alias("num_samples")).select(
        "party_id", F.col("_g.value").alias("gradient"), "num_samples"
    )


def pooled_and_federated(
    valid: DataFrame, weights: Sequence[float], noise_sd: float = 0.0, seed: int = 0, round_no: int = 1
) -> DataFrame:
    """Per position: the pooled gradient over all samples at once, and the
    sample-weighted mean of the parties' local gradients with the same noise
    draws. The two must agree: FedSGD's average is the pooled gradient."""
    d = len(weights)
    resid = dot_with_weights("features", weights)
    if noise_sd:
        resid = resid + F.lit(float(noise_sd)) * standard_normal(seed, F.col("sample_id"), F.lit(int(round_no)))
    x = F.col("features")
    pooled = valid.select("features", resid.alias("_r")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(x.getItem(j) * F.col("_r")).alias(f"_p{j}") for j in range(d)]
    )
    local = local_gradients(valid, weights, noise_sd, seed, round_no)
    fed = local.agg(
        *[(F.sum(F.col("num_samples") * F.col("gradient").getItem(j)) / F.sum("num_samples")).alias(f"_f{j}")
          for j in range(d)]
    )
    both = pooled.crossJoin(fed)  # one row each
    rows = F.array(
        *[F.struct(F.lit(j).alias("position"), (F.col(f"_p{j}") / F.col("_n")).alias("value"),
                   F.col(f"_f{j}").alias("fed_value")) for j in range(d)]
    )
    return both.select(F.inline(rows))


# ------------------------------------------------------- sufficient statistics
@dataclass
class PartyStats:
    """``N``, ``XᵀX`` and ``Xᵀy`` of one party's valid samples."""

    party_id: str
    n: int
    xtx: np.ndarray
    xty: np.ndarray


def party_moments(valid: DataFrame, label: str | None = None) -> DataFrame:
    """``(party_id, feature_dim, i, j, value, n)``: the elements of each
    party's ``XᵀX`` and, at ``j = feature_dim``, of its ``Xᵀy``.

    Each task multiplies its samples as NumPy blocks and sends one partial
    matrix per party, which Spark adds up element by element.
    """

    def partial_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, list] = {}
        for frame in frames:
            for at in range(0, len(frame), _ROWS_AT_ONCE):
                for party, part in frame.iloc[at : at + _ROWS_AT_ONCE].groupby("party_id"):
                    x = np.stack(part["features"].to_list())
                    total = sums.setdefault(party, [0, np.zeros((x.shape[1], x.shape[1] + 1))])
                    total[0] += len(x)
                    total[1] += x.T @ np.column_stack([x, part["y"]])
        for party, (n, total) in sums.items():
            d = len(total)
            yield pd.DataFrame({"party_id": party, "feature_dim": d, "i": np.arange(d), "n": n, "row": list(total)})

    y = F.lit(0.0) if label is None else F.col(label)
    parts = valid.select("party_id", "features", y.alias("y")).mapInPandas(
        partial_sums, "party_id string, feature_dim int, i int, n bigint, row array<double>"
    )
    return (
        parts.select("party_id", "feature_dim", "i", "n", F.posexplode("row").alias("j", "value"))
        .groupBy("party_id", "feature_dim", "i", "j")
        .agg(F.sum("value").alias("value"), F.sum("n").alias("n"))
    )


def solve_least_squares(gram: np.ndarray, target: np.ndarray, n: int) -> np.ndarray | None:
    """The weights that ``XᵀX`` and ``Xᵀy`` of ``n`` samples determine, or
    None if there are not more samples than weights or not one solution only."""
    scale = np.sqrt(np.diag(gram))
    if n <= len(gram) or not (scale > 0).all():
        return None
    # With every feature scaled to length 1, the least eigenvalue shows dependent ones.
    scaled = gram / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled)[0] <= 1e-12 * len(gram):
        return None
    return np.linalg.solve(scaled, target / scale) / scale


def fitted_weights(moments: DataFrame) -> DataFrame:
    """``(feature_dim, position, weight, samples)``: the least-squares weights of
    every ``feature_dim`` from the sums over its samples (``i, j, value, n`` as in
    ``party_moments``); null where the samples do not determine them."""

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        d, n = int(rows["feature_dim"].iloc[0]), int(rows["n"].iloc[0])
        m = np.zeros((d, d + 1))
        m[rows["i"], rows["j"]] = rows["value"]
        w = solve_least_squares(m[:, :-1], m[:, -1], n)
        weights = np.full(d, np.nan) if w is None else w
        return pd.DataFrame({"feature_dim": d, "position": np.arange(d), "weight": weights, "samples": n})

    solved = moments.groupBy("feature_dim").applyInPandas(
        solve, "feature_dim int, position int, weight double, samples bigint"
    )
    return solved.withColumn("weight", F.nanvl("weight", F.lit(None).cast("double")))


def averaging_models(labeled: DataFrame) -> DataFrame:
    """Per ``feature_dim`` the weights that training ends at if party gradients are
    averaged by sample count (``weight_weighted``) and plainly (``weight_plain``).

    The first fit counts every sample alike, the second every party: its sums are
    divided by its number of samples.
    """
    moments = party_moments(labeled, "label")
    key = ["feature_dim", "i", "j"]
    by_samples = moments.groupBy(*key).agg(F.sum("value").alias("value"), F.sum("n").alias("n"))
    by_party = moments.groupBy(*key).agg(F.sum(F.col("value") / F.col("n")).alias("value"), F.sum("n").alias("n"))
    weighted = fitted_weights(by_samples).withColumnRenamed("weight", "weight_weighted")
    plain = fitted_weights(by_party).select("feature_dim", "position", F.col("weight").alias("weight_plain"))
    return weighted.join(plain, ["feature_dim", "position"])


def averaging_errors(labeled: DataFrame, models: DataFrame) -> DataFrame:
    """Per party the mean of ``(x·w − label)²`` over its samples under both models."""
    names = {"mse_weighted": "weight_weighted", "mse_plain": "weight_plain"}
    arrays = models.groupBy("feature_dim").agg(F.sort_array(F.collect_list(F.struct("position", *names.values()))).alias("_m"))

    def error(weight: str) -> Column:
        products = F.zip_with("features", F.col("_m")[weight], lambda x, w: x * w)
        return F.avg(F.pow(F.aggregate(products, F.lit(0.0), lambda a, v: a + v) - F.col("label"), 2))

    # One row per feature_dim, as wide as a sample.
    joined = labeled.join(F.broadcast(arrays), "feature_dim")
    return joined.groupBy("party_id", "feature_dim").agg(
        F.count(F.lit(1)).alias("samples"), *[error(w).alias(c) for c, w in names.items()]
    )


def holdout_weights(labeled: DataFrame) -> DataFrame:
    """Per party ``samples`` and ``other_samples``, the least-squares weights
    fitted on the samples of all other parties with the same ``feature_dim``
    (``weights_others``) and on those of all of them (``weights_all``); null
    where the samples do not determine them.

    The samples are read once: a party is left out by taking its sums from
    those of its group.
    """
    moments = party_moments(labeled, "label")
    together = "sum({}) over (partition by feature_dim, i, j)"
    both = moments.withColumns({"group_value": F.expr(together.format("value")), "group_n": F.expr(together.format("n"))})
    rows = both.groupBy("party_id", "feature_dim").agg(
        F.max("n").alias("samples"),
        F.max("group_n").alias("group_n"),
        F.sort_array(F.collect_list(F.struct("i", "j", "value", "group_value"))).alias("_m"),
    )

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for r in frame.itertuples():
                own, group = (np.array(m).reshape(r.feature_dim, -1) for m in (r.own, r.together))
                others = group - own
                left = r.group_n - r.samples
                fits = [solve_least_squares(m[:, :-1], m[:, -1], n) for m, n in ((others, left), (group, r.group_n))]
                out.append((r.party_id, r.feature_dim, r.samples, left, *fits))
            yield pd.DataFrame(out, columns=names)

    names = ["party_id", "feature_dim", "samples", "other_samples", "weights_others", "weights_all"]
    return rows.select(
        "party_id", "feature_dim", "samples", "group_n", F.col("_m.value").alias("own"), F.col("_m.group_value").alias("together")
    ).mapInPandas(
        solve,
        "party_id string, feature_dim int, samples bigint, other_samples bigint, "
        "weights_others array<double>, weights_all array<double>",
    )


def holdout_errors(labeled: DataFrame, weights: DataFrame) -> DataFrame:
    """Per party the mean of ``(x·w − label)²`` over its own samples under both
    of its weights; null where there are none."""

    def squared_error(w: str) -> Column:
        return F.expr(f"pow(aggregate(zip_with(features, {w}, (x, w) -> x * w), 0D, (a, v) -> a + v) - label, 2)")

    errors = labeled.select("party_id", "features", "label").join(F.broadcast(weights), "party_id")
    return errors.groupBy("party_id", "feature_dim", "samples", "other_samples").agg(
        F.avg(squared_error("weights_others")).alias("mse_others"), F.avg(squared_error("weights_all")).alias("mse_all")
    )


# Vectors of more elements are multiplied by the tasks in blocks.
_MAX_COLUMN_DIM = 32


def party_statistics(valid: DataFrame, dim: int, label: str | None = None) -> list[PartyStats]:
    """One aggregation pass: ``N``, the upper triangle of ``XᵀX`` and ``Xᵀy``
    per party, for vectors of up to ``dim`` elements.

    Parties may have different vector lengths (their ``feature_dim`` column);
    each party's matrices are cut to its own length. Only
    ``parties × O(dim²)`` numbers reach the driver.
    """
    if dim > _MAX_COLUMN_DIM:
        stats = []
        for (party, d), m in party_moments(valid, label).toPandas().groupby(["party_id", "feature_dim"]):
            matrix = np.zeros((d, d + 1))
            matrix[m["i"], m["j"]] = m["value"]
            stats.append(PartyStats(party, int(m["n"].iloc[0]), matrix[:, :-1], matrix[:, -1]))
        return stats

    x = F.col("features")

    def el(i: int) -> Column:
        return F.try_element_at(x, F.lit(i + 1))

    pairs = [(i, j) for i in range(dim) for j in range(i, dim)]
    aggs = [F.count(F.lit(1)).alias("n"), F.max(F.size(x)).alias("len")]
    aggs += [F.sum(el(i) * el(j)).alias(f"a{i}_{j}") for i, j in pairs]
    if label is not None:
        aggs += [F.sum(el(i) * F.col(label)).alias(f"b{i}") for i in range(dim)]
    out = []
    for r in valid.groupBy("party_id").agg(*aggs).collect():
        d = int(r["len"])
        a = np.zeros((d, d))
        for i, j in pairs:
            if i < d and j < d:
                a[i, j] = a[j, i] = r[f"a{i}_{j}"]
        b = np.array([r[f"b{i}"] for i in range(d)], dtype=float) if label is not None else np.zeros(d)
        out.append(PartyStats(r["party_id"], int(r["n"]), a, b))
    out.sort(key=lambda s: s.party_id)
    return out


def weighted_step(local: DataFrame, weights: Sequence[float], rate: float) -> DataFrame:
    """``(position, weight)`` after one step ``w − rate · Σ N_p g_p / Σ N_p``,
    combining the parties' local gradients inside Spark."""
    d = len(weights)
    g = local.agg(
        *[(F.sum(F.col("num_samples") * F.col("gradient").getItem(j)) / F.sum("num_samples")).alias(f"g{j}")
          for j in range(d)]
    )
    rows = F.array(
        *[F.struct(F.lit(j).alias("position"), (F.lit(float(w)) - F.lit(float(rate)) * F.col(f"g{j}")).alias("weight"))
          for j, w in enumerate(weights)]
    )
    return g.select(F.inline(rows))


@dataclass
class RoundRecord:
    """What one training round produced."""

    round: int
    weights: np.ndarray
    step_norm: float
    party_grad_norms: dict[str, float] = field(default_factory=dict)
    party_samples: dict[str, int] = field(default_factory=dict)
    kept: bool = True


@dataclass
class TrainResult:
    start: np.ndarray
    weights: np.ndarray
    rounds: int
    history: list[RoundRecord]


def _noise_factor(a: np.ndarray) -> np.ndarray:
    """A matrix L with L Lᵀ = a (a is symmetric positive semi-definite)."""
    vals, vecs = np.linalg.eigh(a)
    return vecs * np.sqrt(np.clip(vals, 0.0, None))


def train(
    stats: Sequence[PartyStats],
    start: Sequence[float],
    rate: float,
    num_rounds: int | None = None,
    threshold: float | None = None,
    max_rounds: int | None = None,
    noise_sd: float = 0.0,
    seed: int = 0,
) -> TrainResult:
    """FedSGD from ``start``.

    Fixed-round when ``num_rounds`` is given. Otherwise at most ``max_rounds``;
    from round 2 on, a step whose norm is below ``threshold`` ends training
    and is not applied (round 1 is never tested).
    """
    if not stats:
        raise ValueError("no valid samples: nothing to train on")
    total = sum(s.n for s in stats)
    if total <= 0:
        raise ValueError("total sample weight is zero")
    rng = np.random.default_rng(seed)
    factors = [_noise_factor(s.xtx) for s in stats] if noise_sd else None
    w = np.asarray(start, dtype=float).copy()
    limit = num_rounds if num_rounds is not None else max_rounds
    history: list[RoundRecord] = []
    kept = 0
    for r in range(1, int(limit) + 1):
        grads = {}
        for k, s in enumerate(stats):
            num = s.xtx @ w - s.xty
            if noise_sd:
                num = num + noise_sd * (factors[k] @ rng.standard_normal(len(w)))
            grads[s.party_id] = num / s.n
        g = sum(s.n * grads[s.party_id] for s in stats) / total
        w_new = w - rate * g
        step = float(np.linalg.norm(w_new - w))
        rec = RoundRecord(
            r,
            w_new,
            step,
            {p: float(np.linalg.norm(v)) for p, v in grads.items()},
            {s.party_id: s.n for s in stats},
        )
        if num_rounds is None and r >= 2 and threshold is not None and step < threshold:
            rec.kept = False
            rec.weights = w
            history.append(rec)
            break
        history.append(rec)
        w = w_new
        kept = r
    return TrainResult(np.asarray(start, dtype=float), w, kept, history)


def mean_squared_error(valid: DataFrame, weights: Sequence[float], label: str = "label") -> DataFrame:
    """Per party: samples and the mean of ``(x·w − y)²``."""
    err = dot_with_weights("features", weights) - F.col(label)
    return valid.groupBy("party_id").agg(
        F.count(F.lit(1)).alias("samples"), F.avg(err * err).alias("mse")
    )
