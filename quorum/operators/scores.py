"""Score-record transforms: features, filters, summaries, samples and orders.

Score records are ``(record_id, party, name, score, recorded_at)``. Parties
type their ids by hand, so summaries group on ``clean_party(party)``.
All operators are DataFrame -> DataFrame and compose with ``df.transform``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quorum.functions import clean_party, uniform


# ---------------------------------------------------------------- projections
def scale_column(df: DataFrame, column: str = "score", factor: int = 2) -> DataFrame:
    """Replace ``column`` by ``factor × column`` (null stays null)."""
    return df.withColumn(column, F.col(column) * F.lit(factor))


def add_score_features(
    df: DataFrame, column: str = "score", pass_mark: int = 60, as_boolean: bool = False
) -> DataFrame:
    """Add ``score_squared`` and ``passed`` (score at least ``pass_mark``).

    ``passed`` is a tinyint 0/1 by default, or a boolean with ``as_boolean``.
    """
    c = F.col(column)
    passed = c >= F.lit(pass_mark)
    return df.withColumns(
        {"score_squared": c * c, "passed": passed if as_boolean else passed.cast("tinyint")}
    )


def filter_at_least(df: DataFrame, column: str = "score", threshold: int = 80) -> DataFrame:
    """Keep rows whose ``column`` is at least ``threshold`` (nulls dropped).

    A plain comparison on a stored column, so it is pushed into the scan."""
    return df.filter(F.col(column) >= F.lit(threshold))


def square_times(df: DataFrame, column: str = "score", factor: int = 2, out: str = "value") -> DataFrame:
    """``factor × column²`` as a bigint."""
    c = F.col(column)
    return df.withColumn(out, (F.lit(factor).cast("bigint") * c * c).cast("bigint"))


def with_clean_party(df: DataFrame, column: str = "party") -> DataFrame:
    """Replace ``column`` with its cleaned party id."""
    return df.withColumn(column, clean_party(column))


def score_pipeline(df: DataFrame, factor: int = 2, pass_mark: int = 60, keep_from: int = 80) -> DataFrame:
    """Double the score, add features of the doubled score, and keep doubled
    scores of at least ``keep_from``.

    For an integer score and a positive integer factor, ``factor × score >=
    keep_from`` is the same as ``score >= ceil(keep_from / factor)``: a
    comparison on the stored column that reaches the Parquet scan and skips
    row groups. Otherwise the doubled score is compared.
    """
    if isinstance(df.schema["score"].dataType, IntegralType) and isinstance(factor, int) and factor > 0:
        kept = filter_at_least(df, "score", -(-keep_from // factor))
        return add_score_features(scale_column(kept, "score", factor), "score", pass_mark)
    doubled = scale_column(df, "score", factor)
    return add_score_features(filter_at_least(doubled, "score", keep_from), "score", pass_mark)


# ---------------------------------------------------------------- summaries
def _by_party(df: DataFrame) -> DataFrame:
    return df.select(clean_party("party").alias("party"), "score")


def party_mean(df: DataFrame) -> DataFrame:
    """Mean score per cleaned party (null/blank parties form one null group)."""
    return _by_party(df).groupBy("party").agg(F.avg("score").alias("mean_score"))


def party_stats(df: DataFrame) -> DataFrame:
    """Count of non-null scores, mean, max and min per cleaned party."""
    return _by_party(df).groupBy("party").agg(
        F.count("score").alias("score_count"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
        F.min("score").alias("min_score"),
    )


def party_sums(df: DataFrame) -> DataFrame:
    """Sum of non-null scores per cleaned party (null if it has none)."""
    return _by_party(df).groupBy("party").agg(F.sum("score").alias("score_sum"))


def party_counts(df: DataFrame) -> DataFrame:
    """Number of rows per cleaned party."""
    return df.select(clean_party("party").alias("party")).groupBy("party").agg(F.count(F.lit(1)).alias("records"))


def distinct_parties(df: DataFrame) -> DataFrame:
    """Distinct cleaned party ids (one null row if any party is null or blank)."""
    return df.select(clean_party("party").alias("party")).distinct()


# ---------------------------------------------------------------- sampling
# Copies of one row drawn together, which bounds the array they are drawn in.
_COPIES_AT_ONCE = 100_000


def _draws(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """The distinct rows of ``df``, each with the number of its copies
    (``_copies``) and how many of them a draw keeps (``_kept``).

    Each copy's draw is a hash of ``seed``, the row's values and the number of
    the copy. So the files and partitions a table is split into don't matter.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_all"))
    blocks = counted.withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("_all") - 1, F.lit(_COPIES_AT_ONCE))))
    copies = F.least(F.col("_all") - F.col("_from"), F.lit(_COPIES_AT_ONCE))
    row = F.xxhash64(*df.columns)
    drawn = F.filter(
        F.sequence(F.lit(1), F.col("_copies")), lambda k: uniform(seed, 0, row, F.col("_from") + k) < F.lit(float(fraction))
    )
    return blocks.withColumn("_copies", copies).withColumn("_kept", F.size(drawn))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row, copies included, independently with probability
    ``fraction``; the same rows for the same ``seed`` however ``df`` is stored."""
    kept = _draws(df, fraction, seed).filter("_kept > 0")
    return kept.select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("_kept")))).select(*df.columns)


def sampled_count(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """One row: the row count and the size of the Bernoulli sample."""
    return _draws(df, fraction, seed).agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("_kept"), F.lit(0)).cast("bigint").alias("sampled_rows"),
    )


def sampled_party_mean(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Per cleaned party, the number of sampled non-null scores and their mean."""
    return (
        _by_party(bernoulli_sample(df, fraction, seed))
        .groupBy("party")
        .agg(F.count("score").alias("sampled_scores"), F.avg("score").alias("est_mean"))
        .filter(F.col("sampled_scores") > 0)
    )


# ---------------------------------------------------------------- unions
def union_tagged(feeds: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Concatenate frames with the same columns, each tagged with its name in
    column ``tag``; duplicates are kept."""
    parts = [df.select(F.lit(name).alias(tag), *df.columns) for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- joins
def attach_party_details(scores: DataFrame, registry: DataFrame) -> DataFrame:
    """Inner equi-join of records (by cleaned party) to the party registry.

    The registry has one row per party and a bounded size, so the planner
    broadcasts it when it is under the broadcast threshold; otherwise it
    falls back to a shuffle join on the party id.
    """
    recs = scores.select("record_id", clean_party("party").alias("party_id"), "name", "score")
    reg = registry.select("party_id", "display_name", "region")
    return recs.join(reg, "party_id", "inner").select(
        "record_id", "party_id", "display_name", "region", "name", "score"
    )


