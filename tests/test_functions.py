"""Column functions: party cleaning, vector math, seeded random numbers."""

import math

import numpy as np
from pyspark.sql import functions as F

from quorum.functions import (
    array_literal,
    clean_party,
    dot_with_weights,
    index_weighted_sum,
    l2_norm,
    standard_normal,
    uniform,
    vector_step,
)


def test_clean_party(spark):
    # Made-up party ids with padding, tabs, case and blanks.
    rows = [(" p017 ",), ("\tP001\r\n",), ("p0 02",), ("   ",), ("",), (None,), ("Zoë",)]
    df = spark.createDataFrame(rows, "party string")
    got = [r[0] for r in df.select(clean_party("party")).collect()]
    assert got == ["P017", "P001", "P0 02", None, None, None, "ZOË"]


def test_vector_functions(spark):
    df = spark.createDataFrame(
        [([1.0, 2.0, 3.0],), ([0.0, None, 1.0],), (None,), ([],)], "x array<double>"
    )
    out = df.select(
        index_weighted_sum("x").alias("iws"),
        l2_norm("x").alias("norm"),
        vector_step(array_literal([1.0, 1.0, 1.0]), "x", 0.5).alias("step"),
    ).collect()
    assert out[0]["iws"] == 14.0 and math.isclose(out[0]["norm"], math.sqrt(14))
    assert out[0]["step"] == [0.5, 0.0, -0.5]
    assert out[1]["iws"] is None and out[1]["norm"] is None
    assert out[2]["iws"] is None and out[2]["norm"] is None and out[2]["step"] is None
    assert out[3]["iws"] == 0.0 and out[3]["norm"] == 0.0
    d = spark.createDataFrame([([1.0, 2.0],)], "x array<double>").select(dot_with_weights("x", [3.0, -1.0])).first()[0]
    assert d == 1.0


def test_uniform_and_normal_draws(spark):
    df = spark.range(200_000).select(
        uniform(7, 0, "id").alias("u"), standard_normal(7, "id").alias("z"), uniform(8, 0, "id").alias("v")
    )
    stats = df.agg(
        F.min("u"), F.max("u"), F.avg("u"), F.avg("z"), F.variance("z"), F.corr("u", "v")
    ).first()
    assert 0 < stats[0] and stats[1] < 1
    assert abs(stats[2] - 0.5) < 0.01
    assert abs(stats[3]) < 6 / math.sqrt(200_000)
    assert abs(stats[4] - 1) < 6 * math.sqrt(2 / 200_000)
    assert abs(stats[5]) < 0.02


def test_draws_do_not_depend_on_partitioning(spark):
    base = spark.range(5000).select("id", standard_normal(3, "id", F.lit(2)).alias("z"))
    a = np.array([r["z"] for r in base.orderBy("id").collect()])
    b = np.array([r["z"] for r in base.repartition(17).orderBy("id").collect()])
    assert np.array_equal(a, b)
