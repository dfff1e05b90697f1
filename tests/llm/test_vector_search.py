"""Nearest neighbours along curves against products with all vectors."""

import math

import numpy as np
import pytest

from quorum.llm import vector_search as vs

SCHEMA = "vec_id long, embedding array<float>, cell int, ids string"


def exact(vectors, queries, k):
    usable = {
        (i, tuple(v)) for i, v in vectors
        if i is not None and v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v) and any(v)
    }
    out = {}
    for q, a in usable & {(i, tuple(v or ())) for i, v in queries}:
        near = sorted((-float((np.array(a, np.float64) * np.array(b)).sum()), i) for i, b in usable if i != q)
        out[q] = near[:k]
    return out


def made_up(rng, n):
    """Vectors around a few centres, copies of one of them, and rows that take no part."""
    centres = rng.standard_normal((12, 8))
    x = centres[rng.integers(0, 12, n)] + 0.3 * rng.standard_normal((n, 8))
    x[n // 2 : n * 3 // 4] = x[5]
    rows = [(i, np.float32(v).tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [math.nan], [math.inf] * 8, [1.0] * 7]
    return rows + [(20 * (n + i), v) for i, v in enumerate(odd)] + rows[:30] + [(None, [1.0] * 8)]


@pytest.mark.parametrize("cell_rows, wanted", [(100_000, 1.0), (16, 0.9)])
def test_recall_and_order(spark, cell_rows, wanted):
    rows = made_up(np.random.default_rng(cell_rows), 1200)
    df = spark.createDataFrame([(*r, 1, "") for r in rows], SCHEMA).repartition(3)
    queries = df.filter("vec_id % 20 = 0")
    got = {}
    for r in vs.nearest_neighbours(df, queries, 10, curves=4, cell_rows=cell_rows).collect():
        got.setdefault(r.query_id, []).append((r["rank"], -r.score, r.vec_id))
    true = exact(rows, [r for r in rows if r[0] is not None and r[0] % 20 == 0], 10)
    assert got.keys() == true.keys()
    hits = 0
    for q, near in true.items():
        found = sorted(got[q])
        assert [r for r, *_ in found] == list(range(1, 11)) and [f[1:] for f in found] == sorted(f[1:] for f in found)
        assert q not in [i for *_, i in found]
        hits += len({i for _, i in near} & {i for *_, i in found})
    assert hits >= wanted * 10 * len(true)


def test_few_rows(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vs.nearest_neighbours(df, df.filter("vec_id = 2")).collect()
    assert sorted(map(tuple, got)) == [(2, 1, 3, 7.0), (2, 2, 1, 3.0)]
    for some in (df.filter("vec_id = 2"), df.limit(0)):
        assert vs.nearest_neighbours(some, some).count() == 0
    assert vs.nearest_neighbours(df, df.limit(0)).count() == 0


def test_neighbours_on_the_curve_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = vs.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
