"""Dense-vector arithmetic on ``array<double>`` columns.

When the weights are known on the driver (a few numbers per training round)
they are inlined as literals, so a dot product is a plain arithmetic
expression over ``x[0] .. x[d-1]`` and stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_literal(values: Sequence[float]) -> Column:
    """A literal ``array<double>``."""
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def dot_with_weights(features: Column | str, weights: Sequence[float]) -> Column:
    """``x · w`` for a vector column of the weights' length (null if any
    element is null)."""
    x = _col(features)
    terms = [x.getItem(i) * F.lit(float(w)) for i, w in enumerate(weights)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def index_weighted_sum(features: Column | str) -> Column:
    """``Σ_j j · x_j`` with 1-based positions j, for vectors of any length;
    null when the vector or any element is null."""
    x = _col(features)
    weighted = F.transform(x, lambda v, i: v * (i + 1).cast("double"))
    return F.aggregate(weighted, F.lit(0.0), lambda acc, v: acc + v)


def l2_norm(vector: Column | str) -> Column:
    """Euclidean length of a vector column; null when the vector is null."""
    x = _col(vector)
    return F.sqrt(F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v * v))


def vector_step(weights: Column | str, gradient: Column | str, rate: float) -> Column:
    """One descent step ``w − rate · g``, element by element."""
    return F.zip_with(_col(weights), _col(gradient), lambda w, g: w - F.lit(float(rate)) * g)
