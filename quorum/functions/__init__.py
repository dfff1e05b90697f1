"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it runs inside whole-stage code generation on the JVM.
"""

from quorum.functions.cleaning import clean_party, utc_date
from quorum.functions.noise import standard_normal, uniform
from quorum.functions.vectors import (
    array_literal,
    dot_with_weights,
    index_weighted_sum,
    l2_norm,
    vector_step,
)

__all__ = [
    "array_literal",
    "clean_party",
    "dot_with_weights",
    "index_weighted_sum",
    "l2_norm",
    "standard_normal",
    "uniform",
    "utc_date",
    "vector_step",
]
