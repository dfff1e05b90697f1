"""Seeded random numbers that do not depend on partitioning.

``rand``/``randn`` with a seed still depend on how rows are split into
partitions. Here every draw is a hash of (seed, stream, key columns), so the
same row gets the same value on any cluster layout and after any retry.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform(seed: int, stream: int, *keys: Column | str) -> Column:
    """A uniform double in the open interval (0, 1) keyed by ``keys``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(stream)), *cols)
    top53 = F.shiftrightunsigned(h, 11).cast("double")
    return (top53 + F.lit(0.5)) / F.lit(_TWO_POW_53)


def standard_normal(seed: int, *keys: Column | str) -> Column:
    """A standard-normal double keyed by ``keys`` (Box-Muller over two
    independent hash uniforms)."""
    u1 = uniform(seed, 1, *keys)
    u2 = uniform(seed, 2, *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
