"""User code over Arrow batches, for logic that built-in functions can't say.

``map_numpy_batches`` gives a function a dict of NumPy columns per Arrow
record batch (``mapInArrow``); ``map_pandas_batches`` gives it a pandas frame
(``mapInPandas``); ``filter_rows`` keeps rows for which a Python predicate on
a pandas frame is true (a vectorised ``pandas_udf``). All run per partition
in Python workers and never move data through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DataType, StructType


def map_numpy_batches(
    df: DataFrame, fn: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray]], schema: StructType | str
) -> DataFrame:
    """Apply ``fn`` to each Arrow batch as a dict of NumPy arrays.

    Numeric columns that hold nulls arrive as ``numpy.ma.MaskedArray``; a
    masked array returned by ``fn`` becomes nulls again.
    """

    def to_numpy(col: pa.Array) -> np.ndarray:
        if col.null_count and (pa.types.is_integer(col.type) or pa.types.is_floating(col.type)):
            data = col.fill_null(0).to_numpy(zero_copy_only=False)
            return np.ma.MaskedArray(data, mask=col.is_null().to_numpy(zero_copy_only=False))
        return col.to_numpy(zero_copy_only=False)

    declared = to_arrow_schema(schema if isinstance(schema, StructType) else StructType.fromDDL(schema))

    def to_arrow(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        if isinstance(values, np.ma.MaskedArray):
            return pa.array(values.filled(0), mask=np.ma.getmaskarray(values)).cast(kind)
        # A batch of nulls alone has no type of its own.
        return pa.array(values, from_pandas=True).cast(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cols = {name: to_numpy(b.column(i)) for i, name in enumerate(b.schema.names)}
            res = fn(cols)
            yield pa.RecordBatch.from_pydict({k: to_arrow(v, declared.field(k).type) for k, v in res.items()})

    return df.mapInArrow(run, schema)


def map_pandas_batches(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str
) -> DataFrame:
    """Apply ``fn`` to each batch as a pandas frame."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield fn(f)

    return df.mapInPandas(run, schema)


def filter_rows(df: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series], columns: list[str]) -> DataFrame:
    """Keep rows where ``predicate(frame_of_columns)`` is true."""

    @pandas_udf(BooleanType())
    def keep(s: pd.DataFrame) -> pd.Series:
        return predicate(s).fillna(False).astype(bool)

    return df.filter(keep(F.struct(*columns)))


def filter_by(df: DataFrame, predicate: Callable[[Row], bool | None]) -> DataFrame:
    """Keep the rows for which ``predicate(row)``, an ordinary Python function
    of a whole row, returns true; null counts as false."""

    def accepted(row: Row) -> bool:
        return bool(predicate(row))

    return df.filter(F.udf(accepted, BooleanType(), useArrow=True)(F.struct(*df.columns)))


def map_rows(df: DataFrame, fn: Callable, return_type: DataType | str, columns: list[str], out: str) -> DataFrame:
    """Add column ``out`` = ``fn(*row values)`` for a pure Python function,
    run as an Arrow-optimised UDF (batches of rows cross to Python at once)."""
    f = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(out, f(*[F.col(c) for c in columns]))
