"""Tables generated on the cluster or loaded from values held in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, LongType, MapType, StructType


def range_rows(spark: SparkSession, n: int, id_type: DataType = LongType()) -> DataFrame:
    """The integers ``0 .. n-1`` in column ``id``."""
    return spark.range(n).select(F.col("id").cast(id_type).alias("id"))


def range_tensor(spark: SparkSession, n: int, shape: Sequence[int], id_type: DataType = LongType()) -> DataFrame:
    """``n`` rows of ``id`` and a tensor of ``shape`` filled with ``id``,
    nested outermost axis first."""
    ids = spark.range(n).select(F.col("id").cast(id_type).alias("id"))
    data = F.col("id")
    for dim in reversed(list(shape)):
        data = F.array_repeat(data, int(dim))
    return ids.select("id", data.alias("data"))


def from_items(spark: SparkSession, items: Sequence[dict], schema: StructType) -> DataFrame:
    """A list of plain records (lists, dicts and nested dicts allowed) as a
    table with a declared schema."""
    names = [f.name for f in schema.fields]
    rows = [tuple(item.get(n) for n in names) for item in items]
    return spark.createDataFrame(rows, schema)


def from_matrix(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """A 2-D numeric array as ``(row_index, values array<double>)`` rows,
    sent to the cluster as an Arrow table."""
    m = np.asarray(matrix, dtype=float)
    if m.ndim != 2:
        raise ValueError("from_matrix expects a two-dimensional array")
    n, width = m.shape
    if n == 0 or width == 0:
        values = pa.array([[] for _ in range(n)], type=pa.list_(pa.float64()))
    else:
        values = pa.FixedSizeListArray.from_arrays(pa.array(m.reshape(-1)), width).cast(pa.list_(pa.float64()))
    table = pa.table({"row_index": pa.array(np.arange(n, dtype=np.int64)), "values": values})
    return spark.createDataFrame(table)


def from_matrix_blocks(
    df: DataFrame, load: Callable[[pd.DataFrame], np.ndarray], block: str, first: str
) -> DataFrame:
    """The rows of a matrix that executors hold in blocks, like ``from_matrix``.

    ``load`` gives the block of a group of ``df`` with equal ``block``;
    ``first`` is the column whose least value is the block's first row index.
    """

    def rows(group: pd.DataFrame) -> pd.DataFrame:
        matrix = np.asarray(load(group), dtype=float)
        start = int(group[first].min())
        return pd.DataFrame({"row_index": np.arange(start, start + len(matrix)), "values": list(matrix)})

    return df.groupBy(block).applyInPandas(rows, "row_index bigint, values array<double>")


def from_generator(
    spark: SparkSession,
    generate: Callable[[int, int], Iterable[tuple]],
    schema: StructType | str,
    total: int,
    shards: int,
) -> DataFrame:
    """Rows yielded by ``generate(start, stop)`` for ``shards`` slices of
    ``range(total)``, each slice run by its own task."""
    bounds = [(s * total // shards, (s + 1) * total // shards) for s in range(shards)]
    slices = spark.createDataFrame(bounds, "start long, stop long").repartition(shards)
    out_schema = spark.createDataFrame([], schema).schema
    names = out_schema.fieldNames()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for start, stop in zip(f["start"], f["stop"]):
                yield pd.DataFrame(list(generate(int(start), int(stop))), columns=names)

    return slices.mapInPandas(run, out_schema)


def labelled_parties(
    spark: SparkSession, n: int, parties: Sequence[tuple[str, int, int]], name_prefix: str = "user_"
) -> DataFrame:
    """For each ``(party, base, cycle)`` and ``i`` in ``0 .. n-1``: a row
    ``(party, name_prefix + i, base + i % cycle)``."""
    ids = spark.range(n)
    parts = [
        ids.select(
            F.lit(p).alias("party"),
            F.concat(F.lit(name_prefix), F.col("id").cast("string")).alias("name"),
            (F.lit(base) + F.pmod(F.col("id"), F.lit(cycle))).cast("bigint").alias("score"),
        )
        for p, base, cycle in parties
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def from_pandas(spark: SparkSession, frame: pd.DataFrame, schema: StructType | str | None = None) -> DataFrame:
    """A pandas frame as a table (sent through Arrow)."""
    return spark.createDataFrame(frame, schema)


def from_typed_pandas(spark: SparkSession, frame: pd.DataFrame, schema: StructType) -> DataFrame:
    """A pandas frame as a table of ``schema``, without what pandas has made of
    missing values: not-a-number marks are null again, and whole numbers that
    became floats are whole.

    Raises ValueError for a number that is not whole, or too large for a float
    to have kept exactly, in a column of whole numbers.
    """
    columns = [[_plain(v, field.dataType, field.name) for v in frame[field.name]] for field in schema.fields]
    return spark.createDataFrame(list(zip(*columns)), schema)


def _plain(value, kind: DataType, name: str):
    """A value of a frame as the Python value of a Spark type."""
    if isinstance(value, np.ndarray | list | tuple) and isinstance(kind, ArrayType):
        return [_plain(v, kind.elementType, name) for v in value]
    if isinstance(value, dict | list) and isinstance(kind, MapType):
        return {k: _plain(v, kind.valueType, name) for k, v in dict(value).items()}
    if isinstance(value, dict) and isinstance(kind, StructType):
        return tuple(_plain(value.get(f.name), f.dataType, f"{name}.{f.name}") for f in kind.fields)
    if pd.isna(value):
        return None
    if isinstance(kind, IntegralType):
        if isinstance(value, float | np.floating) and (abs(value) > 2**53 or value != int(value)):
            raise ValueError(f"{name} has {value!r}, which is no exact whole number")
        return int(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    return value.item() if isinstance(value, np.generic) else value


def from_arrow(spark: SparkSession, table: pa.Table, schema: StructType | None = None) -> DataFrame:
    """An Arrow table as a table, of ``schema`` if one is given."""
    return spark.createDataFrame(table, schema)
