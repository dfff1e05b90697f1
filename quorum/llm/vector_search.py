"""Approximate nearest neighbours by inner product, found along shifted
space-filling curves.

Each curve orders all vectors by the Hilbert key of a few of their projections,
cut into cells at quantiles and shifted. Vectors close to each other are close
on some of the curves. Spark sorts each order in range partitions and numbers
it. A query then looks at the cells of consecutive vectors around its own place
on every curve, and what it finds there is merged and ranked by the exact
product of the original vectors.

How many cells around it a query looks at is fitted: for a sample of queries
the true neighbours are found among all vectors, and the reach is the least
that has the wanted share of them. So a table without structure, where
neighbours are nearly as far off as everything else, is searched widely and not
wrongly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.operators.ordering import global_position
from quorum.sources.storage import shared_root

CURVES = 16
# Projections that make up a key, and bits of each.
KEY_DIMENSIONS, KEY_BITS = 8, 7
# Vectors next to each other on a curve that are searched as one.
CELL_ROWS = 2048
# Vectors the quantiles are taken from, and queries the reach is fitted on.
SAMPLE_VECTORS, SAMPLE_QUERIES = 4096, 200
WANTED_RECALL = 0.95


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place along a Hilbert curve of each row of coordinates below ``2 ** bits``."""
    x = cells.astype(np.int64).T.copy()
    # Undo the rotations and reflections of each level, from the coarsest on.
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            turned = (axis >> level) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    flips = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flips
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level) & 1
    return key


class Curves:
    """The projections, quantiles and shifts of all curves, fitted on some vectors."""

    def __init__(self, sample: np.ndarray, curves: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        dims = min(KEY_DIMENSIONS, sample.shape[1])
        self.axes = [np.linalg.qr(rng.standard_normal((sample.shape[1], dims)))[0] for _ in range(curves)]
        self.shifts = rng.random((curves, dims)) / 2
        at = np.arange(1, 1 << KEY_BITS) / (1 << KEY_BITS)
        self.borders = [np.quantile(_unit(sample) @ axes, at, axis=0) for axes in self.axes]

    def keys(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Per curve the keys of ``vectors``."""
        vectors = _unit(vectors)
        for axes, borders, shift in zip(self.axes, self.borders, self.shifts):
            projected = vectors @ axes
            places = np.stack([np.searchsorted(b, p) for b, p in zip(borders.T, projected.T)], axis=1)
            yield hilbert_keys((places + shift * (1 << KEY_BITS)) / 1.5, KEY_BITS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # First by the largest element, whose square could be too large or too small.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` without repeated rows and those that take no part."""
    finite = "forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))"
    return (
        vectors.select("vec_id", "embedding")
        .filter(f"vec_id is not null and {finite} and exists(embedding, v -> v != 0)")
        .distinct()
    )


def _best(queries: np.ndarray, vectors: np.ndarray, first_ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per query the rows and exact products of its ``k`` nearest ``vectors``,
    ties to the smaller id."""
    for at in range(0, len(queries), 256):
        products = queries[at : at + 256] @ vectors.T
        k = min(k, len(vectors))
        least = np.partition(products, len(vectors) - k, axis=1)[:, len(vectors) - k]
        for query, row, limit in zip(queries[at : at + 256], products, least):
            near = np.flatnonzero(row >= limit - 1e-9 * abs(limit))
            # Summed one by one, a product is the same wherever it is computed.
            exact = (vectors[near] * query).sum(axis=1)
            order = np.lexsort((first_ids[near], -exact))[:k]
            yield near[order], exact[order]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, curves: int = CURVES, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries`` the ``k``
    rows of ``vectors`` with the largest inner product that were found, without
    the one that has the query's own id; ties go to the smaller ``vec_id``.

    Both tables have ``vec_id`` and ``embedding``. Embeddings that are null,
    empty, all zero, of another length than most, or that hold a null or a
    value that is not finite take no part, nor do rows without an id. Repeated
    rows count once. Equal vectors are searched as one, so that any number of
    copies costs no more than ``k + 1``. Without usable rows there is no result.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    usable, asked = usable_vectors(vectors), usable_vectors(queries)
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = lengths["n"] if lengths else 0
    usable, asked = (rows.filter(F.size("embedding") == length) for rows in (usable, asked))
    first_copies = F.expr("row_number() over (partition by embedding order by vec_id)")
    entries = (
        usable.withColumn("copy", first_copies)
        .filter(F.col("copy") <= k + 1)
        .groupBy("embedding")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .checkpoint(eager=True)
    )
    asked = asked.withColumn("hash", F.xxhash64("embedding")).checkpoint(eager=True)
    heads = asked.groupBy("embedding", "hash").agg(F.min("vec_id").alias("query"))
    sample = [r["embedding"] for r in entries.orderBy(F.xxhash64("embedding")).limit(SAMPLE_VECTORS).collect()]
    if not sample or asked.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = Curves(np.array(sample, np.float64), curves)
    points = entries.select("embedding", "ids", F.lit(None).cast("long").alias("query"), F.lit(None).cast("long").alias("hash"))
    points = points.unionByName(heads.withColumn("ids", F.lit(None).cast("array<long>")))
    kind = points.schema["embedding"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve, keys in enumerate(fitted.keys(_matrix(batch.column("embedding"))) if len(batch) else ()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), curve, np.int32)), pa.array(keys), *batch.columns],
                    ["curve", "key", *batch.schema.names],
                )

    placed = points.mapInArrow(place, f"curve int, key long, embedding {kind}, ids array<long>, query long, hash long")
    # The hash spreads vectors of one key over several tasks.
    order = [F.col("curve"), F.col("key"), F.xxhash64("embedding"), F.col("query")]
    placed = global_position(placed, order).withColumn("cell", F.expr(f"position div {cell_rows}")).drop("position", "key")
    reach = _fit_reach(entries, placed, k)
    targets = placed.filter("query is not null").select(
        "curve", F.explode(F.sequence(F.col("cell") - reach, F.col("cell") + reach)).alias("cell"), "embedding", "query", "hash"
    )

    def search(_: tuple, near: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(near) and len(wanted):
            ids = near["ids"].tolist()
            first = np.array([i[0] for i in ids])
            x, q = (np.stack(side["embedding"].to_list()).astype(np.float64) for side in (near, wanted))
            for rows, scores in _best(q, x, first, k + 1):
                copies = [(-s, int(i)) for row, s in zip(rows.tolist(), scores.tolist()) for i in ids[row]]
                found.append([{"distance": d, "id": i} for d, i in sorted(copies)[: k + 1]])
        wanted = wanted[["query", "hash"]].iloc[: len(found)]
        return wanted.assign(found=pd.Series(found, wanted.index, object))

    in_cells = placed.filter("query is null").select("curve", "cell", "embedding", "ids").groupBy("curve", "cell")
    found = (
        in_cells.cogroup(targets.toDF(*targets.columns).groupBy("curve", "cell"))
        .applyInPandas(search, "query long, hash long, found array<struct<distance:double,id:bigint>>")
        .groupBy("query", "hash")
        .agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k + 1).alias("found"))
    )
    own = F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, k)
    return (
        asked.join(heads, ["embedding", "hash"])
        .select(F.col("vec_id").alias("query_id"), "query", "hash")
        .join(found, ["query", "hash"])
        .select("query_id", F.posexplode(own).alias("at", "near"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("near.id").alias("vec_id"), (-F.col("near.distance")).alias("score"))
    )


def _fit_reach(entries: DataFrame, placed: DataFrame, k: int) -> int:
    """The least number of cells to each side within which a sample of queries
    has ``WANTED_RECALL`` of its true neighbours on some curve."""
    chosen = placed.filter("query is not null and curve = 0").orderBy("hash", "query").limit(SAMPLE_QUERIES).collect()
    sample = np.array([r["embedding"] for r in chosen], np.float64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                first = np.asarray(batch.column("first"))
                best = list(_best(sample, _matrix(batch.column("embedding")), first, k + 1))
                number = np.repeat(np.arange(len(best)), [len(rows) for rows, _ in best])
                columns = [number, first[np.concatenate([r for r, _ in best])], np.concatenate([s for _, s in best])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["number", "first", "score"])

    # The nearest is mostly the query itself.
    true = (
        entries.select("embedding", F.col("ids")[0].alias("first"))
        .mapInArrow(scan, "number long, first long, score double")
        .withColumn("rank", F.expr("row_number() over (partition by number order by score desc, first)"))
        .filter(F.col("rank").between(2, k + 1))
        .select("number", "first")
        .toPandas()
    )
    numbers = {(r["query"], r["hash"]): i for i, r in enumerate(chosen)}
    wanted = placed.sparkSession.createDataFrame([(q, h, i) for (q, h), i in numbers.items()], "query long, hash long, number long")
    from_cells = placed.join(F.broadcast(wanted), ["query", "hash"]).select("number", "curve", "cell").toPandas()
    ids = placed.sparkSession.createDataFrame([(int(i),) for i in true["first"].unique()], "first long")
    to_cells = (
        placed.filter("query is null").withColumn("first", F.col("ids")[0]).join(F.broadcast(ids), "first")
        .select("first", "curve", "cell").toPandas()
    )
    both = true.merge(from_cells, on="number").merge(to_cells, on=["first", "curve"])
    apart = (both["cell_x"] - both["cell_y"]).abs().groupby([both["number"], both["first"]]).min()
    return int(np.quantile(apart, WANTED_RECALL, method="higher")) if len(apart) else 0
