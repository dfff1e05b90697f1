"""Upsert targets: a Parquet table cut into buckets by key.

Parquet files cannot be updated in place. An upsert writes new files for the
buckets that hold a changed key and leaves all others as they are, so its cost
follows the changes and not the table. A commit record then names the files of
every bucket. Readers follow the last commit, so a write that stopped half-way is
never seen, and a version that was committed before is not applied again.

Files are never overwritten. Those that a commit replaces stay for ``keep_seconds``,
for queries that still read them, and are then removed by the table object that
wrote them. What an earlier process replaced is left where it is.
A table has one writer at a time and any number of readers.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quorum.operators.snapshots import upsert
from quorum.sources.storage import read_written

COMMIT_SCHEMA = "version bigint, key array<string>, buckets int, parts array<struct<bucket: int, path: string, n: bigint>>"
FIRST_BUCKETS = 8


class VersionedTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: str, rows_per_bucket: int = 1_000_000, keep_seconds: float = 3600
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.rows_per_bucket = rows_per_bucket
        self.keep_seconds = keep_seconds
        self._made: set[str] = set()
        self._replaced: list[tuple[float, str]] = []

    def _last_commit(self) -> Row | None:
        # An older commit can be removed while the log is read; the last one never is.
        log = read_written(self.spark, f"{self.path}/commits/*", COMMIT_SCHEMA, ignoreMissingFiles=True)
        return log.agg(F.max_by(F.struct("*"), "version").alias("last")).first()["last"]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{p}" for p in paths])

    def last_version(self) -> int:
        """The last committed version; -1 before any."""
        last = self._last_commit()
        return last["version"] if last else -1

    def latest(self) -> DataFrame:
        """The rows of the last committed version."""
        last = self._last_commit()
        return self._read([p["path"] for p in last["parts"]] if last else [])

    def replace(self, rows: DataFrame, key: Sequence[str], version: int) -> None:
        """Commit ``rows``, which may read the latest version, as all of ``version``."""
        last = self._last_commit()
        self._commit(last, version, key, last["buckets"] if last else FIRST_BUCKETS, rows, None)

    def upsert(
        self,
        updates: DataFrame,
        key: Sequence[str],
        version: int,
        merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> None:
        """Put ``updates`` in place of the stored rows with the same ``key``; does
        nothing if ``version`` was committed.

        With ``merge``, the new rows are ``merge(updates, stored)`` instead. ``stored``
        holds every row whose key is in ``updates``, and other rows of their buckets.
        """
        last = self._last_commit()
        if last and version <= last["version"]:
            return
        if last and last["key"] != list(key):
            raise ValueError(f"{self.path} is keyed by {last['key']}, not by {list(key)}")
        buckets = last["buckets"] if last else FIRST_BUCKETS
        # Updates are read several times; written first, they are computed once.
        staged = f"updates-{uuid.uuid4().hex[:12]}"
        updates.write.parquet(f"{self.path}/{staged}")
        self._made.add(staged)
        changes = self.spark.read.schema(updates.schema).parquet(f"{self.path}/{staged}")
        touched = {r["b"] for r in changes.select(_bucket(key, buckets).alias("b")).distinct().collect()}
        stored = self._read([p["path"] for p in last["parts"] if p["bucket"] in touched] if last else [])
        new = merge(changes, stored) if merge else changes
        self._commit(last, version, key, buckets, upsert(stored, new.select(*stored.columns), list(key)), touched)
        self._remove(staged)

    def _commit(
        self, last: Row | None, version: int, key: Sequence[str], buckets: int, rows: DataFrame, touched: set[int] | None
    ) -> None:
        """Write ``rows`` as the content of the ``touched`` buckets (None: of all)
        and commit it with the other buckets of ``last``."""
        old = last["parts"] if last else []
        kept = [] if touched is None else [tuple(p) for p in old if p["bucket"] not in touched]
        parts = kept + self._write(rows, key, buckets)
        total = sum(n for _, _, n in parts)
        if total > buckets * self.rows_per_bucket:
            # Buckets at least double when they are full, so this is rare.
            unsplit = [path for _, path, _ in parts]
            while total > buckets * self.rows_per_bucket // 2:
                buckets *= 2
            parts = self._write(self._read(unsplit), key, buckets)
            self._retire(set(unsplit) - {p["path"] for p in old})
        record = self.spark.createDataFrame([(version, list(key), buckets, parts)], COMMIT_SCHEMA)
        commit = f"commits/{version}-{uuid.uuid4().hex[:12]}"
        record.coalesce(1).write.parquet(f"{self.path}/{commit}")
        self._retire({p["path"] for p in old} - {path for _, path, _ in parts})
        self._retire({path for path in self._made if path.startswith("commits/")})
        self._made.add(commit)
        self._remove_old()

    def _write(self, rows: DataFrame, key: Sequence[str], buckets: int) -> list[tuple[int, str, int]]:
        """Write ``rows`` to new files, one folder a bucket: ``(bucket, path, rows)`` of each."""
        folder = f"data/{uuid.uuid4().hex[:12]}"
        placed = rows.withColumn("_bucket", _bucket(key, buckets)).repartition("_bucket")
        placed.write.partitionBy("_bucket").parquet(f"{self.path}/{folder}")
        written = read_written(self.spark, f"{self.path}/{folder}", "_bucket int")
        counts = written.groupBy("_bucket").count().collect()
        parts = [(r["_bucket"], f"{folder}/_bucket={r['_bucket']}", r["count"]) for r in counts]
        self._made.update(path for _, path, _ in parts)
        return parts

    def _retire(self, paths: set[str]) -> None:
        now = time.monotonic()
        self._replaced += [(now, path) for path in sorted(paths & self._made)]
        self._made -= paths

    def _remove_old(self) -> None:
        due = time.monotonic() - self.keep_seconds
        for _, path in [r for r in self._replaced if r[0] <= due]:
            self._delete(path)
        self._replaced = [r for r in self._replaced if r[0] > due]

    def _remove(self, path: str) -> None:
        """Remove a folder that this object made and no commit names."""
        self._made.remove(path)
        self._delete(path)

    def _delete(self, path: str) -> None:
        sc = self.spark.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{path}")
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)


def _bucket(key: Sequence[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
