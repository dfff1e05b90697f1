"""Readers for score records and raw files in common formats.

All readers take a declared schema or fixed output columns: no inference.
Paths may be folders, globs or object-store / HDFS URIs.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quorum.sources.lines import RANGE_BYTES, read_records
from quorum.sources.schemas import SCORE_SCHEMA

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
PART_BYTES = 8 << 20


def read_csv(
    spark: SparkSession, path: str, schema: StructType = SCORE_SCHEMA, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """CSV files with a header; quoted fields may hold commas, doubled quotes,
    surrounding spaces and line breaks; an empty unquoted field is null.

    A large file is read by many tasks. Fields that hold a double quote must be
    quoted, or the records after them can't be told apart.
    """
    options = {
        "escape": '"',
        # An unquoted empty field gets this marker and reads as null, while a
        # quoted empty field stays an empty string.
        "nullValue": "\u0000",
        "mode": "FAILFAST",
        "timestampFormat": ISO_MICROS,
    }
    records = read_records(spark, list_files(spark, path), quoted=True, range_bytes=range_bytes)
    rows = records.filter(F.col("line_no").isNull() & (F.col("line") != ""))
    return rows.select(F.from_csv("line", schema.toDDL(), options).alias("row")).select("row.*")


def read_json(spark: SparkSession, path: str, schema: StructType = SCORE_SCHEMA) -> DataFrame:
    """JSON-lines files, one object per line."""
    return spark.read.schema(schema).option("mode", "FAILFAST").option("timestampFormat", ISO_MICROS).json(path)


def read_catalog_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """A table registered in the catalog, by ``db.table`` name."""
    return spark.read.table(qualified_name)


def _relative(file_path: F.Column, root: str) -> F.Column:
    """``file_path`` relative to ``root`` (scheme and authority ignored)."""
    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/")
    return F.regexp_replace(file_path, "^.*?" + re.escape(root_path) + "/", "")


def read_text_lines(spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per line of every file under ``root``: ``path`` (relative),
    ``line_no`` (1-based) and ``line``.

    Lines end at LF and a CR right before the LF is dropped; the terminator
    after the last line does not start an empty line; blank lines are kept;
    a byte-order mark stays in line 1. A large file is read by many tasks.
    """
    rows = read_records(spark, list_files(spark, root), range_bytes=range_bytes)
    return rows.select("path", F.col("line_no").cast("int").alias("line_no"), "line")


def _binary_source(spark: SparkSession, root: str, glob: str | None) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return (reader.option("pathGlobFilter", glob) if glob else reader).load(root)


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """The files under ``root`` that hold anything, unread: ``path`` relative to
    it, the full name as ``file``, and ``length`` in bytes."""
    source = _binary_source(spark, root, glob)
    return source.select(_relative(F.col("path"), root).alias("path"), F.col("path").alias("file"), "length")


def partitions_for(spark: SparkSession, path: str, part_bytes: int = PART_BYTES) -> int:
    """How many partitions the rows of the files under ``path`` should be dealt over, so
    that each stands for about ``part_bytes`` of them however large they are. It is no
    fewer than the session's shuffle partitions."""
    size = list_files(spark, path).agg(F.sum("length")).first()[0] or 0
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // part_bytes))


def _binary_rows(source: DataFrame, root: str) -> DataFrame:
    return source.select(_relative(F.col("path"), root).alias("path"), F.col("length").cast("bigint"), "content")


def read_binary_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """One row per file under ``root``: relative ``path``, ``length`` in bytes
    and the exact ``content``.

    Spark lists files of zero bytes but does not scan them, so their rows come
    from the list.
    """
    source = _binary_source(spark, root, glob)
    rows = _binary_rows(source, root)
    listed = spark.createDataFrame([(unquote(f),) for f in source.inputFiles()], "path string")
    empty = listed.select(_relative(F.col("path"), root).alias("path")).join(rows.select("path"), "path", "left_anti")
    return rows.union(empty.select("path", F.lit(0).cast("bigint"), F.lit(b"")))


def read_images(spark: SparkSession, root: str) -> DataFrame:
    """Decoded images under ``root``: relative path, height, width, channels,
    OpenCV mode and pixel bytes (row-major, BGR(A) channel order).

    A file that can't be decoded keeps its row, with ``reason`` set to
    ``undecodable`` and -1 for the numbers."""
    df = spark.read.format("image").option("recursiveFileLookup", True).load(root)
    return df.select(
        _relative(F.col("image.origin"), root).alias("path"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("channels"),
        F.col("image.mode").alias("mode"),
        F.col("image.data").alias("data"),
        F.when(F.col("image.height") < 0, F.lit("undecodable")).alias("reason"),
    )
