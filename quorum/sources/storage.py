"""Where jobs put their output and restartable state.

On a cluster, everything goes under the shared folder named by the session's
``spark.checkpoint.dir``. Only a local session with no such setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import io
import tempfile
import uuid

import pyarrow.fs as pafs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if missing in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quorum-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, for the outputs of one job run."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, for use inside tasks, and the path within it."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_to_read(path: str) -> io.BufferedReader:
    """A file that a task can read from any position; a compressed one, by its
    ending, is unpacked and can only be read from its start."""
    fs, name = file_system(path)
    packed = name.endswith((".gz", ".bz2", ".lz4", ".zst"))
    return io.BufferedReader(fs.open_input_stream(name) if packed else fs.open_input_file(name), 1 << 20)


def spread(ranges: DataFrame) -> DataFrame:
    """Rows that each stand for much work, over all shuffle partitions of the
    session; by their few bytes alone they would be put in one."""
    return ranges.repartition(int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def read_written(spark: SparkSession, path: str, schema: str, **options: bool) -> DataFrame:
    """The Parquet files that jobs have written to ``path``; no rows if the
    path does not exist yet. Any other failure is raised: taking an unreadable
    table for an empty one would overwrite or repeat what it holds."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
