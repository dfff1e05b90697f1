"""Reading text files in byte ranges, so that one large file keeps many tasks busy.

A first pass counts the marks that decide how a range begins: line breaks, for
line numbers, or quotes, because a line break inside quotes ends no record. With
the counts of all ranges before it, each range then finds its own records: those
that begin in it, also if they end in a later one. Files of a single range are
read once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quorum.sources.storage import open_to_read, spread

RANGE_BYTES = 16 << 20
BATCH_BYTES = 4 << 20
# Files with these endings can only be read from their start.
COMPRESSED = "\\.(gz|bz2|lz4|zst)$"


def _ranges(files: DataFrame, range_bytes: int, mark: bytes) -> DataFrame:
    """``path, file, start, end`` of every range and the marks ``before`` it in its file."""
    size = F.when(F.col("file").rlike(COMPRESSED), F.lit(1 << 62)).otherwise(F.lit(range_bytes))
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, size)
    cut = files.select("path", "file", "length", size.alias("size"), F.explode(starts).alias("start"))
    ranges = cut.select("path", "file", "start", (F.col("start") + F.col("size")).alias("end"), "length")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            marks = []
            for file, start, end, length in zip(f["file"], f["start"], f["end"], f["length"]):
                n = 0
                if end < length:
                    with open_to_read(file) as stream:
                        stream.seek(start)
                        n = stream.read(end - start).count(mark)
                marks.append(n)
            yield f[["path", "file", "start", "end"]].assign(marks=marks)

    counted = spread(ranges).mapInPandas(count, "path string, file string, start bigint, end bigint, marks bigint")
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return counted.withColumn("before", F.coalesce(F.sum("marks").over(earlier), F.lit(0))).drop("marks")


def _records(file: str, start: int, end: int, quoted: bool, inside: bool) -> Iterator[tuple[int, bytes]]:
    """The records that begin in a range, with their positions. ``inside`` tells
    whether the range begins within quotes."""
    with open_to_read(file) as stream:
        pos, begins = start, start == 0
        if start:
            # The byte before the range tells whether a record begins right at its start.
            stream.seek(start - 1)
            begins = stream.read(1) == b"\n" and not inside
        while not begins and pos < end:
            piece = stream.readline(end - pos)
            if not piece:
                return
            pos += len(piece)
            inside ^= quoted and piece.count(b'"') % 2 == 1
            begins = piece.endswith(b"\n") and not inside
        while pos < end and (line := stream.readline()):
            pieces, inside = [line], quoted and line.count(b'"') % 2 == 1
            while inside:
                if not (line := stream.readline()):
                    raise ValueError(f"a quote is not closed in the record at byte {pos} of {file}")
                pieces.append(line)
                inside ^= line.count(b'"') % 2 == 1
            record = b"".join(pieces)
            yield pos, record.removesuffix(b"\n").removesuffix(b"\r")
            pos += len(record)


def read_records(
    spark: SparkSession, files: DataFrame, quoted: bool = False, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """One row per line of the listed ``files`` (``path, file, length``): ``path``,
    ``line_no`` from 1 and ``line`` without its end (LF or CR LF).

    If ``quoted``, a line break between double quotes does not end a record;
    ``line_no`` is then 1 for a file's first record and null for the others.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for r in f.itertuples(index=False):
                numbers, lines, held = [], [], 0
                number = None
                for pos, line in _records(r.file, r.start, r.end, quoted, quoted and r.before % 2 == 1):
                    if quoted:
                        number = 1 if pos == 0 else None
                    elif number is None:
                        # A line that begins later in the range follows one more line break.
                        number = r.before + (1 if pos == r.start else 2)
                    else:
                        number += 1
                    numbers.append(number)
                    lines.append(line)
                    held += len(line) + 50
                    if held > BATCH_BYTES:
                        yield _frame(r.path, numbers, lines)
                        numbers, lines, held = [], [], 0
                yield _frame(r.path, numbers, lines)

    ranges = _ranges(files, range_bytes, b'"' if quoted else b"\n")
    rows = spread(ranges).mapInPandas(read, "path string, line_no bigint, line binary")
    return rows.withColumn("line", F.col("line").cast("string"))


def _frame(path: str, numbers: list[int | None], lines: list[bytes]) -> pd.DataFrame:
    return pd.DataFrame({"path": path, "line_no": pd.array(numbers, "Int64"), "line": lines})
