"""Ingesting sharded record files: TFRecord files and WebDataset tar shards.

One task per shard walks its record headers and cuts it, between records, into
ranges of about ``RANGE_BYTES``. The ranges are then dealt to all tasks, which
read only their bytes. So a single large shard is read by many tasks. A TFRecord
task holds about ``BATCH_BYTES`` and one record at a time, a tar task a range and one sample. Tasks open the files with pyarrow.
"""

from __future__ import annotations

import posixpath
import struct
import tarfile
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.sources.checksums import masked_crc32c
from quorum.sources.files import list_files
from quorum.sources.storage import open_to_read, spread

RANGE_BYTES = 16 << 20
BATCH_BYTES = 1 << 20
# Decoded records take many times their bytes.
DECODED_ROWS = 1000
TFRECORD_SCHEMA = "path string, record_index bigint, record binary"
SCANNED_SCHEMA = f"{TFRECORD_SCHEMA}, position bigint, damage string"
EXAMPLE_FEATURE = "struct<bytes_list: array<binary>, float_list: array<float>, int64_list: array<bigint>>"
EXAMPLE_SCHEMA = f"path string, record_index bigint, features map<string, {EXAMPLE_FEATURE}>"
WEBDATASET_SCHEMA = "path string, key string, members map<string, binary>"


# ---------------------------------------------------------------- TFRecord
@lru_cache(maxsize=1 << 16)
def _length_checksum(length: bytes) -> int:
    return int(masked_crc32c([length])[0])


def _tfrecord_ranges(path: str, size: int, range_bytes: int) -> Iterator[tuple[int, int, int, str | None]]:
    """``(start, end, index of the first record, damage)`` of each range. What follows
    a damaged length can't be told apart, so it is one damaged range."""
    start = pos = first = index = 0
    with open_to_read(path) as file:
        while pos < size:
            file.seek(pos)
            header = file.read(12)
            damage, end = None, size
            if len(header) < 12:
                damage = "truncated"
            elif _length_checksum(header[:8]) != struct.unpack("<I", header[8:])[0]:
                damage = "length"
            else:
                end = pos + 16 + struct.unpack("<Q", header[:8])[0]
                if end > size:
                    damage, end = "truncated", size
            if pos > start and (damage or end - start > range_bytes):
                yield start, pos, first, None
                start, first = pos, index
            if damage:
                yield pos, size, index, damage
                return
            pos, index = end, index + 1
    if pos > start:
        yield start, pos, first, None


def _tfrecords_between(file: str, start: int, end: int) -> Iterator[tuple[list[int], list[bytes], list[str | None]]]:
    """Positions, payloads and damage of the records in a range of whole records, in
    batches of about ``BATCH_BYTES``."""
    with open_to_read(file) as f:
        f.seek(start)
        while start < end:
            positions, records, checksums, held = [], [], [], 0
            while start < end and held < BATCH_BYTES:
                (length,) = struct.unpack_from("<Q", f.read(12))
                positions.append(start)
                records.append(f.read(length))
                checksums.append(struct.unpack("<I", f.read(4))[0])
                start += 16 + length
                held += 100 + length
            yield positions, records, [None if a == b else "payload" for a, b in zip(checksums, masked_crc32c(records))]


def scan_tfrecords(
    spark: SparkSession, root: str, glob: str = "*.tfrecord*", range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """One row per record of every TFRecord file, damaged ones too: file, index and
    byte position in it, payload, and ``damage``.

    A record is a little-endian uint64 length, its checksum, the payload and its
    checksum. ``damage`` is null if both checksums hold, ``payload`` if the second
    does not, ``length`` if the first does not, and ``truncated`` if the file ends
    within the record. The last two end the file: their row has a null payload.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for path, file, size in zip(f["path"], f["file"], f["length"]):
                for found in _tfrecord_ranges(file, size, range_bytes):
                    yield pd.DataFrame([(path, file, *found)], columns=["path", "file", "start", "end", "first", "damage"])

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for r in f.itertuples(index=False):
                first, batches = r.first, [([r.start], [None], [r.damage])]
                if r.damage is None:
                    batches = _tfrecords_between(r.file, r.start, r.end)
                for positions, records, damage in batches:
                    index = range(first, first + len(records))
                    yield pd.DataFrame(
                        {"path": r.path, "record_index": index, "record": records, "position": positions, "damage": damage}
                    )
                    first += len(records)

    ranges = list_files(spark, root, glob).mapInPandas(
        cut, "path string, file string, start bigint, end bigint, first bigint, damage string"
    )
    return spread(ranges).mapInPandas(read, SCANNED_SCHEMA)


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = shift = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def _fields(buf: bytes) -> Iterator[tuple[int, int, object]]:
    """Protocol-buffer wire fields ``(number, wire_type, value)``."""
    pos = 0
    while pos < len(buf):
        key, pos = _varint(buf, pos)
        num, wt = key >> 3, key & 7
        if wt == 0:
            val, pos = _varint(buf, pos)
        elif wt == 1:
            val, pos = buf[pos : pos + 8], pos + 8
        elif wt == 2:
            ln, pos = _varint(buf, pos)
            val, pos = buf[pos : pos + ln], pos + ln
        elif wt == 5:
            val, pos = buf[pos : pos + 4], pos + 4
        else:
            raise ValueError(f"unsupported wire type {wt}")
        yield num, wt, val


def _signed64(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


def decode_example(record: bytes) -> dict[str, dict[str, list]]:
    """A ``tf.train.Example`` as ``{name: {bytes_list, float_list, int64_list}}``.

    Example = {1: Features}; Features = {1: map entry {1: key, 2: Feature}};
    Feature = {1: BytesList, 2: FloatList, 3: Int64List}, each list holding
    field 1 (packed or repeated).
    """
    out: dict[str, dict[str, list]] = {}
    for num, _, features in _fields(record):
        if num != 1:
            continue
        for enum, _, entry in _fields(features):
            if enum != 1:
                continue
            name, feat = None, b""
            for fnum, _, v in _fields(entry):
                if fnum == 1:
                    name = bytes(v).decode("utf-8")
                elif fnum == 2:
                    feat = bytes(v)
            value = {"bytes_list": None, "float_list": None, "int64_list": None}
            for knum, _, lst in _fields(feat):
                items = list(_fields(bytes(lst)))
                if knum == 1:
                    value["bytes_list"] = [bytes(v) for _, _, v in items]
                elif knum == 2:
                    floats: list[float] = []
                    for _, wt, v in items:
                        if wt == 2:
                            floats += list(struct.unpack(f"<{len(v) // 4}f", v))
                        else:
                            floats.append(struct.unpack("<f", v)[0])
                    value["float_list"] = floats
                elif knum == 3:
                    ints: list[int] = []
                    for _, wt, v in items:
                        if wt == 2:
                            p = 0
                            while p < len(v):
                                x, p = _varint(v, p)
                                ints.append(_signed64(x))
                        else:
                            ints.append(_signed64(v))
                    value["int64_list"] = ints
            if name is not None:
                out[name] = value
    return out


def read_tfrecords(spark: SparkSession, root: str, glob: str = "*.tfrecord*") -> DataFrame:
    """One row per record of every TFRecord shard: shard path, position in
    the shard and the raw payload. A damaged record is an error."""
    message = F.concat(F.lit("damaged record ("), "damage", F.lit(") at byte "), "position", F.lit(" of "), "path")
    checked = F.when(F.col("damage").isNull(), F.col("record")).otherwise(F.raise_error(message).cast("binary"))
    return scan_tfrecords(spark, root, glob).select("path", "record_index", checked.alias("record"))


def decode_examples(records: DataFrame) -> DataFrame:
    """Records with each payload decoded as a ``tf.train.Example``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in frames:
            for at in range(0, len(whole), DECODED_ROWS):
                f = whole.iloc[at : at + DECODED_ROWS]
                features = [decode_example(bytes(r)) for r in f["record"]]
                yield f[["path", "record_index"]].assign(features=features)

    return records.select("path", "record_index", "record").mapInPandas(run, EXAMPLE_SCHEMA)


def read_tf_examples(spark: SparkSession, root: str, glob: str = "*.tfrecord*") -> DataFrame:
    """Like ``read_tfrecords``, with each payload decoded as a ``tf.train.Example``."""
    return decode_examples(read_tfrecords(spark, root, glob))


def recover_tf_examples(spark: SparkSession, root: str, quarantine: str, glob: str = "*.tfrecord*") -> DataFrame:
    """The intact examples of files that may hold damaged records. The damaged ones
    are written to ``quarantine`` with their byte position and what is wrong."""
    records = scan_tfrecords(spark, root, glob)
    records.filter(F.col("damage").isNotNull()).write.parquet(quarantine)
    return decode_examples(records.filter(F.col("damage").isNull()))


# ---------------------------------------------------------------- WebDataset
def split_key(member_name: str) -> tuple[str, str]:
    """WebDataset naming: ``dir/key.ext1.ext2`` → (``dir/key``, ``ext1.ext2``)."""
    d, base = posixpath.split(member_name)
    key, _, ext = base.partition(".")
    return posixpath.join(d, key) if d else key, ext


def _tar_ranges(file: str, range_bytes: int) -> Iterator[list[tuple[str, str, int, int]]]:
    """The members of a tar file as ``(key, extension, offset, size)``, in lists
    of whole samples. A compressed file can't be entered midway: it is one list."""
    found: list[tuple[str, str, int, int]] = []
    with open_to_read(file) as f, tarfile.open(fileobj=f, mode="r:*") as tar:
        while (member := tar.next()) is not None:
            tar.members.clear()
            if not member.isfile():
                continue
            key, ext = split_key(member.name)
            if found and found[-1][0] != key and tar.fileobj is f and member.offset_data - found[0][2] > range_bytes:
                yield found
                found = []
            found.append((key, ext, member.offset_data, member.size))
    if found:
        yield found


def _tar_samples(file: str, members: list[dict]) -> Iterator[tuple[str, dict[str, bytes]]]:
    """Each sample's key and members; members of a sample are consecutive."""
    key, sample = None, {}
    with open_to_read(file) as f, tarfile.open(fileobj=f, mode="r:*") as tar:
        for m in members:
            if sample and m["key"] != key:
                yield key, sample
                sample = {}
            tar.fileobj.seek(m["offset"])
            key, sample[m["ext"]] = m["key"], tar.fileobj.read(m["size"])
    if sample:
        yield key, sample


def read_webdataset(spark: SparkSession, root: str, glob: str = "*.tar", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per sample of every tar shard: shard path, sample key, and its
    members by extension. Members of a sample are consecutive in the shard."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for path, file in zip(f["path"], f["file"]):
                for found in _tar_ranges(file, range_bytes):
                    members = [dict(zip(("key", "ext", "offset", "size"), m)) for m in found]
                    yield pd.DataFrame({"path": [path], "file": [file], "members": [members]})

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for path, file, members in zip(f["path"], f["file"], f["members"]):
                keys, samples, held = [], [], 0
                for key, sample in _tar_samples(file, members):
                    keys.append(key)
                    samples.append(sample)
                    held += sum(map(len, sample.values()))
                    if held > range_bytes:
                        yield pd.DataFrame({"path": path, "key": keys, "members": samples})
                        keys, samples, held = [], [], 0
                yield pd.DataFrame({"path": path, "key": keys, "members": samples})

    member = "struct<key: string, ext: string, offset: bigint, size: bigint>"
    ranges = list_files(spark, root, glob).mapInPandas(cut, f"path string, file string, members array<{member}>")
    return spread(ranges).mapInPandas(read, WEBDATASET_SCHEMA)
