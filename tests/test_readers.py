"""Readers: round trips through CSV, JSON lines, raw files, TFRecord, tar
shards and images, using small made-up rows with awkward values."""

import datetime as dt
import gzip
import io
import struct
import tarfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quorum.sources import files, generators, shards
from quorum.sources.checksums import BLOCK, crc32c, masked_crc32c
from quorum.sources.schemas import SCORE_SCHEMA
from tests.helpers import assert_same_rows, spark_rows

T = dt.datetime(2026, 1, 5, 12, 30, 45, 123456)
# Made-up score rows with commas, quotes, tabs, line breaks, padding, Unicode and nulls.
ODD_ROWS = [
    (1, "P001", "Doe, Jane", 71, T),
    (2, " p002\t", 'say "hi"', None, T),
    (3, None, "line\nbreak", 5, None),
    (4, "P004", "  padded  ", 0, T),
    (5, "P005", "Zoë Ünïcode", 100, T),
    (6, "P006", "", 7, T),
    (6, "P006", "", 7, T),
    (7, "P007", "x" * 500, 9, T),
]


def _scores(spark):
    return spark.createDataFrame(ODD_ROWS, SCORE_SCHEMA)


def test_csv_round_trip(spark, tmp_path):
    df = _scores(spark)
    out = str(tmp_path / "csv")
    (df.repartition(3).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", files.ISO_MICROS).csv(out))
    assert_same_rows(spark_rows(files.read_csv(spark, out)), spark_rows(df))
    assert_same_rows(spark_rows(files.read_csv(spark, out + "/*.csv")), spark_rows(df))


def test_one_large_csv_file_is_read_by_many_tasks(spark, tmp_path):
    # Made-up names with quotes, commas and line breaks, some longer than a range.
    names = ['a "b", c', "x\ny\n\nz", "", None, '"', '\n"\n' * 200, "plain", "é\n" * 90]
    rows = [(i, f"P{i % 7}", names[i % len(names)], i % 101, T) for i in range(1500)]
    quoted = {None: ""}
    text = "".join(
        f'{i},{p},{quoted.get(n, chr(34) + (n or "").replace(chr(34), chr(34) * 2) + chr(34))},{s},{t.isoformat()}Z\n'
        for i, p, n, s, t in rows)
    data = ("record_id,party,name,score,recorded_at\n" + text).encode()
    (tmp_path / "large.csv").write_bytes(data)
    want = spark_rows(spark.createDataFrame(rows, SCORE_SCHEMA))
    for size in (97, 1000, 50_000):
        got = files.read_csv(spark, str(tmp_path / "large.csv"), range_bytes=size)
        assert_same_rows(spark_rows(got), want)
    assert got.select(F.spark_partition_id()).distinct().count() > 1
    (tmp_path / "packed").mkdir()
    (tmp_path / "packed" / "large.csv.gz").write_bytes(gzip.compress(data))
    assert_same_rows(spark_rows(files.read_csv(spark, str(tmp_path / "packed"), range_bytes=1000)), want)


@pytest.mark.parametrize("size", [1, 7, 64, 5000])
def test_line_numbers_hold_across_ranges(spark, tmp_path, size):
    lines = ["", "a", "", "b" * 150, "c\rd", "é", ""] * (3 if size == 1 else 30)
    (tmp_path / "large.txt").write_text("\r\n".join(lines) + "\r\n", newline="")
    (tmp_path / "open.txt").write_text("\n\n" + "x" * 99, newline="")
    got = sorted(map(tuple, files.read_text_lines(spark, str(tmp_path), range_bytes=size).collect()))
    want = [("large.txt", i, line) for i, line in enumerate(lines, 1)]
    assert got == want + [("open.txt", 1, ""), ("open.txt", 2, ""), ("open.txt", 3, "x" * 99)]


def test_json_round_trip(spark, tmp_path):
    df = _scores(spark)
    out = str(tmp_path / "json")
    df.repartition(3).write.option("ignoreNullFields", False).option("timestampFormat", files.ISO_MICROS).json(out)
    assert_same_rows(spark_rows(files.read_json(spark, out)), spark_rows(df))


def test_text_lines(spark, tmp_path):
    (tmp_path / "t" / "a").mkdir(parents=True)
    # Made-up bodies: CRLF, blank lines, a BOM, no final newline, an empty file.
    bodies = {"a/one.csv": "﻿h1\r\nx\r\n\r\ny\n", "two.txt": "only", "three.txt": "a\n\n", "empty.txt": ""}
    for rel, body in bodies.items():
        (tmp_path / "t" / rel).write_bytes(body.encode("utf-8"))
    got = {}
    for r in files.read_text_lines(spark, str(tmp_path / "t")).collect():
        got.setdefault(r["path"], []).append((r["line_no"], r["line"]))
    assert sorted(got["a/one.csv"]) == [(1, "﻿h1"), (2, "x"), (3, ""), (4, "y")]
    assert got["two.txt"] == [(1, "only")]
    assert sorted(got["three.txt"]) == [(1, "a"), (2, "")]
    assert "empty.txt" not in got
    for rel, lines in got.items():
        joined = "\n".join(line for _, line in sorted(lines))
        assert joined == bodies[rel].replace("\r", "").removesuffix("\n")
    binary = {r["path"]: r for r in files.read_binary_files(spark, str(tmp_path / "t")).collect()}
    assert set(binary) == set(bodies)
    for rel, body in bodies.items():
        assert bytes(binary[rel]["content"]).decode("utf-8") == body
        assert binary[rel]["length"] == len(body.encode("utf-8"))


def _varint(v):
    out = bytearray()
    while True:
        b, v = v & 0x7F, v >> 7
        out.append(b | (0x80 if v else 0))
        if not v:
            return bytes(out)


def _ld(num, payload):
    return _varint((num << 3) | 2) + _varint(len(payload)) + payload


def tfrecord_frame(record):
    length = struct.pack("<Q", len(record))
    ends = [struct.pack("<I", crc) for crc in masked_crc32c([length, record])]
    return length + ends[0] + record + ends[1]


def test_checksums_match_a_bitwise_version():
    def bitwise(data):
        register = 0xFFFFFFFF
        for byte in data:
            register ^= byte
            for _ in range(8):
                register = register >> 1 ^ (0x82F63B78 if register & 1 else 0)
        return register ^ 0xFFFFFFFF

    assert crc32c([b"123456789"])[0] == 0xE3069283  # the published check value
    data = np.random.default_rng(5).integers(0, 256, BLOCK + 99, dtype=np.uint8).tobytes()
    values = [data[:n] for n in [*range(20), 1000, BLOCK - 4, BLOCK - 3, BLOCK + 99]]
    assert crc32c(values).tolist() == [bitwise(v) for v in values]


def test_one_large_tfrecord_file_is_read_by_many_tasks(spark, tmp_path):
    records = [bytes([i % 256]) * (i * 7 % 400) for i in range(3000)]
    (tmp_path / "large.tfrecord").write_bytes(b"".join(map(tfrecord_frame, records)))
    got = shards.scan_tfrecords(spark, str(tmp_path), range_bytes=10_000).withColumn("task", F.spark_partition_id()).collect()
    assert [bytes(r.record) for r in sorted(got, key=lambda r: r.record_index)] == records
    assert len({r.task for r in got}) > 1
    assert {r.damage for r in got} == {None}


def test_a_range_of_tfrecords_is_read_in_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(shards, "BATCH_BYTES", 1000)
    records = [b"%d" % i * (2000 if i == 7 else i % 5) for i in range(100)]
    data = b"".join(map(tfrecord_frame, records))
    (tmp_path / "large.tfrecord").write_bytes(data)
    batches = list(shards._tfrecords_between(str(tmp_path / "large.tfrecord"), 0, len(data)))
    assert max(len(found) for _, found, _ in batches) <= 10
    assert [r for _, found, _ in batches for r in found] == records
    positions = [p for found, _, _ in batches for p in found]
    assert positions == [sum(16 + len(r) for r in records[:i]) for i in range(100)]


def test_partitions_follow_the_size_of_files(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"{i}.bin").write_bytes(b"x" * 1000)
    assert files.partitions_for(spark, str(tmp_path), part_bytes=100) == 30
    assert files.partitions_for(spark, str(tmp_path)) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_damaged_tfrecords_are_found_and_cost_no_others(spark, tmp_path):
    # Bytes are altered on purpose: one in a payload, one in a length; one file ends early.
    frames = [tfrecord_frame(b"record %d" % i) for i in range(6)]
    size = len(frames[0])
    data = {"payload": bytearray(b"".join(frames)), "length": bytearray(b"".join(frames)), "short": b"".join(frames)[:-3]}
    data["payload"][2 * size + 14] ^= 1
    data["length"][4 * size] ^= 1
    for name, content in data.items():
        (tmp_path / f"{name}.tfrecord").write_bytes(content)
    rows = shards.scan_tfrecords(spark, str(tmp_path), range_bytes=50).collect()
    damaged = {r.path: (r.record_index, r.position, r.damage) for r in rows if r.damage}
    assert damaged == {"payload.tfrecord": (2, 2 * size, "payload"), "length.tfrecord": (4, 4 * size, "length"),
                       "short.tfrecord": (5, 5 * size, "truncated")}
    intact = sorted((r.path, r.record_index) for r in rows if not r.damage)
    assert intact == sorted([("payload.tfrecord", i) for i in (0, 1, 3, 4, 5)] + [("length.tfrecord", i) for i in range(4)]
                            + [("short.tfrecord", i) for i in range(5)])
    with pytest.raises(Exception, match=f"damaged record .payload. at byte {2 * size} of payload"):
        shards.read_tfrecords(spark, str(tmp_path), "payload*").collect()


@pytest.mark.parametrize("mode", ["w", "w:gz"])
def test_one_large_tar_is_read_by_many_tasks(spark, tmp_path, mode):
    want = {}
    with tarfile.open(tmp_path / "large.tar", mode=mode) as tar:
        for i in range(400):
            for ext in ("txt", "json", "none")[: 1 + i % 3]:
                data = b"" if ext == "none" else f"{ext} {i} ".encode() * (i % 90)
                info = tarfile.TarInfo(f"{'long/' * 30 if i % 50 == 0 else ''}s{i}.{ext}")
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))
                want.setdefault(info.name.rpartition(".")[0], {})[ext] = data
    read = shards.read_webdataset(spark, str(tmp_path), range_bytes=20_000)
    rows = read.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 400
    assert {r.key: {k: bytes(v) for k, v in r.members.items()} for r in rows} == want
    assert (len({r.task for r in rows}) > 1) == (mode == "w")


def test_tfrecord_examples(spark, tmp_path):
    # A hand-built tf.train.Example with a bytes, a packed float and an int64 feature.
    floats = _ld(2, _ld(1, struct.pack("<2f", 1.5, -2.0)))
    ints = _ld(3, _ld(1, _varint(7) + _varint((1 << 64) - 3)))
    text = _ld(1, _ld(1, b"hello"))
    entries = b"".join(_ld(1, _ld(1, k.encode()) + _ld(2, v)) for k, v in [("f", floats), ("i", ints), ("s", text)])
    record = _ld(1, entries)
    frame = tfrecord_frame(record)
    (tmp_path / "shards").mkdir()
    (tmp_path / "shards" / "a.tfrecord").write_bytes(frame * 3)
    (tmp_path / "shards" / "b.tfrecord").write_bytes(frame)
    raw = shards.read_tfrecords(spark, str(tmp_path / "shards"))
    assert sorted((r["path"], r["record_index"]) for r in raw.collect()) == [
        ("a.tfrecord", 0), ("a.tfrecord", 1), ("a.tfrecord", 2), ("b.tfrecord", 0)]
    ex = shards.read_tf_examples(spark, str(tmp_path / "shards")).first()["features"]
    assert ex["f"]["float_list"] == [1.5, -2.0]
    assert ex["i"]["int64_list"] == [7, -3]
    assert bytes(ex["s"]["bytes_list"][0]) == b"hello"


def test_webdataset_groups_members_by_key(spark, tmp_path):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w") as tar:
        for name, data in [("s1.txt", b"one"), ("s1.json", b"{}"), ("d/s2.txt", b"two"), ("d/s2.cls.txt", b"9")]:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    (tmp_path / "w").mkdir()
    (tmp_path / "w" / "shard-0.tar").write_bytes(buf.getvalue())
    rows = {r["key"]: r["members"] for r in shards.read_webdataset(spark, str(tmp_path / "w")).collect()}
    assert set(rows) == {"s1", "d/s2"}
    assert {k: bytes(v) for k, v in rows["s1"].items()} == {"txt": b"one", "json": b"{}"}
    assert {k: bytes(v) for k, v in rows["d/s2"].items()} == {"txt": b"two", "cls.txt": b"9"}


def _png(pixels):
    h, w = len(pixels), len(pixels[0])
    raw = b"".join(b"\0" + bytes(r) for r in pixels)

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_images(spark, tmp_path):
    (tmp_path / "img" / "p").mkdir(parents=True)
    pixels = [[0, 50, 100], [150, 200, 255]]
    (tmp_path / "img" / "p" / "x.png").write_bytes(_png(pixels))
    (tmp_path / "img" / "junk.png").write_bytes(b"not an image")
    rows = {r["path"]: r for r in files.read_images(spark, str(tmp_path / "img")).collect()}
    assert {path: r["reason"] for path, r in rows.items()} == {"p/x.png": None, "junk.png": "undecodable"}
    r = rows["p/x.png"]
    assert (r["path"], r["height"], r["width"], r["channels"]) == ("p/x.png", 2, 3, 1)
    assert list(bytes(r["data"])) == [v for row in pixels for v in row]


def test_generated_tables(spark):
    assert generators.range_rows(spark, 1000).agg({"id": "sum"}).first()[0] == 499500
    t = generators.range_tensor(spark, 4, (2, 3)).orderBy("id").collect()
    assert t[3]["data"] == [[3, 3, 3], [3, 3, 3]]
    for shards_n in (1, 3, 7):
        g = generators.from_generator(spark, lambda a, b: ((i, 2 * i) for i in range(a, b)), "id long, value long",
                                      1000, shards_n)
        rows = sorted(tuple(r) for r in g.collect())
        assert rows == [(i, 2 * i) for i in range(1000)]
    m = np.arange(12, dtype=float).reshape(4, 3) / 7
    back = generators.from_matrix(spark, m).orderBy("row_index").collect()
    assert np.array_equal(np.array([r["values"] for r in back]), m)
    reg = [{"party_id": "P1", "display_name": "x", "region": None, "feature_dim": 3, "joined_at": T,
            "tags": ["b", "a"], "settings": {"tier": "gold"}, "contact": {"team": "t", "email_domain": None,
                                                                          "quota_cpus": 4}}]
    from quorum.sources.schemas import TABLE_SCHEMAS

    row = generators.from_items(spark, reg, TABLE_SCHEMAS["party_registry"]).first().asDict(recursive=True)
    assert row == reg[0]


def test_empty_files_have_rows(spark, tmp_path):
    (tmp_path / "in out" / "a").mkdir(parents=True)
    for name, data in {"a/empty ü.bin": b"", "a/full %20.bin": b"\0\r\n", "none.txt": b""}.items():
        (tmp_path / "in out" / name).write_bytes(data)
    got = {r.path: (r.length, bytes(r.content)) for r in files.read_binary_files(spark, str(tmp_path / "in out")).collect()}
    assert got == {"a/empty ü.bin": (0, b""), "a/full %20.bin": (3, b"\0\r\n"), "none.txt": (0, b"")}
    assert files.read_binary_files(spark, str(tmp_path / "in out"), "*.txt").count() == 1
