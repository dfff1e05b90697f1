"""Web archives in ZIP packages: WARC records with an index, read in place.

A package stores two members, the records and their index. Each record is
compressed on its own, so a reader finds it through the index and reads just
its range. A page whose payload another page has too is written once, as a
``response``; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.shared_files import create, open_to_read
from quorum.llm.text import broadcast_if_small
from quorum.llm.zip_reader import read_range, stored_members
from quorum.sources.storage import shared_root

RECORDS, INDEX = "archive/data.warc.gz", "indexes/records.jsonl"
BROADCAST_ROWS = 1_000_000


def _record(page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, HTTP headers and payload of an uncompressed record."""

    def headers(text: bytes, first: bytes) -> dict[str, str]:
        start, *lines = text.split(b"\r\n")
        if not start.startswith(first):
            raise ValueError(f"expected {first!r}, found {start[:20]!r}")
        return dict(line.decode().split(": ", 1) for line in lines)

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = headers(head, b"WARC/")
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, headers(http, b"HTTP/"), payload


def write_packages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id long, url, html)`` as packages, one per task, and
    return their ``path`` and ``records``.

    Of pages with equal payloads the one with the largest ``page_id`` is the
    response; repeated rows of it are too. A null ``html`` is an empty payload.
    ``date`` is the capture date to record. Only the returned packages count: a
    lost task can leave another behind. An empty table writes none.
    """
    shared_root(pages.sparkSession)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    shared = pages.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    holders = broadcast_if_small(shared.select("digest", "holder"), BROADCAST_ROWS)
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.zip"
        index, at, package = [], 0, None
        for batch in batches:
            for page in batch.to_pylist():
                if package is None:
                    stream = create(path)
                    package = zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED)
                    records = package.open(RECORDS, "w", force_zip64=True)
                data = gzip.compress(_record(page["page_id"], page["url"], page["html"], page["refers_to"], date), 1, mtime=0)
                records.write(data)
                index.append(json.dumps({"page_id": page["page_id"], "offset": at, "length": len(data)}))
                at += len(data)
        if package is not None:
            records.close()
            package.writestr(INDEX, "\n".join(index))
            package.close()
            stream.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "records": len(index)}])

    marked = pages.join(holders, "digest", "left").select("page_id", "url", "html", refers_to)
    return marked.mapInArrow(write, "path string, records long").checkpoint(eager=True)


def read_packages(packages: DataFrame) -> DataFrame:
    """Per record of ``packages``: ``page_id``, ``url``, the length and digest
    of its full payload, ``record_type``, ``refers_to`` and the ``payload``
    itself, null for a revisit."""

    def page(urn: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
        return int(found[1]) if found else None

    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with open_to_read(path) as file:
                members, rows, size = stored_members(file), [], 0
                index = read_range(file, members[INDEX], 0, members[INDEX].size)
                for entry in map(json.loads, index.splitlines()):
                    data = gzip.decompress(read_range(file, members[RECORDS], entry["offset"], entry["length"]))
                    warc, http, payload = parse_record(data)
                    rows.append((
                        page(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), int(http["Content-Length"]),
                        warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc["WARC-Type"],
                        page(warc.get("WARC-Refers-To")), payload if warc["WARC-Type"] == "response" else None,
                    ))
                    size += len(data)
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    spread = packages.repartition(max(1, packages.count()), "path")
    return spread.mapInArrow(
        read,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary",
    )
