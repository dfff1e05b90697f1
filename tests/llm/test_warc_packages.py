"""Web archive packages: what was written is read back, whatever the ZIP looks like."""

import base64
import hashlib
import io
import zipfile

import pytest

from quorum.llm import warc_packages as warc
from quorum.llm.zip_reader import read_range, stored_members


def test_round_trip(spark, tmp_path):
    # Made-up pages: equal, empty and null payloads, odd URLs, a repeated row, a long page.
    rows = [
        (1, "http://a/", "same é"), (5, "http://b/\r\nX: y", "same é"), (3, None, "same é"), (2, "u", "\r\n\r\nWARC/1.1\r\n"),
        (7, "u", None), (9, "u", ""), (4, "u", "x" * 3_000_000), (9, "u", ""), (None, "u", "same é"), (None, "u", "lone"),
    ]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, url string, html string, digest string")
    got = warc.read_packages(warc.write_packages(pages.repartition(3), str(tmp_path))).collect()
    assert len(got) == len(rows)
    holder = {"same é": 5, "": 9}
    expected = []
    for page_id, _, html in rows:
        html = html or ""
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        refers_to = holder.get(html) if holder.get(html, page_id) != page_id else None
        expected.append((page_id, len(html.encode()), digest, "revisit" if refers_to else "response", refers_to,
                         None if refers_to else html.encode()))
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in got]
    found = [(*r[:5], b"" if r[5] is not None and not r[5] else r[5]) for r in found]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_packages(warc.write_packages(pages, str(tmp_path))).count() == 0


@pytest.mark.parametrize("members, comment", [(0, b""), (3, b"PK\x05\x06 in a comment" + b"x" * 40), (66_000, b"")])
def test_stored_members(members, comment):
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        z.comment = comment
        for i in range(members):
            z.writestr(f"é{i}", f"content {i}")
        z.writestr("packed", "x" * 100, zipfile.ZIP_DEFLATED)
        with z.open("large", "w", force_zip64=True) as f:
            f.write(b"0123456789")
    found = stored_members(file)
    assert len(found) == members + 1 and "packed" not in found
    assert read_range(file, found["large"], 3, 4) == b"3456"
    if members:
        last = found[f"é{members - 1}"]
        assert read_range(file, last, 0, last.size).decode() == f"content {members - 1}"
    with pytest.raises(ValueError):
        read_range(file, found["large"], 8, 4)
    with pytest.raises(ValueError):
        stored_members(io.BytesIO(b"no archive"))
