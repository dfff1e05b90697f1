"""Parsing landed score files, with made-up file bodies holding every kind of
defect the parser must handle."""

from pyspark.sql import functions as F

from quorum.operators import landing

FILES = "file_id bigint, path string, format string, body string, landed_at timestamp"

# Made-up CSV body: BOM, CRLF line ends, a blank line, quoted fields, and bad lines.
CSV_BODY = (
    "﻿party,name,score,recorded_at\r\n"
    " p001 ,\"Doe, Jane\",71,2026-01-05T10:00:00Z\r\n"
    "\r\n"
    "P002,\"say \"\"hi\"\"\",,2026-01-06T11:00:00Z\r\n"
    "P003,x,n/a,2026-01-06T11:00:00Z\r\n"
    "P003,y,7o,2026-01-06T11:00:00Z\r\n"
    "P004,z,5\r\n"
    "P004,z,5,2026-01-06T11:00:00Z,extra\r\n"
    "P005,w,9,not-a-time\r\n"
    "\t,v,10,2026-01-07T00:00:00Z\r\n"
    "\"broken,q,1,2026-01-07T00:00:00Z\r\n"
)
# Made-up JSON-lines body: a good line, null score, missing key, extra key, truncated, non-integer,
# and a raw tab inside a string.
JSON_BODY = (
    '{"party": "p009", "name": "a", "score": 3, "recorded_at": "2026-02-01T00:00:00Z"}\n'
    '{"party": "P009", "name": "b", "score": null, "recorded_at": "2026-02-01T00:00:00Z"}\n'
    "\n"
    '{"party": "P009", "score": 4, "recorded_at": "2026-02-01T00:00:00Z"}\n'
    '{"party": "P009", "name": "c", "score": 4, "recorded_at": "2026-02-01T00:00:00Z", "x": 1}\n'
    '{"party": "P009", "name": "d", "sco\n'
    '{"party": "P009", "name": "e", "score": 4.5, "recorded_at": "2026-02-01T00:00:00Z"}\n'
    '{"party": "p010\t", "name": "raw tab", "score": 8, "recorded_at": "2026-02-01T00:00:00Z"}\n'
)


def _files(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [
            (1, "in/a.csv", "csv", CSV_BODY, t0),
            (2, "in/b.jsonl", "jsonl", JSON_BODY, t0),
            # A later re-delivery of in/a.csv with other content: must be ignored.
            (3, "in/a.csv", "csv", "party,name,score,recorded_at\nP1,late,1,2026-01-01T00:00:00Z\n", t0 + dt.timedelta(days=1)),
        ],
        FILES,
    )


def test_good_and_bad_lines(spark):
    parsed = landing.parse_landing_files(_files(spark))
    good = {(r["path"], r["line_no"]): r for r in landing.good_rows(parsed).collect()}
    bad = {(r["path"], r["line_no"]): r["reason"] for r in landing.bad_rows(parsed).collect()}
    assert set(good) == {
        ("in/a.csv", 2), ("in/a.csv", 4), ("in/a.csv", 10), ("in/b.jsonl", 1), ("in/b.jsonl", 2), ("in/b.jsonl", 8)}
    assert (good[("in/b.jsonl", 8)]["party"], good[("in/b.jsonl", 8)]["score"]) == ("P010", 8)
    assert good[("in/a.csv", 2)]["party"] == "P001"
    assert good[("in/a.csv", 2)]["name"] == "Doe, Jane"
    assert good[("in/a.csv", 2)]["score"] == 71
    assert good[("in/a.csv", 4)]["name"] == 'say "hi"'
    assert good[("in/a.csv", 4)]["score"] is None
    assert good[("in/a.csv", 10)]["party"] is None
    assert good[("in/b.jsonl", 1)]["party"] == "P009"
    assert good[("in/b.jsonl", 2)]["score"] is None
    assert bad == {
        ("in/a.csv", 5): "bad_score",
        ("in/a.csv", 6): "bad_score",
        ("in/a.csv", 7): "missing_field",
        ("in/a.csv", 8): "extra_field",
        ("in/a.csv", 9): "bad_recorded_at",
        ("in/a.csv", 11): "unparseable",
        ("in/b.jsonl", 4): "missing_key",
        ("in/b.jsonl", 5): "extra_key",
        ("in/b.jsonl", 6): "unparseable",
        ("in/b.jsonl", 7): "bad_score",
    }


def test_good_plus_bad_equals_record_lines(spark):
    files = _files(spark)
    parsed = landing.parse_landing_files(files)
    lines = landing.file_lines(landing.earliest_deliveries(files)).filter(~F.col("is_header"))
    assert parsed.count() == lines.count() == 16


def test_file_profile(spark):
    prof = {r["file_id"]: r for r in landing.file_profile(_files(spark)).collect()}
    assert prof[1]["lines"] == CSV_BODY.count("\n")
    assert prof[1]["bytes"] == len(CSV_BODY.encode("utf-8"))
    assert prof[1]["non_ascii"] is True
    assert prof[2]["non_ascii"] is False


def test_long_quoted_names_blank_lines_and_times_without_a_zone(spark):
    # Made-up body: a very long quoted name, a line of tabs before the header, a local-looking time.
    name = 'x""' * 50_000
    body = f'\t \nparty,name,score,recorded_at\nP1,"{name}",1,2026-01-05T10:00:00\n \t\n'
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        files = spark.createDataFrame([(1, "a.csv", "csv", body, None)], FILES)
        rows = landing.parse_landing_files(files).select("line_no", "name", "reason", F.unix_timestamp("recorded_at").alias("at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.line_no, r.reason, r.name == 'x"' * 50_000, r["at"]) for r in rows] == [(3, None, True, 1767607200)]
