"""Parsing score files as they landed from parties (CSV or JSON lines).

A file is one row ``(file_id, path, format, body, landed_at)``. Re-delivered
files repeat a path under a new ``file_id``; a path counts once, from its
earliest delivery. Bodies are split into lines and parsed with a fixed
record schema ``party, name, score, recorded_at`` by built-in CSV/JSON
functions, so no Python runs per line.

Line numbers are 1-based and count the CSV header and blank lines. A line is
bad when it doesn't parse, lacks or adds a field or key, has a score that is
not an integer, or a ``recorded_at`` that is not an ISO-8601 time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.functions import clean_party

RECORD_FIELDS = ["party", "name", "score", "recorded_at"]
_RAW_SCHEMA = "party string, name string, score string, recorded_at string"
_RAW_JSON_SCHEMA = _RAW_SCHEMA + ", _corrupt string"
# Parties write raw tabs inside JSON strings; accept them as text.
_JSON_OPTIONS = {"allowUnquotedControlChars": "true", "columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}
_INTEGER = r"^[+-]?[0-9]+$"
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"
_ZONE = r"(Z|[+-]\d{2}:?\d{2})$"
# A complete double-quoted CSV field, with "" standing for one quote.
# Possessive, so that a field of any length is matched without recursion.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_NOT_BLANK = r"\S"

GOOD_COLUMNS = ["path", "line_no", "party", "name", "score", "recorded_at"]
BAD_COLUMNS = ["path", "line_no", "line", "reason"]


def earliest_deliveries(files: DataFrame) -> DataFrame:
    """One row per path: its earliest delivery by ``landed_at``, then ``file_id``.

    Only (path, landed_at, file_id) keys are aggregated; bodies are not
    shuffled to pick the winner.
    """
    first = files.groupBy("path").agg(F.min(F.struct("landed_at", "file_id")).alias("_w"))
    winners = first.select(F.col("_w.file_id").alias("file_id"))
    return files.join(winners, "file_id", "left_semi")


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line: ``path, format, line_no, line, is_header``.

    A leading byte-order mark and a CR before LF are removed; blank lines are
    dropped after numbering. In a CSV file the first non-blank line is the
    header.
    """
    body = F.regexp_replace("body", "^\ufeff", "")
    lines = F.split(body, "\n", -1)
    stripped = F.transform(lines, lambda l: F.regexp_replace(l, "\r\\z", ""))
    # Line array and header position per file first: expressions placed next
    # to a generator in one select would be evaluated once per output line.
    # Rows are whole files, often few and large: spread them so parsing uses every core.
    spark = files.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    files = files.repartition(tasks, "path")
    per_file = files.select("path", "format", stripped.alias("_lines")).select(
        "path",
        "format",
        "_lines",
        F.array_position(F.transform("_lines", lambda l: l.rlike(_NOT_BLANK)), True).alias("_header_at"),
    )
    exploded = per_file.select("path", "format", "_header_at", F.posexplode("_lines").alias("_pos", "line"))
    line_no = (F.col("_pos") + 1).cast("int")
    return exploded.select(
        "path",
        "format",
        line_no.alias("line_no"),
        "line",
        ((F.col("format") == "csv") & (line_no == F.col("_header_at"))).alias("is_header"),
    ).filter(F.col("line").rlike(_NOT_BLANK))


def _csv_fields(line: Column) -> tuple[Column, Column]:
    """(parsed struct of raw strings, problem or null) for one CSV line."""
    unquoted = F.regexp_replace(line, _QUOTED_FIELD, "Q")
    n_fields = F.size(F.split(unquoted, ",", -1))
    parsed = F.from_csv(line, _RAW_SCHEMA, {"escape": '"', "mode": "PERMISSIVE"})
    problem = (
        F.when(F.instr(unquoted, '"') > 0, F.lit("unparseable"))
        .when(n_fields < len(RECORD_FIELDS), F.lit("missing_field"))
        .when(n_fields > len(RECORD_FIELDS), F.lit("extra_field"))
    )
    return parsed, problem


def _json_fields(line: Column) -> tuple[Column, Column]:
    """(parsed struct of raw strings, problem or null) for one JSON line."""
    keys = F.json_object_keys(line)
    expected = F.array(*[F.lit(k) for k in sorted(RECORD_FIELDS)])
    parsed = F.from_json(line, _RAW_JSON_SCHEMA, _JSON_OPTIONS)
    present = F.array_sort(F.array_distinct(keys))
    problem = (
        F.when(keys.isNull() | parsed["_corrupt"].isNotNull(), F.lit("unparseable"))
        .when(F.size(F.array_except(expected, present)) > 0, F.lit("missing_key"))
        .when(F.size(F.array_except(present, expected)) > 0, F.lit("extra_key"))
    )
    return parsed, problem


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate record lines (headers excluded).

    Returns all lines with the typed fields and a ``reason`` that is null for
    a good line.
    """
    recs = lines.filter(~F.col("is_header"))
    csv_p, csv_problem = _csv_fields(F.col("line"))
    js_p, js_problem = _json_fields(F.col("line"))
    is_csv = F.col("format") == "csv"
    raw = F.when(is_csv, csv_p).otherwise(js_p.dropFields("_corrupt"))
    structural = F.when(is_csv, csv_problem).otherwise(js_problem)
    staged = recs.select("path", "line_no", "line", raw.alias("r"), structural.alias("_structural"))
    score_raw = F.col("r.score")
    time_raw = F.col("r.recorded_at")
    # A time without a zone is UTC, whatever the session's zone.
    zoned = F.when(time_raw.rlike(_ZONE), time_raw).otherwise(F.concat(time_raw, F.lit("Z")))
    ts = F.try_to_timestamp(zoned)
    reason = (
        F.when(F.col("_structural").isNotNull(), F.col("_structural"))
        .when(score_raw.isNotNull() & ~score_raw.rlike(_INTEGER), F.lit("bad_score"))
        .when(score_raw.isNotNull() & F.expr("try_cast(r.score AS BIGINT)").isNull(), F.lit("bad_score"))
        .when(time_raw.isNotNull() & (~time_raw.rlike(_ISO_TIME) | ts.isNull()), F.lit("bad_recorded_at"))
    )
    return staged.select(
        "path",
        "line_no",
        "line",
        clean_party(F.col("r.party")).alias("party"),
        F.col("r.name").alias("name"),
        F.expr("try_cast(r.score AS BIGINT)").alias("score"),
        ts.alias("recorded_at"),
        reason.alias("reason"),
    )


def parse_landing_files(files: DataFrame, dedupe_paths: bool = True) -> DataFrame:
    """Lines of the (earliest delivery of each path's) files, parsed, with
    ``reason`` null for good lines."""
    src = earliest_deliveries(files) if dedupe_paths else files
    return parse_lines(file_lines(src))


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*GOOD_COLUMNS)


def bad_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(*BAD_COLUMNS)


def file_profile(files: DataFrame) -> DataFrame:
    """Per delivered file: line count, UTF-8 byte length, and whether any
    character is outside ASCII."""
    body = F.col("body")
    lf = F.length(body) - F.length(F.regexp_replace(body, "\n", ""))
    unterminated = ((F.length(body) > 0) & ~body.endswith("\n")).cast("int")
    return files.select(
        "file_id",
        "path",
        (lf + unterminated).cast("bigint").alias("lines"),
        F.octet_length(body).cast("bigint").alias("bytes"),
        body.rlike(r"[^\x00-\x7F]").alias("non_ascii"),
    )
