"""Queries that generate tables or read the landed files.

Generated tables take their column types from the table they stand in
for, so they can be unioned with or compared against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.functions import clean_party
from quorum.operators import landing, scores
from quorum.sources import generators, read_table, stored_schema
from quorum.sources.shards import recover_tf_examples


def _type_of(spark: SparkSession, tables_dir: str, table: str, column: str):
    return stored_schema(spark, tables_dir, table)[column].dataType


# Parties of the two-party preprocessing demo: (party, base score, cycle length).
DEMO_PARTIES = [("A", 50, 50), ("B", 30, 70)]


def derive_labels(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Two parties' members ``user_<i>`` with cyclic scores ``base + i mod cycle``."""
    schema = stored_schema(spark, tables_dir, "score_records")
    out = generators.labelled_parties(spark, n, DEMO_PARTIES)
    return out.select(*[F.col(c).cast(schema[c].dataType).alias(c) for c in ["party", "name", "score"]])


def range_rows(spark: SparkSession, tables_dir: str, n: int = 1_000_000) -> DataFrame:
    """Ids ``0 .. n-1`` typed like ``score_records.record_id``."""
    return generators.range_rows(spark, n, _type_of(spark, tables_dir, "score_records", "record_id"))


def range_tensor(spark: SparkSession, tables_dir: str, n: int = 1000, shape: tuple[int, ...] = (10,)) -> DataFrame:
    """``n`` rows of a ``shape`` tensor filled with the row id."""
    return generators.range_tensor(spark, n, shape, _type_of(spark, tables_dir, "party_samples", "sample_id"))


def _double_ids(start: int, stop: int):
    for i in range(start, stop):
        yield (i, 2 * i)


def from_generator(spark: SparkSession, tables_dir: str, total: int = 1000, shards: int = 4) -> DataFrame:
    """Rows ``(i, 2i)`` yielded by a generator run over ``shards`` slices."""
    id_type = _type_of(spark, tables_dir, "score_records", "record_id").simpleString()
    val_type = _type_of(spark, tables_dir, "score_records", "score").simpleString()
    return generators.from_generator(spark, _double_ids, f"id {id_type}, value {val_type}", total, shards)


MAP_ROWS_SQL = """
SELECT file_id, path,
       (len(body) - len(replace(body, chr(10), '')) + CASE WHEN len(body) > 0 AND NOT ends_with(body, chr(10)) THEN 1 ELSE 0 END)::BIGINT AS lines,
       octet_length(encode(body))::BIGINT AS bytes,
       regexp_matches(body, '[^\\x00-\\x7F]') AS non_ascii
FROM landing_files
"""


def map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, UTF-8 bytes and a non-ASCII flag for every delivered file."""
    return landing.file_profile(read_table(spark, tables_dir, "landing_files"))


def union_score_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records from the score table and from the landed files, tagged by feed,
    duplicates kept."""
    table = read_table(spark, tables_dir, "score_records").select(
        clean_party("party").alias("party"), "name", "score", "recorded_at"
    )
    parsed = landing.parse_landing_files(read_table(spark, tables_dir, "landing_files"))
    files = landing.good_rows(parsed).select("party", "name", "score", "recorded_at")
    return scores.union_tagged({"table": table, "file": files}, "source")


DERIVE_LABELS_SQL = """
SELECT p.party, 'user_' || i.range::VARCHAR AS name, (p.base + i.range % p.cycle)::BIGINT AS score
FROM range(100) i CROSS JOIN (VALUES ('A', 50, 50), ('B', 30, 70)) p(party, base, cycle)
"""

RANGE_ROWS_SQL = "SELECT range::BIGINT AS id FROM range(1000000)"

RANGE_TENSOR_SQL = "SELECT range::BIGINT AS id, list_transform(range(10), lambda x: range::BIGINT) AS data FROM range(1000)"

FROM_GENERATOR_SQL = "SELECT range::BIGINT AS id, (2 * range)::BIGINT AS value FROM range(1000)"


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bad line of the landed files (each path once, from its earliest
    delivery): path, line number, raw text and the reason it was rejected."""
    parsed = landing.parse_landing_files(read_table(spark, tables_dir, "landing_files"))
    return landing.bad_rows(parsed)


def recover_samples(spark: SparkSession, root: str, quarantine: str) -> DataFrame:
    """The intact training samples of TFRecord files that were damaged on the way.
    Damaged records go to ``quarantine`` with their byte position in the file."""
    features = recover_tf_examples(spark, root, quarantine).select("features")

    def first(name: str, kind: str) -> F.Column:
        return F.get(F.col("features")[name][kind], F.lit(0))

    return features.select(
        first("sample_id", "int64_list").alias("sample_id"),
        F.decode(first("party_id", "bytes_list"), "UTF-8").alias("party_id"),
        F.col("features")["features"]["float_list"].alias("features"),
        first("label", "float_list").alias("label"),
    )
