"""The training-data operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.llm import (
    decontamination,
    license_rules,
    ngram_join,
    packing,
    periodic_runs,
    quality_rules,
    shard_table,
    source_divergence,
    token_files,
    vector_search,
    warc_packages,
)
from quorum.sources.storage import new_run_dir
from quorum.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text metrics of every document and whether the quality rules keep it."""
    return quality_rules.judge(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = decontamination.find_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return ngram_join.near_duplicates(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, and what those files say of each."""
    files = token_files.write_token_files(
        _table(spark, tables_dir, "documents"), new_run_dir(spark, "token_files"), _tokenizer("byte_bpe_50k.json")
    )
    return token_files.read_documents(files)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archive packages, and what those say of each."""
    packages = warc_packages.write_packages(_table(spark, tables_dir, "pages"), new_run_dir(spark, "web_archives"))
    return warc_packages.read_packages(packages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states."""
    return license_rules.find_licenses(_table(spark, tables_dir, "documents")).select("doc_id", "licenses", "unmatched")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as 64 shards, and the shard each is read from."""
    folder = new_run_dir(spark, "shards")
    names = [f"{i:03d}-of-064" for i in range(64)]
    shard_table.write_shards(_table(spark, tables_dir, "documents"), folder, "doc_id", names)
    return spark.read.parquet(folder).select("doc_id", "source", "n_chars", "shard")


def repetition_report(documents: DataFrame) -> DataFrame:
    """Per document how many periodic runs it has, the one that repeats most
    often, and digests of all runs and of the text without their repeats."""
    lines = F.expr("transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))")
    found = periodic_runs.collapse_runs(documents).withColumn("_top", periodic_runs.strongest_run())
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "_top.start",
        "_top.length",
        "_top.period",
        F.expr("1000 * _top.length div _top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def vocabulary_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and their typical terms."""
    return source_divergence.source_divergence(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
