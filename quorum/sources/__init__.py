"""Readers: tables, files in common formats, shards, and generated data."""

from quorum.sources.schemas import SCORE_SCHEMA, TABLE_SCHEMAS
from quorum.sources.storage import new_run_dir, shared_root
from quorum.sources.tables import read_table, stored_schema, table_path

__all__ = [
    "SCORE_SCHEMA",
    "TABLE_SCHEMAS",
    "new_run_dir",
    "read_table",
    "shared_root",
    "stored_schema",
    "table_path",
]
