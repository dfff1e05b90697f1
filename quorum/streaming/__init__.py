"""Structured Streaming jobs with restartable progress.

Each job reads a folder of Parquet files as a stream, keeps its progress and
operator state in a checkpoint folder, and writes results that a restart
neither loses nor repeats.
"""
