"""Stored tables: broker records, landed text lines, tick history, progress logs, results.

Each reader takes the folder that holds the tables and selects only the columns the
jobs use, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Topics the three programs subscribe to by default.
DEFAULT_TOPICS = ("px.bars.live", "px.bars.replay")
# Columns that identify one broker record; rows equal in them are copies.
RECORD_KEY = ("topic", "partition", "offset")
# Columns that identify one landed line.
LINE_KEY = ("path", "line_no")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stream_path(base_dir: str, name: str) -> str:
    """The path of a table for a stream's reader.

    The braces make it a pattern (of one name): Spark streams a table that is a single
    file only from a pattern.
    """
    return f"{base_dir.rstrip('/')}/{{{name}}}.parquet"


def read_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parsed tick history: symbol, ts, count, prices, volume, arrival_ts."""
    return read_table(spark, base_dir, "ticks")


def read_broker_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored broker records in the Kafka record layout (key, value, topic, ...)."""
    return read_table(spark, base_dir, "tick_messages")


def read_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of landed newline-delimited files: path, line_no, line, modified."""
    return read_table(spark, base_dir, "tick_lines")


def read_partition_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved progress of stream queries: one row per query, batch and partition."""
    return read_table(spark, base_dir, "partition_offsets")


def read_snapshot_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of earlier result files: program, folder, line_no, line."""
    return read_table(spark, base_dir, "snapshot_lines")
