"""Streaming sources: broker topics, replayed record files and landed text files.

All three give the columns the decoders expect: broker sources give topic, partition,
offset, timestamp, value (the Kafka record layout); the landing source gives path,
arrival_ts (the file's modification time) and line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.sources.tables import DEFAULT_TOPICS

# Broker record columns the jobs read.
RECORD_COLUMNS = ("topic", "partition", "offset", "timestamp", "value")
RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def kafka_options(
    brokers: str | Sequence[str],
    topics: Sequence[str] = DEFAULT_TOPICS,
    starting_offsets: str = "latest",
    **extra: str,
) -> dict[str, str]:
    """Options of the Kafka source: all topics subscribed as one stream.

    No consumer group is fixed: each query keeps its own positions in its checkpoint.
    """
    servers = brokers if isinstance(brokers, str) else ",".join(brokers)
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        **extra,
    }


def read_kafka(
    spark: SparkSession,
    brokers: str | Sequence[str],
    topics: Sequence[str] = DEFAULT_TOPICS,
    starting_offsets: str = "latest",
    **extra: str,
) -> DataFrame:
    """Records of the topics as a stream; the record key is not read.

    Needs the ``spark-sql-kafka-0-10`` connector of the running Spark version.
    """
    reader = spark.readStream.format("kafka")
    for k, v in kafka_options(brokers, topics, starting_offsets, **extra).items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_COLUMNS)


def read_record_files(
    spark: SparkSession,
    path: str,
    topics: Sequence[str] | None = DEFAULT_TOPICS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stored broker records (Parquet files in the Kafka layout) replayed as a stream.

    Files are taken oldest first; ``files_per_batch`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    records = reader.parquet(path).select(*RECORD_COLUMNS)
    return records if topics is None else records.where(F.col("topic").isin(list(topics)))


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Stored lines of landed files (Parquet: path, line_no, line, modified) replayed as a stream."""
    lines = spark.readStream.schema("path string, line_no int, line string, modified timestamp").parquet(path)
    return lines.withColumnRenamed("modified", "arrival_ts")


def read_landing(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of newline-delimited files dropped into a folder, as a stream.

    Oldest modification first; a file is read once, and the checkpoint remembers which
    files were read, so a restart reads no file twice. Columns: path, arrival_ts, line.
    """
    reader = spark.readStream.format("text").option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("arrival_ts"),
        F.col("value").alias("line"),
    )
