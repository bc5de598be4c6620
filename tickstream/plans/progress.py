"""Saved progress of stream queries: commits, consumer lag and where a restart resumes.

``offsets`` has one row per query, batch and subscribed partition (query_name, topic,
partition, batch_id, start_offset, end_offset, committed_at); rows may repeat. A batch
whose ``committed_at`` is NULL was planned but not committed when the query stopped.
Broker records come in the Kafka layout.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.sources.tables import DEFAULT_TOPICS, RECORD_KEY

PARTITION = ("topic", "partition")


def committed_positions(offsets: DataFrame) -> DataFrame:
    """Per query and partition, the end offset of the last committed batch (or NULL)."""
    return offsets.groupBy("query_name", *PARTITION).agg(
        F.max(F.when(F.col("committed_at").isNotNull(), F.col("end_offset"))).alias("committed_offset")
    )


def query_progress(offsets: DataFrame) -> DataFrame:
    """Per query: committed batches, the last one and its time, and the batch left open."""
    batches = offsets.groupBy("query_name", "batch_id").agg(
        F.max(F.col("committed_at").isNotNull()).alias("done"),
        F.max("committed_at").alias("committed_at"),
    )
    done = F.col("done")
    return batches.groupBy("query_name").agg(
        F.count(F.when(done, F.lit(1))).alias("committed_batches"),
        F.max(F.when(done, F.col("batch_id"))).alias("last_committed_batch"),
        F.max(F.when(done, F.col("committed_at"))).alias("last_committed_at"),
        F.max(F.when(~done, F.col("batch_id"))).alias("pending_batch"),
    )


def _partitions(records: DataFrame, topics) -> DataFrame:
    return records.where(F.col("topic").isin(list(topics)))


def resume_reads(
    records: DataFrame,
    offsets: DataFrame,
    query_name: str = "sma",
    topics=DEFAULT_TOPICS,
) -> DataFrame:
    """The records a restarted query reads: each partition from its last committed end.

    The batch that was planned but never committed is read again; a partition without
    a committed batch is read from its first record. Columns: topic, partition, offset,
    arrival_ts.
    """
    positions = committed_positions(offsets.where(F.col("query_name") == query_name)).drop("query_name")
    recs = _partitions(records, topics).select(*RECORD_KEY, F.col("timestamp").alias("arrival_ts"))
    joined = recs.join(positions, list(PARTITION), "left")
    reads = joined.where(
        F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    )
    return reads.select(*RECORD_KEY, "arrival_ts").dropDuplicates(list(RECORD_KEY))


def consumer_lag(records: DataFrame, offsets: DataFrame, topics=DEFAULT_TOPICS) -> DataFrame:
    """Per query and partition: committed position, end of the log and records not read.

    The rows are every query of ``offsets`` for every partition of the topics found in
    ``records``: the product of two small dimension tables (queries and partitions),
    which is exactly the report's row set. Lag counts distinct records at or after the
    committed position, all of them when nothing was committed.

    The committed positions cut each partition's log into bands. Records are counted once
    per band, and a query's lag is the sum of the bands from its position on.
    """
    committed = committed_positions(offsets)
    cuts = committed.groupBy(*PARTITION).agg(F.collect_set("committed_offset").alias("cuts"))
    recs = _partitions(records, topics).select(*RECORD_KEY).dropDuplicates(list(RECORD_KEY))
    band = F.array_max(F.filter("cuts", lambda c: c <= F.col("offset")))
    logs = (
        recs.join(cuts, list(PARTITION), "left")
        .groupBy(*PARTITION, band.alias("from"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("last"))
        .groupBy(*PARTITION)
        .agg((F.max("last") + 1).alias("log_end_offset"), F.collect_list(F.struct("from", "n")).alias("bands"))
    )
    position = F.col("committed_offset")
    unread = F.filter("bands", lambda b: position.isNull() | (b["from"] >= position))
    grid = offsets.select("query_name").distinct().crossJoin(logs)
    return grid.join(committed, ["query_name", *PARTITION], "left").select(
        "query_name",
        *PARTITION,
        "committed_offset",
        "log_end_offset",
        F.aggregate(unread, F.lit(0).cast("bigint"), lambda total, b: total + b["n"]).alias("lag"),
    )


def kafka_starting_offsets(offsets: DataFrame, query_name: str, topics=DEFAULT_TOPICS) -> str:
    """Kafka ``startingOffsets`` JSON resuming ``query_name`` from its last committed batch.

    For moving a query's saved positions into a new stream query: every partition with
    a committed batch starts at that batch's end; others are left to the query's
    default. Only the per-partition positions reach the driver (one row per topic
    partition, a configuration-sized set).
    """
    positions = committed_positions(
        offsets.where((F.col("query_name") == query_name) & F.col("topic").isin(list(topics)))
    ).where(F.col("committed_offset").isNotNull())
    plan: dict[str, dict[str, int]] = {}
    for r in positions.select("topic", "partition", "committed_offset").collect():
        plan.setdefault(r.topic, {})[str(r.partition)] = int(r.committed_offset)
    return json.dumps(plan, sort_keys=True)
