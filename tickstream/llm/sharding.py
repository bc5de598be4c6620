"""Shards for a corpus by weighted rendezvous hashing of stable record keys.

Every shard draws a score for a record from the record's key and the shard's number, and
the best score wins. Scores of existing shards do not change when a shard is added, so a
new shard only takes records into itself and nothing moves between the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BUCKETS = 4096


def record_key(key: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit hash of a record's key; of its text where the key is null."""
    return F.xxhash64(F.coalesce(F.col(key).cast("string"), F.concat(F.lit("text:"), F.col(text)), F.lit("")))


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard, counted from 0, that wins the record with this key hash.

    A shard's share of the records follows its weight; one of weight 0 takes none.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            draws.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard")))
    if not draws:
        raise ValueError("at least one shard needs a weight above 0")
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(docs: DataFrame, weights: list[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``shard`` and ``grown_shard``: its shard if one more were added.

    The new shard has the mean weight of the others. Records that share a key share a
    shard; a record without one is placed by its text. Existing columns of these names
    are replaced. No rows are shuffled.
    """
    hashed = record_key(key, text)
    grown = [*weights, sum(weights) / len(weights)]
    return docs.withColumns(
        {"shard": rendezvous_shard(hashed, weights), "grown_shard": rendezvous_shard(hashed, grown)}
    )


def number_slots(sharded: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``sharded`` with ``slot``: each record's place in its shard, from 0 without gaps.

    Records are dealt to buckets by key, buckets are counted, and records are numbered
    inside their bucket only, so no task sees a whole shard. The counts, one row per shard
    and bucket, are the only table every task reads.
    """
    bucket = "__bucket"
    rows = sharded.withColumn(bucket, F.pmod(F.xxhash64(record_key(key, text), F.lit("slot")), F.lit(SLOT_BUCKETS)))
    before = Window.partitionBy("shard").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("shard", bucket)
        .count()
        .select("shard", bucket, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    )
    place = Window.partitionBy("shard", bucket).orderBy(key, F.xxhash64(text))
    return (
        rows.withColumn("__place", F.row_number().over(place))
        .join(F.broadcast(offsets), ["shard", bucket])
        .withColumn("slot", F.col("__before") + F.col("__place") - 1)
        .drop(bucket, "__before", "__place")
    )


def shard_report(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Where every document goes: its shard of ``shards`` equal ones, its slot, its size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = assign_shards(docs.select("doc_id", "text"), [1.0] * shards).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col("doc_id").isNull(), F.col("text")).alias("text"),
        F.lit("key").alias("law"),
        "shard",
        "grown_shard",
    )
    return number_slots(placed).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
