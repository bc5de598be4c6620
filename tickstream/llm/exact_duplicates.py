"""Exact copies of whole texts, with frequent texts taken out before the shuffle.

A text that stands in very many rows would bring all of them to one task. So a
Misra-Gries sketch, which is a few thousand counters a task, first finds the digests that
may be frequent. These are then counted exactly, and their winners go to every task, where
the copies are settled without a shuffle. All other digests are rare, and are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.session import run_dir

# Digests settled without a shuffle at most, so the table that goes to every task is small.
# Any other text stands in fewer than one row in so many.
FREQUENT = 10_000
COUNTERS = 50_000


def _settled(rows: Column, size: Column) -> list[Column]:
    return [rows.alias("__stays"), size.alias("__size")]


def _judged(docs: DataFrame, columns: list[str], key: str, text: str) -> DataFrame:
    """``columns`` of every row with its digest, the winner of its group and the group's size.

    Rows are numbered in a written table, so that one of several rows with the same key wins.
    """
    path = run_dir(docs.sparkSession, "digests")
    docs.select(
        *columns,
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("__digest"),
        F.struct(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row")).alias("__row"),
    ).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)

    sketch = F.expr(f"approx_top_k(xxhash64(__digest), {FREQUENT}, {COUNTERS})")
    suspects = rows.agg(sketch.alias("top")).select(F.inline("top")).select(F.col("item").alias("__hash"))
    counted = rows.select("__digest", "__row", F.xxhash64("__digest").alias("__hash"))
    winners = (
        counted.join(F.broadcast(suspects), "__hash", "left_semi")
        .groupBy("__digest")
        .agg(*_settled(F.max("__row"), F.count("*")))
        .where("__size > 1")
    )
    marked = rows.join(F.broadcast(winners), "__digest", "left")
    group = Window.partitionBy("__digest")
    rare = marked.where("__size is null").drop("__stays", "__size")
    rare = rare.select("*", *_settled(F.max("__row").over(group), F.count("*").over(group)))
    return marked.where("__size is not null").select(rare.columns).union(rare)


def duplicate_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row, the row that stays of those with the same text.

    Columns: the key, ``keep_id`` (the key of the row that stays), ``group_size``, ``kept``
    and ``text_sha256``. The row with the largest key stays; a null key is the smallest, and
    of rows with the same key any one stays. Null texts are empty, and empty texts are equal.
    """
    return _judged(docs, [], key, text).select(
        F.col("__row.key").alias(key),
        F.col("__stays.key").alias("keep_id"),
        F.col("__size").alias("group_size"),
        (F.col("__row") == F.col("__stays")).alias("kept"),
        F.lower(F.hex("__digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each text: the one that ``duplicate_report`` keeps."""
    return _judged(docs, docs.columns, key, text).where("__row = __stays").select(docs.columns)
