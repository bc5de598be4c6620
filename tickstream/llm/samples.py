"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def learning_sample(
    docs: DataFrame, labels: DataFrame, stratum: str, rows: int, most_bytes: int, seed: int = 0
) -> DataFrame:
    """``(doc_id, stratum, text)``: texts of each stratum, up to ``rows`` and ``most_bytes``.

    ``labels`` has ``doc_id`` and the stratum. About twice the rows asked for are drawn
    from each stratum by a seeded hash, whatever its size, so every task can read the
    drawn ids. Then texts are taken in that order. Of one over a quarter of the bytes, a
    stretch from its start of about that size is taken, so long texts are learned from too.
    """
    labels = labels.select("doc_id", stratum).where(F.col(stratum).isNotNull())
    sizes = labels.groupBy(stratum).agg(F.count("*").alias("n"))
    place = F.xxhash64("doc_id", F.lit(seed))
    chance = F.lit(2.0 * rows + 100) / F.col("n")
    drawn = labels.join(sizes, stratum).withColumn("place", place)
    drawn = drawn.where((F.shiftrightunsigned("place", 11) / F.lit(float(1 << 53))) < chance)
    most = most_bytes // 4
    # No character has over four bytes, so even an uneven text's stretch fits the whole budget.
    letters = F.floor(F.char_length("text") * F.lit(most) / F.octet_length("text")).cast("int")
    stretch = F.when(F.octet_length("text") > most, F.substring("text", F.lit(1), letters)).otherwise(F.col("text"))
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn.drop("n")), "doc_id")
    texts = texts.withColumn("text", stretch)
    order = Window.partitionBy(stratum).orderBy("place", "doc_id")
    size = F.sum(F.octet_length("text")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    texts = texts.withColumns({"row": F.row_number().over(order), "size": size})
    return texts.where((F.col("row") <= rows) & (F.col("size") <= most_bytes)).select("doc_id", stratum, "text")


def part_of(key: str, parts: int) -> Column:
    """The part from 0 that a record's key falls in, by the CRC-32 of its text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts
