"""Rankings and top picks within groups (windows, intervals, days).

Order: the metric descending, ties by symbol ascending, a NULL metric and a NULL symbol
last. ``rank_within`` numbers every row of a group with ``row_number`` over a window
partitioned by the group; it runs after the aggregation, on at most one row per symbol
and group. ``top_within`` picks only the first row of each group as an ordinary
aggregation (``min`` of a sort key struct), so it needs no sort and is combined
map-side before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_order(metric: str, symbol: str = "symbol") -> list[Column]:
    return [F.col(metric).desc_nulls_last(), F.col(symbol).asc_nulls_last()]


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    metric: str,
    name: str = "rank",
    symbol: str = "symbol",
    top: int | None = None,
) -> DataFrame:
    """Add ``name`` (bigint, from 1) ranking the rows of each group by ``metric``.

    With ``top`` only ranks up to ``top`` are kept; Spark then limits each group before
    the shuffle (WindowGroupLimit).
    """
    w = Window.partitionBy(*group_cols).orderBy(*rank_order(metric, symbol))
    ranked = df.withColumn(name, F.row_number().over(w))
    if top is not None:
        ranked = ranked.where(F.col(name) <= top)
    return ranked.withColumn(name, F.col(name).cast("bigint"))


def top_within(
    df: DataFrame,
    group_cols: Sequence[str],
    metric: str,
    symbol: str = "symbol",
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per group: the rank-1 row's symbol, metric and ``carry`` columns."""
    key = F.struct(
        F.col(metric).isNull().alias("k0"),
        (-F.col(metric)).alias("k1"),
        F.col(symbol).isNull().alias("k2"),
        F.col(symbol).alias("k3"),
        F.col(metric).alias("m"),
        *[F.col(c).alias(f"c_{c}") for c in carry],
    )
    best = df.groupBy(*group_cols).agg(F.min(key).alias("_best"))
    return best.select(
        *group_cols,
        F.col("_best.k3").alias(symbol),
        F.col("_best.m").alias(metric),
        *[F.col(f"_best.c_{c}").alias(c) for c in carry],
    )
