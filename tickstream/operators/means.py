"""Means of windowed totals, profit and volume metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_of(sum_col: str, n_col: str = "n") -> Column:
    """A price sum over the bar count; NULL when the count is 0."""
    return F.when(F.col(n_col) != 0, F.col(sum_col) / F.col(n_col))


def ohlc_means(totals: DataFrame) -> DataFrame:
    """Mean open, high, low and close of each group of totals.

    A row of count c weighs c. High and low are means of highs and lows, not extremes.
    Drops the sums; keeps every other column.
    """
    sums = [c for c in totals.columns if c.startswith("sum_")]
    return totals.withColumns(
        {
            "avg_open": mean_of("sum_open"),
            "avg_high": mean_of("sum_high"),
            "avg_low": mean_of("sum_low"),
            "avg_close": mean_of("sum_close"),
        }
    ).drop(*sums)


def with_profit(means: DataFrame) -> DataFrame:
    """profit = mean close - mean open, in price units; negative allowed, NULL if n is 0."""
    return means.withColumn("profit", F.col("avg_close") - F.col("avg_open"))
