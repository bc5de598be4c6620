"""Tick normalization and OHLCV totals, over the whole history or per time window.

A tick row with ``count`` c holds the sums of c bars, so the bar count of a group is
``sum(count)`` (a NULL count is one bar) and a mean is a price sum over that count.
Missing prices and volume count as 0.0 and still count toward the mean. High and low
are summed like the other prices: these are running sums for means, not a candlestick
rollup. Volume is summed as its absolute value, since its sign carries no meaning.

All groupings are plain ``groupBy`` aggregations, so Spark runs a partial aggregation
before the shuffle and a final one after it; a hot symbol is collapsed map-side.
Windows come from ``F.window`` (epoch-aligned, half-open ``[start, end)``), which also
works on streaming DataFrames with a watermark.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.operators.sums import exact_sum

PRICE_COLUMNS = ("total", "open", "high", "low", "close")
SUM_COLUMNS = ("sum_total", "sum_open", "sum_high", "sum_low", "sum_close", "sum_volume")

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def duration_seconds(duration: str | int) -> int:
    """Seconds of a duration given as whole minutes or as text such as '10 minutes'."""
    if isinstance(duration, int):
        return duration * 60
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day)s?\s*", duration.lower())
    if not m:
        raise ValueError(f"unsupported duration: {duration!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def duration_text(duration: str | int) -> str:
    return f"{duration_seconds(duration)} seconds"


def bar_count(count: Column | None = None) -> Column:
    """Bars held by a row: its count, one when NULL."""
    return F.coalesce(F.col("count") if count is None else count, F.lit(1))


def abs_volume(volume: Column | None = None) -> Column:
    """Absolute volume, 0.0 when NULL."""
    return F.abs(F.coalesce(F.col("volume") if volume is None else volume, F.lit(0.0)))


def normalize_ticks(ticks: DataFrame) -> DataFrame:
    """Fill message defaults: count 1, prices 0.0, volume absolute (NULL as 0.0).

    Other columns (symbol, ts, arrival_ts...) are kept unchanged; symbol text is not
    trimmed or case-folded. Applying it twice changes nothing.
    """
    return ticks.withColumns(
        {
            "count": bar_count().cast("int"),
            **{c: F.coalesce(F.col(c), F.lit(0.0)) for c in PRICE_COLUMNS},
            "volume": abs_volume(),
        }
    )


def total_aggregates() -> list[Column]:
    """n and the six sums of a group of ticks."""
    return [
        F.sum(bar_count()).cast("bigint").alias("n"),
        *[exact_sum(F.coalesce(F.col(c), F.lit(0.0))).alias(f"sum_{c}") for c in PRICE_COLUMNS],
        exact_sum(abs_volume()).alias("sum_volume"),
    ]


def tick_totals(ticks: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """n and sums per key over all rows; NULL keys form their own group."""
    return ticks.groupBy(*keys).agg(*total_aggregates())


def window_column(
    time_col: str, window: str | int, slide: str | int | None = None
) -> tuple[Column, Column | None]:
    """(window struct, filter on the added ``window`` column) for windows of ``window`` every ``slide``.

    With slide <= window a time lies in ceil(window / slide) windows and ``F.window``
    does it all. With slide > window, windows ``[k*slide, k*slide + window)`` leave
    gaps: the row is placed in the tumbling ``slide`` window that starts where its only
    candidate starts, kept only when it falls before that window's end.
    """
    w = duration_seconds(window)
    s = duration_seconds(slide if slide is not None else window)
    if s <= w:
        return F.window(time_col, f"{w} seconds", f"{s} seconds"), None
    tumble = F.window(time_col, f"{s} seconds")
    keep = F.unix_micros(F.col(time_col)) - F.unix_micros(F.col("window.start")) < F.lit(w * 1_000_000)
    return tumble, keep


def windowed(
    df: DataFrame,
    window: str | int,
    slide: str | int | None = None,
    time_col: str = "ts",
) -> DataFrame:
    """Rows placed into their windows: adds a ``window`` struct column, one row per window.

    Rows with a NULL time belong to no window and are dropped.
    """
    wcol, keep = window_column(time_col, window, slide)
    placed = df.where(F.col(time_col).isNotNull()).withColumn("window", wcol)
    if keep is not None:
        placed = placed.where(keep)
    return placed


def flatten_window(df: DataFrame, window: str | int, slide: str | int | None) -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end`` columns."""
    w = duration_seconds(window)
    s = duration_seconds(slide if slide is not None else window)
    end = F.col("window.end")
    if s > w:
        end = F.col("window.start") + F.make_interval(secs=F.lit(w))
    cols = [c for c in df.columns if c != "window"]
    return df.select(
        F.col("window.start").alias("window_start"), end.alias("window_end"), *cols
    )


def windowed_totals(
    ticks: DataFrame,
    window: str | int = "10 minutes",
    slide: str | int | None = "5 minutes",
    time_col: str = "ts",
    keys: tuple[str, ...] = ("symbol",),
) -> DataFrame:
    """n and sums per window and key; a window with no rows for a key has no row.

    ``slide=None`` gives tumbling windows. Columns: window_start, window_end, keys,
    n, sum_total, sum_open, sum_high, sum_low, sum_close, sum_volume.
    """
    return placed_totals(windowed(ticks, window, slide, time_col), window, slide, keys)


def placed_totals(
    placed: DataFrame,
    window: str | int,
    slide: str | int | None,
    keys: tuple[str, ...] = ("symbol",),
) -> DataFrame:
    """Totals of rows already placed into windows (a ``window`` struct column)."""
    totals = placed.groupBy("window", *keys).agg(*total_aggregates())
    return flatten_window(totals, window, slide)


def sliding_totals(
    ticks: DataFrame,
    window: str | int = "10 minutes",
    slide: str | int = "5 minutes",
    time_col: str = "ts",
) -> DataFrame:
    """Totals per symbol over sliding windows (event time by default)."""
    return windowed_totals(ticks, window, slide, time_col)


def tumbling_totals(
    ticks: DataFrame, interval: str | int = "5 minutes", time_col: str = "ts"
) -> DataFrame:
    """Totals per symbol within each interval; nothing carries over between intervals."""
    return windowed_totals(ticks, interval, None, time_col)
