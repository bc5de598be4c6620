"""Analytics over tick history: moving averages, profit and volume rankings, boards.

Every function takes a DataFrame of ticks (symbol, ts, count, total, open, high, low,
close, volume and optionally arrival_ts) and returns a DataFrame; the same functions run
on a stored history or, where noted, on a streaming DataFrame. ``time_col`` chooses
event time (``ts``, the default) or arrival time (``arrival_ts``).

Symbols group exactly as written (case, spaces, Unicode form); a NULL symbol is its
own group. Ranks order the metric descending, ties by symbol ascending, NULL metric and
NULL symbol last.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.lines import format_line
from tickstream.functions.timefmt import utc_day
from tickstream.operators.means import mean_of, ohlc_means, with_profit
from tickstream.operators.ranking import rank_order, rank_within, top_within
from tickstream.operators.sums import exact_sum
from tickstream.operators.totals import (
    abs_volume,
    bar_count,
    duration_seconds,
    flatten_window,
    windowed,
    windowed_totals,
)

WINDOW = ("window_start", "window_end")


# --------------------------------------------------------------------------- means


def window_means(
    ticks: DataFrame,
    window: str | int = "10 minutes",
    slide: str | int | None = "5 minutes",
    time_col: str = "ts",
) -> DataFrame:
    """n and mean open, high, low and close per window and symbol."""
    return ohlc_means(windowed_totals(ticks, window, slide, time_col))


def sma(
    ticks: DataFrame,
    window: str | int = "10 minutes",
    slide: str | int = "5 minutes",
    time_col: str = "ts",
) -> DataFrame:
    """Simple moving average: mean close per symbol and sliding window.

    Unweighted in time and taken over the window's time span, not over the last N rows.
    Columns: window_start, window_end, symbol, n, sma_close. Works on streams too.
    """
    totals = windowed_totals(ticks, window, slide, time_col)
    return totals.select(*WINDOW, "symbol", "n", mean_of("sum_close").alias("sma_close"))


def profit_means(
    ticks: DataFrame,
    window: str | int = "10 minutes",
    slide: str | int = "5 minutes",
    time_col: str = "ts",
) -> DataFrame:
    """n and profit (mean close - mean open) per symbol and window, unranked."""
    totals = windowed_totals(ticks, window, slide, time_col)
    return with_profit(ohlc_means(totals)).select(*WINDOW, "symbol", "n", "profit")


def profit_ranking(
    ticks: DataFrame,
    window: str | int = "10 minutes",
    slide: str | int = "5 minutes",
    time_col: str = "ts",
    top: int | None = None,
) -> DataFrame:
    """All symbols of each window ranked by profit, losses included.

    Columns: window_start, window_end, symbol, n, profit, rank. ``top`` keeps ranks up
    to that number.
    """
    return rank_within(profit_means(ticks, window, slide, time_col), ["window_start"], "profit", top=top)


def interval_volumes(
    ticks: DataFrame, interval: str | int = "5 minutes", time_col: str = "ts"
) -> DataFrame:
    """Traded volume (sum of absolute volume; count does not weight it) per interval.

    Needs only symbol, the time column and volume.
    """
    placed = windowed(ticks, interval, None, time_col)
    sums = placed.groupBy("window", "symbol").agg(exact_sum(abs_volume()).alias("total_volume"))
    return flatten_window(sums, interval, None)


def volume_ranking(
    ticks: DataFrame,
    interval: str | int = "5 minutes",
    time_col: str = "ts",
    top: int | None = None,
) -> DataFrame:
    """Symbols of each interval ranked by traded volume.

    Columns: window_start, window_end, symbol, total_volume, rank.
    """
    return rank_within(interval_volumes(ticks, interval, time_col), ["window_start"], "total_volume", top=top)


def top_profit(
    ticks: DataFrame,
    window: str | int = "10 minutes",
    slide: str | int = "5 minutes",
    time_col: str = "ts",
) -> DataFrame:
    """The most profitable symbol of each window: window_start, window_end, symbol, profit.

    A window whose profits are all NULL still has a row.
    """
    means = profit_means(ticks, window, slide, time_col)
    return top_within(means, list(WINDOW), "profit")


def top_volume(
    ticks: DataFrame, interval: str | int = "5 minutes", time_col: str = "ts"
) -> DataFrame:
    """The most traded symbol of each interval: window_start, window_end, symbol, total_volume."""
    return top_within(interval_volumes(ticks, interval, time_col), list(WINDOW), "total_volume")


def gapped_sma(
    ticks: DataFrame,
    window: str | int = "5 minutes",
    slide: str | int = "10 minutes",
    time_col: str = "ts",
) -> DataFrame:
    """Moving average where windows may leave gaps (slide > window).

    A tick in a gap belongs to no window. Columns: window_start, window_end, symbol, n,
    sma_close.
    """
    return sma(ticks, window, slide, time_col)


# ------------------------------------------------------- several horizons at once


def _bucket_seconds(horizons: Sequence[tuple[int, int]]) -> int:
    return reduce(gcd, [x for h in horizons for x in h])


def horizon_totals(
    ticks: DataFrame, horizons: Sequence[tuple[str | int, str | int]], time_col: str = "ts"
) -> DataFrame:
    """n and close sums per (window, slide) horizon, window and symbol, from one pass.

    Ticks are first summed into tumbling buckets whose width divides every window and
    slide; each bucket, not each tick, is then copied into the windows of every horizon
    that contain it. The wide horizons therefore cost a copy per bucket (at most one
    row per symbol and bucket) instead of a copy per tick.

    Columns: window_seconds, window_start, window_end, symbol, n, sum_close.
    """
    hs = [(duration_seconds(w), duration_seconds(s)) for w, s in horizons]
    b = _bucket_seconds(hs)
    buckets = (
        ticks.where(F.col(time_col).isNotNull())
        .groupBy(F.window(time_col, f"{b} seconds").start.alias("bucket"), "symbol")
        .agg(
            F.sum(bar_count()).cast("bigint").alias("n"),
            exact_sum(F.coalesce(F.col("close"), F.lit(0.0))).alias("sum_close"),
        )
    )
    t = F.unix_seconds(F.col("bucket"))
    candidates = []
    for w, s in hs:
        first = F.floor(t / s) * s
        for i in range(-(-w // s)):
            start = first - i * s
            candidates.append(
                F.when(t < start + w, F.struct(F.lit(w).alias("w"), start.alias("s")))
            )
    placed = buckets.select(
        "symbol",
        "n",
        "sum_close",
        F.explode(F.filter(F.array(*candidates), lambda x: x.isNotNull())).alias("h"),
    )
    totals = placed.groupBy(F.col("h.w").alias("window_seconds"), F.col("h.s").alias("_s"), "symbol").agg(
        F.sum("n").alias("n"), exact_sum("sum_close").alias("sum_close")
    )
    return totals.select(
        "window_seconds",
        F.timestamp_seconds("_s").alias("window_start"),
        F.timestamp_seconds(F.col("_s") + F.col("window_seconds")).alias("window_end"),
        "symbol",
        "n",
        "sum_close",
    )


# Horizons of the multi-horizon average: (window, slide) in minutes.
DEFAULT_HORIZONS = ((10, 5), (60, 30), (360, 180))


def multi_horizon_sma(
    ticks: DataFrame,
    horizons: Sequence[tuple[int, int]] = DEFAULT_HORIZONS,
    time_col: str = "ts",
) -> DataFrame:
    """Moving averages of close at several (window, slide) horizons given in minutes.

    Columns: window_minutes, window_start, window_end, symbol, n, sma_close. The rows
    of one horizon equal ``sma`` with that window and slide.
    """
    totals = horizon_totals(ticks, list(horizons), time_col)
    return totals.select(
        (F.col("window_seconds") / 60).cast("int").alias("window_minutes"),
        *WINDOW,
        "symbol",
        "n",
        mean_of("sum_close").alias("sma_close"),
    )


def sma_crossover(
    ticks: DataFrame,
    short: int = 10,
    long: int = 60,
    slide: int = 5,
    time_col: str = "ts",
) -> DataFrame:
    """Window ends where the short moving average crosses the long one.

    For each symbol and window end E on the slide grid, d = short_sma - long_sma over
    [E - short, E) and [E - long, E) (minutes). A row where d at E - slide <= 0 < d at E
    ('up') or d at E - slide >= 0 > d at E ('down'). Columns: symbol, window_end,
    direction, short_sma, long_sma.
    """
    totals = horizon_totals(ticks, [(short, slide), (long, slide)], time_col)
    is_short = F.col("window_seconds") == short * 60
    is_long = F.col("window_seconds") == long * 60
    both = totals.groupBy("symbol", "window_end").agg(
        F.sum(F.when(is_short, F.col("n"))).alias("n_s"),
        exact_sum(F.when(is_short, F.col("sum_close"))).alias("c_s"),
        F.sum(F.when(is_long, F.col("n"))).alias("n_l"),
        exact_sum(F.when(is_long, F.col("sum_close"))).alias("c_l"),
    )
    means = both.select(
        "symbol",
        "window_end",
        mean_of("c_s", "n_s").alias("short_sma"),
        mean_of("c_l", "n_l").alias("long_sma"),
    ).where(F.col("short_sma").isNotNull() & F.col("long_sma").isNotNull())
    by_symbol = Window.partitionBy("symbol").orderBy("window_end")
    d = F.col("short_sma") - F.col("long_sma")
    steps = means.select(
        "*",
        d.alias("d"),
        F.lag(d).over(by_symbol).alias("prev_d"),
        F.lag("window_end").over(by_symbol).alias("prev_end"),
    ).where(F.unix_seconds("window_end") - F.unix_seconds("prev_end") == slide * 60)
    direction = (
        F.when((F.col("prev_d") <= 0) & (F.col("d") > 0), F.lit("up"))
        .when((F.col("prev_d") >= 0) & (F.col("d") < 0), F.lit("down"))
    )
    return steps.select(
        "symbol", "window_end", direction.alias("direction"), "short_sma", "long_sma"
    ).where(F.col("direction").isNotNull())


# ------------------------------------------------------------------ boards, reports


def profit_volume_board(
    ticks: DataFrame,
    window: str | int = "10 minutes",
    slide: str | int = "5 minutes",
    interval: str | int = "5 minutes",
    time_col: str = "ts",
) -> DataFrame:
    """Per window end and symbol: profit and its rank beside traded volume and its rank.

    Profit comes from the sliding window ending at E, volume from the interval ending at
    E; the side a symbol is missing from is NULL. The two rankings are stacked and
    grouped by (window_end, symbol), which matches NULL symbols without a join.
    """
    p = profit_ranking(ticks, window, slide, time_col).select(
        "window_end", "symbol", "profit", F.col("rank").alias("profit_rank")
    )
    v = volume_ranking(ticks, interval, time_col).select(
        "window_end", "symbol", "total_volume", F.col("rank").alias("volume_rank")
    )
    stacked = p.unionByName(v, allowMissingColumns=True)
    return stacked.groupBy("window_end", "symbol").agg(
        F.max("profit").alias("profit"),
        F.max("profit_rank").alias("profit_rank"),
        F.max("total_volume").alias("total_volume"),
        F.max("volume_rank").alias("volume_rank"),
    )


def top_pick_counts(
    ticks: DataFrame,
    window: str | int = "10 minutes",
    slide: str | int = "5 minutes",
    interval: str | int = "5 minutes",
    time_col: str = "ts",
) -> DataFrame:
    """How many windows each symbol led by profit and how many intervals by volume."""
    p = top_profit(ticks, window, slide, time_col).select(
        "symbol", F.lit(1).alias("p"), F.lit(0).alias("v")
    )
    v = top_volume(ticks, interval, time_col).select(
        "symbol", F.lit(0).alias("p"), F.lit(1).alias("v")
    )
    return p.unionByName(v).groupBy("symbol").agg(
        F.sum("p").cast("bigint").alias("profit_tops"),
        F.sum("v").cast("bigint").alias("volume_tops"),
    )


def rank_movement(
    ticks: DataFrame,
    window: str | int = "10 minutes",
    slide: str | int = "5 minutes",
    time_col: str = "ts",
) -> DataFrame:
    """Each symbol's profit rank beside its rank in the window one slide earlier.

    change = prev_rank - rank, positive when the symbol moved up. Only symbols ranked in
    both windows have a row. One symbol's rows are at most one per window.
    """
    step = duration_seconds(slide)
    ranked = profit_ranking(ticks, window, slide, time_col)
    by_symbol = Window.partitionBy("symbol").orderBy("window_start")
    moved = ranked.select(
        *WINDOW,
        "symbol",
        "rank",
        F.lag("rank").over(by_symbol).alias("prev_rank"),
        F.lag("window_start").over(by_symbol).alias("prev_start"),
    ).where(F.unix_seconds("window_start") - F.unix_seconds("prev_start") == step)
    return moved.select(
        *WINDOW,
        "symbol",
        "prev_rank",
        "rank",
        (F.col("prev_rank") - F.col("rank")).alias("change"),
    )


def window_market_summary(
    ticks: DataFrame,
    window: str | int = "10 minutes",
    slide: str | int = "5 minutes",
    time_col: str = "ts",
) -> DataFrame:
    """Per window: symbols traded (NULL counted once), bars, total volume, top profit pick.

    One aggregation by (window, symbol) feeds one by window; the top pick is the
    minimum of the ranking key, so no sort is needed.
    """
    totals = windowed_totals(ticks, window, slide, time_col)
    per_symbol = totals.withColumn("profit", mean_of("sum_close") - mean_of("sum_open"))
    key = F.struct(
        F.col("profit").isNull(),
        -F.col("profit"),
        F.col("symbol").isNull(),
        F.col("symbol").alias("symbol"),
    )
    return per_symbol.groupBy(*WINDOW).agg(
        F.count(F.lit(1)).alias("symbols"),
        F.sum("n").cast("bigint").alias("n"),
        exact_sum("sum_volume").alias("total_volume"),
        F.min(key).symbol.alias("top_symbol"),
    )


def volume_share(
    ticks: DataFrame, interval: str | int = "5 minutes", time_col: str = "ts"
) -> DataFrame:
    """Each symbol's share of all traded volume in its interval; NULL when that is 0."""
    vols = interval_volumes(ticks, interval, time_col)
    total = exact_sum("total_volume", over=Window.partitionBy("window_start"))
    return vols.select(
        *WINDOW,
        "symbol",
        "total_volume",
        F.when(total != 0, F.col("total_volume") / total).alias("share"),
    )


def daily_leaders(ticks: DataFrame, top: int = 5, time_col: str = "ts") -> DataFrame:
    """Per UTC day the ``top`` most profitable and most traded symbols.

    Columns: day, metric ('profit' or 'volume'), rank, symbol, value.
    """
    daily = (
        ticks.where(F.col(time_col).isNotNull())
        .groupBy(utc_day(F.col(time_col)).alias("day"), "symbol")
        .agg(
            F.sum(bar_count()).alias("n"),
            exact_sum(F.coalesce(F.col("open"), F.lit(0.0))).alias("sum_open"),
            exact_sum(F.coalesce(F.col("close"), F.lit(0.0))).alias("sum_close"),
            exact_sum(abs_volume()).alias("volume"),
        )
        .select(
            "day",
            "symbol",
            (mean_of("sum_close") - mean_of("sum_open")).alias("profit"),
            "volume",
        )
    )
    metrics = [F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("profit", "volume")]
    rows = daily.select("day", "symbol", F.inline(F.array(*metrics)))
    return rank_within(rows, ["day", "metric"], "value", top=top).select("day", "metric", "rank", "symbol", "value")


def volume_leaders(ticks: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most traded symbols over all rows, with exact totals.

    Totals are one aggregation by symbol (combined map-side, so a hot symbol costs one
    row per task) and the top rows are kept per partition before the final merge.
    Columns: rank, symbol, total_volume.
    """
    totals = ticks.groupBy("symbol").agg(exact_sum(abs_volume()).alias("total_volume"))
    leaders = totals.orderBy(*rank_order("total_volume")).limit(top)
    ranked = leaders.withColumn(
        "rank", F.row_number().over(Window.orderBy(*rank_order("total_volume"))).cast("bigint")
    )
    return ranked.select("rank", "symbol", "total_volume")


def result_lines(ranked: DataFrame, metric: str) -> DataFrame:
    """A ranking rendered as text lines '(SYMBOL,VALUE)': window_end, rank, line."""
    return ranked.select("window_end", "rank", format_line(F.col("symbol"), F.col(metric)).alias("line"))
