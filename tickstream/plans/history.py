"""Reports on the bar history of single symbols: candles, silences, and how picks turned out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators.means import with_profit
from tickstream.operators.ranking import top_within
from tickstream.operators.sums import exact_sum
from tickstream.operators.totals import abs_volume, bar_count, duration_seconds, flatten_window, windowed
from tickstream.plans import analytics


def candles(ticks: DataFrame, interval: str | int = "1 hour") -> DataFrame:
    """First open, highest high, lowest low, last close and traded volume per interval and symbol.

    A row that sums several bars counts with their mean prices; one of no bars is left out. Null
    prices are skipped. Rows are in order of ts, then arrival (null first), then price, so
    repeated rows change the volume only. One aggregation, combined before its shuffle.
    """
    bars = windowed(ticks.where(bar_count() >= 1), interval)
    price = lambda name: F.col(name) / bar_count()
    at = lambda name: F.when(F.col(name).isNotNull(), F.struct("ts", "arrival_ts", price(name).alias("price")))
    rows = bars.groupBy("window", "symbol").agg(
        F.min(at("open"))["price"].alias("open"),
        F.max(price("high")).alias("high"),
        F.min(price("low")).alias("low"),
        F.max(at("close"))["price"].alias("close"),
        exact_sum(abs_volume()).alias("volume"),
    )
    return flatten_window(rows, interval, None)


def silences(ticks: DataFrame, window: str | int = 10, slide: str | int = 5) -> DataFrame:
    """Gaps in a symbol's ticks that hold whole windows, which then have no row for it.

    Columns: symbol, last_seen, next_seen, missed_windows. The times between two ticks and the
    windows between them are counted by arithmetic, not generated. Ticks are first reduced to one
    row per symbol and ``slide``: a gap with a whole window never lies inside one.
    """
    size, step = (duration_seconds(d) * 1_000_000 for d in (window, slide))
    if size < step:
        raise ValueError("the window must not be shorter than its slide")
    slot = F.floor(F.unix_micros("ts") / step)
    slots = ticks.where("ts is not null").groupBy("symbol", slot.alias("slot")).agg(F.min("ts").alias("first"), F.max("ts").alias("last_seen"))
    gaps = slots.withColumn("next_seen", F.lead("first").over(Window.partitionBy("symbol").orderBy("slot")))
    # Windows start at multiples of the slide: the last that ends by next_seen, less those begun by last_seen.
    missed = F.floor((F.unix_micros("next_seen") - size) / step) - F.col("slot")
    return gaps.select("symbol", "last_seen", "next_seen", missed.alias("missed_windows")).where("missed_windows > 0")


def pick_backtest(ticks: DataFrame) -> DataFrame:
    """What each top pick did in the window after it, beside the market.

    Columns: method (``profit`` or ``volume``), window_end, symbol, next_ratio, market_ratio. A
    pick is bought at its window's end. Its ratio is mean close by mean open in the ten minutes
    that follow, and the market's is the average ratio of all symbols; NULL where there is none.
    """
    means = analytics.window_means(ticks)
    ratio = F.when(F.col("avg_open") != 0, F.col("avg_close") / F.col("avg_open"))
    after = means.select(F.col("window_start").alias("window_end"), F.col("symbol").alias("own"), ratio.alias("next_ratio"))
    after = after.where("next_ratio is not null")
    market = after.groupBy("window_end").agg((exact_sum("next_ratio") / F.count("*")).alias("market_ratio"))
    best = {
        "profit": top_within(with_profit(means), ["window_end"], "profit"),
        "volume": analytics.top_volume(ticks),
    }
    picks = [rows.select(F.lit(method).alias("method"), "window_end", "symbol") for method, rows in best.items()]
    bought = picks[0].union(picks[1]).alias("p")
    same = (F.col("p.window_end") == F.col("a.window_end")) & F.col("symbol").eqNullSafe(F.col("own"))
    outcome = bought.join(after.alias("a"), same, "left").select("method", "p.window_end", "symbol", "next_ratio")
    return outcome.join(market, "window_end", "left").select("method", "window_end", "symbol", "next_ratio", "market_ratio")
