"""The three programs (moving average, profit ranking, volume ranking) over decoded input.

Each program takes decoded records or lines (see ``tickstream.plans.intake``) and
keeps only the accepted ones. On arrival time (the record timestamp, or a landed
file's modification time) nothing is ever late, so the final output of the streaming
job equals one aggregation over all its input; these functions are that plan, and
``tickstream.streaming.jobs`` runs the same plan incrementally.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators.means import mean_of
from tickstream.operators.sums import exact_sum
from tickstream.operators.totals import bar_count, duration_seconds, windowed
from tickstream.plans import analytics
from tickstream.plans.intake import accepted, decoded_records
from tickstream.plans.snapshots import PROGRAM_METRICS, write_snapshots
from tickstream.session import materialize
from tickstream.sources.tables import DEFAULT_TOPICS

WINDOW = ("window_start", "window_end")
PROGRAMS = ("sma", "profit", "volume")
# Schema of ``run_program``: one value column for every program.
PROGRAM_SCHEMA = (
    "window_start timestamp, window_end timestamp, symbol string, value double, rank bigint"
)


def sma_job(
    decoded: DataFrame, window: str | int = 10, slide: str | int = 5, time_col: str = "arrival_ts"
) -> DataFrame:
    """Mean close per symbol and sliding window of arrival time.

    Columns: window_start, window_end, symbol, n, sma_close.
    """
    return analytics.sma(accepted(decoded), window, slide, time_col)


def profit_job(
    decoded: DataFrame, window: str | int = 10, slide: str | int = 5, time_col: str = "arrival_ts"
) -> DataFrame:
    """Symbols ranked by profit per sliding window of arrival time.

    Columns: window_start, window_end, symbol, n, profit, rank.
    """
    return analytics.profit_ranking(accepted(decoded), window, slide, time_col)


def volume_job(
    decoded: DataFrame, batch: str | int = 5, time_col: str = "arrival_ts"
) -> DataFrame:
    """Symbols ranked by traded volume per batch interval of arrival time.

    The program's window and slide do not apply: its totals are per batch interval.
    Columns: window_start, window_end, symbol, total_volume, rank.
    """
    return analytics.volume_ranking(accepted(decoded), batch, time_col)


def run_program(
    spark: SparkSession,
    decoded: DataFrame,
    program: str = "profit",
    batch: int = 5,
    window: int = 10,
    slide: int = 5,
) -> DataFrame:
    """Run one program by its exact name with whole-minute batch, window and slide.

    Columns: window_start, window_end, symbol, value, rank (NULL for sma). An unknown
    name gives no rows and does nothing else.
    """
    if program == "sma":
        return common_columns(sma_job(decoded, window, slide))
    if program == "profit":
        return common_columns(profit_job(decoded, window, slide))
    if program == "volume":
        return common_columns(volume_job(decoded, batch))
    return spark.createDataFrame([], PROGRAM_SCHEMA)


def common_columns(result: DataFrame) -> DataFrame:
    """Any program's result under ``PROGRAM_SCHEMA``: its metric as value, rank NULL if it has none."""
    metric = next(m for m in PROGRAM_METRICS.values() if m in result.columns)
    rank = F.col("rank") if "rank" in result.columns else F.lit(None).cast("bigint")
    return result.select(*WINDOW, "symbol", F.col(metric).alias("value"), rank.alias("rank"))


def replay_range(
    records: DataFrame,
    start: datetime,
    end: datetime,
    window: str | int = 10,
    slide: str | int = 5,
    topics=DEFAULT_TOPICS,
) -> DataFrame:
    """The profit job's rows for windows starting in [start, end), from broker records.

    Only records that can fall in those windows (arrival in [start, end + window)) are
    decoded; the time filter is applied to the raw records, so it reaches the scan.
    """
    reach = F.lit(end) + F.make_interval(secs=F.lit(duration_seconds(window)))
    near = records.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < reach))
    window_ok = (F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end))
    return profit_job(decoded_records(near, topics), window, slide).where(window_ok)


def replay_to_folders(
    records: DataFrame, start: datetime, end: datetime, path: str, window: str | int = 10, slide: str | int = 5
) -> DataFrame:
    """Recompute the profit job's windows starting in [start, end) and rewrite their folders.

    Only the replayed windows' folders under ``path`` are replaced; a second replay
    writes the same folders again. Returns the replayed rows.
    """
    rows = materialize(replay_range(records, start, end, window, slide))
    write_snapshots(rows, path, "profit")
    return rows


def event_vs_arrival_sma(
    decoded: DataFrame, window: str | int = 10, slide: str | int = 5
) -> DataFrame:
    """Arrival-time moving average beside the event-time one for the same windows.

    Both sides come from one pass: each accepted record is placed by arrival time and
    by event time, tagged, and one aggregation by (window, symbol) sums both.
    Columns: window_start, window_end, symbol, event_sma, arrival_sma, diff.
    """
    times = F.array(
        F.struct(F.col("arrival_ts").alias("at"), F.lit(True).alias("arr")),
        F.struct(F.col("ts").alias("at"), F.lit(False).alias("arr")),
    )
    ticks = accepted(decoded).select(
        "symbol", bar_count().alias("c"), F.coalesce(F.col("close"), F.lit(0.0)).alias("x"), F.inline(times)
    )
    both = windowed(ticks, window, slide, "at")
    arr = F.col("arr")
    sums = both.groupBy("window", "symbol").agg(
        F.sum(F.when(arr, F.col("c"))).alias("n_a"),
        exact_sum(F.when(arr, F.col("x"))).alias("s_a"),
        F.sum(F.when(~arr, F.col("c"))).alias("n_e"),
        exact_sum(F.when(~arr, F.col("x"))).alias("s_e"),
    ).where(F.col("n_a").isNotNull() & F.col("n_e").isNotNull())
    out = sums.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "symbol",
        mean_of("s_e", "n_e").alias("event_sma"),
        mean_of("s_a", "n_a").alias("arrival_sma"),
    )
    return out.withColumn("diff", F.col("arrival_sma") - F.col("event_sma"))
