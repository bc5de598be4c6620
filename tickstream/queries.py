"""Ready-to-run queries over a folder of stored tables.

Each function takes a session and the folder holding the tables (``ticks``,
``tick_messages``, ``tick_lines``, ``partition_offsets``, ``snapshot_lines`` as Parquet)
and returns a DataFrame; nothing is collected. They wire the readers in
``tickstream.sources`` to the plans in ``tickstream.plans`` with the programs'
documented settings: 10-minute windows sliding every 5 minutes and 5-minute batch intervals.

Queries that write files (results, landed ticks, quarantine, stream checkpoints) put
those of each run in a new folder under the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.messages import encode_ticks as _encode
from tickstream.operators.totals import normalize_ticks as _normalize
from tickstream.operators.totals import sliding_totals as _sliding
from tickstream.operators.totals import tick_totals as _tick_totals
from tickstream.operators.totals import tumbling_totals as _tumbling
from tickstream.plans import analytics, history, intake, jobs, models, preview, progress, snapshots
from tickstream.session import run_dir
from tickstream.sources import streams, tables
from tickstream.streaming import bars, landing, recovery
from tickstream.streaming import jobs as streaming

UTC = timezone.utc
FEED_FILE_ROWS = 100_000


def _ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_ticks(spark, base_dir)


def _records(spark: SparkSession, base_dir: str, topics=tables.DEFAULT_TOPICS) -> DataFrame:
    return intake.decoded_records(tables.read_broker_records(spark, base_dir), topics)


# ----------------------------------------------------------------- tick history


def tick_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tick_totals(_ticks(spark, base_dir))


def sliding_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sliding(_ticks(spark, base_dir), 10, 5)


def tumbling_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tumbling(_ticks(spark, base_dir), 5)


def ohlc_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.window_means(_ticks(spark, base_dir), 10, 5)


def sma(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.sma(_ticks(spark, base_dir), 10, 5).drop("n")


def profit_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.profit_ranking(_ticks(spark, base_dir), 10, 5).drop("n")


def volume_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.volume_ranking(_ticks(spark, base_dir), 5)


def top_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_profit(_ticks(spark, base_dir), 10, 5)


def top_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_volume(_ticks(spark, base_dir), 5)


def arrival_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sliding(_ticks(spark, base_dir), 10, 5, time_col="arrival_ts")


def arrival_profit_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.profit_ranking(_ticks(spark, base_dir), 10, 5, time_col="arrival_ts").drop("n")


def arrival_volume_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.volume_ranking(_ticks(spark, base_dir), 5, time_col="arrival_ts")


def gapped_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.gapped_sma(_ticks(spark, base_dir), 5, 10)


def multi_horizon_sma(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.multi_horizon_sma(_ticks(spark, base_dir))


def sma_crossover(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.sma_crossover(_ticks(spark, base_dir), 10, 60, 5)


def profit_volume_board(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.profit_volume_board(_ticks(spark, base_dir))


def top_pick_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_pick_counts(_ticks(spark, base_dir))


def rank_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.rank_movement(_ticks(spark, base_dir))


def window_market_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.window_market_summary(_ticks(spark, base_dir))


def volume_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.volume_share(_ticks(spark, base_dir))


def daily_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.daily_leaders(_ticks(spark, base_dir))


def volume_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.volume_leaders(_ticks(spark, base_dir), 20)


def hourly_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.candles(_ticks(spark, base_dir))


def symbol_silences(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.silences(_ticks(spark, base_dir))


def pick_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.pick_backtest(_ticks(spark, base_dir))


def result_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.result_lines(analytics.profit_ranking(_ticks(spark, base_dir)), "profit")


def normalize_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["symbol", "ts", "count", "total", "open", "high", "low", "close", "volume", "arrival_ts"]
    return _normalize(_ticks(spark, base_dir)).select(*cols)


def encode_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    ticks = _ticks(spark, base_dir).where(F.col("ts").isNotNull())
    return _encode(ticks).select("symbol", "ts", "message")


# ------------------------------------------------------------- broker records


def read_subscribed_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    records = _records_stream(spark, base_dir).withColumnRenamed("timestamp", "arrival_ts")
    columns = [*tables.RECORD_KEY, "arrival_ts", "value"]
    return landing.table_of(records.select(*columns), run_dir(spark, "subscribed"), tables.RECORD_KEY)


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return _records(spark, base_dir)


def strict_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.strict_ticks(_records(spark, base_dir))


def stream_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_dir(spark, "quarantine")
    _, rejects = streaming.land_to_end(_records_stream(spark, base_dir), folder, event_time=True)
    batch = F.window("arrival_ts", "5 minutes").getField("start").alias("batch_start")
    return rejects.select(*tables.RECORD_KEY, "arrival_ts", batch, F.col("raw_value").alias("value"), "reject_reason")


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_quarantine(spark, base_dir).groupBy("topic", "reject_reason").agg(F.count("*").alias("records"))


def batch_input_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.batch_input_rate(_records(spark, base_dir, topics=None), 5)


def arrival_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.arrival_lag_report(_records(spark, base_dir, topics=None))


def _records_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return streams.read_record_files(spark, tables.stream_path(base_dir, "tick_messages"))


def _lines_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return streams.read_line_files(spark, tables.stream_path(base_dir, "tick_lines"))


def land_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return streaming.land_to_end(_records_stream(spark, base_dir), run_dir(spark, "landing"))[0]


def land_ticks_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stops after the third of eight batches has landed, before it counts as done."""
    folder = run_dir(spark, "restart")
    records = tables.read_broker_records(spark, base_dir)
    # A file is one task's work, so a batch of a large feed has many.
    files = -(-records.count() // (8 * FEED_FILE_ROWS)) or 1
    records.repartitionByRange(8 * files, "offset", "topic", "partition").write.parquet(f"{folder}/feed")
    return streaming.land_across_stop(streams.read_record_files(spark, f"{folder}/feed", files_per_batch=files), folder, 2)


def current_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_dir(spark, "bars")
    bars.start_bars(_records_stream(spark, base_dir), folder).awaitTermination()
    return bars.current_bars(spark, folder)


def recover_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_dir(spark, "recovery")
    streaming.land_to_end(_records_stream(spark, base_dir), folder)
    return recovery.recover_console_lines(spark, f"{folder}/ticks", f"{folder}/quarantine")


def sma_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return streaming.run_to_end("sma", _records_stream(spark, base_dir), run_dir(spark, "sma"))


def profit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return streaming.run_to_end("profit", _records_stream(spark, base_dir), run_dir(spark, "profit"))


def volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return streaming.run_to_end("volume", _records_stream(spark, base_dir), run_dir(spark, "volume"))


def run_program(spark: SparkSession, base_dir: str, program: str = "profit") -> DataFrame:
    if program not in jobs.PROGRAMS:
        return spark.createDataFrame([], jobs.PROGRAM_SCHEMA)
    result = streaming.run_to_end(program, _records_stream(spark, base_dir), run_dir(spark, program))
    return jobs.common_columns(result)


# Default range of ``replay_range``.
REPLAY_FROM = datetime(2025, 6, 3, 0, 0, tzinfo=UTC)
REPLAY_TO = datetime(2025, 6, 3, 6, 0, tzinfo=UTC)


def replay_range(
    spark: SparkSession, base_dir: str, start: datetime = REPLAY_FROM, end: datetime = REPLAY_TO
) -> DataFrame:
    records = tables.read_broker_records(spark, base_dir)
    return jobs.replay_to_folders(records, start, end, run_dir(spark, "replay"))


def event_vs_arrival_sma(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.event_vs_arrival_sma(_records(spark, base_dir))


# ---------------------------------------------------------------- landed files


def decode_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = streaming.decode_stream(_lines_stream(spark, base_dir)).drop("raw_value")
    return landing.table_of(lines, run_dir(spark, "lines"), tables.LINE_KEY)


def file_intake_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.file_intake_report(tables.read_text_lines(spark, base_dir))


def sma_file_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return streaming.run_to_end("sma", _lines_stream(spark, base_dir), run_dir(spark, "sma-files"))


def profit_file_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return streaming.run_to_end("profit", _lines_stream(spark, base_dir), run_dir(spark, "profit-files"))


def volume_file_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return streaming.run_to_end("volume", _lines_stream(spark, base_dir), run_dir(spark, "volume-files"))


# ------------------------------------------------------------- stream progress


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return progress.consumer_lag(
        tables.read_broker_records(spark, base_dir), tables.read_partition_offsets(spark, base_dir)
    )


def query_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return progress.query_progress(tables.read_partition_offsets(spark, base_dir))


def restart_resume(spark: SparkSession, base_dir: str, query_name: str = "sma") -> DataFrame:
    return progress.resume_reads(
        tables.read_broker_records(spark, base_dir),
        tables.read_partition_offsets(spark, base_dir),
        query_name,
    )


# ------------------------------------------------------------------- snapshots


def read_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshots(tables.read_snapshot_lines(spark, base_dir))


def write_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    path = run_dir(spark, "snapshots")
    snapshots.write_snapshots(analytics.sma(_ticks(spark, base_dir)), path, "sma_close")
    back = snapshots.parse_lines(snapshots.read_snapshot_store(spark, path))
    return back.select("folder", "line_no", "symbol", "value")


def backfill_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    path = run_dir(spark, "backfill")
    return snapshots.backfill_snapshots(spark, _ticks(spark, base_dir), path)


def merge_snapshots(spark: SparkSession, base_dir: str, program: str = "profit") -> DataFrame:
    store = run_dir(spark, f"merge-{program}")
    stored = tables.read_snapshot_lines(spark, base_dir).where(F.col("program") == program)
    snapshots.write_lines(stored.select("folder", "line_no", "line"), store)
    result = snapshots.program_results(_ticks(spark, base_dir))[program]
    return snapshots.merge_snapshots(spark, store, result, snapshots.PROGRAM_METRICS[program])


def snapshot_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    stored = tables.read_snapshot_lines(spark, base_dir).where(F.col("program") == "sma")
    return snapshots.snapshot_drift(stored.select("folder", "line_no", "line"), analytics.sma(_ticks(spark, base_dir)))


# --------------------------------------------------------------- models, preview


def volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.volume_forecast(_ticks(spark, base_dir))


def next_window_profit_sign(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.next_window_profit_sign(_ticks(spark, base_dir))


def console_preview(spark: SparkSession, base_dir: str, program: str = "profit") -> DataFrame:
    return preview.console_preview(_records(spark, base_dir), program)
