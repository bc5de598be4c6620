"""The programs as Structured Streaming queries.

One query lands the feed: it decodes each batch once and adds accepted ticks to a tick table
and rejected records, with raw value and reason, to a quarantine table, each record once.

By arrival time, the programs' own choice, no record is ever late, however far one partition
lags behind another. So that same query computes every window that a batch touched again, from
the tick table, and rewrites its result file.

By event time a second query reads the tick table as it grows. Its watermark decides what is
late and closes each window once, with all its symbols in the same batch, which ranks them or
takes the top pick. Copies are already gone there, so the totals are its only state and late
records are judged by the newest watermark. Checkpoints hold the positions and the window state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.functions.messages import BAD_TIMESTAMP, TICK_COLUMNS, TICK_SCHEMA, decode_messages, decode_records
from tickstream.operators.ranking import rank_within, top_within
from tickstream.operators.totals import duration_seconds, duration_text, windowed, windowed_totals
from tickstream.plans import analytics
from tickstream.plans.intake import clean_line, is_blank
from tickstream.plans.snapshots import PROGRAM_METRICS, write_snapshots
from tickstream.sources.streams import read_kafka
from tickstream.sources.tables import LINE_KEY, RECORD_KEY
from tickstream.streaming.landing import add_batch, landed, schema_of

WINDOW = ("window_start", "window_end")
AVAILABLE_NOW = {"availableNow": True}


def with_arrival_time(df: DataFrame, col: str = "arrival_ts") -> DataFrame:
    """Stamp rows with the time their micro-batch ran, for sources that carry no time.

    Windows on this column follow processing time, so no row is ever late; a replay of
    the same input gives other windows, so prefer a stored arrival time when there is one.
    """
    return df.withColumn(col, F.current_timestamp())


def decode_record_stream(records: DataFrame) -> DataFrame:
    """Broker records (topic, partition, offset, timestamp, value) decoded, raw value kept."""
    return decode_records(
        records.withColumn("arrival_ts", F.col("timestamp")), "value"
    )


def decode_line_stream(lines: DataFrame) -> DataFrame:
    """Landed lines (path, arrival_ts, line) decoded; blank lines give no row."""
    cleaned = lines.withColumn("_text", clean_line()).where(~is_blank(F.col("_text")))
    return decode_messages(cleaned, "_text").withColumnRenamed("_text", "raw")


def program_result(program: str, ticks: DataFrame, window: str, slide: str, batch: str, time_col: str) -> DataFrame:
    """The windowed, unranked result of a program over accepted ticks."""
    if program == "sma":
        return analytics.sma(ticks, window, slide, time_col)
    if program == "profit":
        return analytics.profit_means(ticks, window, slide, time_col)
    if program == "volume":
        return analytics.interval_volumes(ticks, batch, time_col)
    raise ValueError(f"unknown program {program!r}")


def rank_batch(program: str, result: DataFrame) -> DataFrame:
    """Rank one micro-batch of closed windows (the moving average is not ranked)."""
    if program == "sma":
        return result
    return rank_within(result, ["window_start"], PROGRAM_METRICS[program])


def source_key(decoded: DataFrame) -> tuple[str, ...]:
    """The columns that identify a record or line of the source; none for plain landed files."""
    for key in (RECORD_KEY, LINE_KEY):
        if set(key) <= set(decoded.columns):
            return key
    return ()


def decode_stream(source: DataFrame) -> DataFrame:
    """Broker records or landed lines, decoded; ``raw_value`` holds the text of rejected ones."""
    from_lines = "line" in source.columns
    decoded = decode_line_stream(source) if from_lines else decode_record_stream(source)
    raw = F.col("raw" if from_lines else "value")
    where = source_key(decoded) or ("path",)
    return decoded.select(
        *where, "arrival_ts", *TICK_COLUMNS, "reject_reason",
        F.when(F.col("reject_reason").isNotNull() | F.col("ts").isNull(), raw).alias("raw_value"),
    )


def tick_rows(decoded: DataFrame) -> DataFrame:
    """Accepted rows as the tick table holds them."""
    return decoded.where(F.col("reject_reason").isNull()).drop("reject_reason", "raw_value")


def quarantine_rows(decoded: DataFrame, event_time: bool = False) -> DataFrame:
    """Rejected rows as the quarantine table holds them.

    With ``event_time`` an accepted record without a timestamp is there too, as
    ``bad_timestamp``, since an event-time job cannot place it.
    """
    reason = F.col("reject_reason")
    if event_time:
        reason = F.coalesce(reason, F.when(F.col("ts").isNull(), F.lit(BAD_TIMESTAMP)))
    rejects = decoded.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())
    return rejects.drop(*TICK_COLUMNS)


def start_landing(
    source: DataFrame,
    ticks_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    event_time: bool = False,
    days_by: str = "arrival_ts",
    then: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Land accepted broker records or lines in a tick table and quarantine the rest.

    Both tables hold each record once: copies (same topic, partition and offset) are left out
    whether they come in one batch, in a later one or after a restart, and however late they
    are. The tick table's folders are days of ``days_by``. ``then(rows, batch_id)`` gets a batch's decoded rows once they have landed, before the
    batch counts as done; if it fails, the batch runs again and lands nothing twice.
    """
    decoded = decode_stream(source)
    key = source_key(decoded)

    def land(batch: DataFrame, batch_id: int) -> None:
        # Kept, so that a record is decoded once for both tables and all results.
        rows = (batch.dropDuplicates(list(key)) if key else batch).persist()
        try:
            add_batch(tick_rows(rows), ticks_path, batch_id, key, days_by)
            add_batch(quarantine_rows(rows, event_time), quarantine_path, batch_id, key)
            if then:
                then(rows, batch_id)
        finally:
            rows.unpersist()

    writer = decoded.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def rewrite_touched(
    program: str, rows: DataFrame, ticks_path: str, output_path: str, window: str, slide: str, batch: str
) -> None:
    """Compute every arrival-time window that a batch's rows touched again and rewrite its file."""
    sizes = (batch, batch) if program == "volume" else (window, slide)
    ticks = tick_rows(rows)
    touched = windowed(ticks.select("arrival_ts"), *sizes, "arrival_ts").select(F.col("window.start").alias("window_start"))
    touched = touched.distinct()
    first, last = touched.agg(F.min(F.unix_micros("window_start")), F.max(F.unix_micros("window_start"))).first()
    if first is None:
        return
    last += duration_seconds(sizes[0]) * 1_000_000
    table = landed(rows.sparkSession, ticks_path, schema_of(ticks), range(first // 86_400_000_000, last // 86_400_000_000 + 1))
    at = F.col("arrival_ts")
    inside = table.where((at >= F.timestamp_micros(F.lit(first))) & (at < F.timestamp_micros(F.lit(last))))
    result = program_result(program, inside, window, slide, batch, "arrival_ts")
    result = result.join(touched, "window_start", "left_semi").select(*result.columns)
    write_snapshots(rank_batch(program, result), output_path, PROGRAM_METRICS[program])


def start_program(
    program: str,
    source: DataFrame,
    output_path: str,
    quarantine_path: str,
    checkpoint: str,
    batch: str | int = 5,
    window: str | int = 10,
    slide: str | int = 5,
    trigger: dict | None = None,
) -> StreamingQuery | None:
    """Run one program by its exact name on broker records or landed lines, by arrival time.

    Every ``batch`` interval the windows with new records are written under ``output_path``. The
    tick table is ``<checkpoint>/ticks``. An unknown name does nothing.
    """
    if program not in PROGRAM_METRICS:
        return None
    window, slide, batch = duration_text(window), duration_text(slide), duration_text(batch)
    ticks_path = f"{checkpoint}/ticks"
    then = lambda rows, _: rewrite_touched(program, rows, ticks_path, output_path, window, slide, batch)
    trigger = trigger or {"processingTime": batch}
    return start_landing(source, ticks_path, quarantine_path, f"{checkpoint}/progress", trigger, then=then)


def start_event_results(
    program: str,
    ticks: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    batch: str | int = 5,
    window: str | int = 10,
    slide: str | int = 5,
    delay: str | int = 2,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Give ``write(result, batch_id)`` each event-time window once, when it closes.

    ``ticks`` is the stream of a tick table (``read_landed_ticks``). A window closes when the
    newest tick is ``delay`` past its end; a record that comes in a later batch is dropped from
    it. ``result`` holds all symbols of the windows that closed.
    """
    window, slide, batch, delay = map(duration_text, (window, slide, batch, delay))
    timely = ticks.where(F.col("ts").isNotNull()).withWatermark("ts", delay)
    result = program_result(program, timely, window, slide, batch, "ts")
    writer = result.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    # With several stateful steps allowed, Spark judges late records by the watermark before
    # the newest. There is one step here, so the newest can do. A query keeps its start's settings.
    conf, setting = ticks.sparkSession.conf, "spark.sql.streaming.statefulOperator.allowMultiple"
    before = conf.get(setting)
    conf.set(setting, "false")
    try:
        return writer.trigger(**(trigger or {"processingTime": batch})).start()
    finally:
        conf.set(setting, before)


def read_landed_ticks(spark: SparkSession, ticks_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The tick table of a landing query as a stream, oldest files first."""
    reader = spark.readStream.schema(f"arrival_ts timestamp, {TICK_SCHEMA}").option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(f"{ticks_path}/day=*")


def result_files(program: str, output_path: str) -> Callable[[DataFrame, int], None]:
    """For ``start_event_results``: one text file for each closed window, ranked."""
    return lambda result, _: write_snapshots(rank_batch(program, result), output_path, PROGRAM_METRICS[program])


def top_picks(program: str, table_path: str) -> Callable[[DataFrame, int], None]:
    """For ``start_event_results``: append each closed window's best symbol to a table.

    The most profitable symbol (``profit``) or the most traded one (``volume``); of equal ones
    the first by name. A batch that runs again adds nothing.
    """
    metric = PROGRAM_METRICS[program]
    return lambda result, batch_id: add_batch(top_within(result, WINDOW, metric), table_path, batch_id, time_col="window_end")


def late_records(ticks: DataFrame, results: DataFrame, window: str | int = 10, slide: str | int = 5) -> DataFrame:
    """Bars that event-time windows lost as late: window_start, window_end, symbol, late.

    Compares the tick table with the moving average's closed windows, so the count is complete
    for any length of run. Windows that have not closed yet are left out.
    """
    totals = windowed_totals(ticks, window, slide, "ts").select(*WINDOW, "symbol", "n")
    kept = results.select("window_end", F.col("symbol").alias("own"), F.col("n").alias("kept"))
    closed = totals.join(results.agg(F.max("window_end").alias("closed")), F.col("window_end") <= F.col("closed"))
    same = (closed["window_end"] == kept["window_end"]) & closed["symbol"].eqNullSafe(kept["own"])
    late = F.col("n") - F.coalesce("kept", F.lit(0))
    return closed.join(kept, same, "left").select(*[closed[c] for c in (*WINDOW, "symbol")], late.alias("late")).where("late > 0")


def start_console_preview(decoded: DataFrame, program: str = "profit", rows: int = 10, time_col: str = "arrival_ts") -> list[StreamingQuery]:
    """Print the first ``rows`` rows of each emission of ticks, totals and results."""
    ticks = decoded.where(F.col("reject_reason").isNull()).withWatermark(time_col, "5 minutes")
    totals = windowed_totals(ticks, "10 minutes", "5 minutes", time_col)
    result = program_result(program, ticks, "10 minutes", "5 minutes", "5 minutes", time_col)
    queries = []
    for frame, mode in ((ticks, "append"), (totals, "append"), (result, "append")):
        queries.append(
            frame.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false").outputMode(mode).start()
        )
    return queries


def run_to_end(program: str, source: DataFrame, folder: str, batch: int = 5, window: int = 10, slide: int = 5) -> DataFrame:
    """Run a program over all that its source holds now, then stop; returns its result rows.

    ``folder`` gets the result files (``results``), the quarantine table (``quarantine``) and the
    checkpoint; a later run on the same folder reads only what is new. The rows are computed from
    the ticks that landed, since a result line holds neither window nor bar count.
    """
    checkpoint = f"{folder}/checkpoint"
    start_program(
        program, source, f"{folder}/results", f"{folder}/quarantine", checkpoint, batch, window, slide, AVAILABLE_NOW
    ).awaitTermination()
    ticks = landed(source.sparkSession, f"{checkpoint}/ticks", schema_of(tick_rows(decode_stream(source))))
    sizes = [duration_text(d) for d in (window, slide, batch)]
    return rank_batch(program, program_result(program, ticks, *sizes, "arrival_ts"))


def land_to_end(source: DataFrame, folder: str, event_time: bool = False) -> tuple[DataFrame, DataFrame]:
    """Land all that the source holds now under ``folder``; returns its tick and quarantine tables."""
    start_landing(source, f"{folder}/ticks", f"{folder}/quarantine", f"{folder}/checkpoint", event_time=event_time).awaitTermination()
    decoded = decode_stream(source)
    tables = (tick_rows(decoded), "ticks"), (quarantine_rows(decoded), "quarantine")
    return tuple(landed(source.sparkSession, f"{folder}/{name}", schema_of(rows)) for rows, name in tables)


class Stopped(Exception):
    """Raised to stop a landing query on purpose."""


def land_across_stop(source: DataFrame, folder: str, after: int) -> DataFrame:
    """Land a feed in two runs; returns the tick table. A drill for restarts.

    The first run stops when batch ``after`` is in the tables but not in the saved progress, as
    when a machine fails at that moment. The second run reads that batch again and goes on.
    """

    def stop(_: DataFrame, batch_id: int) -> None:
        if batch_id == after:
            raise Stopped(f"stopped on purpose after batch {after}")

    paths = f"{folder}/ticks", f"{folder}/quarantine", f"{folder}/checkpoint"
    try:
        start_landing(source, *paths, then=stop).awaitTermination()
    except StreamingQueryException as failure:
        if Stopped.__name__ not in str(failure):
            raise
    return land_to_end(source, folder)[0]


def run(
    spark: SparkSession,
    program: str,
    brokers: str,
    topics: str,
    batch: int,
    window: int,
    slide: int,
    output_path: str,
    quarantine_path: str,
    checkpoint: str,
    starting_offsets: str = "latest",
) -> StreamingQuery | None:
    """Entry point: run a program by its exact, case-sensitive name on broker topics.

    ``topics`` is a comma-separated list; batch, window and slide are whole minutes.
    An unknown program name starts nothing, reads nothing and returns None.
    """
    if program not in PROGRAM_METRICS:
        return None
    records = read_kafka(spark, brokers, [t for t in topics.split(",") if t], starting_offsets)
    return start_program(program, records, output_path, quarantine_path, checkpoint, batch, window, slide)
