"""A bar history kept from a live feed: one bar per symbol and time, the latest record's.

Every record lands once, in the folder of its event day. Each batch then computes the bars of
the hours that it touched again from those records and puts them in place of the earlier ones.
So the table does not depend on the order or the batches in which records come, and a batch that
runs again leaves the same bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.files import write_staged
from tickstream.functions.messages import TICK_COLUMNS, TICK_SCHEMA
from tickstream.sources.tables import RECORD_KEY
from tickstream.streaming.jobs import start_landing, tick_rows
from tickstream.streaming.landing import day_of, landed, schema_of

BAR_SCHEMA = f"{TICK_SCHEMA}, arrival_ts timestamp, records long"


def latest_bars(ticks: DataFrame) -> DataFrame:
    """One bar per symbol and time: that of the record that arrived last, and how many there were.

    Of records that arrived together the one with the greatest topic, partition and offset counts.
    It replaces the whole bar, its defaults included. Symbols match as written; null is one symbol.
    """
    fields = [c for c in TICK_COLUMNS if c not in ("symbol", "ts")]
    last = F.max_by(F.struct(*fields, "arrival_ts"), F.struct("arrival_ts", *RECORD_KEY)).alias("last")
    bars = ticks.where("ts is not null").groupBy("symbol", "ts").agg(last, F.count("*").alias("records"))
    return bars.select("symbol", "ts", "last.*", "records")


def start_bars(source: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``<folder>/bars`` up to date with the feed; ``current_bars`` reads it.

    Rejected records and those without a time go to ``<folder>/quarantine`` with their reason.
    """
    ticks_path, hour = f"{folder}/ticks", F.floor(F.unix_micros("ts") / 3_600_000_000)

    def rewrite_hours(rows: DataFrame, _: int) -> None:
        ticks = tick_rows(rows).where("ts is not null")
        days = [r.day for r in ticks.select(day_of(F.col("ts")).alias("day")).distinct().collect()]
        if not days:
            return
        table = landed(rows.sparkSession, ticks_path, schema_of(ticks), days).withColumn("hour", hour)
        touched = table.join(ticks.select(hour.alias("hour")).distinct(), "hour", "left_semi")
        bars = latest_bars(touched).withColumn("hour", hour).repartition("hour").sortWithinPartitions("hour", "symbol", "ts")
        write_staged(bars, f"{folder}/bars", "hour", lambda h: f"hour={h}/part-0.parquet", "parquet", over=True)

    return start_landing(
        source, ticks_path, f"{folder}/quarantine", f"{folder}/checkpoint", trigger, event_time=True, days_by="ts", then=rewrite_hours
    )


def current_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The stored bars; none before the first batch with a bar."""
    return landed(spark, f"{folder}/bars", BAR_SCHEMA, unit="hour")
