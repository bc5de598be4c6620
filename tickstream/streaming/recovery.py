"""Ticks recovered from quarantined console lines.

A console line is a message as a program prints it, ``(SYMBOL,{...})``. Users who copy one from
the console send it in this form, which is no message. Its body is, so the tick can be saved.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.messages import TICK_COLUMNS, decode_messages
from tickstream.sources.tables import RECORD_KEY
from tickstream.streaming.landing import add_batch, landed, schema_of

REJECT_SCHEMA = "topic string, partition int, offset long, arrival_ts timestamp, reject_reason string, raw_value binary"


def console_body(text: Column) -> Column:
    """The text between the first comma and the last ``)`` of ``(LABEL,BODY)``; NULL for other text."""
    form = r"^\s*\([^,]*,([\s\S]*)\)\s*$"
    return F.when(F.is_valid_utf8(text) & text.rlike(form), F.regexp_extract(text, form, 1))


def quarantined(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The rejected records that have not been recovered."""
    rejects = landed(spark, quarantine_path, REJECT_SCHEMA)
    recovered = landed(spark, f"{quarantine_path}/recovered", "topic string, partition int, offset long")
    return rejects.join(recovered, list(RECORD_KEY), "left_anti").select(rejects.columns)


def recover_console_lines(spark: SparkSession, ticks_path: str, quarantine_path: str) -> DataFrame:
    """Land the ticks of quarantined console lines and take these out of the quarantine.

    Returns the ticks that this run recovered. The quarantine's files stay as they are, since a
    stream may be adding to them: recovered records are listed beside them, and ``quarantined``
    leaves them out. The ticks land first, each once. So a run that was stopped is completed by
    the next one, and a run with nothing new changes nothing.
    """
    lines = quarantined(spark, quarantine_path).withColumn("body", console_body(F.col("raw_value").cast("string")))
    lines = lines.where("body is not null").select(*RECORD_KEY, "arrival_ts", "body")
    ticks = decode_messages(lines, "body").where("reject_reason is null").select(*RECORD_KEY, "arrival_ts", *TICK_COLUMNS)
    found = ticks.persist()
    try:
        # Batches of a stream count up from 0, so these numbers are never theirs.
        run = -time.time_ns()
        add_batch(found, ticks_path, run, RECORD_KEY)
        add_batch(found.select(*RECORD_KEY, "arrival_ts"), f"{quarantine_path}/recovered", run, RECORD_KEY)
    finally:
        found.unpersist()
    return landed(spark, ticks_path, f"{schema_of(ticks)}, batch long").where(F.col("batch") == run).drop("batch")
