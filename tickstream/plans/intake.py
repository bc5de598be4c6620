"""Intake: broker records and landed text lines decoded into ticks, with rejects kept.

These plans are the first stage of every job on raw input. Decoding happens before
deduplication so that the shuffle that removes copied records carries the small typed
columns, not the message text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.messages import (
    BAD_TIMESTAMP,
    TICK_COLUMNS,
    decode_messages,
    decode_records,
)
from tickstream.operators.totals import duration_text
from tickstream.sources.tables import DEFAULT_TOPICS, LINE_KEY, RECORD_KEY

DECODED_RECORD_COLUMNS = (*RECORD_KEY, "arrival_ts", *TICK_COLUMNS, "reject_reason")
DECODED_LINE_COLUMNS = (*LINE_KEY, "arrival_ts", *TICK_COLUMNS, "reject_reason")

# A leading byte-order mark and one trailing carriage return are not part of a line.
_BOM = "\ufeff"


def decoded_records(
    records: DataFrame, topics: Sequence[str] | None = DEFAULT_TOPICS
) -> DataFrame:
    """One row per distinct broker record with its tick fields or reject reason.

    Copies of a record are removed after the decode, so the shuffle carries typed
    columns, and later filters stay above it instead of re-running the JSON parse.
    ``records`` has the broker layout (topic, partition, offset, timestamp, value).
    ``topics=None`` keeps every topic. ``arrival_ts`` is the record timestamp.
    """
    picked = records if topics is None else records.where(F.col("topic").isin(list(topics)))
    decoded = decode_records(
        picked.select(*RECORD_KEY, F.col("timestamp").alias("arrival_ts"), "value")
    )
    return decoded.select(*DECODED_RECORD_COLUMNS).dropDuplicates(list(RECORD_KEY))


def accepted(decoded: DataFrame) -> DataFrame:
    """Rows that decoded into ticks."""
    return decoded.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Rows that did not decode, with their reason."""
    return decoded.where(F.col("reject_reason").isNotNull())


def strict_ticks(decoded: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """The accepted ticks, or a job failure naming a bad record if there is any.

    The check is a filter, so it runs even when a caller only counts rows; nothing is
    returned or written when a record is bad.
    """
    where = F.concat_ws(", ", *[F.concat(F.lit(f"{k}="), F.col(k).cast("string")) for k in key])
    bad = F.col("reject_reason").isNotNull()
    guarded = decoded.where(
        F.when(
            bad,
            F.raise_error(F.concat(F.lit("malformed message ("), where, F.lit("): "), F.col("reject_reason"))),
        ).otherwise(F.lit(True))
    )
    return guarded.select(*TICK_COLUMNS)


def clean_line(line_col: str = "line") -> F.Column:
    """A landed line without one trailing carriage return and a leading byte-order mark."""
    no_cr = F.regexp_replace(F.col(line_col), r"\r$", "")
    return F.regexp_replace(no_cr, f"^{_BOM}", "")


def is_blank(text: F.Column) -> F.Column:
    """Empty or only white space."""
    return text.rlike(r"^\s*$")


def decoded_lines(lines: DataFrame) -> DataFrame:
    """One row per non-blank landed line with its tick fields or reject reason.

    ``arrival_ts`` is the file's modification time. Blank lines (after removing a
    trailing carriage return and a leading byte-order mark) give no row. A line is
    identified by (path, line_no); deduplicating on it after the decode also ends the
    decode's stage there, so filters of later steps are not pushed into the decode
    and evaluated with their own copy of the JSON parse.
    """
    cleaned = lines.select(
        *LINE_KEY, F.col("modified").alias("arrival_ts"), clean_line().alias("_text")
    ).where(~is_blank(F.col("_text")))
    decoded = decode_messages(cleaned, "_text").select(*DECODED_LINE_COLUMNS)
    return decoded.dropDuplicates(list(LINE_KEY))


def file_intake_report(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, and how many were skipped as blank, accepted or rejected.

    A landed line is one row (path and line_no identify it and never repeat), so the
    counts are plain counts in one aggregation by path.
    """
    text = clean_line()
    staged = lines.select(
        "path",
        "modified",
        "line_no",
        is_blank(text).alias("_blank"),
        text.alias("_text"),
    )
    decoded = decode_messages(
        staged.withColumn("_text", F.when(~F.col("_blank"), F.col("_text"))), "_text"
    )
    state = (
        F.when(F.col("_blank"), F.lit("skipped"))
        .when(F.col("reject_reason").isNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    return (
        decoded.withColumn("_state", state)
        .groupBy("path")
        .agg(
            F.max("modified").alias("modified"),
            F.count(F.lit(1)).alias("lines"),
            *[
                F.count(F.when(F.col("_state") == s, F.lit(1))).alias(s)
                for s in ("skipped", "accepted", "rejected")
            ],
        )
    )


def reject_summary(decoded: DataFrame) -> DataFrame:
    """Records per topic and reason as an event-time job rejects them.

    An accepted record without a parseable timestamp is ``bad_timestamp``; other
    accepted records are not counted.
    """
    reason = F.coalesce(
        F.col("reject_reason"), F.when(F.col("ts").isNull(), F.lit(BAD_TIMESTAMP))
    )
    return (
        decoded.withColumn("reject_reason", reason)
        .where(F.col("reject_reason").isNotNull())
        .groupBy("topic", "reject_reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def batch_input_rate(decoded: DataFrame, batch: str | int = "5 minutes") -> DataFrame:
    """Records received, accepted and rejected per topic and batch interval of arrival."""
    win = F.window("arrival_ts", duration_text(batch))
    ok = F.col("reject_reason").isNull()
    return (
        decoded.groupBy("topic", win.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(ok, F.lit(1))).alias("accepted"),
            F.count(F.when(~ok, F.lit(1))).alias("rejected"),
        )
        .select(
            "topic",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "records",
            "accepted",
            "rejected",
        )
    )


# Lag buckets: (name, lower bound in seconds inclusive), checked from the largest.
LAG_BUCKETS = (("over_60m", 3600), ("5m_60m", 300), ("1m_5m", 60), ("under_1m", 0))


def arrival_lag_report(decoded: DataFrame) -> DataFrame:
    """Accepted records per topic and lag bucket, lag = arrival time - event time."""
    lag = F.unix_micros("arrival_ts") - F.unix_micros("ts")
    bucket = F.when(F.col("ts").isNull(), F.lit("no_event_time"))
    for name, lower in LAG_BUCKETS:
        bucket = bucket.when(lag >= F.lit(lower * 1_000_000), F.lit(name))
    bucket = bucket.otherwise(F.lit("negative"))
    return (
        accepted(decoded)
        .groupBy("topic", bucket.alias("lag_bucket"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
