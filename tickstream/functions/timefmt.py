"""Time helpers that do not depend on the session time zone.

Window bounds are instants, so they are the same in every zone. Text and calendar days
are not: these helpers compute them from epoch seconds, which keeps results identical
whatever ``spark.sql.session.timeZone`` a caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_SECONDS = 86400


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, as DATE."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _DAY_SECONDS).cast("int"))


def utc_seconds_text(ts: Column) -> Column:
    """An instant as 'yyyy-MM-dd HH:mm:ss' in UTC, the fraction of a second dropped."""
    secs = F.unix_seconds(ts)
    day = F.floor(secs / _DAY_SECONDS)
    sod = secs - day * _DAY_SECONDS

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit(" "),
        two(F.floor(sod / 3600)),
        F.lit(":"),
        two(F.floor((sod % 3600) / 60)),
        F.lit(":"),
        two(sod % 60),
    )


def epoch_millis_text(ts: Column) -> Column:
    """An instant as whole epoch milliseconds in text, the name of a result folder."""
    return F.unix_millis(ts).cast("string")
