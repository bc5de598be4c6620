"""Tables that a stream adds its batches to, every record once.

A table's files lie in one folder a day. They are staged and renamed into place, and never
change afterwards. A batch that runs again after a failure gives the same files, of which those
that are there stay. So another stream can read the table while it grows, and a batch reads
only the days that it needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.files import write_staged

ROWS_PER_FILE = 5_000_000


def day_of(time: Column) -> Column:
    """Days since 1970 of a time; -1 for none."""
    return F.coalesce(F.floor(F.unix_micros(time) / 86_400_000_000), F.lit(-1))


def schema_of(rows: DataFrame) -> str:
    """The schema of a table that ``rows`` are added to."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def landed(spark: SparkSession, path: str, schema: str, days: Iterable[int] | None = None, unit: str = "day") -> DataFrame:
    """The rows of a table, or of some of its days; none where nothing has landed yet."""
    folders = "*" if days is None else "{" + ",".join(map(str, days)) + "}"
    try:
        return spark.read.schema(schema).parquet(f"{path}/{unit}={folders}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def add_batch(rows: DataFrame, path: str, batch_id: int, key: Sequence[str] = (), time_col: str = "arrival_ts") -> None:
    """Put a batch's rows into the table, but for those that are there already.

    With a ``key``, rows that other batches have landed are left out. Copies of a record share
    its ``time_col``, so only the days of the rows are searched.
    """
    day = day_of(F.col(time_col))
    if key:
        days = sorted(r.day for r in rows.select(day.alias("day")).distinct().collect())
        table = landed(rows.sparkSession, path, f"{schema_of(rows.select(*key))}, batch long", days)
        rows = rows.join(table.where(F.col("batch") != batch_id).select(*key), list(key), "left_anti").select(rows.columns)
    parts = max(1, -(-rows.count() // ROWS_PER_FILE))
    part = F.pmod(F.xxhash64(*(key or rows.columns)), F.lit(parts)).cast("string")
    # One file for each day and part, whose rows depend on the batch alone.
    placed = rows.withColumn("batch", F.lit(batch_id).cast("long")).withColumn(
        "file", F.concat_ws("_", day.cast("string"), part)
    )

    def target(file: str) -> str:
        day, number = file.split("_")
        return f"day={day}/part-{batch_id}-{number}.parquet"

    write_staged(placed.repartition("file"), path, "file", target, "parquet", over=False)


def stream_to_table(rows: DataFrame, path: str, checkpoint: str, key: Sequence[str], trigger: dict | None = None) -> StreamingQuery:
    """Add every row of a stream to a table, each ``key`` once, also across restarts."""

    def add(batch: DataFrame, batch_id: int) -> None:
        once = batch.dropDuplicates(list(key)).persist()
        try:
            add_batch(once, path, batch_id, key)
        finally:
            once.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def table_of(rows: DataFrame, folder: str, key: Sequence[str]) -> DataFrame:
    """All rows that a stream holds now, as a table under ``folder``."""
    stream_to_table(rows, f"{folder}/table", f"{folder}/checkpoint", key).awaitTermination()
    return landed(rows.sparkSession, f"{folder}/table", schema_of(rows))
