"""Result snapshots: one text file of ``(SYMBOL,VALUE)`` lines per program and window.

Layout::

    <path>/<epoch millis of the window end>/part-00000.txt

Each window's rows are brought to one task and sorted there (by rank for ranked programs, by
symbol for the moving average), so a folder holds one file with its lines in order, and
windows are written in parallel. The files are written to a staging folder and then renamed
into place, each over the window's earlier file. So a reader sees a window's old lines or its
new ones, a rewrite changes only its own windows, and a window without rows gets no folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.files import write_staged
from tickstream.functions.lines import NULL_TEXT, format_line, line_symbol, line_value
from tickstream.plans import analytics
from tickstream.session import materialize

# Tasks that write result files. Windows are small but many, and Spark would put them into one task.
WRITERS = 32
# Value column of each program's result.
PROGRAM_METRICS = {"sma": "sma_close", "profit": "profit", "volume": "total_volume"}


def _line_order(result: DataFrame, metric: str) -> list:
    if "rank" in result.columns:
        return [F.col("rank")]
    return [F.col("symbol").asc_nulls_last()]


def snapshot_lines(result: DataFrame, metric: str) -> DataFrame:
    """A result's lines: folder (window end in epoch millis, text), line_no, line.

    Lines follow the rank when the result has one, else the symbol (NULL last).
    """
    order = _line_order(result, metric)
    w = Window.partitionBy("folder").orderBy(*order)
    with_folder = result.withColumn("folder", F.unix_millis("window_end").cast("string"))
    return with_folder.select(
        "folder",
        F.row_number().over(w).alias("line_no"),
        format_line(F.col("symbol"), F.col(metric)).alias("line"),
    )


def write_snapshots(result: DataFrame, path: str, metric: str) -> None:
    """Write one text file per window under ``path``, replacing only the windows in ``result``."""
    write_lines(snapshot_lines(result, metric), path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``(folder, line_no, line)`` as one file per folder, over the folder's earlier one.

    A write that is stopped half-way leaves whole files, some old and some new; writing again
    completes it. Stores that other tools wrote keep files of other names.
    """
    ordered = lines.repartition(WRITERS, "folder").sortWithinPartitions("folder", "line_no").select("folder", "line")
    write_staged(ordered, path, "folder", lambda folder: f"{folder}/part-00000.txt", "text", over=True)


def read_snapshot_store(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every result file under ``path``: folder, line_no, line.

    A file is read whole (it holds one window, at most one line per symbol) and split
    into numbered lines.
    """
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "part-*")
        .text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file"), "value")
    )
    folder = F.regexp_extract(F.col("file"), r"/([^/]+)/[^/]+$", 1)
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    return files.select(
        folder.alias("folder"),
        F.posexplode(F.split(body, "\n")).alias("pos", "line"),
    ).select("folder", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add symbol (text between the first '(' and the last comma) and value (double)."""
    return lines.withColumns(
        {"symbol": line_symbol(F.col("line")), "value": line_value(F.col("line"))}
    )


def read_snapshots(stored: DataFrame) -> DataFrame:
    """Stored result lines as typed rows: program, folder, line_no, folder_ms, symbol, value.

    The text ``null`` stays the string ``null``.
    """
    return parse_lines(stored).select(
        "program",
        "folder",
        "line_no",
        F.col("folder").try_cast("bigint").alias("folder_ms"),
        "symbol",
        "value",
    )


def merge_snapshots(spark: SparkSession, path: str, result: DataFrame, metric: str) -> DataFrame:
    """Put a program's fresh windows into the store at ``path``; returns the whole store's lines.

    Recomputed windows are replaced whole, every other folder stays untouched, and merging
    twice leaves the same store. Columns: folder, line_no, symbol, value, replaced (whether
    the line comes from ``result``).
    """
    fresh = materialize(snapshot_lines(result, metric))
    write_lines(fresh, path)
    folders = fresh.select("folder", F.lit(True).alias("fresh")).distinct()
    merged = parse_lines(read_snapshot_store(spark, path)).join(folders, "folder", "left")
    return merged.select("folder", "line_no", "symbol", "value", F.col("fresh").isNotNull().alias("replaced"))


def snapshot_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored moving-average lines against the values recomputed from ticks.

    ``stored`` are lines of the moving-average program (folder, line_no, line);
    ``recomputed`` is ``sma`` output. A line matches the row whose window end in epoch
    millis equals its folder and whose symbol equals its symbol text (``null`` matching
    a NULL symbol). Columns: folder, line_no, symbol, stored, recomputed, diff.
    """
    parsed = parse_lines(stored).select(
        "folder",
        "line_no",
        "symbol",
        F.col("value").alias("stored"),
        F.col("folder").try_cast("bigint").alias("_ms"),
        F.when(F.col("symbol") != NULL_TEXT, F.col("symbol")).alias("_sym"),
    )
    fresh = recomputed.select(
        F.unix_millis("window_end").alias("_ms"),
        F.col("symbol").alias("_sym2"),
        F.col("sma_close").alias("recomputed"),
    )
    joined = parsed.join(fresh, (parsed["_ms"] == fresh["_ms"]) & parsed["_sym"].eqNullSafe(fresh["_sym2"]))
    return joined.select(
        "folder",
        "line_no",
        "symbol",
        "stored",
        "recomputed",
        (F.col("stored") - F.col("recomputed")).alias("diff"),
    )


def program_results(ticks: DataFrame) -> dict[str, DataFrame]:
    """The three programs on event time: sma 10/5, profit 10/5 ranked, volume 5 ranked."""
    return {
        "sma": analytics.sma(ticks),
        "profit": analytics.profit_ranking(ticks),
        "volume": analytics.volume_ranking(ticks),
    }


def backfill_snapshots(spark: SparkSession, ticks: DataFrame, path: str) -> DataFrame:
    """Rebuild every program's window folders under ``path/<program>`` and read them back.

    Columns: program, folder, line_no, symbol, value.
    """
    parts = []
    for program, result in program_results(ticks).items():
        target = f"{path.rstrip('/')}/{program}"
        write_snapshots(result, target, PROGRAM_METRICS[program])
        back = parse_lines(read_snapshot_store(spark, target))
        parts.append(back.select(F.lit(program).alias("program"), "folder", "line_no", "symbol", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
