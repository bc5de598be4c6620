"""Console preview of a program's three stages: decoded ticks, window totals, results.

In a stream each emission is printed by the console sink
(``tickstream.streaming.jobs.start_console_preview``); over stored records the whole
input is one emission, and ``console_preview`` prints and returns its first rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators.totals import windowed_totals
from tickstream.plans import analytics
from tickstream.plans.intake import accepted
from tickstream.session import materialize


def console_preview(
    decoded: DataFrame,
    program: str = "profit",
    rows: int = 10,
    time_col: str = "arrival_ts",
    show: bool = True,
) -> DataFrame:
    """The first ``rows`` rows of ticks, totals and results, printed when ``show``.

    Each stage is ordered (ticks by arrival and record position, totals and results by
    window, then symbol or rank) and cut with an ordered limit, which keeps only the
    first rows of every partition before merging. Records are decoded once for all stages,
    and each stage runs once for the print and the result. Columns: stage, row_no, row (JSON).
    """
    ticks = materialize(accepted(decoded))
    totals = windowed_totals(ticks, 10, 5, time_col)
    if program == "sma":
        result = analytics.sma(ticks, 10, 5, time_col).orderBy("window_start", F.col("symbol").asc_nulls_last())
    elif program == "volume":
        result = analytics.volume_ranking(ticks, 5, time_col).orderBy("window_start", "rank")
    else:
        result = analytics.profit_ranking(ticks, 10, 5, time_col).orderBy("window_start", "rank")
    stages = {
        "ticks": ticks.orderBy(time_col, *[c for c in ("topic", "partition", "offset", "path", "line_no") if c in ticks.columns]),
        "totals": totals.orderBy("window_start", F.col("symbol").asc_nulls_last()),
        "results": result,
    }
    parts = []
    for stage, frame in stages.items():
        head = materialize(frame.limit(rows))
        if show:
            head.show(rows, truncate=False)
        parts.append(
            head.select(
                F.lit(stage).alias("stage"),
                F.to_json(F.struct(*[F.col(c) for c in head.columns])).alias("row"),
            )
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    # At most 3 x ``rows`` rows: number them in the order the limits produced them.
    numbered = out.withColumn("_id", F.monotonically_increasing_id())
    by_stage = Window.partitionBy("stage").orderBy("_id")
    return numbered.select("stage", F.row_number().over(by_stage).alias("row_no"), "row")
