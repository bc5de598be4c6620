"""Forecasts and predictions from windowed tick history.

* ``volume_forecast``: each symbol's traded volume for the next batch interval, as the
  mean of its last ``lookback`` intervals (an interval without bars counts as 0).
* ``next_window_profit_sign``: a logistic regression, trained with Spark MLlib on the
  earlier part of the history, that predicts from a window's means and volume whether
  the symbol's next window (the one starting where this one ends) has positive profit.

Both work on aggregated rows (one per symbol and window), never on single bars, and
every step is distributed: range windows partitioned by symbol hold at most one row
per interval, and MLlib fits the model with distributed aggregations.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators.means import mean_of
from tickstream.operators.totals import duration_seconds, windowed_totals
from tickstream.plans.analytics import interval_volumes

WINDOW = ("window_start", "window_end")


def volume_forecast(
    ticks: DataFrame, interval: str | int = 5, lookback: int = 12, time_col: str = "ts"
) -> DataFrame:
    """Forecast of each symbol's volume in the interval after each interval it traded in.

    Columns: symbol, window_start, window_end (the forecast interval), forecast_volume
    (mean of the ``lookback`` intervals before it), history_volume (their sum),
    actual_volume (the volume then traded, NULL if the symbol had no bars).
    """
    step = duration_seconds(interval)
    vols = interval_volumes(ticks, interval, time_col).select(
        "symbol", F.unix_seconds("window_start").alias("t"), F.col("total_volume").alias("v")
    )
    trailing = Window.partitionBy("symbol").orderBy("t").rangeBetween(-(lookback - 1) * step, 0)
    hist = vols.select(
        "symbol",
        (F.col("t") + step).alias("target"),
        F.sum("v").over(trailing).alias("history_volume"),
    )
    actual = vols.select("symbol", F.col("t").alias("target"), F.col("v").alias("actual_volume"))
    joined = hist.join(actual, [hist.symbol.eqNullSafe(actual.symbol), hist.target == actual.target], "left")
    return joined.select(
        hist.symbol.alias("symbol"),
        F.timestamp_seconds(hist.target).alias("window_start"),
        F.timestamp_seconds(hist.target + step).alias("window_end"),
        (F.col("history_volume") / lookback).alias("forecast_volume"),
        "history_volume",
        "actual_volume",
    )


FEATURES = ("rel_profit", "rel_range", "rel_upper", "log_volume", "log_n")


def window_features(
    ticks: DataFrame, window: str | int = 10, slide: str | int = 5, time_col: str = "ts"
) -> DataFrame:
    """Per symbol and window: scale-free features and the label of the next window.

    Features: profit, high-low range and high-close distance relative to the mean close, log
    volume and log bar count; the relative ones are NULL where the mean close is NULL or 0.
    label is 1.0 when the window starting at this window's end has a positive profit, 0.0 when
    it has not, NULL when it has no bars or no mean.
    """
    totals = windowed_totals(ticks, window, slide, time_col)
    m = totals.select(
        *WINDOW,
        "symbol",
        "n",
        mean_of("sum_open").alias("o"),
        mean_of("sum_high").alias("h"),
        mean_of("sum_low").alias("l"),
        mean_of("sum_close").alias("c"),
        F.col("sum_volume").alias("v"),
    )
    feats = m.select(
        *WINDOW,
        "symbol",
        F.try_divide(F.col("c") - F.col("o"), "c").alias("rel_profit"),
        F.try_divide(F.col("h") - F.col("l"), "c").alias("rel_range"),
        F.try_divide(F.col("h") - F.col("c"), "c").alias("rel_upper"),
        F.log1p("v").alias("log_volume"),
        F.log1p(F.greatest(F.col("n"), F.lit(0))).alias("log_n"),
    )
    nxt = m.select(
        F.col("symbol").alias("_s"),
        F.col("window_start").alias("_next_start"),
        ((F.col("c") - F.col("o")) > 0).cast("double").alias("label"),
    )
    return feats.join(
        nxt, feats.symbol.eqNullSafe(nxt._s) & (feats.window_end == nxt._next_start), "left"
    ).drop("_s", "_next_start")


def next_window_profit_sign(
    ticks: DataFrame,
    train_fraction: float = 0.7,
    window: str | int = 10,
    slide: str | int = 5,
    time_col: str = "ts",
) -> DataFrame:
    """Predicted probability that each symbol's next window shows a positive profit.

    The model is fitted on windows ending in the first ``train_fraction`` of the time
    span (a time split, so no future window leaks into training) and applied to all.
    Columns: symbol, window_start, window_end, probability, prediction, label, split. A window
    without all features, as one with a mean close of 0, has neither probability nor prediction.
    """
    usable = reduce(and_, [F.coalesce(F.abs(f) < float("inf"), F.lit(False)) for f in FEATURES])
    rows = window_features(ticks, window, slide, time_col).withColumn("usable", usable)
    lo, hi = rows.agg(F.min(F.unix_seconds("window_end")), F.max(F.unix_seconds("window_end"))).first()
    cut = lo + (hi - lo) * train_fraction
    tagged = rows.withColumn(
        "split", F.when(F.unix_seconds("window_end") <= F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
    )
    train = tagged.where(F.col("usable") & (F.col("split") == "train") & F.col("label").isNotNull())
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(tagged)
    return scored.select(
        "symbol",
        *WINDOW,
        F.when(F.col("usable"), vector_to_array("probability")[1]).alias("probability"),
        F.when(F.col("usable"), F.col("prediction")).alias("prediction"),
        "label",
        "split",
    )
