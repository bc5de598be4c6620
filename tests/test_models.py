"""Volume forecast against a brute-force computation; profit-sign model on held-out windows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickstream.plans.analytics import window_means
from tickstream.plans.models import next_window_profit_sign, volume_forecast
from tickstream.plans.preview import console_preview


def test_volume_forecast_matches_brute_force(spark):
    base = datetime(2024, 1, 1)
    rows = []
    # Made-up bars: symbol A trades in most intervals, B in a few, one NULL symbol bar.
    for i in range(40):
        if i % 7 != 3:
            rows.append(("A", base + timedelta(minutes=5 * i + 1), float(i + 1)))
        if i % 9 == 0:
            rows.append(("B", base + timedelta(minutes=5 * i + 2), -2.0 * i))
    rows.append((None, base + timedelta(minutes=7), 4.0))
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, volume double")
    got = volume_forecast(df, 5, 12).toPandas()

    bars = pd.DataFrame(rows, columns=["symbol", "ts", "volume"])
    bars["k"] = ((bars.ts - base) // timedelta(minutes=5)).astype(int)
    bars["v"] = bars.volume.abs()
    per = bars.groupby([bars.symbol.fillna("<null>"), "k"]).v.sum()
    expected = {}
    for (sym, k) in per.index:
        hist = sum(per.get((sym, j), 0.0) for j in range(k - 11, k + 1))
        expected[(sym, k + 1)] = (hist / 12, per.get((sym, k + 1)))
    assert len(got) == len(expected)
    for r in got.itertuples():
        k = int((r.window_start - pd.Timestamp(base)) / timedelta(minutes=5))
        sym = "<null>" if r.symbol is None else r.symbol
        fc, actual = expected[(sym, k)]
        assert r.forecast_volume == pytest.approx(fc)
        assert (pd.isna(r.actual_volume) and actual is None) or r.actual_volume == pytest.approx(actual)


def signal_ticks(spark, symbols=20, blocks=300, seed=7):
    """Made-up bars where a heavy-volume 10-minute block is always followed by a rising one."""
    import random

    rnd = random.Random(seed)
    base = datetime(2024, 1, 1)
    rows = []
    for s in range(symbols):
        heavy = [rnd.random() < 0.5 for _ in range(blocks)]
        for b in range(blocks):
            rising = heavy[b - 1] if b > 0 else rnd.random() < 0.5
            open_ = 100.0 + rnd.random()
            close = open_ + (0.5 if rising else -0.5) * (0.5 + rnd.random())
            volume = (1000.0 if heavy[b] else 10.0) * (0.5 + rnd.random())
            ts = base + timedelta(minutes=10 * b + 1)
            rows.append((f"S{s}", ts, 1, 0.0, open_, max(open_, close) + 0.1, min(open_, close) - 0.1, close, volume))
    schema = "symbol string, ts timestamp, count int, total double, open double, high double, low double, close double, volume double"
    return spark.createDataFrame(rows, schema)


def held_out_accuracy(scored):
    test = scored.where("split = 'test' and label is not null")
    return test.agg(F.count("*"), F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()


def test_profit_sign_model_learns_a_real_signal(spark):
    n, accuracy = held_out_accuracy(next_window_profit_sign(signal_ticks(spark)))
    assert n > 1000
    assert accuracy > 0.9


def test_profit_sign_model_on_stored_ticks(spark, data_dir):
    ticks = spark.read.parquet(f"{data_dir}/sf0.01/ticks.parquet")
    scored = next_window_profit_sign(ticks)
    n, accuracy = held_out_accuracy(scored)
    # Stored bars carry no usable signal, so only the shape of the result is checked.
    assert n > 100 and 0.0 <= accuracy <= 1.0
    assert scored.where("probability < 0 or probability > 1").count() == 0
    # Every window has a row; one whose mean close is missing or 0 has no prediction.
    means = window_means(ticks)
    assert scored.count() == means.count()
    without = means.where("avg_close is null or avg_close = 0").count()
    assert without and scored.where("prediction is null and probability is null").count() == without
    train_end = scored.where("split = 'train'").agg(F.max("window_end")).first()[0]
    test_start = scored.where("split = 'test'").agg(F.min("window_end")).first()[0]
    assert train_end < test_start


def test_console_preview_prints_three_stages(spark, data_dir, capsys):
    from tickstream.plans.intake import decoded_records

    records = spark.read.parquet(f"{data_dir}/sf0.001/tick_messages.parquet")
    out = console_preview(decoded_records(records), "profit", rows=10).collect()
    printed = capsys.readouterr().out
    assert printed.count("only showing top 10 rows") + printed.count("+--") >= 3
    by_stage = {}
    for r in out:
        by_stage.setdefault(r.stage, []).append(r.row_no)
    assert {k: sorted(v) for k, v in by_stage.items()} == {s: list(range(1, 11)) for s in ("ticks", "totals", "results")}


def test_console_preview_decodes_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(symbol):
        seen.add(1)
        return symbol

    # Made-up ticks: a minute apart.
    ticks = spark.range(30).selectExpr(
        "'AB' symbol", "timestamp_seconds(id * 60) arrival_ts", "id offset", "1 count", "string(null) reject_reason",
        *(f"double(id) {c}" for c in ("total", "open", "high", "low", "close", "volume")),
    )
    out = console_preview(ticks.withColumn("symbol", F.udf(count, "string")("symbol")), rows=3, show=True).collect()
    assert (len(out), seen.value) == (9, 30)
