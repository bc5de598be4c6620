"""Candles, silences and the backtest against plain Python over stored and odd ticks."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tickstream.plans import analytics, history

HOUR, TEN, FIVE = (timedelta(minutes=m) for m in (60, 10, 5))


def start(t, size):
    return t - (t - t.replace(hour=0, minute=0, second=0, microsecond=0)) % size


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ticks(request, spark, data_dir):
    folder = next((f for f in (f"{data_dir}/{request.param}", f"{data_dir}/../{request.param}") if os.path.isdir(f)), None)
    if not folder:
        pytest.skip("no odd tables")
    return spark.read.parquet(f"{folder}/ticks.parquet")


def as_dict(df, *key):
    rows = df.collect()
    found = {tuple(r[k] for k in key): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_candles(ticks):
    groups = defaultdict(list)
    for r in ticks.where("ts is not null").collect():
        if r["count"] is None or r["count"] >= 1:
            groups[(start(r.ts, HOUR), r.symbol)].append(r)
    got = as_dict(history.candles(ticks), "window_start", "symbol")
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        prices = {
            c: [(r.ts, (r.arrival_ts is not None, r.arrival_ts), r[c] / (r["count"] or 1)) for r in rows if r[c] is not None]
            for c in ("open", "high", "low", "close")
        }
        pick = lambda c, choose: choose(prices[c], default=(None,))[-1]
        value = lambda c, choose: choose([p for *_, p in prices[c]], default=None)
        want = (pick("open", min), value("high", max), value("low", min), pick("close", max))
        row = got[key]
        assert (row.open, row.high, row.low, row.close) == want
        assert row.volume == pytest.approx(sum(abs(r.volume or 0.0) for r in rows))
    twice = as_dict(history.candles(ticks.union(ticks)), "window_start", "symbol")
    assert all(twice[k][2:7] == r[2:7] for k, r in got.items())


def test_silences_explain_every_missing_average(ticks):
    got = history.silences(ticks).collect()
    times = defaultdict(set)
    for r in ticks.where("ts is not null").select("symbol", "ts").collect():
        times[r.symbol].add(r.ts)
    want = []
    for symbol, seen in times.items():
        seen = sorted(seen)
        for a, b in zip(seen, seen[1:]):
            first, n = start(a, FIVE) + FIVE, 0
            while first + n * FIVE + TEN <= b:
                n += 1
            want += [(symbol, a, b, n)] * (n > 0)
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)

    missed = defaultdict(int)
    for r in got:
        missed[r.symbol] += r.missed_windows
    spans = analytics.sma(ticks).groupBy("symbol").agg(F.count("*").alias("n"), F.min("window_start").alias("a"), F.max("window_start").alias("b"))
    for r in spans.collect():
        assert r.n + missed[r.symbol] == (r.b - r.a) / FIVE + 1


def test_backtest(ticks):
    ratios = defaultdict(dict)
    for r in analytics.window_means(ticks).collect():
        if r.avg_open and r.avg_close is not None:
            ratios[r.window_start][r.symbol] = r.avg_close / r.avg_open
    picks = [("profit", r) for r in analytics.top_profit(ticks).collect()] + [("volume", r) for r in analytics.top_volume(ticks).collect()]
    got = as_dict(history.pick_backtest(ticks), "method", "window_end")
    assert len(got) == len(picks)
    for method, pick in picks:
        row, after = got[(method, pick.window_end)], ratios[pick.window_end]
        assert row.symbol == pick.symbol and row.next_ratio == after.get(pick.symbol)
        assert row.market_ratio == (pytest.approx(sum(after.values()) / len(after)) if after else None)


def test_later_ticks_never_change_a_pick(ticks):
    end = ticks.agg(F.percentile_approx("ts", 0.5)).first()[0]
    end = start(end, FIVE)
    before = history.pick_backtest(ticks.where(F.col("ts") < F.lit(end))).where(F.col("window_end") <= F.lit(end))
    whole = history.pick_backtest(ticks).where(F.col("window_end") <= F.lit(end))
    picks = lambda df: sorted(map(tuple, df.select("method", "window_end", "symbol").collect()), key=str)
    assert picks(before) == picks(whole)
