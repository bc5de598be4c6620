"""Result files: line format, per-window folders, rewrites, merges and drift."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tickstream.functions.lines import format_line, line_symbol, line_value
from tickstream.plans.snapshots import (
    merge_snapshots,
    parse_lines,
    read_snapshot_store,
    read_snapshots,
    snapshot_drift,
    write_lines,
    write_snapshots,
)


def test_lines_round_trip(spark):
    rows = [("Q1", 12.375), ("q", -1.0e-4), (None, 1.0e7), ("A,B", 0.0), ("Z", None), ("N", float("nan"))]
    df = spark.createDataFrame(rows, "symbol string, v double")
    out = df.select("symbol", "v", format_line(F.col("symbol"), F.col("v")).alias("line")).withColumns(
        {"s2": line_symbol(F.col("line")), "v2": line_value(F.col("line"))}
    ).collect()
    lines = {r.symbol: r.line for r in out}
    assert lines["Q1"] == "(Q1,12.375)" and lines["q"] == "(q,-1.0E-4)"
    assert lines[None] == "(null,1.0E7)" and lines["Z"] == "(Z,null)"
    for r in out:
        assert r.s2 == (r.symbol if r.symbol is not None else "null")
        if r.v is None:
            assert r.v2 is None
        elif r.v != r.v:
            assert r.v2 != r.v2
        else:
            assert r.v2 == r.v


def result(spark, rows):
    return spark.createDataFrame(rows, "t string, symbol string, sma_close double").select(
        F.to_timestamp("t").alias("window_end"), "symbol", "sma_close"
    )


def test_write_one_file_per_window_and_replace_only_rewritten(spark, tmp_path):
    path = str(tmp_path / "sma")
    first = result(spark, [("2024-01-01 00:10:00", "B", 2.0), ("2024-01-01 00:10:00", None, 3.0),
                           ("2024-01-01 00:10:00", "A", 1.0), ("2024-01-01 00:15:00", "A", 5.0)])
    write_snapshots(first, path, "sma_close")
    folders = sorted(f for f in os.listdir(path) if not f.startswith(("_", ".")))
    assert folders == ["1704067800000", "1704068100000"]
    for f in folders:
        assert len([x for x in os.listdir(os.path.join(path, f)) if x.startswith("part-")]) == 1
    back = read_snapshot_store(spark, path).where("folder = '1704067800000'").collect()
    assert sorted((r.line_no, r.line) for r in back) == [(1, "(A,1.0)"), (2, "(B,2.0)"), (3, "(null,3.0)")]
    untouched = os.path.join(path, "1704068100000")
    before = sorted(os.listdir(untouched))
    write_snapshots(result(spark, [("2024-01-01 00:10:00", "C", 9.0)]), path, "sma_close")
    again = {r.folder: r.line for r in read_snapshot_store(spark, path).collect()}
    assert again == {"1704067800000": "(C,9.0)", "1704068100000": "(A,5.0)"}
    assert sorted(os.listdir(untouched)) == before
    assert sorted(f for f in os.listdir(path) if not f.startswith(".")) == folders


def test_read_stored_lines(spark):
    stored = spark.createDataFrame(
        [("profit", "100", 1, "(A,1.0)"), ("profit", "100", 2, "(null,NaN)"),
         ("profit", "1700000000123", 1, "(B,-1.0E-4)"), ("profit", "200", 1, "(C,Infinity)")],
        "program string, folder string, line_no int, line string",
    )
    typed = {(r.folder, r.line_no): (r.folder_ms, r.symbol, r.value) for r in read_snapshots(stored).collect()}
    assert typed[("100", 2)][1] == "null" and typed[("100", 2)][2] != typed[("100", 2)][2]
    assert typed[("1700000000123", 1)] == (1700000000123, "B", -1.0e-4)
    assert typed[("200", 1)][2] == float("inf")


def test_merge_replaces_recomputed_windows_in_the_store(spark, tmp_path):
    path = str(tmp_path / "store")
    stored = [("1704067800000", 2, "(B,1.0)"), ("1704067800000", 1, "(A,2.0)"), ("1700000000123", 1, "(B,-1.0E-4)")]
    write_lines(spark.createDataFrame(stored, "folder string, line_no int, line string"), path)
    kept = os.path.join(path, "1700000000123", "part-00000.txt")
    os.utime(kept, (1, 1))
    fresh = result(spark, [("2024-01-01 00:10:00", "Z", 9.0), ("2024-01-01 00:15:00", "A", 5.0)])
    for _ in range(2):
        merged = merge_snapshots(spark, path, fresh, "sma_close")
        assert sorted(map(tuple, merged.collect())) == [
            ("1700000000123", 1, "B", -1.0e-4, False), ("1704067800000", 1, "Z", 9.0, True), ("1704068100000", 1, "A", 5.0, True),
        ]
        # The other window's file was not written again, and no staging folder is left.
        assert os.path.getmtime(kept) == 1
        assert len([f for f in os.listdir(path) if not f.startswith(".")]) == 3


def test_drift_matches_null_symbols(spark):
    stored = spark.createDataFrame(
        [("600000", 1, "(A,1.5)"), ("600000", 2, "(null,NaN)"), ("600000", 3, "(Q,1.0)")],
        "folder string, line_no int, line string",
    )
    sma = spark.createDataFrame([(600, "A", 1.0), (600, None, 2.0)], "e long, symbol string, sma_close double").select(
        F.timestamp_seconds("e").alias("window_end"), "symbol", "sma_close"
    )
    rows = {r.line_no: r for r in snapshot_drift(stored, sma).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].diff == pytest.approx(0.5)
    assert rows[2].diff != rows[2].diff and rows[2].symbol == "null"


def test_parse_lines_keeps_commas_in_symbols(spark):
    df = spark.createDataFrame([("(A,B,1.0)",)], "line string")
    r = parse_lines(df).first()
    assert (r.symbol, r.value) == ("A,B", 1.0)


def test_backfill_writes_ranked_lines_in_order(spark, tmp_path):
    from tickstream.plans.snapshots import backfill_snapshots

    rows = []
    for i, sym in enumerate(["D", "A", "C", "B", None]):
        for minute in (1, 6):
            rows.append((sym, f"2024-01-01 00:0{minute}:00", 1, 0.0, 10.0, 11.0, 9.0, 10.0 + (i % 3), float(10 * i - 20)))
    ticks = spark.createDataFrame(
        rows,
        "symbol string, t string, count int, total double, open double, high double, low double, close double, volume double",
    ).withColumn("ts", F.to_timestamp("t")).drop("t")
    path = str(tmp_path / "backfill")
    out = backfill_snapshots(spark, ticks, path).collect()
    again = backfill_snapshots(spark, ticks, path).collect()
    assert sorted(map(tuple, out), key=str) == sorted(map(tuple, again), key=str)
    by_file = {}
    for r in out:
        by_file.setdefault((r.program, r.folder), []).append((r.line_no, r.symbol, r.value))
    for (program, _), lines in by_file.items():
        lines.sort()
        assert [n for n, _, _ in lines] == list(range(1, len(lines) + 1))
        if program in ("profit", "volume"):
            keys = [(-v, s == "null", s) for _, s, v in lines]
            assert keys == sorted(keys)
        else:
            syms = [s for _, s, _ in lines]
            assert syms == sorted(syms, key=lambda s: (s == "null", s))
    assert {p for p, _ in by_file} == {"sma", "profit", "volume"}


def test_result_lines_read_back_exactly(spark, data_dir):
    from tickstream.plans import analytics

    ranked = analytics.profit_ranking(spark.read.parquet(f"{data_dir}/sf0.01/ticks.parquet"))
    lines = analytics.result_lines(ranked, "profit").join(
        ranked.select("window_end", "rank", "symbol", "profit"), ["window_end", "rank"]
    )
    back = lines.select(
        "symbol", "profit", line_symbol(F.col("line")).alias("s"), line_value(F.col("line")).alias("v")
    )
    bad = back.where(
        ~(F.coalesce(F.col("symbol"), F.lit("null")) == F.col("s"))
        | ~F.col("v").eqNullSafe(F.col("profit"))
    )
    assert bad.count() == 0
