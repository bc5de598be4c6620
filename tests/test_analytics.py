"""Windowed totals, means and rankings on small hand-built ticks, and their laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickstream.operators.totals import normalize_ticks, sliding_totals, tick_totals, tumbling_totals
from tickstream.plans import analytics

SCHEMA = (
    "symbol string, t string, count int, total double, open double, high double, "
    "low double, close double, volume double"
)


def ticks(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("ts", F.to_timestamp("t")).drop("t")


def test_a_row_of_several_bars_weighs_as_many(spark):
    # Sums over three bars beside one bar, all in one window.
    df = ticks(spark, [("A", "2024-01-01 00:05:00", 3, 0.0, 6.0, 9.0, 3.0, 12.0, 2.0), ("A", "2024-01-01 00:09:59", 1, 0.0, 2.0, 3.0, 1.0, 0.0, 2.0)])
    row = analytics.window_means(df).where("minute(window_start) = 5").first()
    assert (row.n, row.avg_open, row.avg_high, row.avg_low, row.avg_close) == (4, 2.0, 3.0, 1.0, 3.0)


def test_missing_prices_count_as_zero_and_losses_are_ranked(spark):
    df = ticks(
        spark,
        [
            ("gain", "2024-01-01 00:05:00", 1, 0.0, 1.0, 1.0, 1.0, 4.0, 0.0),
            ("no close", "2024-01-01 00:05:00", 1, 0.0, 2.0, 2.0, 2.0, None, 0.0),
            ("no open", "2024-01-01 00:05:00", None, 0.0, None, 2.0, 2.0, 1.0, 0.0),
            ("no bars", "2024-01-01 00:05:00", 0, 0.0, 1.0, 1.0, 1.0, 1.0, 0.0),
        ],
    )
    ranks = {r.symbol: (r.rank, r.profit) for r in analytics.profit_ranking(df).where("minute(window_start) = 5").collect()}
    assert ranks == {"gain": (1, 3.0), "no open": (2, 1.0), "no close": (3, -2.0), "no bars": (4, None)}


def test_true_mean_and_counts(spark):
    rows = [("A", f"2024-01-01 00:0{i % 5}:00", 1, 0.0, 0.0, 0.0, 0.0, 100.0, 1.0) for i in range(10)]
    rows += [
        ("B", "2024-01-01 00:01:00", 3, 0.0, 0.0, 0.0, 0.0, 30.0, 1.0),
        ("B", "2024-01-01 00:02:00", 1, 0.0, 0.0, 0.0, 0.0, 10.0, 1.0),
        ("C", "2024-01-01 00:01:00", 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("D", "2024-01-01 00:01:00", 1, 0.0, 0.0, 0.0, 0.0, 10.0, 1.0),
        ("D", "2024-01-01 00:02:00", 1, 0.0, 0.0, 0.0, 0.0, None, None),
    ]
    out = {(r.symbol): r for r in analytics.sma(ticks(spark, rows)).where("minute(window_start) = 0").collect()}
    assert out["A"].n == 10 and out["A"].sma_close == 100.0
    assert out["B"].n == 4 and out["B"].sma_close == 10.0
    assert out["C"].sma_close is None
    assert out["D"].sma_close == 5.0


def test_window_boundaries_and_gaps(spark):
    df = ticks(spark, [("A", "2024-01-01 00:05:00", 1, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0)])
    starts = sorted(r.window_start.minute for r in analytics.sma(df).collect())
    assert starts == [0, 5]
    gapped = ticks(
        spark,
        [
            ("A", "2024-01-01 00:02:00", 1, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0),
            ("A", "2024-01-01 00:07:00", 1, 0.0, 2.0, 2.0, 2.0, 2.0, 2.0),
        ],
    )
    rows = analytics.gapped_sma(gapped, 5, 10).collect()
    assert len(rows) == 1 and rows[0].sma_close == 1.0
    assert (rows[0].window_end - rows[0].window_start).seconds == 300
    gapped2 = analytics.gapped_sma(gapped, "5 minutes", "10 minutes").collect()
    assert [r.sma_close for r in gapped2] == [1.0]


def test_signed_volume_and_ties(spark):
    df = ticks(
        spark,
        [
            ("A", "2024-01-01 00:01:00", 1, 0.0, 1.0, 1.0, 1.0, 1.0, -5.0),
            ("A", "2024-01-01 00:06:00", 1, 0.0, 1.0, 1.0, 1.0, 1.0, 3.0),
            ("B", "2024-01-01 00:01:00", 1, 0.0, 1.0, 1.0, 1.0, 2.0, 5.0),
            (None, "2024-01-01 00:01:00", 1, 0.0, 1.0, 1.0, 1.0, 2.0, 5.0),
            ("C", "2024-01-01 00:01:00", 1, 0.0, 1.0, 1.0, 1.0, 2.0, 5.0),
        ],
    )
    ten = {r.symbol: r.total_volume for r in analytics.volume_ranking(df, 10).collect() if r.symbol == "A"}
    assert ten == {"A": 8.0}
    five = sorted(r.total_volume for r in analytics.volume_ranking(df, 5).collect() if r.symbol == "A")
    assert five == [3.0, 5.0]
    first = analytics.volume_ranking(df, 5).where("minute(window_start) = 0").orderBy("rank").collect()
    # All four traded 5 in that interval: ties go by symbol, NULL last.
    assert [r.symbol for r in first] == ["A", "B", "C", None]
    top = analytics.top_volume(df, 5).where("minute(window_start) = 0").first()
    assert top.symbol == "A"


def test_all_null_profit_window_still_has_a_top_row(spark):
    df = ticks(spark, [("A", "2024-01-01 00:01:00", 0, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0)])
    rows = analytics.top_profit(df).collect()
    assert len(rows) == 2 and all(r.symbol == "A" and r.profit is None for r in rows)


def test_laws_on_stored_ticks(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/ticks.parquet")
    with_ts = df.where("ts is not null")
    n_ts = with_ts.select(F.sum(F.coalesce("count", F.lit(1)))).first()[0]
    assert sliding_totals(df).select(F.sum("n")).first()[0] == 2 * n_ts
    by_symbol = tumbling_totals(df).groupBy("symbol").agg(F.sum("n").alias("n"), F.sum("sum_volume").alias("v"))
    whole = tick_totals(with_ts).select("symbol", F.col("n").alias("n2"), F.col("sum_volume").alias("v2"))
    joined = by_symbol.join(whole, by_symbol.symbol.eqNullSafe(whole.symbol))
    assert joined.where("n != n2 or abs(v - v2) > 1e-6 * abs(v2)").count() == 0
    assert joined.count() == whole.count()
    once = normalize_ticks(df)
    twice = normalize_ticks(once)
    assert once.exceptAll(twice).count() == 0
    flipped = df.withColumn("volume", -F.col("volume"))
    a = analytics.volume_ranking(df).select("window_start", "symbol", "rank")
    b = analytics.volume_ranking(flipped).select("window_start", "symbol", "rank")
    assert a.exceptAll(b).count() == 0
    ranked = analytics.profit_ranking(df)
    bad = ranked.groupBy("window_start").agg(F.count("*").alias("c"), F.max("rank").alias("m")).where("c != m")
    assert bad.count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/ticks.parquet")
    a = analytics.sma(df).select("window_start", "symbol", "n", F.round("sma_close", 6).alias("m"))
    b = analytics.sma(df.repartition(13)).select("window_start", "symbol", "n", F.round("sma_close", 6).alias("m"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_plans_stay_in_the_jvm(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/ticks.parquet")
    for plan in (analytics.profit_ranking(df), analytics.multi_horizon_sma(df), analytics.top_profit(df)):
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in text
        assert "ReadSchema" in text or "FileScan" in text
