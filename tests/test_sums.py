"""Order-independent sums: exact against rational arithmetic, equal after repartitioning."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tickstream.operators.sums import exact_sum
from tickstream.plans import analytics


def test_sums_are_those_of_rational_numbers(spark):
    r = random.Random(3)
    groups = {
        "prices": [r.uniform(-1, 1) * 10 ** r.randint(-8, 12) for _ in range(3000)],
        "cancel": [1e15, 0.1, -1e15, 0.2, 1e-9],
        "tenths": [0.1] * 1000,
        "large": [2.0**70, 1.0, -(2.0**70)],
    }
    rows = [(g, v) for g, values in groups.items() for v in values]
    got = dict(spark.createDataFrame(rows, "g string, v double").repartition(7).groupBy("g").agg(exact_sum("v")).collect())
    for g, values in groups.items():
        assert math.isclose(got[g], float(sum(map(Fraction, values))), rel_tol=1e-15, abs_tol=1e-20), g


def test_values_without_a_finite_sum(spark):
    inf, nan = math.inf, math.nan
    rows = [("inf", inf), ("inf", 1.0), ("nan", nan), ("nan", 1.0), ("both", inf), ("both", -inf), ("null", None), ("huge", 1e300)]
    got = dict(spark.createDataFrame(rows, "g string, v double").groupBy("g").agg(exact_sum("v")).collect())
    assert got["inf"] == inf and math.isnan(got["nan"]) and math.isnan(got["both"])
    assert got["null"] is None and got["huge"] == 1e300


@pytest.mark.parametrize("ranking", [analytics.profit_ranking, analytics.volume_ranking, analytics.volume_share])
def test_values_and_ranks_survive_repartitioning(spark, data_dir, ranking):
    ticks = spark.read.parquet(f"{data_dir}/sf0.1/ticks.parquet")

    def digest(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()

    first = digest(ranking(ticks))
    for parts, seed in ((3, 1), (8, 2), (13, 3)):
        assert digest(ranking(ticks.orderBy(F.rand(seed)).repartition(parts))) == first
