"""Hard negatives against sorting every anchor's scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickstream.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def expected(rows: list[tuple], every: int) -> list[tuple]:
    rows = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2])]
    whole = [[int(np.floor(256 * float(np.float32(x)))) for x in v] for _, _, v, *_ in rows]
    out = []
    for (anchor, label, *_), a in zip(rows, whole):
        if anchor % every:
            continue
        scores = [(-sum(x * y for x, y in zip(a, b)), i, lab) for (i, lab, *_), b in zip(rows, whole) if i != anchor]
        for p, positive, _ in sorted(s for s in scores if s[2] == label)[:5]:
            far = sorted(s for s in scores if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p)
            out += [(anchor, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(far[:3], 1)]
    return sorted(out)


def made(seed: int, n: int, width: int, size: float = 1.0) -> list[tuple]:
    r = np.random.default_rng(seed)
    centre = r.normal(size=width)
    # Rounded values give many equal scores.
    return [(i, int(r.integers(3)), [float(x) for x in np.round(size * (centre + r.normal(size=width)), 1)], "x") for i in range(n)]


@pytest.mark.parametrize("width, size", [(3, 1.0), (70, 1.0), (130, 3000.0)])
def test_equal_to_sorted_scores(spark, monkeypatch, width, size):
    monkeypatch.setattr(hn, "TILE_ROWS", 70)
    monkeypatch.setattr(hn, "TILE_ANCHORS", 9)
    rows = made(width, 260, width, size)
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, 10)


def test_odd_rows_take_no_part(spark):
    rows = made(5, 60, 4)
    odd = [
        (100, None, [1.0] * 4, None), (101, 1, None, None), (102, 1, [None, 1.0, 1.0, 1.0], None),
        (103, 1, [float("nan")] * 4, None), (104, 1, [float("inf")] * 4, None), (105, 1, [3e30] * 4, None),
    ]
    alone = [(110, 9, [1.0, 0.0, 0.0, 0.0], None)]
    short = [(111, 1, [1.5], None), (112, 0, [], None)]
    table = spark.createDataFrame([*rows, *rows[:9], *odd, *alone, *short], SCHEMA)
    filled = [(i, lab, [*v, *[0.0] * (4 - len(v))], None) for i, lab, v, _ in short]
    got = hn.hard_negatives(table, F.col("id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == expected([*rows, *alone, *filled], 5)
    assert hn.hard_negatives(table.limit(0), F.col("id") % 5 == 0).isEmpty()


def test_products_are_exact_up_to_the_bound():
    r = np.random.default_rng(1)
    a, b = r.integers(-(1 << 26), 1 << 26, (5, 90)), r.integers(-(1 << 26), 1 << 26, (7, 90))
    got = hn.exact_products(hn.residues(a, hn.PRIMES), hn.residues(b, hn.PRIMES), hn.PRIMES)
    assert (got == a @ b.T).all()
