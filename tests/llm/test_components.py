"""Components of random graphs and of a long path, against a plain search."""

from __future__ import annotations

import random

from tickstream.llm import components as module


def smallest_reached(edges: list[tuple[int, int]]) -> dict[int, int]:
    beside: dict[int, set[int]] = {}
    for a, b in edges:
        if a != b:
            beside.setdefault(a, set()).add(b)
            beside.setdefault(b, set()).add(a)
    found: dict[int, int] = {}
    for start in sorted(beside):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting.extend(beside[node])
    return found


def test_components_in_few_rounds(spark, monkeypatch):
    r = random.Random(4)
    path = r.sample(range(1000, 9000), 600)
    edges = [*zip(path, path[1:]), *((r.randrange(400), r.randrange(400)) for _ in range(220)), (7, 7), (7, 7)]
    written, tables = module._written, []
    monkeypatch.setattr(module, "_written", lambda df: tables.append(1) or written(df))
    got = module.components(spark.createDataFrame(edges, "a long, b long"))
    assert {row.node: row.component for row in got.collect()} == smallest_reached(edges)
    assert got.count() == len(smallest_reached(edges))
    assert len(tables) <= 14


def test_no_edges(spark):
    assert module.components(spark.createDataFrame([(3, 3)], "a long, b long")).isEmpty()
