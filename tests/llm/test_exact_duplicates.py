"""Exact copies against a plain grouping of whole texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from tickstream.llm import exact_duplicates


def expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    best = {t: max(ids, key=lambda i: (i is not None, i)) for t, ids in groups.items()}
    return [
        (i, best[t or ""], len(groups[t or ""]), i == best[t or ""], hashlib.sha256((t or "").encode()).hexdigest())
        for i, t, *_ in rows
    ]


def test_report_on_odd_rows(docs, odd_rows, no_docs):
    got = exact_duplicates.duplicate_report(docs)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected(odd_rows), key=str)
    assert exact_duplicates.duplicate_report(no_docs).isEmpty()


def test_rare_and_frequent_texts_are_settled_alike(spark, monkeypatch):
    # Room for two frequent texts: the others take the way through the shuffle.
    monkeypatch.setattr(exact_duplicates, "FREQUENT", 2)
    rows = [(i, f"text {min(i % 40, 3 + i % 7)}") for i in range(900)]
    got = exact_duplicates.duplicate_report(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_one_row_stays_of_repeated_rows_with_all_columns(spark, docs):
    rows = [(7, "a", 1), (7, "a", 1), (None, "b", 2), (None, "b", 2), (3, "a", 5), (1, None, 0), (2, "", 0)]
    made = spark.createDataFrame(rows, "doc_id long, text string, group_size int")
    left = exact_duplicates.drop_duplicates(made)
    assert sorted(map(tuple, left.collect()), key=str) == [(2, "", 0), (7, "a", 1), (None, "b", 2)]
    assert exact_duplicates.drop_duplicates(docs).columns == docs.columns
