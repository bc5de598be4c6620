"""Small made-up documents, odd rows among them, for the corpus operators."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

# Python workers import the library from where the tests do.
os.environ["PYTHONPATH"] = f"{Path(__file__).resolve().parents[2]}:{os.environ.get('PYTHONPATH', '')}"

SCHEMA = "doc_id long, text string, lang string, source string, shard int, n long"


def words(seed: int, n: int, letters: str = "abcdefghij") -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    base = words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    texts = [
        " ".join(base), " ".join(base), " ".join(near), " ".join(words(2, 90) + base[20:80]), None, "", " \n\t ",
        "one", "one", "One two", "é ü ß " * 12, "same same " * 60, " ".join(words(3, 9000)), "1 2 3 ###\n\n---",
    ]
    rows = [(i, t, ["en", "de", None][i % 3], f"src{i % 2}", 7, 8) for i, t in enumerate(texts)]
    return [*rows, (None, "no id " * 30, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, odd_rows):
    """Documents with nulls, repeats, a long text and columns named like results."""
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
