"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tickstream.llm.spelling import spelling_variants

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> list[tuple]:
    fold = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    n = Counter(fold(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and n[v] >= 5 * n[w] else None for w, v in best.items()}
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_random_words_of_few_letters(spark, seed):
    # Made up for the test: few letters, so very many words lie one edit apart.
    r = random.Random(seed)
    texts = [" ".join("".join(r.choices("abÄé", k=r.randint(5, 8))) for _ in range(4000)) for _ in range(10)]
    got = spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == expected(texts)


def test_forms_lead_on_to_a_root(spark):
    # Made up for the test: each word one letter from the next, and five times as rare.
    counts = {"harbour": 5, "harbours": 25, "harboars": 125, "harbo rs": 9, "HARBOARX": 625}
    texts = [f"{w}, " * n for w, n in counts.items()] + [None, "", "x" * 5000]
    got = {r.word: r for r in spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert {w: r.root for w, r in got.items()} == dict.fromkeys(["harbour", "harbours", "harboars", "harboarx"], "harboarx")
    assert sorted(map(tuple, got.values())) == expected(texts)


def test_odd_and_empty_tables(docs, odd_rows, no_docs):
    got = sorted(map(tuple, spelling_variants(docs).collect()))
    assert got == expected([t for _, t, *_ in odd_rows])
    assert spelling_variants(no_docs).isEmpty()
