"""Groups of spelling variants: words one edit apart, led by their most frequent form.

Of two words one edit apart, the longer (or either, if equal) is cut into two disjoint
chunks, its first and its last half. One edit leaves a chunk whole, and the other word holds
that chunk as a gram at the same place or, if it is shorter, one place earlier. Only the grams
at those places can meet a chunk, so only these are joined.

Many words share a half ("inter..."), which would compare them all with one another. But the
edit lies in the rest of the word, and leaves the first or the last half of that rest whole as
well. So a chunk is joined together with such a piece, about three quarters of the word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.session import run_dir

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _written(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)``: runs of letters with A-Z lower-cased, ``n`` times in all texts.

    Null and empty texts hold no words. Shorter and rarer words are left out.
    """
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[{LETTERS}]{{{min_length},}}"), 0)
    words = docs.select(F.explode(runs).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _chunks(length: str) -> Column:
    """The word's two grams of half of ``length``, each with either piece of the rest."""
    half, piece = f"({length} div 2)", f"(({length} - {length} div 2) div 2)"
    parts = [
        (f"left(word, {half} + {piece})", "''"),
        (f"left(word, {half})", f"right(word, {piece})"),
        (f"right(word, {half})", f"left(word, {piece})"),
        (f"right(word, {half} + {piece})", "''"),
    ]
    rows = [f"struct({length} as size, {i} as place, {gram} as gram, {rest} as piece)" for i, (gram, rest) in enumerate(parts)]
    return F.expr(f"inline(array({', '.join(rows)}))")


def _renamed(*columns: str) -> Column:
    return F.struct(*[F.col(c).alias(name) for c, name in zip(columns, ("word", "n", "near", "near_n"))])


def near_words(counts: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: every two words of ``(word, n)`` that are one edit apart.

    An edit inserts, deletes or replaces one code point. Words need four of them or more.
    """
    sized = counts.select("word", "n", F.length("word").alias("own"))
    longer = sized.select("word", "n", _chunks("own"))
    # The other word is as long as the chunked one, or one shorter.
    other = sized.select("word", "n", F.explode(F.array(F.col("own"), F.col("own") + 1)).alias("whole"))
    other = other.select(F.col("word").alias("near"), F.col("n").alias("near_n"), _chunks("whole"))
    met = longer.join(other, ["size", "place", "gram", "piece"])
    once = (F.length("near") < F.length("word")) | (F.col("near") < F.col("word"))
    pairs = met.where(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n").distinct()
    return pairs.select(
        F.inline(F.array(F.struct("word", "n", "near", "near_n"), _renamed("near", "near_n", "word", "n")))
    )


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """``(word, root)``: where ``steps`` steps from word to form lead."""
    roots = forms.select("word", F.col("form").alias("root"))
    onward = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    for _ in range(steps - 1):
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots


def spelling_variants(
    docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5, times: int = 5
) -> DataFrame:
    """Every word of the texts with the form that it is probably a misspelling of.

    Columns: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``. A word's form is the
    most frequent word one edit away (of equals, the first in code-point order), if that is at
    least ``times`` as frequent; else null. ``root`` is the last word that following forms leads
    to, the word itself if it has none. ``n_near`` counts the words one edit away.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    counts = _written(word_counts(docs, text, min_length, min_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(counts).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.order") >= times * F.col("n")
    near = _written(
        near.select(
            "word",
            "n_near",
            F.when(leads, F.col("best.form")).alias("form"),
            F.when(leads, -F.col("best.order")).alias("form_n"),
        ),
        "near-words",
    )
    # Each step multiplies the frequency, so the most frequent word bounds their number.
    most = counts.agg(F.max("n")).first()[0] or 1
    roots = _roots(near.where("form is not null"), max(1, math.floor(math.log(most, times)) + 1))
    return (
        counts.join(near, "word", "left")
        .join(roots, "word", "left")
        .select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
        )
    )
