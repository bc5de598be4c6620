"""Quality rules whose cutoffs are proven on labelled documents.

Every document gets a few rates that junk has in excess. For each language and rate, a
grid of cutoffs is tested on the documents labelled good: a cutoff is allowed only if an
exact binomial test shows that it rejects no more than its share of the risk. The tests of
all languages, rates and cutoffs share one error probability (Bonferroni), so with
probability ``1 - error`` no language loses more than ``risk`` of its good documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
# The cutoffs to test for each rate; a document at or above the cutoff is junk.
CUTOFFS = {
    "symbol_rate": [0.05, 0.1, 0.2, 0.4, 0.8, 1.6],
    "stutter_rate": [0.05, 0.1, 0.2, 0.4, 0.6, 0.8],
    "repeat_rate": [0.05, 0.1, 0.15, 0.2, 0.25],
    "dup_line_rate": [0.1, 0.2, 0.3, 0.5, 0.7, 0.9],
    "word_length": [6.5, 7.0, 7.5, 8.0, 9.0, 12.0],
}


def _pairwise(hashes: str, step: int) -> Column:
    """The hash of each element with the one ``step`` places on."""
    moved = F.slice(hashes, step + 1, F.greatest(F.size(hashes), F.lit(1)))
    return F.zip_with(hashes, moved, lambda a, b: F.xxhash64(a, b))


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the counts that the rules are made of.

    * ``n_words``: runs of anything but white space; ``word_chars``: characters in them;
    * ``n_symbols``: characters of ``#*$%&|<>``;
    * ``n_lines``, ``n_dup_lines``: lines with a word, and those equal to an earlier one;
    * ``n_repeat_words``: words inside runs of eight words that occur twice or more;
    * ``n_stutters``: words equal to the one before.

    A null text has none of anything. Runs are compared by 64-bit hashes inside one text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    step = docs.withColumns(
        {
            "__words": F.array_remove(F.split(whole, SPACE), ""),
            "__lines": F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
            "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
        }
    ).drop(text)
    step = step.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
            "n_lines": F.size("__lines").cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "__h": F.transform("__words", lambda w: F.xxhash64(w)),
        }
    ).drop("__words", "__lines")
    after = F.slice("__h", 2, F.greatest(F.size("__h"), F.lit(1)))
    step = step.withColumns(
        {
            "n_stutters": F.size(F.filter(F.zip_with("__h", after, lambda a, b: a == b), lambda x: x)).cast("long"),
            "__h": _pairwise("__h", 1),
        }
    )
    for width in (2, 4):
        step = step.withColumn("__h", _pairwise("__h", width))
    runs = F.slice("__h", 1, F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0)).cast("int"))
    step = step.withColumn("__h", runs)
    # Only texts that repeat a run pay for sorting their runs.
    placed = F.sort_array(F.transform("__h", lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    step = step.withColumn("__h", F.when(F.size(F.array_distinct("__h")) < F.size("__h"), placed))
    twice = F.filter(
        "__h",
        lambda x, i: F.coalesce(x["h"] == F.get("__h", i - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get("__h", i + 1)["h"], F.lit(False)),
    )
    step = step.withColumn("__h", F.sort_array(F.transform(twice, lambda x: x["i"])))
    covered = F.transform(
        "__h", lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get("__h", i + 1) - x, F.lit(WINDOW)))
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return step.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).drop("__h")


def rates() -> dict[str, Column]:
    """The rates that cutoffs apply to, from the columns of ``text_counts``."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "symbol_rate": F.col("n_symbols") / words,
        "stutter_rate": F.col("n_stutters") / words,
        "repeat_rate": F.col("n_repeat_words") / words,
        "dup_line_rate": F.col("n_dup_lines") / lines,
        "word_length": F.col("word_chars") / words,
    }


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series, moved up by eight where its error is below 1e-12."""
    z = n + F.lit(9.0)
    series = (z - 0.5) * F.ln(z) - z + 0.5 * math.log(2 * math.pi)
    series = series + 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
    for i in range(1, 9):
        series = series - F.ln(n + F.lit(float(i)))
    return series


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The probability of at most ``k`` successes in ``n`` draws of chance ``p``.

    1 where ``k`` is at or above the mean, which no test on it can pass. Below the mean the
    terms fall at least as fast as a bell curve, and those under 1e-30 of the first are left out.
    """
    k, n = k.cast("double"), n.cast("double")
    first = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    reach = F.ceil(12 * F.sqrt(n * p) + 60)
    # The last element, 0, ends the sum: it makes every later term 0.
    steps = F.sequence(k.cast("long"), F.greatest(k.cast("long") - reach, F.lit(0)), F.lit(-1).cast("long"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    summed = F.aggregate(
        steps,
        start,
        lambda a, i: F.struct(
            (a["term"] * i * (1 - p) / ((n - i + 1) * p)).alias("term"), (a["total"] + a["term"]).alias("total")
        ),
    )["total"]
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(first) * summed)


def proven_cutoffs(labelled: DataFrame, stratum: str, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """``(stratum, rate, cutoff)`` of each rate that has an allowed, useful cutoff.

    ``labelled`` holds the rates, the stratum and ``good`` (boolean). Of the allowed
    cutoffs of a stratum and rate, the one that rejects most junk wins, the highest in a
    tie. Too few labels allow none, and then nothing is rejected.
    """
    tests = F.array(
        *(
            F.struct(F.lit(rate).alias("rate"), F.lit(float(c)).alias("cutoff"), (F.col(rate) >= c).alias("hit"))
            for rate, cutoffs in CUTOFFS.items()
            for c in cutoffs
        )
    )
    counts = (
        labelled.select(stratum, "good", F.explode(tests).alias("t"))
        .groupBy(stratum, "t.rate", "t.cutoff")
        .agg(
            F.count_if("good").alias("n"),
            F.count_if(F.col("good") & F.col("t.hit")).alias("lost"),
            F.count_if(~F.col("good") & F.col("t.hit")).alias("caught"),
        )
    )
    n_tests = labelled.agg(F.count_distinct(F.coalesce(F.col(stratum), F.lit(""))).alias("strata"))
    grid = sum(map(len, CUTOFFS.values()))
    p_value = binomial_tail(F.col("lost"), F.col("n"), risk / len(CUTOFFS))
    best = F.max_by("cutoff", F.struct("caught", "cutoff")).alias("cutoff")
    return (
        counts.join(F.broadcast(n_tests))
        .where((p_value <= error / (F.col("strata") * grid)) & (F.col("caught") > 0))
        .groupBy(stratum, "rate")
        .agg(best)
    )


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """One row per document: ``text_counts``, ``base_failed`` and ``kept``.

    ``base_failed``: under 20 words, or over 30% of the words in repeated runs. ``kept`` is
    false for those and for documents at or above a proven cutoff of their stratum
    (``proven_cutoffs``). Labels that are null, or of no document, are not used; documents
    of a null stratum form their own.
    """
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counted = text_counts(docs.select("doc_id", F.coalesce(F.col(stratum), F.lit("")).alias("__stratum"), "text"))
    judged = materialize(counted.withColumn("base_failed", base))
    rated = judged.withColumns(rates())
    good = labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    cutoffs = proven_cutoffs(rated.where("not base_failed").join(good, "doc_id"), "__stratum")
    limits = cutoffs.groupBy("__stratum").agg(
        *(F.max(F.when(F.col("rate") == r, F.col("cutoff"))).alias(f"__{r}") for r in CUTOFFS)
    )
    over = F.lit(False)
    for r in CUTOFFS:
        over = over | F.coalesce(F.col(r) >= F.col(f"__{r}"), F.lit(False))
    return (
        rated.join(limits, "__stratum", "left")
        .withColumn("kept", ~F.col("base_failed") & ~over)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
        )
    )


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """``docs`` without the documents that ``judge_documents`` rejects.

    Rows that share an id go if one of them is rejected. Rows without an id stay.
    """
    rejected = judge_documents(docs, labels, stratum).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")
