"""Mix the sources of a corpus to target weights under a token budget.

Sources are the leaves of a tree: domain, language, source. The budget runs down the tree
by weight. A branch that cannot use its share, even when its texts repeat for several
epochs, leaves the rest to its siblings; only what a whole branch cannot use goes to the
branches beside its parent. Each leaf then gives its documents in a seeded order until its
share is used up: whole epochs first, then the start of one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.session import materialize

ORDER_BUCKETS = 4096


def token_count(text: str = "text") -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: Column, epochs: float) -> DataFrame:
    """``leaves`` (the levels, ``tokens``, ``weight``) with ``share``: the tokens each gives.

    A branch's weight is the sum of its leaves' weights. Children that their weight would
    give more than they hold are filled in order of how soon that happens; the others
    divide the rest by weight. The shares add up to the budget, or to all that is there.
    """
    shared = leaves.withColumn("room", F.col("tokens") * F.lit(float(epochs))).withColumn("share", budget.cast("double"))
    for depth in range(1, len(levels) + 1):
        parent, child = levels[: depth - 1], levels[:depth]
        nodes = shared.groupBy(*child).agg(
            F.sum("room").alias("r"), F.sum("weight").alias("w"), F.first("share").alias("total")
        )
        nodes = nodes.withColumn("full_at", F.when(F.col("w") > 0, F.col("r") / F.col("w")).otherwise(F.lit(float("inf"))))
        family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        before = family.orderBy("full_at", *child).rowsBetween(Window.unboundedPreceding, -1)
        after = family.orderBy("full_at", *child).rowsBetween(Window.currentRow, Window.unboundedFollowing)
        left = F.col("total") - F.coalesce(F.sum("r").over(before), F.lit(0.0))
        # What a unit of weight gets if this child and those after it are not filled. The largest
        # that fits its child is the right one.
        nodes = nodes.withColumn("level", left / F.sum("w").over(after))
        level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(family)
        given = F.when(F.col("w") > 0, F.least("r", F.col("w") * F.coalesce(level, F.lit(float("inf"))))).otherwise(F.lit(0.0))
        nodes = nodes.select(*(F.col(c).alias(f"__{c}") for c in child), given.alias("__given"))
        match = [shared[c].eqNullSafe(nodes[f"__{c}"]) for c in child]
        shared = shared.join(nodes, match).withColumn("share", F.col("__given")).select(*leaves.columns, "room", "share")
    return shared.drop("room")


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    fraction: float = 0.5,
    epochs: float = 4.0,
    weight: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``copies``: how often each document goes into the mix.

    ``levels`` names the tree's levels from the top and says how a document gets its value;
    a null is a value of its own. The budget is ``fraction`` of all tokens. ``weight`` is a
    leaf's weight from the level columns, 1 by default. No text repeats more than
    ``epochs`` times. A document is in the mix if the documents before it in its leaf's
    seeded order leave any of the share, so a leaf gives at most one text more than that.
    Rows that share an id, or have none, get the same copies, the most that any of them
    gets. Other documents without words get 0 copies.

    A leaf's order is cut into buckets by its leading bits. Only buckets are added up over
    a leaf and only documents over a bucket, so a leaf may hold most of the corpus.
    """
    names = [f"__{name}" for name in levels]
    # Equal texts and ids keep one order whatever partition they are read in.
    place = F.xxhash64(F.col("doc_id"), F.lit(seed))
    rows = docs.select("doc_id", token_count().alias("n"), *(c.alias(n) for n, c in zip(names, levels.values())))
    rows = materialize(rows.where("n > 0").withColumn("place", place))
    rows = rows.withColumn("bucket", F.shiftrightunsigned("place", 52).cast("int"))
    buckets = materialize(rows.groupBy(*names, "bucket").agg(F.sum("n").alias("n")))
    leaves = buckets.groupBy(*names).agg(F.sum("n").alias("tokens")).withColumn("weight", weight if weight is not None else F.lit(1.0))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    shares = leaf_budgets(leaves, names, F.lit(total * fraction), epochs)
    start = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("before", F.coalesce(F.sum("n").over(start), F.lit(0))).drop("n")
    leaf = lambda a, b: [a[c].eqNullSafe(b[c]) for c in names]
    marks = buckets.join(shares, leaf(buckets, shares)).select(
        *(buckets[c] for c in names),
        "bucket",
        "before",
        F.floor(F.col("share") / F.col("tokens")).alias("whole"),
        (F.col("share") % F.col("tokens")).alias("rest"),
    )
    earlier = Window.partitionBy(*names, "bucket").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    placed = rows.join(marks, [*leaf(rows, marks), rows.bucket == marks.bucket])
    more = (F.col("before") + F.col("inside") < F.col("rest")).cast("long")
    copies = placed.groupBy(F.col("doc_id").alias("__id")).agg(F.max(F.col("whole") + more).alias("copies"))
    mixed = docs.drop("copies").join(copies, F.col("doc_id").eqNullSafe(F.col("__id")), "left").drop("__id")
    return mixed.withColumn("copies", F.coalesce("copies", F.lit(0)))


def corpus_tree(docs: DataFrame) -> dict[str, Column]:
    """Domain, language and source. The domain is the source's name without its number."""
    return {
        "domain": F.regexp_replace("source", r"\d+$", ""),
        "lang": F.col("lang"),
        "source": F.col("source"),
    }


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The documents of the mix, each as often as ``mix_sources`` says, as new rows."""
    mixed = mix_sources(docs, corpus_tree(docs), **options).where("copies > 0")
    again = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return mixed.withColumn("__epoch", again).select(*docs.columns)
