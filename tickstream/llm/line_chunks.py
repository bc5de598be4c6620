"""Remove blocks of lines that repeat across a corpus, such as menus and notices.

A block of two lines or more repeats where each of its pairs of neighbouring lines does. So
pairs are compared by a digest of their bytes, wherever they stand, and all lines of a pair
that occurs again are removed after the first occurrence. No block is cut at its ends. Lines
without words are passed over, so a heading between blank lines is no block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_pairs(docs: DataFrame) -> DataFrame:
    """``(doc_id, first, second, digest)`` of every two neighbouring lines with words, counted from 0.

    Lines of white space between the two are no part of the digest.
    """
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    with_words = F.filter(numbered, lambda x: x.line.rlike(r"[^\x20\x09-\x0D]"))

    def pairs(lines: Column) -> Column:
        def pair(second: Column, k: Column) -> Column:
            first = F.get(lines, k)
            digest = F.unhex(F.sha2(F.concat(first.line, F.lit("\n"), second.line), 256))
            return F.struct(first.i.alias("first"), second.i.alias("second"), digest.alias("digest"))

        return F.transform(F.slice(lines, 2, F.size(lines)), pair)

    # The lines are bound to a lambda's variable, or Spark would split the text for each pair. A
    # plain explode would have Spark compute the pairs a second time to see if there are any.
    found = F.transform(F.array(with_words), pairs)[0]
    every = docs.where("text is not null").select("doc_id", F.explode_outer(found).alias("p"))
    return every.select("doc_id", "p.*").where("digest is not null")


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated blocks of lines cut from ``text``, and ``n_lines_removed``.

    Of equal pairs of lines the first of the smallest ``doc_id`` stays, so every line that is
    removed still stands somewhere earlier. Blank lines inside a block go with it. Copies are counted before each shuffle, so a pair
    that most documents hold costs one row a task. ``doc_id`` is unique; a document without
    one neither loses lines nor makes others lose any.
    """
    pairs = line_pairs(docs.select("doc_id", "text").where("doc_id is not null"))
    repeated = (
        pairs.groupBy("digest")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "second")).alias("keeper"))
        .where("n > 1")
        .select("digest", "keeper")
    )
    # A pair that overlaps its own first occurrence, as in a run of equal lines, is no copy.
    cuts = (
        pairs.join(repeated, "digest")
        .where("doc_id <> keeper.doc_id or first > keeper.second")
        .groupBy("doc_id")
        .agg(F.collect_list(F.sequence("first", "second")).alias("cuts"))
        .select("doc_id", F.array_distinct(F.flatten("cuts")).alias("__cuts"))
    )

    def kept(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__cuts"))
        return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")

    joined = docs.drop("n_lines_removed").join(cuts, "doc_id", "left")
    return joined.withColumns(
        {
            "text": F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(F.transform(F.array(F.split("text", "\n")), kept)[0]),
            "n_lines_removed": F.when(F.col("__cuts").isNull(), 0).otherwise(F.size("__cuts")).cast("long"),
        }
    ).drop("__cuts")
