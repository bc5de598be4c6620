"""Exact Jaccard self-join of whole texts on word shingles, by vertical partitioning.

All shingles have one global order, that of their hashes, and the order is cut into
fragments. Two sets that differ in at most ``d`` shingles agree wholly in all but ``d``
fragments, so one row per fragment finds every pair that can link, and a text that shares
only a common line or passage with others agrees in too few. Texts that meet this way
form groups. In a group, shared shingles are counted fragment by fragment and the counts are
summed per pair, which gives the exact similarity.

Equal sets count as one from the start, and groups are cut into blocks of bounded size
that meet pairwise, so no task holds a whole group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.components import components
from tickstream.llm.words import SPACED, mix, shingle_hashes, slices, word_hashes
from tickstream.session import materialize

BLOCK_DOCS = 2048
BLOCK_SHINGLES = 2_000_000
FRAGMENT_SHINGLES = 1024
# Fragments beyond those that may differ, as a share of them: more fragments, fewer chance meetings.
SPARE = 0.25


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    hashes, at = word_hashes(texts, SPACED)
    for i in range(len(at) - 1):
        yield np.unique(shingle_hashes(hashes[at[i] : at[i + 1]], words))


class Fragments:
    """How many fragments sets of each size are cut into, and the fragments' signatures.

    Sizes fall in classes half as wide again as the one before; a pair meets in the class
    of its larger set, so a set also signs for the next class if a partner can be there.
    """

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent = percent
        bounds = [1]
        while bounds[-1] < largest:
            bounds.append(max(bounds[-1] + 1, math.ceil(bounds[-1] * 1.5)))
        self.bounds = np.array(bounds)
        self.differences, self.counts = [], []
        for low, high in zip(bounds, bounds[1:]):
            d = 2 * (high - 1) * (100 - percent) // (100 + percent)
            empty = (d + 1) * math.exp(-low * percent / 100 / (d + 1))
            self.differences.append(d)
            self.counts.append(d + 1 + math.ceil(1.5 * empty + SPARE * d + 1) if d else 1)

    def signatures(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A signature for each fragment that holds a shingle, and beside it the part.

        The part says under which class and order the fragment was cut. Its low half is
        the number of fragments in which any partner agrees at least.
        """
        n = len(shingles)
        size = int(np.searchsorted(self.bounds, n, side="right")) - 1
        found, parts = [], []
        for c in {size, int(np.searchsorted(self.bounds, 100 * n // self.percent, side="right")) - 1}:
            order, cuts, turn = shingles, self.counts[c], 0
            while True:
                part = ((order >> np.uint64(32)) * np.uint64(cuts)) >> np.uint64(32)
                first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
                label = part[first] + np.uint64(c * 1_000_003 + turn * 7_919)
                found.append(mix(np.add.reduceat(mix(order), first) ^ mix(label)))
                least = len(first) - self.differences[c]
                parts.append(np.full(len(first), (c * 64 + turn << 32) + max(1, least)))
                # Fragments without a shingle sign nothing. If the others may all differ,
                # a partner's may too, and both sign again under another order.
                if least > 0:
                    break
                turn += 1
                order = np.sort(mix(shingles + np.uint64(turn)))
        return np.concatenate(found), np.concatenate(parts)


def set_ids(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, n_shingles, set_id)``: equal sets, and only those, share an id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            sets = list(shingle_sets(part.column("text"), words))
            sums = [f"{int(s.sum()):x}.{int(mix(s).sum()):x}.{len(s):x}" for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(sums, pa.string())],
                ["doc_id", "n_shingles", "set_id"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id string")


def signature_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``(signature, part, doc_id)`` of every set; a task signs for equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments, seen = Fragments(percent), set()
        for part in (p for b in batches for p in slices(b)):
            ids, rows, lengths = part.column("doc_id").to_numpy(zero_copy_only=False), [], []
            none = np.empty(0, np.uint64), np.empty(0, np.int64)
            for s in shingle_sets(part.column("text"), words):
                known = (int(s.sum()), len(s))
                new = len(s) > 0 and known not in seen
                seen.add(known)
                rows.append(fragments.signatures(s) if new else none)
                lengths.append(len(rows[-1][0]))
            signed, parts = (np.concatenate(x) for x in zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed.view(np.int64)), pa.array(parts), pa.array(np.repeat(ids, lengths), pa.int64())],
                ["signature", "part", "doc_id"],
            )

    kept = docs.where("doc_id is not null").select("doc_id", "text")
    return kept.mapInArrow(run, "signature long, part long, doc_id long")


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first one that links reach from it.

    Sets link when ``100 * shared >= percent * union``. A set that shares too little with
    all others together is left out before any pair is counted.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    group, alive = np.arange(len(sets)), np.ones(len(sets), bool)
    while True:
        common = times[token] > 1
        left = alive & (100 * np.bincount(owner[common & alive[owner]], minlength=len(sets)) >= percent * sizes)
        if left.sum() == alive.sum():
            break
        alive = left
        times = np.bincount(token[alive[owner]], minlength=len(times))
    rows = np.flatnonzero(alive)
    if len(rows) < 2:
        return group
    place = np.cumsum(alive) - 1
    use = alive[owner] & (times[token] > 1)
    owner, (_, token) = place[owner[use]], np.unique(token[use], return_inverse=True)
    by_token = np.argsort(token, kind="stable")
    owner, token = owner[by_token], token[by_token]
    shared = np.zeros((len(rows), len(rows)), np.float32)
    for low in range(0, int(token[-1]) + 1, FRAGMENT_SHINGLES):
        a, b = np.searchsorted(token, [low, low + FRAGMENT_SHINGLES])
        has = np.zeros((len(rows), FRAGMENT_SHINGLES), np.float32)
        has[owner[a:b], token[a:b] - low] = 1
        shared += has @ has.T
    n = sizes[rows]
    link = (100 + percent) * shared.astype(np.int64) >= percent * (n[:, None] + n[None, :])
    waiting = np.ones(len(rows), bool)
    for i in range(len(rows)):
        if waiting[i]:
            waiting[i], edge = False, [i]
            while len(edge):
                group[rows[edge]] = rows[i]
                edge = np.flatnonzero(link[edge].any(axis=0) & waiting)
                waiting[edge] = False
    return group


def first_of_set(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, n_shingles, first)``: ``first`` is the smallest id with an equal set.

    Documents without shingles equal nothing, nor do those without an id.
    """
    members = materialize(set_ids(docs, words))
    firsts = members.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    return members.join(firsts, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")
    )


def candidate_blocks(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``(doc_id, candidate, low, high)``: which sets are to be compared in which task.

    Only the first document of each set takes part. ``candidate`` is a group of sets that
    agree in fragments, directly or through others. A large group is cut into blocks, and
    a set goes to every pair ``(low, high)`` of blocks that its own is in.
    """
    # Each signature's first document stands for all that have it. Two that link have the
    # same one in every fragment they agree in, so both reach it, or one is it.
    same = Window.partitionBy("signature")
    met = signature_rows(docs, words, percent).select(
        "doc_id", "part", F.min("doc_id").over(same).alias("hub"), F.count("*").over(same).alias("n")
    )
    met = materialize(met.where("n > 1").groupBy("doc_id", "part", "hub").count())
    # Hubs of common lines would chain unrelated sets into groups that grow with the corpus.
    # Counted from the commonest, the rarest hub that two linked sets share comes when as many
    # fragments are counted as partners agree in. So both keep it though the hubs before are left out.
    label = [F.shiftright("part", 32).alias("cut"), "hub"]
    common_first = Window.partitionBy("doc_id", "part").orderBy(F.desc("n_docs"), "hub")
    counted = F.sum("count").over(common_first) >= F.col("part").bitwiseAND(F.lit((1 << 32) - 1))
    met = met.select("doc_id", "part", "count", *label)
    met = met.join(met.groupBy("cut", "hub").agg(F.count("*").alias("n_docs")), ["cut", "hub"]).withColumn("kept", counted)
    kept = materialize(met.where("kept").join(sets.select("doc_id", F.col("first").alias("a")), "doc_id").select("a", "doc_id", "part", "cut", "hub"))
    edges = (
        kept.join(kept.groupBy("cut", "hub").agg(F.min("a").alias("b")), ["cut", "hub"])
        .where("a <> b")
        .groupBy("a", "part", "doc_id")
        .agg(F.array_sort(F.collect_set("b")).alias("hubs"))
        # Linked to the smallest hub alone, as the other hubs are: sets that meet at the same
        # hubs then have one edge each, and the hubs' own edges are the same for all of them.
        .select(F.explode(F.concat(F.array("a"), F.expr("slice(hubs, 2, size(hubs))"))).alias("a"), F.col("hubs")[0].alias("b"))
        .distinct()
    )
    groups = components(edges)
    groups = groups.join(sets, groups.node == sets.doc_id).select("doc_id", "n_shingles", "component")
    size = groups.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: (i != block) | (F.col("blocks") == 1))
    return (
        groups.join(size, "component")
        .select("doc_id", "component", block.alias("block"), F.explode(others).alias("other"))
        .select(
            "doc_id",
            F.col("component").alias("candidate"),
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
    )


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row of ``docs``.

    Two texts link when the shingles they share are at least ``percent`` in 100 of those
    that either has; ``component_id`` is the smallest ``doc_id`` that links reach. A text
    with fewer than ``words`` words is one shingle; a null text, or one without words, has
    none and links with nothing. ``doc_id`` is an integer and unique; a row without one
    stays alone. Other columns are ignored.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        sets = [s for p in slices(pa.RecordBatch.from_pandas(group[["text"]])) for s in shingle_sets(p.column("text"), words)]
        ids = group["doc_id"].to_numpy()
        linked = pd.DataFrame({"a": ids[linked_groups(sets, percent)], "b": ids})
        return linked[linked.a != linked.b]

    sets = materialize(first_of_set(docs, words))
    blocks = candidate_blocks(docs, sets, words, percent)
    texts = docs.select("doc_id", "text").join(blocks, "doc_id")
    links = texts.groupBy("candidate", "low", "high").applyInPandas(compare, "a long, b long")
    reached = components(links).select(F.col("node").alias("first"), "component")
    return sets.join(reached, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one of smallest id.

    Rows that share an id stay or go together. Rows without an id stay.
    """
    groups = near_duplicate_groups(docs, words, percent)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
