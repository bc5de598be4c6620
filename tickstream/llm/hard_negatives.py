"""Hard negatives for contrastive training, from exact integer scores.

Vectors are scaled to integers, and their inner products are computed in a residue number
system: the matrices are taken modulo several small primes and multiplied in float32, which
is exact because the sums stay below 2**24. The Chinese remainder theorem gives the signed
score back. So scores, and the order of near ties, do not depend on the machine, on blocking
or on the order of additions.

Rows and anchors are dealt to tiles of bounded size. A tile gives each anchor's best rows in
it, and a window over those picks the best of all.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.session import run_dir

# Primes below 2**10: 64 products of centred residues stay below 2**24, exact in float32.
PRIMES = [p for p in range(1021, 900, -1) if all(p % k for k in range(2, 32))][:6]
SLICE = 64
# Scores must fit the product of the primes, which is below 2**60.
LARGEST_SCORE = math.prod(PRIMES) // 4

TILE_ROWS, TILE_ANCHORS = 1 << 17, 1 << 14
SCORES_AT_ONCE = 1 << 21


def residues(values: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """An integer matrix modulo each prime, centred around 0, as float32."""
    return [((values + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """All inner products of two matrices' rows, given by their residues, as signed 64-bit integers.

    The product of the primes must be over twice the largest absolute value.
    """
    total, modulus = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for a, b, p in zip(left, right, primes):
        found = np.zeros(total.shape, np.int64)
        for low in range(0, a.shape[1], SLICE):
            found += (a[:, low : low + SLICE] @ b[:, low : low + SLICE].T).astype(np.int64)
        # The digit that makes the total right modulo this prime as well.
        total += modulus * ((found - total) * pow(modulus, -1, p) % p)
        modulus *= p
    return np.where(total > modulus // 2, total - modulus, total)


def first_of_each(owner: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each owner's ``k`` highest scores; of equal ones, the smaller id is first."""
    order = np.lexsort((ids, -scores, owner))
    sorted_owner = owner[order]
    place = np.arange(len(order)) - np.searchsorted(sorted_owner, sorted_owner)
    return order[place < k]


def usable_vectors(vectors: DataFrame, key: str, label: str, vector: str, scale: float) -> DataFrame:
    """``(id, label, q, norm)``: scaled integer vectors of the rows that take part."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    norm = F.aggregate(vector, F.lit(0.0), lambda s, x: s + F.pow(F.floor(x.cast("double") * scale).cast("double"), 2))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    small = whole.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), vector, norm.alias("norm"))
    small = small.where(F.col("norm") < LARGEST_SCORE).select("id", "label", scaled.alias("q"), "norm")
    best = small.groupBy("id").agg(F.min(F.struct("label", "q", "norm")).alias("row"))
    return best.select("id", "row.*")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def _tiled(rows: DataFrame, anchors: DataFrame, counts: tuple[int, int], run: Callable, schema: str) -> DataFrame:
    """``run(rows, anchors)`` on every tile: each part of the rows with each part of the anchors."""
    parts, blocks = (
        max(1, math.ceil(counts[0] / TILE_ROWS), min(2 * rows.sparkSession.sparkContext.defaultParallelism, counts[0] // 2048)),
        max(1, math.ceil(counts[1] / TILE_ANCHORS)),
    )
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("part", F.pmod(F.hash("id"), F.lit(parts))).withColumn("block", every(blocks))
    right = anchors.withColumn("block", F.pmod(F.hash("id"), F.lit(blocks))).withColumn("part", every(parts))
    # Spark hands over the groups one after another, so a task holds one tile at a time.
    return left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(run, schema)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    scale: float = 256.0,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
) -> DataFrame:
    """For every anchor and each of its positives, the best negatives that are not too close.

    A positive is one of the anchor's ``positives`` best rows of the same label. A negative has
    another label and scores ``least`` to ``most`` percent of the positive. Columns:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score``. Scores are inner products of the vectors times ``scale``, rounded down;
    higher ones come first, of equal ones the smaller id.

    Rows without id or label, with a null or non-finite component, or whose scores do not fit
    58 bits take no part. Shorter vectors are filled up with zeros. Of rows that share an id,
    the one with the smallest label and vector counts. ``is_anchor`` is a condition on ``id``.
    """
    spark = vectors.sparkSession
    path = run_dir(spark, "hard-negatives")
    usable_vectors(vectors, key, label, vector, scale).write.parquet(f"{path}/vectors")
    n, n_anchors, width, norm = spark.read.parquet(f"{path}/vectors").agg(
        F.count("*"), F.count_if(is_anchor), F.max(F.size("q")), F.max("norm")
    ).first()
    width, primes = max(1, width or 1), PRIMES[:1]
    while math.prod(primes) <= 2.01 * (norm or 0) + 1:
        primes = PRIMES[: len(primes) + 1]
    filled = F.slice(F.concat("q", F.array_repeat(F.lit(0).cast("long"), width)), 1, width)

    def rows() -> DataFrame:
        return spark.read.parquet(f"{path}/vectors").select("id", "label", filled.alias("q"))

    counts = (n, n_anchors)

    def scored(rows: pa.Table, anchors: pa.Table):
        """The tile's scores, some anchors at a time: the first anchor's place and the block."""
        right = residues(_matrix(rows["q"], width), primes)
        left = residues(_matrix(anchors["q"], width), primes)
        step = max(1, SCORES_AT_ONCE // max(1, len(rows)))
        for low in range(0, len(anchors), step):
            yield low, exact_products([a[low : low + step] for a in left], right, primes)

    def labels(rows: pa.Table, anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        both = pa.chunked_array([*rows["label"].chunks, *anchors["label"].chunks], rows.schema.field("label").type)
        codes = both.combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
        return codes[: len(rows)], codes[len(rows) :]

    def nearest_alike(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [np.empty((3, 0), np.int64)]
        if len(rows) and len(anchors):
            ids, anchor_ids = rows["id"].to_numpy(), anchors["id"].to_numpy()
            own, theirs = labels(rows, anchors)
            for low, scores in scored(rows, anchors):
                high = low + len(scores)
                alike = (own == theirs[low:high, None]) & (ids != anchor_ids[low:high, None])
                a, r = np.nonzero(alike)
                best = first_of_each(a, scores[a, r], ids[r], positives)
                out.append(np.stack([anchor_ids[low + a[best]], ids[r[best]], scores[a[best], r[best]]]))
        return pa.table(list(np.concatenate(out, axis=1)), ["anchor_id", "positive_id", "positive_score"])

    def in_reach(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        out = [np.empty((5, 0), np.int64)]
        if len(rows) and len(anchors):
            ids, anchor_ids = rows["id"].to_numpy(), anchors["id"].to_numpy()
            own, theirs = labels(rows, anchors)
            found = anchors["found"].combine_chunks()
            owner, flat = found.value_parent_indices().to_numpy(), found.flatten()
            positive, goal = (flat.field(f).to_numpy() for f in ("positive_id", "positive_score"))
            # 100 * score lies between least * goal and most * goal; a goal below 0 has no such score.
            floor, ceiling = -(-least * goal // 100), most * goal // 100
            lowest = np.full(len(anchors), np.iinfo(np.int64).max)
            highest = np.full(len(anchors), np.iinfo(np.int64).min)
            np.minimum.at(lowest, owner, floor)
            np.maximum.at(highest, owner, ceiling)
            for low, scores in scored(rows, anchors):
                high = low + len(scores)
                near = (scores >= lowest[low:high, None]) & (scores <= highest[low:high, None])
                a, r = np.nonzero(near & (own != theirs[low:high, None]))
                score = scores[a, r]
                order = np.lexsort((ids[r], -score, a))
                a, r, score = a[order], r[order], score[order]
                starts = np.searchsorted(a, np.arange(len(scores) + 1))
                for j in np.flatnonzero((owner >= low) & (owner < high)):
                    mine = slice(starts[owner[j] - low], starts[owner[j] - low + 1])
                    # Scores fall, so those in reach are one run, and its first ones are the best.
                    first = np.searchsorted(-score[mine], -ceiling[j])
                    last = np.searchsorted(-score[mine], -floor[j], side="right")
                    take = np.arange(first, min(last, first + negatives)) + mine.start
                    same = np.ones(len(take), np.int64)
                    out.append(np.stack([
                        same * anchor_ids[owner[j]], same * positive[j], same * goal[j], ids[r[take]], score[take],
                    ]))
        return pa.table(list(np.concatenate(out, axis=1)), names)

    def first_over_tiles(found: DataFrame, keys: list[str], what: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{what}_score"), f"{what}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    triple = "anchor_id long, positive_id long, positive_score long"
    alike = _tiled(rows(), rows().where(is_anchor), counts, nearest_alike, triple)
    first_over_tiles(alike, ["anchor_id"], "positive", positives).write.parquet(f"{path}/positives")
    found = spark.read.parquet(f"{path}/positives").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("found")
    )
    anchors = rows().where(is_anchor).join(found, "id")
    reach = _tiled(rows(), anchors, counts, in_reach, f"{triple}, negative_id long, negative_score long")
    chosen = first_over_tiles(reach, ["anchor_id", "positive_id"], "negative", negatives)
    return chosen.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
