"""Passages that repeat across documents, found by compact windows.

Every five-word shingle has a value under each of a few hash functions. In the Cartesian
tree of a text's values, all stretches that hold a node's shingle and stay within its range
have that shingle as their min-hash, so the node's compact window stands for all of them.
Windows with equal min-hashes join, each with its place in the text: equal ones with the first
of them, and different ones with each other, however many there are. Only the places that
link are compared in full.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.words import SPACED, buffer_of, mix, run_hashes, shingle_hashes, slices, word_hashes
from tickstream.session import written

SHINGLE = 5
PASSAGE_WORDS = 50
SIMILARITY = 0.8
# At 50 words and the least similarity a hash function agrees with a chance of 37/55, so one of
# four does in 98.9%.
FUNCTIONS = 4
# Shingles are compared in blocks of this many, so a place in a long text costs no more than its blocks.
BLOCK = 64
# Different windows with one signature are compared in groups of about so many windows and shingles,
# which meet pairwise.
GROUP = 1024
GROUP_SHINGLES = 1 << 18
# Places are compared in this many runs, one after another, so that their shuffles do not add up.
PARTS = 3

LOW = np.uint64(2**32 - 1)


def _order(upper: np.ndarray, function: int) -> np.ndarray:
    """The rank of shingles under a hash function, which reads the upper half of their bits."""
    return mix(upper.astype(np.uint64) ^ np.uint64(function + 1)) & ~LOW


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def compact_windows(shingles: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """``(row, signature, first, last)`` of each row's compact windows under all hash functions.

    ``shingles`` holds the rows one after another, row ``i`` from ``at[i]`` to ``at[i + 1]``.
    The nodes of the Cartesian tree that are ``width`` or wider are the runs of equal lowest
    values over all stretches of ``width``, so no tree has to be built. Windows of a row with
    one signature become one, from the first place to the last.
    """
    sizes = np.maximum(np.diff(at) - width + 1, 0)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    if not len(rows):
        return rows, shingles[:0], rows, rows
    starts = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found, upper = [], shingles >> np.uint64(32)
    for i in range(FUNCTIONS):
        lowest = _lowest(_order(upper, i) | shingles & LOW, width)[starts + at[rows]]
        new = np.flatnonzero(np.append(True, (lowest[1:] != lowest[:-1]) | (rows[1:] != rows[:-1])))
        ends = np.append(new[1:], len(rows)) - 1
        found.append((rows[new], mix(lowest[new] + np.uint64(i)), starts[new], starts[ends] + width - 1))
    row, signature, first, last = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((signature, row))
    row, signature, first, last = row[order], signature[order], first[order], last[order]
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (signature[1:] != signature[:-1])))
    return row[new], signature[new], np.minimum.reduceat(first, new), np.maximum.reduceat(last, new)


def common_stretches(common: np.ndarray, places: np.ndarray, width: int, enough: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last common shingle of each passage in which every stretch has ``enough``.

    ``places`` rise by one inside a piece of text and by more between pieces.
    """
    full = np.flatnonzero(enough)
    if not len(full):
        return full, full
    breaks = np.flatnonzero(np.diff(places[full]) > width)
    at = np.flatnonzero(common)
    first = np.searchsorted(at, full[np.append(0, breaks + 1)])
    last = np.searchsorted(at, full[np.append(breaks, len(full) - 1)] + width, side="left") - 1
    return at[first], at[last]


def window_links(shingles: np.ndarray, at: np.ndarray, width: int, share: float) -> np.ndarray:
    """``(window, source)`` of windows with an earlier one that holds ``share`` of a stretch of theirs.

    ``shingles`` holds the windows one after another, window ``i`` from ``at[i]`` to ``at[i + 1]``.
    Of all windows before it that link, each keeps the first for every stretch, and one of each
    group that is not linked so far.
    """
    n, least = len(at) - 1, int(np.ceil(share * width))
    _, token, times = np.unique(shingles, return_inverse=True, return_counts=True)
    # Row 0 stands for all shingles that occur once.
    row = np.where(times > 1, np.cumsum(times > 1), 0)[token]
    held = np.zeros((row.max() + 1, n), bool)
    held[row, np.repeat(np.arange(n), np.diff(at))] = True
    held[0] = False
    often = np.bincount(row)
    often[0] = 0
    repeated = np.append(0, np.cumsum(row > 0))
    group, found = np.arange(n), []
    for i in np.flatnonzero(np.diff(repeated[at]) >= least):
        own, size = row[at[i] : at[i + 1]], 16
        near = np.arange(i)
        if i > size:
            # A source that holds enough has one of these, even if it has all the more frequent ones.
            rare = own[np.argsort(-often[own])[least - 1 :]]
            near = np.flatnonzero(held[rare[rare > 0], :i].any(axis=0))
        counts = repeated[at[i] : at[i + 1] + 1]
        missing = counts[width:] - counts[:-width] >= least
        while len(near):
            some, near, size = near[:size], near[size:], 2 * size
            total = np.zeros((len(own) + 1, len(some)), np.int32)
            np.cumsum(held[own[:, None], some], axis=0, out=total[1:])
            holds = total[width:] - total[:-width] >= least
            new = missing & holds.any(axis=1)
            missing &= ~new
            sources = set(some[holds[new].argmax(axis=1)].tolist())
            apart = some[holds.any(axis=0)]
            while len(apart := apart[group[apart] != i]):
                sources.add(int(apart[0]))
                group[group == group[apart[0]]] = i
            found += [(i, source) for source in sorted(sources)]
            if not missing.any():
                near = near[group[near] != i]
    return np.array(found, np.int64).reshape(-1, 2).T


def compare_blocks(pair: np.ndarray, own: np.ndarray, block: np.ndarray, held: pa.Array, width: int, share: float) -> tuple[np.ndarray, ...]:
    """``(pair, first, last)`` of the common passages in blocks that are sorted by pair."""
    raw, edges = buffer_of(held)
    raw, edges = raw[: len(raw) // 4 * 4].view(np.uint32), edges // 4

    def side(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = edges[rows + 1] - edges[rows]
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        keys = raw[np.repeat(edges[rows], sizes) + inside] | np.repeat(pair[rows], sizes).astype(np.uint64) << np.uint64(32)
        return keys, np.repeat(rows, sizes), inside

    mine = np.flatnonzero(own)
    mine = mine[np.lexsort((block[mine], pair[mine]))]
    mine = mine[np.append(True, (np.diff(pair[mine]) != 0) | (np.diff(block[mine]) != 0))[: len(mine)]]
    keys, row, inside = side(mine)
    none = np.empty(0, np.int64)
    if len(keys) < width:
        return none, none, none
    common = np.isin(keys, side(np.flatnonzero(~own))[0])
    place = block[row] * BLOCK + inside
    # Blocks that do not follow one another are different pieces of text.
    places = np.arange(len(place)) + (width + 1) * np.cumsum(np.append(0, (np.diff(place) != 1) | (np.diff(pair[row]) != 0)))
    whole = places[width - 1 :] - places[: len(places) - width + 1] == width - 1
    total = np.concatenate([[0], np.cumsum(common)])
    n_common = total[width:] - total[:-width]
    first, last = common_stretches(common, places, width, whole & (n_common >= share * width))
    return pair[row[first]], place[first], place[last]


def _long_texts(part: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of texts with ``width`` shingles or more, all their shingles, and where each text's start."""
    words, at = word_hashes(part.column("text"), SPACED)
    sizes = np.diff(at) - SHINGLE + 1
    long = np.flatnonzero(sizes >= width)
    starts = np.append(0, np.cumsum(sizes[long]))
    places = np.arange(starts[-1]) + np.repeat(at[long] - starts[:-1], sizes[long])
    ids = part.column("doc_id").to_numpy(zero_copy_only=False)[long]
    return ids, shingle_hashes(words, SHINGLE)[places] if len(long) else words[:0], starts


def text_windows(docs: DataFrame, width: int) -> DataFrame:
    """The compact windows ``(signature, content, doc_id, place)`` of all texts.

    ``place`` holds the first shingle's number and, in the lower 31 bits, the last one's, as
    narrow rows cost less to shuffle. No text has 2^31 words. Equal windows have one ``content``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            ids, shingles, starts = _long_texts(part, width)
            row, signature, first, last = compact_windows(shingles, starts, width)
            content = run_hashes(shingles, starts[row] + first, starts[row] + last)
            columns = (signature.view(np.int64), content.view(np.int64), ids[row], first << 31 | last)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["signature", "content", "doc_id", "place"])

    return docs.mapInArrow(run, "signature long, content long, doc_id long, place long")


def text_blocks(docs: DataFrame, width: int) -> DataFrame:
    """``(held_by, block, shingles)``: each text's shingles in numbered blocks, 32 bits a shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            ids, shingles, starts = _long_texts(part, width)
            blocks = -(-np.diff(starts) // BLOCK)
            row = np.repeat(np.arange(len(ids)), blocks)
            number = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            edges = 4 * np.append(starts[row] + number * BLOCK, starts[-1]).astype(np.int32)
            data = (shingles >> np.uint64(32)).astype(np.uint32)
            held = pa.Array.from_buffers(pa.binary(), len(row), [None, *(pa.py_buffer(x.tobytes()) for x in (edges, data))])
            columns = [pa.array(ids[row], pa.int64()), pa.array(number, pa.int64()), held]
            yield pa.RecordBatch.from_arrays(columns, ["held_by", "block", "shingles"])

    return docs.mapInArrow(run, "held_by long, block long, shingles binary")


def _ends(place: str) -> tuple[Column, Column]:
    """The first and the last shingle of a place."""
    return F.shiftright(place, 31), F.col(place).bitwiseAND(2**31 - 1)


def compare_windows(windows: DataFrame, blocks: DataFrame, width: int, share: float) -> DataFrame:
    """Links ``(doc_id, place, source)`` between the different windows of each signature.

    They are compared with all of their blocks, so a little of the text around them counts too.
    Many windows are cut into groups, and every two groups meet in a row of their own.
    """
    names = ["doc_id", "place", "source_id", "source_place"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("parts")
            at = parts.offsets.to_numpy()
            some = parts.values.slice(at[0], at[-1] - at[0])
            row = np.repeat(np.arange(len(batch)), np.diff(at))
            doc, place, block = (some.field(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "place", "block"))
            order = np.lexsort((block, doc, row))
            raw, edges = buffer_of(some.field("shingles").take(pa.array(order)))
            shingles = raw[: len(raw) // 4 * 4].view(np.uint32)
            row, doc, place = row[order], doc[order], place[order]
            new = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(doc) != 0))[: len(row)])
            row, doc, place, starts = row[new], doc[new], place[new], edges[np.append(new, len(order))] // 4
            found = [np.empty((2, 0), np.int64)]
            for low, high in itertools.pairwise(np.searchsorted(row, np.arange(len(batch) + 1))):
                own = shingles[starts[low] : starts[high]]
                found.append(low + window_links(own, starts[low : high + 1] - starts[low], width, share))
            window, source = np.hstack(found)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (doc[window], place[window], doc[source], place[source])], names)

    first, last = _ends("place")
    sizes = windows.groupBy("signature").agg(
        F.ceil(F.greatest(F.count("*") / GROUP, F.sum(last - first + 1) / GROUP_SHINGLES)).alias("groups")
    )
    group = F.pmod(F.xxhash64("doc_id"), "groups")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1), lambda i: (i != group) | (F.col("groups") == 1))
    spans = F.explode(F.sequence(F.floor(first / BLOCK), F.floor(last / BLOCK)))
    wanted = windows.select("signature", F.col("doc_id").alias("held_by"), "place", spans.alias("block"))
    held = wanted.join(blocks, ["held_by", "block"]).withColumnRenamed("held_by", "doc_id")
    meeting = held.join(sizes, "signature").withColumn("group", group).withColumn("other", F.explode(others))
    meeting = meeting.groupBy("signature", F.least("group", "other"), F.greatest("group", "other"))
    rows = meeting.agg(F.collect_set(F.struct("doc_id", "place", "block", "shingles")).alias("parts")).select("parts")
    links = rows.mapInArrow(compare, ", ".join(f"{c} long" for c in names))
    return links.select("doc_id", "place", F.struct(F.col("source_id").alias("doc_id"), F.col("source_place").alias("place")).alias("source"))


def joined_windows(windows: DataFrame, blocks: DataFrame, width: int, share: float) -> DataFrame:
    """Links ``(doc_id, place, source)`` between windows with one signature.

    A window links to the first document that has an equal one. The first documents of
    different windows are compared with each other, all of them.
    """
    counts = windows.groupBy("signature").agg(F.count("*").alias("n"))
    shared = written(windows.join(counts.where("n > 1"), "signature").drop("n"), "passages")
    firsts = shared.groupBy("signature", "content").agg(F.min(F.struct("doc_id", "place")).alias("source"))
    firsts = written(firsts, "passages")
    copies = shared.join(firsts, ["signature", "content"]).select("doc_id", "place", "source")
    kinds = firsts.groupBy("signature").agg(F.count("*").alias("n"), F.min("source").alias("first"))
    different = firsts.select("signature", "source.*").join(kinds.where("n > 1"), "signature")
    # Two alone need no search: they are compared in full anyway.
    two = different.where("n = 2").select("doc_id", "place", F.col("first").alias("source"))
    more = compare_windows(different.where("n > 2").select("signature", "doc_id", "place"), blocks, width, share)
    return copies.union(two).union(more).where("source.doc_id < doc_id")


def compare_places(joined: DataFrame, blocks: DataFrame, width: int, share: float) -> DataFrame:
    """Common passages ``(doc_id, source_id, first, last)`` of joined windows, in shingles."""
    names = ["doc_id", "source_id", "first", "last"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("parts")
            held, at = parts.values, parts.offsets.to_numpy()
            low = 0
            while low < len(batch):
                # About a million shingles at once, or one pair.
                high = max(low + 1, int(np.searchsorted(at, at[low] + (1 << 20) // BLOCK, side="right")) - 1)
                some = held.slice(at[low], at[high] - at[low])
                pair = np.repeat(np.arange(high - low), np.diff(at[low : high + 1]))
                own, block = (some.field(c).to_numpy(zero_copy_only=False) for c in ("own", "block"))
                pair, first, last = compare_blocks(pair, own, block, some.field("shingles"), width, share)
                ids = [batch.column(c).take(pa.array(pair + low)) for c in names[:2]]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(first), pa.array(last)], names)
                low = high

    def side(own: bool, of: str) -> Column:
        blocks = [F.floor(n / BLOCK).alias(name) for n, name in zip(_ends(f"{of}place"), ("first", "last"))]
        return F.struct(F.lit(own).alias("own"), F.col(f"{of}doc_id").alias("held_by"), *blocks)

    spans = joined.select("doc_id", F.col("source.doc_id").alias("source_id"), F.explode(F.array(side(True, ""), side(False, "source."))).alias("s")).distinct()
    wanted = spans.select("doc_id", "source_id", "s.own", "s.held_by", F.explode(F.sequence("s.first", "s.last")).alias("block")).distinct()
    parts = wanted.join(blocks, ["held_by", "block"]).groupBy("doc_id", "source_id")
    parts = parts.agg(F.collect_set(F.struct("own", "block", "shingles")).alias("parts"))
    return parts.mapInArrow(compare, ", ".join(f"{c} long" for c in names))


def repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS, share: float = SIMILARITY) -> DataFrame:
    """``(doc_id, source_id, first_word, last_word)`` of each repeated passage.

    A passage has at least ``words`` words, and ``share`` of the shingles in any stretch of
    that length also stand in the source, a document of smaller id. All different windows with
    one signature are compared. A stretch that several documents hold is listed with the first
    of them, and so is an unchanged copy of a window. Further rows connect the documents that
    link, so many copies do not make a row for each two.

    A changed passage of the least length and similarity shares a signature with its copy in
    98.9% of cases, an unchanged one always. Where a text repeats one phrase over and over, a
    later document may hold less of it than the text holds of that document. A copy of the text
    is then listed with the text alone.

    ``doc_id`` is unique, though equal rows may repeat; rows without one take no part. A null
    or shorter text has no passage.
    """
    width = words - SHINGLE + 1
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    # Written in between, so that the windows' shuffles are gone before the blocks' begin.
    joined = written(joined_windows(text_windows(known, width), text_blocks(known, width), width, share), "passages")
    # A part of the documents at a time, as each place takes its blocks of shingles along.
    parts = [joined.where(F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)) == i) for i in range(PARTS)]
    found = reduce(DataFrame.union, [written(compare_places(p, text_blocks(known, width), width, share), "passages") for p in parts])
    return found.select("doc_id", "source_id", F.col("first").alias("first_word"), (F.col("last") + SHINGLE - 1).alias("last_word"))
