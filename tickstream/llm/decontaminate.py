"""Find and remove benchmark passages in a corpus.

Every run of ten normalised words of the benchmark goes into a hash set that all tasks
read. Documents are scanned once: runs whose hash is in the set are compared word by word
with the benchmark, and what is equal is a hit. A benchmark above the size bound of one
set is scanned for in parts, each with a set of its own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.words import ALPHANUMERIC, shingle_hashes, slices, word_hashes

WINDOW = 10
MOST_BYTES = 32_000_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SPANS = "array<struct<first:bigint,last:bigint,first_char:bigint,last_char:bigint>>"


def normal_words(text: str) -> list[str]:
    return WORD.findall(text.translate(LOWER))


class PassageIndex:
    """The runs of words of benchmark items, by hash, with the items' words to check hits."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.items = [(i, normal_words(text)) for i, text in items if text]
        runs = defaultdict(lambda: defaultdict(list))
        hashes, at = word_hashes(pa.array([" ".join(w) for _, w in self.items], pa.string()), ALPHANUMERIC)
        for k, (_, words) in enumerate(self.items):
            size = min(window, len(words))
            for start, run in enumerate(shingle_hashes(hashes[at[k] : at[k + 1]], size).tolist()):
                runs[size][run].append((k, start))
        self.runs = {size: dict(found) for size, found in runs.items()}
        self.filters = {}
        for size, found in self.runs.items():
            few = np.zeros(1 << 20, dtype=bool)
            few[np.fromiter(found, np.uint64, len(found)) >> np.uint64(44)] = True
            self.filters[size] = few

    def places(self, words: np.ndarray) -> Iterator[tuple[int, int, list]]:
        """``(place, size, item places)`` of each run of words whose hash is in the set."""
        for size, few in self.filters.items():
            if len(words) >= size:
                hashes = shingle_hashes(words, size)
                for i in np.flatnonzero(few[hashes >> np.uint64(44)]).tolist():
                    if (hit := self.runs[size].get(int(hashes[i]))) is not None:
                        yield i, size, hit

    def search(self, text: str, places: list[tuple[int, int, list]]) -> tuple[list[dict], set[str]]:
        """The spans of the text inside passages, and the items that these are of."""
        at = [m.span() for m in WORD.finditer(text.translate(LOWER))]
        words = normal_words(text)
        spans, items = [], set()
        for first, size, hits in sorted(places, key=lambda p: p[:2]):
            same = {self.items[k][0] for k, j in hits if self.items[k][1][j : j + size] == words[first : first + size]}
            if same:
                items |= same
                last = first + size - 1
                if spans and first <= spans[-1]["last"] + 1:
                    last = max(last, spans[-1]["last"])
                    first = spans.pop()["first"]
                spans.append({"first": first, "last": last, "first_char": at[first][0], "last_char": at[last][1]})
        return spans, items


def _scan(index: PassageIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            texts = part.column("text")
            hashes, at = word_hashes(texts, ALPHANUMERIC)
            # One pass over all rows; runs that cross a row's end belong to none.
            found = defaultdict(list)
            for i, size, hits in index.places(hashes):
                row = int(np.searchsorted(at, i, side="right")) - 1
                if i + size <= at[row + 1]:
                    found[row].append((i - int(at[row]), size, hits))
            spans, items = [[]] * len(part), [[]] * len(part)
            for row, places in found.items():
                spans[row], same = index.search(texts[row].as_py(), places)
                items[row] = sorted(same)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(at), pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "last", "first_char", "last_char")]))),
                    pa.array(items, pa.list_(pa.string())),
                ],
                ["doc_id", "n_words", "spans", "items"],
            )

    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, most_bytes: int = MOST_BYTES) -> DataFrame:
    """``(doc_id, n_words, spans, items)`` of every document.

    Words are runs of ASCII letters, digits and other scripts, lower-cased. ``spans`` are
    the stretches of words inside a passage of the benchmark, with the places of their
    characters, and ``items`` the ids, as strings, of the items they are of. An item under
    ten words counts as a whole; one without words, or without an id, not at all. A null
    text has no words.

    One index holds at most ``most_bytes`` of benchmark text. A larger benchmark is split
    by item and the corpus is scanned for each part; ``doc_id`` must be unique then.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // most_bytes
    scans = []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        index = PassageIndex([tuple(row) for row in own.toLocalIterator()])
        scans.append(
            docs.select("doc_id", "text").mapInArrow(
                _scan(index), f"doc_id long, n_words long, spans {SPANS}, items array<string>"
            )
        )
    if parts == 1:
        return scans[0]
    every = scans[0]
    for scan in scans[1:]:
        every = every.union(scan)
    return every.groupBy("doc_id").agg(
        F.first("n_words").alias("n_words"),
        merged_spans(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


def merged_spans(spans: Column) -> Column:
    """Spans without overlaps, in order."""

    def add(kept: Column, span: Column) -> Column:
        last = F.element_at(kept, -1)
        joined = F.struct(
            last["first"].alias("first"),
            F.greatest(last["last"], span["last"]).alias("last"),
            last["first_char"].alias("first_char"),
            F.greatest(last["last_char"], span["last_char"]).alias("last_char"),
        )
        apart = (F.size(kept) == 0) | (span["first"] > F.try_element_at(kept, F.lit(-1))["last"] + 1)
        return F.when(apart, F.concat(kept, F.array(span))).otherwise(
            F.concat(F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0))), F.array(joined))
        )

    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS), add)


def words_in_spans(spans: str = "spans") -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items it is of."""
    return benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        words_in_spans().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    Rows that share an id go if one of them holds one. Rows without an id stay.
    """
    found = benchmark_passages(docs, benchmark).where(F.size("spans") > 0).select("doc_id")
    return docs.join(found, "doc_id", "left_anti")


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the benchmark passages cut out of the texts that hold any.

    Rows that share an id must have equal texts. Rows without an id stay as they are.
    """
    found = benchmark_passages(docs, benchmark).where(F.size("spans") > 0).select("doc_id", F.col("spans").alias("__spans"))
    found = found.dropDuplicates(["doc_id"])
    ends = F.concat(F.transform("__spans", lambda s: s["first_char"]), F.array(F.length("text").cast("long")))
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("__spans", lambda s: s["last_char"]))
    rest = F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(F.col("text"), (a + 1).cast("int"), (b - a).cast("int"))), "")
    cut = docs.join(found, "doc_id", "left").withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(rest))
    return cut.select(*docs.columns)
