"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over the words, and starts of words, that set toxic examples
apart. The examples lie in an inverted index whose postings are cut into blocks; each
block keeps every term's largest weight, which bounds the cosine of anything in it. Blocks
that cannot reach a document's nearest examples so far are skipped, so the search is exact.
The neighbours vote by cosine, and the votes are scaled to probabilities on examples that
are not in the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.samples import learning_sample
from tickstream.llm.words import SPACED, buffer_of, slices, word_blocks

SAMPLE_ROWS = 2500
SAMPLE_BYTES = 8_000_000
TERMS = 1024
NEIGHBOURS = 10
BLOCK_EXAMPLES = 64
# How many bytes of each word make a term; None is the whole word.
STARTS = (4, 5, 6, None)


def _terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(row, term)`` of every term in the texts; only of ``known`` ones if given (sorted)."""
    raw, at = buffer_of(texts)
    rows, terms = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    if known is not None:
        few = np.zeros(1 << 20, dtype=bool)
        few[known >> np.uint64(44)] = True
    for low, words in word_blocks(raw, at, SPACED):
        row = None if known is not None else np.searchsorted(at, words.starts + low, side="right") - 1
        for first in STARTS:
            found = words.hashes(first)
            if known is None:
                rows.append(row)
                terms.append(found)
                continue
            maybe = np.flatnonzero(few[found >> np.uint64(44)])
            place = np.minimum(np.searchsorted(known, found[maybe]), len(known) - 1)
            maybe = maybe[known[place] == found[maybe]]
            rows.append(np.searchsorted(at, words.starts[maybe] + low, side="right") - 1)
            terms.append(found[maybe])
    return np.concatenate(rows), np.concatenate(terms)


def _held_by(texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each term, the texts that hold it and the toxic ones of these.

    Counts are merged text by text in runs, and only terms in five texts or more return.
    """
    names, held, bad = np.empty(0, np.uint64), np.empty(0), np.empty(0)
    buckets = np.zeros(1 << 22, np.int32)
    for counting in (True, False):
        for start in range(0, len(texts), 100):
            rows, terms = _terms(pa.array(texts[start : start + 100], pa.large_string()))
            if not counting:
                often = buckets[terms >> np.uint64(42)] >= 5
                rows, terms = rows[often], terms[often]
            order = np.lexsort((rows, terms))
            rows, terms = rows[order], terms[order]
            new = np.append(True, (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1]))[: len(terms)]
            rows, terms = rows[new], terms[new]
            if counting:
                buckets += np.bincount(terms >> np.uint64(42), minlength=len(buckets)).astype(np.int32)
            else:
                every = np.concatenate([names, terms])
                names, place = np.unique(every, return_inverse=True)
                held = np.bincount(place, np.concatenate([held, np.ones(len(terms))]), minlength=len(names))
                bad = np.bincount(place, np.concatenate([bad, toxic[start:][rows]]), minlength=len(names))
    often = held >= 5
    return names[often], held[often], bad[often]


class ExampleIndex:
    """Labelled examples by term, in blocks with each term's largest weight."""

    def __init__(self, ids: list[int], texts: list[str], toxic: np.ndarray, rate: float):
        self.rate, self.known, self.scale = rate, np.empty(0, np.uint64), None
        if not len(ids) or toxic.all() or not toxic.any():
            return
        names, held, bad = _held_by(texts, toxic)
        n, n_bad = len(ids), int(toxic.sum())
        # The likelihood ratio of a term that depends on the label to one that does not.
        # By chance alone, the largest of all terms would stay near twice the log of their number.
        good, low, high = held - bad, n_bad / n, 1 - n_bad / n
        ratio = 2 * (bad * np.log(np.maximum(bad, 1) / (held * low)) + good * np.log(np.maximum(good, 1) / (held * high)))
        ratio[bad <= held * low] = 0
        chosen = np.argsort(-ratio, kind="stable")[:TERMS]
        chosen = np.sort(chosen[ratio[chosen] > 2 * np.log(len(names))])
        if not len(chosen):
            return
        self.known, self.idf = names[chosen], np.log(n / held[chosen]).astype(np.float32) + 0.1
        vectors = self.vectors(pa.array(texts, pa.large_string()))
        # Half of the examples vote; the other half tells what a vote is worth.
        votes = np.random.default_rng(n).random(n) < 0.5
        some = np.flatnonzero(votes & vectors.any(axis=1))
        some = some[np.lexsort((some, vectors[some].argmax(axis=1)))]
        self.ids, self.toxic = np.array(ids)[some], toxic[some].astype(np.float32)
        self.blocks = [vectors[some[i : i + BLOCK_EXAMPLES]].T.copy() for i in range(0, len(some), BLOCK_EXAMPLES)]
        self.most = np.stack([b.max(axis=1) for b in self.blocks], axis=1) if self.blocks else vectors[:0].T
        self.fit(self.vote(vectors[~votes])[0], toxic[~votes])

    def vectors(self, texts: pa.Array) -> np.ndarray:
        """Unit TF-IDF vectors, one row a text; zero for a text without a known term."""
        rows, terms = _terms(texts, self.known)
        counts = np.zeros((len(texts), len(self.known)), np.float32)
        np.add.at(counts, (rows, np.searchsorted(self.known, terms)), 1)
        weights = np.log1p(counts) * self.idf
        return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cosines and numbers of each vector's nearest examples, best first."""
        best = np.zeros((len(vectors), NEIGHBOURS), np.float32)
        which = np.full((len(vectors), NEIGHBOURS), -1)
        bounds = vectors @ self.most
        for b, block in enumerate(self.blocks):
            rows = np.flatnonzero(bounds[:, b] > best[:, -1])
            if len(rows):
                scores = np.hstack([best[rows], vectors[rows] @ block])
                numbers = np.arange(block.shape[1]) + b * BLOCK_EXAMPLES
                numbers = np.hstack([which[rows], np.broadcast_to(numbers, (len(rows), len(numbers)))])
                top = np.argsort(-scores, axis=1, kind="stable")[:, :NEIGHBOURS]
                best[rows], which[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(numbers, top, 1)
        return best, np.where(best > 0, which, -1)

    def vote(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The toxic share of the neighbours' cosines (0 without neighbours), and these."""
        best, which = self.nearest(vectors)
        toxic = np.where(which >= 0, self.toxic[which] if len(self.toxic) else 0, 0)
        return (best * toxic).sum(axis=1) / (best.sum(axis=1) + 0.5), best, which

    def fit(self, votes: np.ndarray, toxic: np.ndarray) -> None:
        """Scale votes to probabilities by logistic regression, at the corpus's toxic rate."""
        weight = np.where(toxic, self.rate / max(toxic.mean(), 1e-9), (1 - self.rate) / max(1 - toxic.mean(), 1e-9))
        x, scale = np.stack([votes, np.ones(len(votes))], axis=1), np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ scale))
            slope = x.T @ (weight * (toxic - p)) - 0.1 * scale
            bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
            scale = scale + np.clip(np.linalg.solve(bend, slope), -4, 4)
        self.scale = scale

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """Each text's probability and the ids of its three nearest examples."""
        if self.scale is None:
            return np.full(len(texts), self.rate), [[]] * len(texts)
        votes, _, which = self.vote(self.vectors(texts))
        near = [[int(self.ids[i]) for i in row if i >= 0] for row in which[:, :3].tolist()]
        return 1 / (1 + np.exp(-(votes * self.scale[0] + self.scale[1]))), near


def example_index(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """An index of up to 2,500 texts, 8 MB at most, of each label; texts over 2 MB by their start."""
    labels = labels.select("doc_id", F.when(F.col("toxic").isNotNull(), F.col("toxic") == 1).alias("toxic"))
    rate = labels.agg(F.coalesce(F.avg(F.col("toxic").cast("int")), F.lit(0.0))).first()[0]
    rows = list(learning_sample(docs, labels, "toxic", SAMPLE_ROWS, SAMPLE_BYTES).toLocalIterator())
    rows = list({r["text"]: r for r in sorted(rows, key=lambda r: r["doc_id"], reverse=True)}.values())
    return ExampleIndex([r["doc_id"] for r in rows], [r["text"] for r in rows], np.array([r["toxic"] for r in rows], bool), rate)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score, neighbours)`` of every document, from 0 to 1.

    ``labels`` has ``doc_id`` and ``toxic`` (1 is toxic; null is left out).
    ``neighbours`` are the ids of up to three nearest examples, the evidence for the score.
    A text without a telling word, an empty and a null one have no neighbours and get the
    score of such texts. Without examples of both labels every score is the toxic rate.
    """
    index = example_index(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            score, near = index.score(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(score, pa.float64()), pa.array(near, pa.list_(pa.int64()))],
                ["doc_id", "score", "neighbours"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, neighbours array<long>")
