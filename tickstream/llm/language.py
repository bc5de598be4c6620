"""Language identification by cross-parsing.

A suffix automaton of a language's sample text knows every string in it. A text is read
along the automaton until no longer match exists, which ends a phrase. A text in the
language of the sample needs few, long phrases; the language with the fewest wins.

The automata become transition tables, and all texts of a batch are read at once, one byte
a step, in stretches of bounded length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickstream.llm.samples import learning_sample
from tickstream.llm.words import BLOCK, buffer_of, slices

SAMPLE_BYTES = 16_000
SAMPLE_ROWS = 200
STRETCH = 512
LETTER = re.compile(r"[^\W\d_]")

# A-Z read as a-z, other ASCII that is no letter as one space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    step, link, length = [{}], [-1], [0]
    last = 0
    for c in text:
        state = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = state
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                twin = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[state] = twin
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = twin
                    p = link[p]
        last = state
    return step


class Parser:
    """Counts the phrases that texts need in each of several languages."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        texts = [_FOLD[np.frombuffer(" ".join(samples[k]).encode(), np.uint8)] for k in self.languages]
        seen = np.unique(np.concatenate([*texts, _FOLD[:0]])) if texts else _FOLD[:0]
        self.code = np.zeros(256, np.int32)
        self.code[seen] = np.arange(1, len(seen) + 1)
        self.code = self.code[_FOLD]
        self.width = width = len(seen) + 1
        self.tables = []
        for text in texts:
            automaton = suffix_automaton(text.tobytes())
            codes = self.code[np.arange(256)]
            start = np.ones(width, np.int32)
            for c, to in automaton[0].items():
                start[codes[c]] = to * width << 1 | 1
            # The next state's row, and in the lowest bit whether this byte starts a phrase.
            table = np.tile(start, (len(automaton), 1))
            for state, steps in enumerate(automaton[1:], 1):
                for c, to in steps.items():
                    table[state, codes[c]] = to * width << 1
            self.tables.append(table.ravel())

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Phrases for each text (rows) and language (columns).

        Texts are read in stretches of 512 bytes; a phrase also ends where a stretch does.
        """
        raw, at = buffer_of(texts)
        counts = np.zeros((len(texts), len(self.tables)), np.int64)
        pieces = -(-np.diff(at) // STRETCH)
        owner = np.repeat(np.arange(len(texts)), pieces)
        first = np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = at[owner] + (np.arange(len(owner)) - first) * STRETCH
        size = np.minimum(at[owner + 1] - start, STRETCH)
        order = np.argsort(-size, kind="stable")
        owner, start, size = owner[order], start[order], size[order]
        reading = np.searchsorted(-size, -np.arange(STRETCH), side="left")
        codes = [self.code[raw[start[:n] + i]] for i, n in enumerate(reading.tolist()) if n]
        for k, table in enumerate(self.tables):
            state = np.zeros(len(owner), np.int32)
            begun = np.zeros(len(owner), np.int32)
            for code in codes:
                n = len(code)
                step = table[state[:n] + code]
                begun[:n] += step & 1
                state[:n] = step >> 1
            counts[:, k] = np.bincount(owner, begun, minlength=len(texts))
        return counts


def language_samples(labelled: DataFrame, lang: str = "lang") -> dict[str, list[str]]:
    """Up to 16 KB of texts, or of their starts, for each language: a small table whatever the corpus."""
    samples: dict[str, list[str]] = {}
    for row in learning_sample(labelled, labelled, lang, SAMPLE_ROWS, SAMPLE_BYTES).toLocalIterator():
        samples.setdefault(row[lang], []).append(row["text"])
    return samples


def identify_language(docs: DataFrame, labelled: DataFrame, lang: str = "lang") -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every document, learned from ``labelled``.

    ``lang_pred`` is the language that needs the fewest phrases, the first by name in a
    tie; ``und`` for a null text, one without a letter, and where nothing was learned.
    ``score`` runs from 0 (another language does as well) to 1.
    """
    parser = Parser(language_samples(labelled, lang))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, most=BLOCK)):
            texts = part.column("text")
            found = [bool(t and LETTER.search(t)) and bool(parser.languages) for t in texts.to_pylist()]
            counts = parser.phrases(texts) if parser.languages else np.ones((len(part), 1))
            best = counts.argmin(axis=1)
            few = counts[np.arange(len(part)), best]
            others = np.sort(counts, axis=1)[:, 1] if counts.shape[1] > 1 else few * 2
            score = np.where(found, 1 - few / np.maximum(others, 1), 0.0)
            names = [parser.languages[b] if f else "und" for b, f in zip(best.tolist(), found)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names, pa.string()), pa.array(score, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
