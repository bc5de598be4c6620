"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

A text's UTF-8 bytes are cut into words by a table that says which bytes belong to words,
and every word gets a 64-bit hash of its bytes. All steps are array operations on blocks
of about a megabyte, so a worker's memory does not depend on the length of a text beyond
eight bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18

_random = np.random.default_rng(20240607)
_BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))


def _byte_codes(excluded: list[tuple[int, int]]) -> np.ndarray:
    """A code for each byte value, the same for A-Z as for a-z; 0 for bytes between words."""
    codes = _BYTE_CODES.copy()
    codes[65:91] = codes[97:123]
    for first, last in excluded:
        codes[first : last + 1] = 0
    return codes


# Runs of anything but ASCII white space, with A-Z lower-cased.
SPACED = _byte_codes([(0x20, 0x20), (0x09, 0x0D)])
# Runs of ASCII letters and digits and of any non-ASCII text, with A-Z lower-cased.
ALPHANUMERIC = _byte_codes([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any range of them is uniform."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the row offsets of a string column; a null row is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw, at.astype(np.int64)


def _powers(of: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, of, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Words:
    """The words of one block of bytes: where they are, and hashes of them or their starts."""

    forward, back = _powers(_STEP, BLOCK + 4096), _powers(_STEP_INVERSE, BLOCK + 4096)

    def __init__(self, codes: np.ndarray, cuts: np.ndarray):
        n = len(codes)
        if n > len(self.forward):
            self.forward, self.back = _powers(_STEP, n), _powers(_STEP_INVERSE, n)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes * self.forward[:n], out=self.sums[1:])
        inside = np.zeros(n + 2, dtype=bool)
        np.not_equal(codes, 0, out=inside[1:-1])
        # A word also ends where its row does, though the next row may start with another.
        apart = ~inside
        apart_before, apart_after = apart[:-1].copy(), apart[1:].copy()
        apart_before[cuts] = apart_after[cuts] = True
        self.starts = np.flatnonzero(inside[1:] & apart_before)
        self.ends = np.flatnonzero(inside[:-1] & apart_after)

    def hashes(self, first: int | None = None) -> np.ndarray:
        """Hashes of the words, or of their first ``first`` bytes."""
        ends = self.ends if first is None else np.minimum(self.ends, self.starts + first)
        sums = (self.sums[ends] - self.sums[self.starts]) * self.back[self.starts]
        return mix(sums + (ends - self.starts).astype(np.uint64))


def word_blocks(raw: np.ndarray, at: np.ndarray, codes: np.ndarray) -> Iterator[tuple[int, Words]]:
    """Each block of bytes: its place and its words. Blocks end between words."""
    low, end = int(at[0]), int(at[-1])
    rows = np.unique(at)
    while low < end:
        high = min(end, low + BLOCK)
        while high < end and codes[raw[high - 1]] and codes[raw[high]]:
            gaps = np.flatnonzero(codes[raw[high : high + BLOCK]] == 0)
            high = min(end, high + (int(gaps[0]) if len(gaps) else BLOCK))
        cuts = rows[np.searchsorted(rows, low) : np.searchsorted(rows, high, side="right")] - low
        yield low, Words(codes[raw[low:high]], cuts)
        low = high


def word_hashes(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word's hash, in order, and the offsets of each row's words."""
    raw, at = buffer_of(texts)
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for low, words in word_blocks(raw, at, codes):
        hashes.append(words.hashes())
        starts.append(words.starts + low)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), at)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words; fewer words, but not none, are one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    total = np.full(runs, size, dtype=np.uint64)
    for i in range(size):
        total = total * _STEP + words[i : i + runs]
    return mix(total)


def run_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The hash of each run of ``values`` from ``first`` to ``last``, the same wherever it stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_STEP, len(values) + 1)[:-1], out=sums[1:])
    return mix((sums[last + 1] - sums[first]) * _powers(_STEP_INVERSE, len(values) + 1)[first])


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 4 * BLOCK) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``most`` bytes together."""
    _, at = buffer_of(batch.column(column))
    low = 0
    while low < len(batch):
        high = max(low + 1, int(np.searchsorted(at, at[low] + most, side="right")) - 1)
        yield batch.slice(low, high - low)
        low = high
