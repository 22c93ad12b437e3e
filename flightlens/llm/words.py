"""Hashed words of whole columns of texts, computed with numpy on Arrow data.

A word is a run of letters and digits; every other ASCII character separates
words, and characters beyond ASCII count as letters. ASCII capitals equal
their small letters. A sentence ends at ``.``, ``!``, ``?`` or a line break.
Texts are handled in slices of bounded size, so memory does not grow with the
number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.arange(256)
_LETTER = (_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_ENDS = np.isin(_BYTES, np.frombuffer(b".!?\n", np.uint8))
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_CODES[~_LETTER] = 0
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((BASE, np.uint64(pow(int(BASE), -1, 1 << 64)))):
            steps = np.full(n, base)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


@dataclass
class Words:
    """The words of a slice of texts.

    hashes: one per word; bounds: text t has words bounds[t] to bounds[t + 1];
    begins: first byte of each word; data: the bytes of all texts; offsets:
    text t has bytes offsets[t] to offsets[t + 1].
    """

    hashes: np.ndarray
    bounds: np.ndarray
    begins: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def beginnings(self, size: int = 4) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word, shared by the forms of a stem."""
        if not len(self.begins):
            return self.hashes
        powers, inverse = _powers(len(self.data))
        sums = np.r_[np.uint64(0), np.cumsum(_CODES[self.data] * powers, dtype=np.uint64)]
        ends = np.minimum(self.begins + size, np.r_[self.begins[1:], len(self.data)])
        return mix(((sums[ends] - sums[self.begins]) * inverse[self.begins]) ^ BASE)

    def sentences(self) -> tuple[np.ndarray, np.ndarray]:
        """First words of the sentences that have words, and for each text its first sentence (one more at the end)."""
        if not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(len(self.bounds), np.int64)
        number = np.cumsum(_ENDS[self.data])[self.begins]
        new = np.r_[True, number[1:] != number[:-1]]
        new[self.bounds[:-1][np.diff(self.bounds) > 0]] = True
        return np.flatnonzero(new), np.r_[0, np.cumsum(new)][self.bounds]


def hash_words(texts: pa.Array) -> Words:
    """Hash every word of the texts; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    letter = _LETTER[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    first[starts] = letter[starts]
    begins = np.flatnonzero(first)
    if not len(begins):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), begins, data, offsets)
    powers, inverse = _powers(size)
    hashes = mix(np.add.reduceat(_CODES[data] * powers, begins) * inverse[begins])
    return Words(hashes, np.searchsorted(begins, offsets), begins, data, offsets)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about SLICE_BYTES of text; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes + 16) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
