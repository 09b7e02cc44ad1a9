"""Words and word n-grams of many texts at once, as NumPy arrays of 64-bit hashes.

Texts arrive as Arrow string columns inside Spark tasks.  A word is a run of bytes
outside a set of separator bytes; as all separators are ASCII, this equals splitting
the decoded text.  Two different words (or n-grams) share a hash with a chance of about
2**-60, so counts over one document or one pair of documents are exact in practice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space and the controls from tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_NGRAM = np.uint64(0xD1342543DE82EF95)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a 64-bit finaliser)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of a batch of texts, in order; ``start`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    slices: Slices

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.texts).astype(np.int64)

    def firsts(self) -> np.ndarray:
        """Index of each text's first word; the last entry is the number of words."""
        return np.concatenate([[0], np.cumsum(self.counts())])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; a null has no bytes."""
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class Slices:
    """Hashes of many slices of one byte array, from one running sum over the bytes."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _BASE, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:-1], out=self.sums[1:])
        powers[1:] = _INVERSE
        self.inverses = np.cumprod(powers, out=powers)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverses[start])


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """Words of every text; with ``lower``, A-Z count as a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    doc = np.searchsorted(offsets, start, side="right") - 1
    slices = Slices(data)
    return Words(data, offsets, doc, start, end, slices.hashes(start, end), slices)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``n`` words within one text."""
    if len(words.hash) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    count = len(words.hash) - n + 1
    h = np.zeros(count, np.uint64)
    for k in range(n):
        h = h * _NGRAM + words.hash[k : k + count]
    first = np.flatnonzero(words.doc[n - 1 :] == words.doc[:count])
    return first, mix(h[first])


def blocks(texts: pa.Array, size: int = 4 << 20) -> Iterator[slice]:
    """Ranges of rows that hold about ``size`` bytes of text each, so that memory does not grow with the batch."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(lengths) // size)) + 1), len(texts)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a)
