"""Words, lines and word windows of whole Arrow columns of text, as numpy arrays.

A word is a run of characters other than space and the controls U+0009 to U+000D.  Texts
are read straight from the column's UTF-8 buffer, so no Python object is made for a word.
Windows are told apart by a 64-bit hash, of which a column of many texts keeps 52 bits or
more for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
CHUNK_BYTES = 1 << 19
CHUNK_TEXTS = 1024

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


@dataclass
class Texts:
    """A chunk of texts: their bytes end to end, and where each text begins and ends."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def total(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        running = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return running[self.offsets[1:]] - running[self.offsets[:-1]]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, the same wherever the bytes stand."""
        n = len(self.data)
        running = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, max(n, 1))[:n], out=running[1:])
        return mix((running[ends] - running[starts]) * _power(_BASE_INVERSE, n + 1)[starts])


def chunks(texts: pa.Array) -> Iterator[Texts]:
    """Cut a text column into chunks of bounded size; a longer text is a chunk of its own.  Nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + CHUNK_TEXTS, len(texts))
        yield Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a chunk in order: the text each belongs to, and its hash."""

    n_texts: int
    text: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and text-bound key of every window of ``width`` words that lies in one text."""
        n = len(self.text) - width + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[:n] == self.text[width - 1 :])
        joined = np.zeros(len(at), np.uint64)
        for i in range(width):
            joined = joined * np.uint64(_BASE) + self.hash[at + i]
        return at, self.key(self.text[at], mix(joined))

    def key(self, text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """One sortable number from a text's position in the chunk (high bits) and a hash (the rest)."""
        bits = max(self.n_texts - 1, 0).bit_length()
        if not bits:
            return hashes
        return (text.astype(np.uint64) << np.uint64(64 - bits)) | (hashes >> np.uint64(bits))

    def text_of(self, keys: np.ndarray) -> np.ndarray:
        bits = max(self.n_texts - 1, 0).bit_length()
        return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def words(texts: Texts) -> Words:
    """All words of a chunk."""
    solid = ~SPACE[texts.data]
    edge = np.zeros(len(solid) + 1, bool)
    edge[texts.offsets] = True
    before = np.concatenate([[False], solid])[: len(solid)] & ~edge[:-1]
    after = np.concatenate([solid, [False]])[1:] & ~edge[1:]
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    return Words(len(texts), text, texts.hashes(starts, ends))


def bags(found: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multisets of ``width``-word shingles: sorted keys, the text of each, and how often it occurs there.

    A text of fewer words, but at least one, has a single shingle of all its words.
    """
    _, keys = found.windows(width)
    sizes = found.counts()
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    if len(short):
        first = np.searchsorted(found.text, short)
        joined = np.zeros(len(short), np.uint64)
        for i in range(width - 1):
            there = i < sizes[short]
            word = found.hash[np.minimum(first + i, len(found.hash) - 1)]
            joined = np.where(there, joined * np.uint64(_BASE) + word, joined)
        keys = np.concatenate([keys, found.key(short, mix(joined + np.uint64(1)))])
    keys, times = np.unique(keys, return_counts=True)
    return keys, found.text_of(keys), times
