"""Words, lines and n-grams of whole Arrow columns of text, hashed with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Every function works on all texts of a batch at
once; ``pieces`` cuts a batch so that a worker holds a few megabytes of text
at a time, however long the batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of splitmix64)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as many as the longest piece needed so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, PIECE_BYTES + 1)
            steps = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
            for s in steps:
                s[0] = 1
            self.up, self.down = (np.multiply.accumulate(s) for s in steps)
        return self.up, self.down


_POWERS = _Powers()


def pieces(texts: pa.Array | pa.ChunkedArray, max_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice) pairs covering a column, each of at most ``max_bytes`` or a single text; nulls become empty texts."""
    for first, chunk in _chunks(texts):
        chunk = chunk.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + len(chunk) + 1] if len(chunk) else np.zeros(1, np.int64)
        row = 0
        while row < len(chunk):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
            yield first + row, chunk.slice(row, stop - row)
            row = stop


def _chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    first = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        yield first, chunk
        first += len(chunk)


@dataclass
class Texts:
    """Bytes of some texts, where each text starts, and their spans between separators."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Texts:
        """From a ``large_string`` slice without nulls; ``lower`` maps A-Z to a-z."""
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
        return cls(_LOWER[data] if lower else data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, start and end byte of every longest run of bytes outside ``separator`` (256 booleans)."""
        inside = ~separator[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.offsets] = True
        before, after = np.ones(len(inside), bool), np.ones(len(inside), bool)
        before[1:] = ~inside[:-1]
        after[:-1] = ~inside[1:]
        starts = np.flatnonzero(inside & (before | edge[:-1]))
        ends = np.flatnonzero(inside & (after | edge[1:])) + 1
        return self.text_of(starts), starts, ends

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(_BLANK)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Non-empty lines."""
        return self.spans(np.arange(256) == 0x0A)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal ranges hash alike wherever they stand."""
        up, down = _POWERS.upto(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts])

    def blank(self) -> np.ndarray:
        """Whether each byte separates words."""
        return _BLANK[self.data]


def shingles(text: np.ndarray, words: np.ndarray, width: int, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each run of ``width`` words.

    A text with fewer words gives its whole sequence as one run if
    ``whole_if_short``, else nothing.
    """
    n = len(words)
    parts, texts = [], []
    for size in range(width if not whole_if_short else 1, width + 1):
        if n < size:
            continue
        first = np.arange(n - size + 1)
        if size < width:
            opens = np.r_[True, text[1:] != text[:-1]][: n - size + 1]
            closes = np.r_[text[1:] != text[:-1], True][size - 1 :]
            first = first[opens & closes & (text[first] == text[first + size - 1])]
        else:
            first = first[text[: n - size + 1] == text[size - 1 :]]
        value = np.full(len(first), size, np.uint64)
        for k in range(size):
            value = mix(value * np.uint64(_BASE) + words[first + k])
        parts.append(value)
        texts.append(text[first])
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(texts), np.concatenate(parts)


def distinct(text: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, value) pairs, sorted by both."""
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    keep = np.ones(len(text), bool)
    keep[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
    return text[keep], values[keep]
