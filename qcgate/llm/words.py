"""Vectorised word and shingle hashing over Arrow text columns.

Python tasks receive text as Arrow batches. The functions here find and hash all words of
a batch with a few NumPy passes over its bytes, so that no Python code runs per word.
Texts are handled in slices of bounded size; a text longer than a slice gets one of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SHINGLE_WORDS = 5

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=_U64)
_PLACES = np.random.Generator(np.random.PCG64(21)).integers(1, 1 << 63, 64, dtype=_U64) | _U64(1)

#: Bytes of the white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_WHITE_SPACE = np.ones(256, bool)
NOT_WHITE_SPACE[list(WHITE_SPACE)] = False
#: ASCII digits and lower-case letters, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
ALPHANUMERIC[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """The words of some texts: hash, number of the text, and byte range, in text order."""

    first_text: int
    n_texts: int
    data: np.ndarray
    text_start: np.ndarray
    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def bounds(self) -> np.ndarray:
        """Where each text's words begin; one entry more than there are texts."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order and every bit look random."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, SLICE_BYTES)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), SLICE_BYTES)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of data[start:end] per span; spans are disjoint and ascending."""
    out = np.empty(len(start), _U64)
    k = 0
    while k < len(start):
        at = start[k]
        stop = max(k + 1, int(np.searchsorted(end, at + SLICE_BYTES, "right")))
        piece = data[at : end[stop - 1]]
        if len(piece) > SLICE_BYTES:  # a single word longer than a slice
            total = 0
            for i in range(0, len(piece), SLICE_BYTES):
                part = _BYTE_CODES[piece[i : i + SLICE_BYTES]]
                total = (total * 31 + int((part * _UP[: len(part)]).sum())) % (1 << 64)
            out[k] = total
        else:
            sums = np.zeros(len(piece) + 1, _U64)
            np.cumsum(_BYTE_CODES[piece] * _UP[: len(piece)], out=sums[1:])
            s = start[k:stop] - at
            out[k:stop] = (sums[end[k:stop] - at] - sums[s]) * _DOWN[s]
        k = stop
    return mix(out)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first text, bytes, text bounds) for runs of texts; null texts count as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(column: pa.Array, letters: np.ndarray = NOT_WHITE_SPACE, lower: bool = True) -> Iterator[Words]:
    """Yield the words of a text column, slice by slice: the longest runs of `letters` within a text.

    `lower` turns A-Z into lower case first. Null and empty texts have no words.
    """
    for first, data, bounds in text_slices(column):
        if lower:
            data = _LOWER[data]
        inside = letters[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[bounds] = True
        cuts = np.flatnonzero(edge)
        cuts = cuts[:-1][inside[cuts[:-1]]], cuts[1:][inside[cuts[:-1]]]
        text = np.searchsorted(bounds, cuts[0], "right") - 1
        yield Words(first, len(bounds) - 1, data, bounds, hash_spans(data, *cuts), text, *cuts)


def hash_word(word: str) -> int:
    """The hash that `find_words` gives to a word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(hash_spans(data, np.array([0]), np.array([len(data)]))[0])


def shingles(words: Words, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of k words, repeats included, and where each text's begin.

    A text with 1 to k - 1 words has one shingle, its whole word sequence.
    """
    n, starts = len(words.hash), words.bounds()
    counts = np.diff(starts)
    padded = np.concatenate([words.hash, np.zeros(k, _U64)])
    out = np.zeros(n, _U64)
    for j in range(k):
        out += padded[j : j + n] * _PLACES[j]
    left = starts[1:][words.text] - np.arange(n)
    keep = left >= k
    short = np.flatnonzero((counts > 0) & (counts < k))
    for t in short:
        s, c = starts[t], counts[t]
        out[s] = (words.hash[s : s + c] * _PLACES[:c]).sum() + _U64(c)
        keep[s] = True
    sizes = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    return mix(out[keep]), np.concatenate([[0], np.cumsum(sizes)])
