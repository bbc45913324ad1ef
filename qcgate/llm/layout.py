"""Figures on the layout of texts and of their lines, for whole Arrow batches at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from qcgate.llm.words import Words, hash_spans, mix

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?:;\"')")] = True

LINE_FEATURES = 8


def counts_between(mask: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many entries of a mask are set in each range."""
    sums = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=sums[1:])
    return sums[end] - sums[start]


@dataclass
class Lines:
    """Lines that hold a word: number of their text, byte range, words, and whether an earlier line equals them."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    n_words: np.ndarray
    repeated: np.ndarray


def find_lines(words: Words) -> Lines:
    """The lines, split at line feeds, of the texts whose words were found with their case kept."""
    breaks = np.flatnonzero(words.data == 10)
    of_break = np.searchsorted(words.text_start, breaks, "right") - 1
    text = np.concatenate([np.arange(words.n_texts), of_break])
    start = np.concatenate([words.text_start[:-1], breaks + 1])
    order = np.lexsort((start, text))
    text, start = text[order], start[order]
    end = words.text_start[1:][text].copy()
    inner = text[1:] == text[:-1]
    end[:-1][inner] = start[1:][inner] - 1
    n_words = np.searchsorted(words.start, end) - np.searchsorted(words.start, start)
    full = n_words > 0
    text, start, end, n_words = text[full], start[full], end[full], n_words[full]
    repeated = np.ones(len(text), bool)
    key = mix(hash_spans(words.data, start, end) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    repeated[np.unique(key, return_index=True)[1]] = False
    return Lines(text, start, end, n_words, repeated)


def line_features(words: Words, lines: Lines) -> np.ndarray:
    """A row of figures per line: length, word length, shares of symbols, capitals, digits and marks, repetition."""
    size = np.maximum(1, lines.end - lines.start)
    share = lambda table: counts_between(table[words.data], lines.start, lines.end) / size
    bang = counts_between(words.data == 33, lines.start, lines.end) / lines.n_words
    columns = [
        np.log1p(lines.n_words) / 3,
        np.minimum(size / lines.n_words, 30) / 10,
        np.minimum(10 * share(SYMBOLS), 3),
        3 * share(_UPPER),
        3 * share(_DIGIT),
        np.minimum(3 * bang, 3),
        lines.repeated.astype(float),
        np.ones(len(size)),
    ]
    return np.stack(columns, 1).reshape(-1, LINE_FEATURES)


def text_features(words: Words, lines: Lines) -> np.ndarray:
    """A row of figures per text, of the same kinds as for lines."""
    start, end = words.text_start[:-1], words.text_start[1:]
    size = np.maximum(1, end - start)
    n_words = np.maximum(1, np.bincount(words.text, minlength=words.n_texts))
    n_lines = np.maximum(1, np.bincount(lines.text, minlength=words.n_texts))
    repeated = np.bincount(lines.text, lines.repeated * lines.n_words, minlength=words.n_texts)
    share = lambda table: counts_between(table[words.data], start, end) / size
    columns = [
        np.log1p(n_words) / 3,
        np.minimum(size / n_words, 30) / 10,
        np.minimum(10 * share(SYMBOLS), 3),
        3 * share(_UPPER),
        3 * share(_DIGIT),
        np.minimum(3 * counts_between(words.data == 33, start, end) / n_words, 3),
        repeated / n_words,
        np.log1p(n_words / n_lines) / 3,
    ]
    return np.stack(columns, 1)


def count_characters(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the characters in its words and the symbols among `#*$%&|<>`."""
    spans = words.text_start[:-1], words.text_start[1:]
    inside = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(inside, words.start, 1)
    np.add.at(inside, words.end, -1)
    letters = np.cumsum(inside[:-1], dtype=np.int8).astype(bool) & _CHARACTER[words.data]
    return counts_between(letters, *spans), counts_between(SYMBOLS[words.data], *spans)
