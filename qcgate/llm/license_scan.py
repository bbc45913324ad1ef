"""Find licence notices in texts with a positional index of rare words.

The corpus says how rare each word of the licence notices is. The rarest notice words that a text
holds are looked up in the positions that each notice has them at. Words that stand at the same
distance from each other as in the notice point to one place where it would begin. There its key
phrases must stand, and enough of its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qcgate.llm.license_notices import PHRASES, TEMPLATES
from qcgate.llm.words import ALPHANUMERIC, Words, find_words, hash_word


@dataclass(frozen=True)
class ScanSettings:
    """`rare_words` different words of each notice are looked up in a text, from the rarest on.
    `agree` of them must point to one place, give or take `slack` words, where at least `found`
    of the notice's words stand.
    """

    rare_words: int = 12
    agree: int = 3
    slack: int = 3
    found: float = 0.6


class NoticeIndex:
    """The words of all notices, and their positions in each."""

    def __init__(self, templates=TEMPLATES, phrases=PHRASES):
        code = lambda text: np.array([hash_word(w) for w in text.split()], np.uint64)
        self.labels = [t[0] for t in templates]
        self.notices = [code(t[1]) for t in templates]
        self.keys = [[code(k) for k in t[2]] for t in templates]
        self.phrases = [(code(p), label) for p, label in phrases]
        self.vocabulary = np.unique(np.concatenate(self.notices))
        # Positions in a notice sorted by word, with each vocabulary word's first place among them and its number of places.
        numbers = [np.searchsorted(self.vocabulary, n) for n in self.notices]
        self.places = [np.argsort(n, kind="stable") for n in numbers]
        self.counts = [np.bincount(n, minlength=len(self.vocabulary)) for n in numbers]
        self.firsts = [np.cumsum(c) - c for c in self.counts]

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the vocabulary, or -1."""
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == hashes, place, -1)


def find_phrase(hashes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Positions at which the words of a phrase stand consecutively."""
    at = np.flatnonzero(hashes[: max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
    for i in range(1, len(phrase)):
        at = at[hashes[at + i] == phrase[i]]
    return at


@dataclass
class TextWords:
    """Where some texts hold notice words: text, place in it, and number in `pairs`.

    `pairs` are the different words of each text, from the rarest on: text, and number in the vocabulary.
    """

    text: np.ndarray
    at: np.ndarray
    pair: np.ndarray
    pairs: tuple[np.ndarray, np.ndarray]


def text_words(words: Words, index: NoticeIndex, order: np.ndarray) -> TextWords:
    """The notice words of some texts; `order` lists the vocabulary from the rarest word on."""
    numbers = index.known(words.hash)
    known = np.flatnonzero(numbers >= 0)
    text = words.text[known]
    pairs, pair = np.unique(text * len(order) + np.argsort(order)[numbers[known]], return_inverse=True)
    return TextWords(text, known - words.bounds()[text], pair, (pairs // len(order), order[pairs % len(order)]))


def look_up(notice: int, held: TextWords, index: NoticeIndex, settings: ScanSettings) -> tuple[np.ndarray, np.ndarray]:
    """Places (text, word in it) where a notice would begin by the positions of its rarest words."""
    length = len(index.notices[notice])
    texts, numbers = held.pairs
    times = index.counts[notice][numbers]
    # Texts without enough of the notice's words can't hold it.
    enough = np.bincount(texts, times) / length >= settings.found
    own = np.flatnonzero((times > 0) & enough[texts]) if len(texts) else texts
    place = np.full(len(texts), settings.rare_words)
    place[own] = np.arange(len(own)) - np.searchsorted(texts[own], texts[own])
    rare = place[held.pair] < settings.rare_words
    text, at, pair = held.text[rare], held.at[rare], held.pair[rare]
    # One vote for every position that the notice has the word at.
    n, first = times[pair], index.firsts[notice][numbers[pair]]
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    position = index.places[notice][np.repeat(first, n) + nth]
    step = (np.repeat(at, n) - position + length) // (settings.slack + 1)
    steps = int(step.max(initial=0)) + 2
    vote = (np.repeat(text, n) * steps + step) * settings.rare_words + np.repeat(place[pair], n)
    # A word also counts for the step before its own, once.
    vote = np.unique(np.concatenate([vote, vote[step > 0] - settings.rare_words]))
    begins, agree = np.unique(vote // settings.rare_words, return_counts=True)
    begins = begins[agree >= settings.agree]
    return begins // steps, np.maximum(0, begins % steps * (settings.slack + 1) - length - settings.slack)


def match_notices(words: Words, index: NoticeIndex, order: np.ndarray, settings: ScanSettings) -> dict[int, dict[str, float]]:
    """Labels of the notices that each text holds, with the share of the notice's words that are in place."""
    bounds, held = words.bounds(), text_words(words, index, order)
    found: dict[int, dict[str, float]] = {}
    for notice, (label, hashes) in enumerate(zip(index.labels, index.notices, strict=True)):
        texts, begins = look_up(notice, held, index, settings)
        first = bounds[texts] + begins
        last = np.minimum(first + len(hashes) + 4 * settings.slack, bounds[texts + 1])
        for key in index.keys[notice]:
            at = find_phrase(words.hash, key)
            holds = np.searchsorted(at, first) < np.searchsorted(at, last - len(key), "right")
            texts, first, last = texts[holds], first[holds], last[holds]
        wanted = Counter(hashes.tolist())
        for t, start, end in zip(texts.tolist(), first.tolist(), last.tolist(), strict=True):
            share = (wanted & Counter(words.hash[start:end].tolist())).total() / wanted.total()
            own = found.setdefault(t, {})
            if share >= max(settings.found, own.get(label, 0)):
                own[label] = share
    return found


def _document_counts(batches: Iterator[pa.RecordBatch], index: NoticeIndex) -> Iterator[pa.RecordBatch]:
    """How many texts hold each notice word."""
    total = np.zeros(len(index.vocabulary) + 1, np.int64)
    for batch in batches:
        total[-1] += batch.num_rows
        for words in find_words(batch.column("text"), ALPHANUMERIC):
            numbers = index.known(words.hash)
            seen = numbers >= 0
            pairs = np.unique(words.text[seen] * len(total) + numbers[seen])
            total += np.bincount(pairs % len(total), minlength=len(total))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])


def word_rarity(texts: DataFrame, index: NoticeIndex) -> np.ndarray:
    """Inverse document frequency of the notice words over all texts."""
    counts = texts.select("text").mapInArrow(lambda it: _document_counts(it, index), "word long, n long")
    counts = dict(counts.groupBy("word").agg(F.sum("n")).collect())
    total = counts.pop(len(index.vocabulary), 0)
    share = np.array([counts.get(i, 0) for i in range(len(index.vocabulary))]) / max(1, total)
    return -np.log(np.maximum(share, 0.5 / max(1, total)))


def _scan(words: Words, index: NoticeIndex, order: np.ndarray, settings: ScanSettings) -> Iterator[tuple]:
    bounds = words.bounds()

    def phrase_places(phrase: np.ndarray) -> np.ndarray:
        at = find_phrase(words.hash, phrase)
        return at[words.text[at] == words.text[at + len(phrase) - 1]]

    places = [(int(words.text[a]), int(a), label) for phrase, label in index.phrases for a in phrase_places(phrase)]
    notices = match_notices(words, index, order, settings)
    named: dict[int, list[tuple[int, str]]] = {}
    for text, at, label in places:
        named.setdefault(text, []).append((at - int(bounds[text]), label))
    for t in range(words.n_texts):
        own = named.get(t, [])
        base = {label for _, label in own}
        found = notices.get(t, {})
        starts = [at for at, _ in own]
        score = max([*found.values(), 0.5 if base else 0.0])
        yield (
            int(bounds[t + 1] - bounds[t]), len(own), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | set(found))), score,
        )


OUTPUT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(documents: DataFrame, index: NoticeIndex | None = None, settings: ScanSettings = ScanSettings()) -> DataFrame:
    """Licences named in every document.

    `documents` has doc_id and text; other columns are ignored. A-Z are lower-cased; words are
    runs of ASCII letters and digits and non-ASCII characters. Returns the number of words, of
    places where a licence is named, their first and last word, the labels named, all labels
    with those of the notices found, and a score: the largest share of a notice's words in
    place, at least a half where a licence is named, and 0 without a label. Null and empty
    texts have no words and no labels.
    """
    index = index or NoticeIndex()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = np.argsort(-word_rarity(texts, index), kind="stable")
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = ["doc_id", *(c.split()[0] for c in OUTPUT.split(", "))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r for words in find_words(batch.column("text"), ALPHANUMERIC) for r in _scan(words, index, order, settings)]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return texts.mapInArrow(scan, f"doc_id long, {OUTPUT}")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences in the whole `documents` table."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
