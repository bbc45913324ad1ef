"""Quality rules on texts: fixed limits, and the share of content lines found by sequence labelling.

A linear-chain conditional random field labels every line of a document as content or
boilerplate, from figures on the line and the labels of its neighbours. Documents whose words
lie mostly in boilerplate lines are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qcgate.llm.layout import LINE_FEATURES, count_characters, find_lines, line_features
from qcgate.llm.words import SHINGLE_WORDS, find_words, mix, shingles


@dataclass(frozen=True)
class LabelSettings:
    """`documents` bounds the labelled documents that train the model, `lines` the length of a training sequence."""

    documents: int = 1500
    lines: int = 32
    steps: int = 100
    content_share: float = 0.5


@dataclass
class LineModel:
    """Weights of the line figures for content against boilerplate, and of the label changes."""

    line: np.ndarray
    change: np.ndarray

    def viterbi(self, features: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The most likely labels (1: content) of lines; `text` is ascending and tells the sequences apart."""
        labels = np.zeros(len(text), np.int8)
        if not len(text):
            return labels
        score = features @ self.line
        first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        size = np.diff(np.append(first, len(text)))
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        active = np.searchsorted(-size, -np.arange(1, size[0] + 1), "right")
        best = np.stack([np.zeros(len(first)), score[first]], 1)
        back = []
        for step in range(1, size[0]):
            n = active[step]
            ways = best[:n, :, None] + self.change
            back.append(ways.argmax(1).astype(np.int8))
            best[:n] = ways.max(1)
            best[:n, 1] += score[first[:n] + step]
        last = best.argmax(1).astype(np.int8)
        labels[first + size - 1] = last
        for step in range(size[0] - 1, 0, -1):
            n = active[step]
            last[:n] = back[step - 1][np.arange(n), last[:n]]
            labels[first[:n] + step - 1] = last[:n]
        return labels


def fit_line_model(sequences: list[tuple[np.ndarray, np.ndarray]], settings: LabelSettings) -> LineModel:
    """Fit the field by the likelihood of labelled sequences of (figures, labels)."""
    model = LineModel(np.zeros(LINE_FEATURES), np.zeros((2, 2)))
    cut = [(x[i : i + settings.lines], y[i : i + settings.lines]) for x, y in sequences for i in range(0, len(y), settings.lines)]
    if not cut:
        return LineModel(np.eye(LINE_FEATURES)[-1], np.zeros((2, 2)))
    long = max(len(y) for _, y in cut)
    x, y, real = np.zeros((len(cut), long, LINE_FEATURES)), np.zeros((len(cut), long), int), np.zeros((len(cut), long))
    for i, (a, b) in enumerate(cut):
        x[i, : len(b)], y[i, : len(b)], real[i, : len(b)] = a, b, 1
    pairs = real[:, 1:, None, None] * np.eye(2)[y[:, :-1]][..., :, None] * np.eye(2)[y[:, 1:]][..., None, :]
    seen = np.concatenate([np.einsum("nl,nlf->f", y * real, x), pairs.sum((0, 1)).ravel()])
    total, speed, power = real.sum(), np.zeros(LINE_FEATURES + 4), np.zeros(LINE_FEATURES + 4)
    for step in range(1, settings.steps + 1):
        score = np.stack([np.zeros_like(real), x @ model.line], -1) * real[..., None]
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, long):
            ways = forward[:, t - 1, :, None] + model.change
            forward[:, t] = np.where(real[:, t, None] > 0, np.logaddexp(ways[:, 0], ways[:, 1]) + score[:, t], forward[:, t - 1])
        for t in range(long - 2, -1, -1):
            ways = model.change + (backward[:, t + 1] + score[:, t + 1])[:, None, :]
            backward[:, t] = np.where(real[:, t + 1, None] > 0, np.logaddexp(ways[..., 0], ways[..., 1]), 0)
        norm = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        content = np.exp(forward[..., 1] + backward[..., 1] - norm[:, None]) * real
        both = forward[:, :-1, :, None] + model.change + (backward[:, 1:] + score[:, 1:])[:, :, None, :]
        both = np.exp(both - norm[:, None, None, None]) * real[:, 1:, None, None]
        expected = np.concatenate([np.einsum("nl,nlf->f", content, x), both.sum((0, 1)).ravel()])
        slope = (seen - expected) / total - 1e-4 * np.concatenate([model.line, model.change.ravel()])
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        move = 0.2 * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
        model = LineModel(model.line + move[:LINE_FEATURES], model.change + move[LINE_FEATURES:].reshape(2, 2))
    return model


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Figures on the lines of each text, as one list."""
    for batch in batches:
        rows = []
        for words in find_words(batch.column("text"), lower=False):
            lines = find_lines(words)
            cuts = np.searchsorted(lines.text, np.arange(words.n_texts + 1))
            figures = line_features(words, lines)
            rows += [figures[s:e].ravel() for s, e in zip(cuts[:-1], cuts[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(rows, pa.list_(pa.float64()))], ["good", "figures"])


def train_line_model(documents: DataFrame, labels: DataFrame, settings: LabelSettings = LabelSettings()) -> LineModel:
    """Fit the line model on labelled documents.

    `labels` has doc_id and quality (1 good, 0 bad). Lines of good documents count as content,
    lines of bad ones and repeated lines as boilerplate.
    """
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("good")).where("good is not null and doc_id is not null")
    known = known.orderBy(F.xxhash64("doc_id")).limit(settings.documents)
    texts = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    rows = texts.select(F.col("good").cast("long"), "text").mapInArrow(_line_rows, "good long, figures array<double>").collect()
    sequences = []
    for good, figures in rows:
        x = np.array(figures, float).reshape(-1, LINE_FEATURES)
        sequences.append((x, ((x[:, 6] == 0) & (good > 0)).astype(int)))
    return fit_line_model(sequences, settings)


def _judge(batch: pa.RecordBatch, model: LineModel, settings: LabelSettings) -> pa.RecordBatch:
    parts = []
    for words in find_words(batch.column("text"), lower=False):
        n_words = np.bincount(words.text, minlength=words.n_texts)
        word_chars, n_symbols = count_characters(words)
        lines = find_lines(words)

        hashes, starts = shingles(words)
        text = np.repeat(np.arange(words.n_texts), np.diff(starts))
        key = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, number, count = np.unique(key, return_inverse=True, return_counts=True)
        window = (words.bounds()[text] + np.arange(len(text)) - starts[text])[count[number] > 1]
        cover = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(cover, window, 1)
        np.add.at(cover, window + SHINGLE_WORDS, -1)
        repeated = np.bincount(words.text, np.cumsum(cover[:-1]) > 0, minlength=words.n_texts).astype(np.int64)

        content = model.viterbi(line_features(words, lines), lines.text)
        in_content = np.bincount(lines.text, content * lines.n_words, minlength=words.n_texts)
        share = in_content / np.maximum(1, n_words)
        failed = (n_words < 10) | (100 * repeated > 20 * n_words)
        n_dup = np.bincount(lines.text, lines.repeated, minlength=words.n_texts).astype(np.int64)
        kept = ~failed & (share >= settings.content_share)
        parts.append((n_words, word_chars, n_symbols, n_dup, repeated, failed, kept, share))
    columns = [pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], OUTPUT)


OUTPUT = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"]
OUTPUT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double"
)


def judge_lines(documents: DataFrame, model: LineModel, settings: LabelSettings = LabelSettings()) -> DataFrame:
    """Figures and a verdict per document, from its whole text.

    `documents` has doc_id and text; other columns are ignored. Words are separated by white
    space. `base_failed` holds for fewer than 10 words, or more than a fifth of the words in
    5-word windows that the text repeats; `kept` needs a text that did not fail and
    `content_share` of its words in content lines. Null and empty texts have no words and fail.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lambda it: (_judge(b, model, settings) for b in it if b.num_rows), OUTPUT_SCHEMA)


def line_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdicts on the whole `documents` table, with a line model trained on `labels`."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge_lines(documents, train_line_model(documents, spark.read.parquet(f"{sf_dir}/labels.parquet")))
