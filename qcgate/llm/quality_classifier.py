"""Document quality by co-training a text classifier and a metadata classifier.

One view of a document is what it says: its words and the marks behind them. The other is what
is known about it: source, language, length and layout. Each view has its own classifier. Between
rounds, both score the whole collection, and each labels the documents of which it is sure for the
other. Spark adds up what these hold: documents per term, and moments of the metadata. The sums give
each view a first guess, and a logistic fit on the labelled documents corrects it. The calibrated
scores of both views are then combined into one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from qcgate.llm.layout import find_lines, text_features
from qcgate.llm.words import ALPHANUMERIC, find_words, hash_word

WORD_IDS = 1 << 18
TERM_IDS = WORD_IDS + (1 << 16)
NAME_IDS = 64


@dataclass(frozen=True)
class CoTrainingSettings:
    """`labelled` bounds the labelled documents that train the classifiers; all others take part.

    A view hands a document to the other when its calibrated score is `sure` either way. Terms
    in fewer than `min_documents` of all documents are ignored. One labelled document in
    `held_out` calibrates the views instead of training them.
    """

    labelled: int = 12_000
    rounds: int = 3
    sure: float = 0.98
    min_documents: int = 8
    held_out: int = 4
    threshold: float = 0.5


def _terms(column: pa.Array, known: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text, term) for the different terms of texts: words in lower case, and the two bytes behind a word."""
    for words in find_words(column, ALPHANUMERIC):
        data = np.append(words.data, np.zeros(2, np.uint8)).astype(np.int64)
        terms = np.concatenate([(words.hash % np.uint64(WORD_IDS)).astype(np.int64), WORD_IDS + 256 * data[words.end] + data[words.end + 1]])
        text = np.concatenate([words.text, words.text])
        if known is not None:
            text, terms = text[known[terms]], terms[known[terms]]
        pairs = np.unique(text * TERM_IDS + terms)
        yield words.first_text + pairs // TERM_IDS, pairs % TERM_IDS


def _metadata(batch: pa.RecordBatch) -> np.ndarray:
    """Layout figures and one-of-n codes of source and language; a bias is last."""
    figures = []
    for words in find_words(batch.column("text"), lower=False):
        figures.append(text_features(words, find_lines(words)))
    names = np.zeros((batch.num_rows, 2 * NAME_IDS))
    for k, column in enumerate(("source", "lang")):
        coded = batch.column(column).fill_null("").dictionary_encode()
        codes = np.array([hash_word(x) % NAME_IDS if x else 0 for x in coded.dictionary.to_pylist()], int)
        names[np.arange(batch.num_rows), k * NAME_IDS + codes[coded.indices.to_numpy()]] = 1
    figures = np.concatenate(figures)
    return np.concatenate([figures, figures**2, names, np.ones((batch.num_rows, 1))], 1)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        text, terms = (np.concatenate(x) for x in zip(*_terms(batch.column("text")), strict=True))
        cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
        packed = [terms[s:e].astype(np.int32).tobytes() for s, e in zip(cuts[:-1], cuts[1:], strict=True)]
        meta = [x.tobytes() for x in _metadata(batch)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("good"), batch.column("held"), pa.array(packed, pa.binary()), pa.array(meta, pa.binary())],
            ["good", "held", "terms", "meta"],
        )


class TermMatrix:
    """Which terms occur in which documents, for the classifier of texts.

    A term counts by its rarity among all documents, so that a few telling words outweigh many common ones.
    """

    def __init__(self, rows: list[np.ndarray], rarity: np.ndarray):
        terms = np.concatenate(rows)
        document = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        used = rarity[terms] > 0
        self.kept, self.term = np.unique(terms[used], return_inverse=True)
        self.document, self.shape, self.rarity = document[used], (len(rows), len(self.kept)), rarity[self.kept]

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.document, (weights * self.rarity)[self.term], minlength=self.shape[0])

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.term, errors[self.document], minlength=self.shape[1]) * self.rarity

    def guess(self, weights: np.ndarray) -> np.ndarray:
        """Scores from a weight for every term number."""
        return np.bincount(self.document, weights[self.kept][self.term], minlength=self.shape[0])


class DenseMatrix:
    """The metadata of documents, with the same operations."""

    def __init__(self, values: np.ndarray):
        self.values, self.shape = values, values.shape

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return self.values @ weights

    def back(self, errors: np.ndarray) -> np.ndarray:
        return errors @ self.values


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_logistic(x, target: np.ndarray, weight: np.ndarray, steps: int = 160, decay: float = 10.0, guess: np.ndarray | float = 0.0):
    """Weights and offset of a logistic classifier, by adaptive gradient steps that shrink to zero.

    They correct the scores in `guess`. `decay` is the strength of the squared penalty on the weights.
    """
    fit = np.zeros(x.shape[1] + 1)
    speed, power, total = np.zeros_like(fit), np.zeros_like(fit), max(1.0, weight.sum())
    for step in range(1, steps + 1):
        error = weight * (target - _chance(guess + x @ fit[:-1] + fit[-1])) / total
        slope = np.append(x.back(error), error.sum()) - decay * np.append(fit[:-1], 0) / total
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        fit += 0.1 * (1 - (step - 1) / steps) * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-9)
    return fit


@dataclass
class QualityModel:
    """Both classifiers, and how their scores combine. `terms` and `known` cover all term numbers."""

    terms: np.ndarray
    known: np.ndarray
    offset: float
    meta: np.ndarray
    views: np.ndarray
    combined: np.ndarray

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        """Calibrated scores of a batch: text view, metadata view, both."""
        return self.score_parts(_terms(batch.column("text"), self.known), _metadata(batch))

    def score_parts(self, found: Iterable[tuple[np.ndarray, np.ndarray]], metadata: np.ndarray) -> np.ndarray:
        """The same from the (document, term) pairs and the metadata of the documents."""
        text = np.full(len(metadata), self.offset)
        for document, terms in found:
            text += np.bincount(document, self.terms[terms], minlength=len(text))
        meta = metadata @ self.meta[:-1] + self.meta[-1]
        both = np.stack([text, meta, np.ones_like(text)])
        return _chance(np.stack([self.views[0] @ both[[0, 2]], self.views[1] @ both[[1, 2]], self.combined @ both]))


@dataclass
class Sample:
    """The labelled documents in memory. Those that are `held` calibrate the views."""

    good: np.ndarray
    held: np.ndarray
    terms: TermMatrix
    meta: DenseMatrix

    def calibrated(self, columns: list[np.ndarray]) -> np.ndarray:
        """How to turn scores of the views into one whose logistic value is a probability."""
        held = DenseMatrix(np.stack([c[self.held] for c in columns], 1))
        return fit_logistic(held, self.good[self.held], np.ones(self.held.sum()), steps=300, decay=0)

    def corrected(self, x, guess: np.ndarray) -> tuple[float, np.ndarray]:
        """The best scale for a guess, and the fit that corrects it."""
        train = (~self.held).astype(float)
        scale = max(0.0, fit_logistic(DenseMatrix(guess[:, None]), self.good, train, decay=0)[0]) if guess.any() else 0.0
        return scale, fit_logistic(x, self.good, train, guess=scale * guess)


def fit_views(sample: Sample, term_guess: np.ndarray, meta_guess: np.ndarray) -> QualityModel:
    """Fit both views on the labelled documents, from first guesses at the weights of all terms and figures."""
    scale, fit = sample.corrected(sample.terms, sample.terms.guess(term_guess))
    terms = scale * term_guess
    terms[sample.terms.kept] += fit[:-1] * sample.terms.rarity
    text = sample.terms.guess(terms) + fit[-1]
    scale, meta = sample.corrected(sample.meta, sample.meta @ meta_guess)
    meta = meta + np.append(scale * meta_guess, 0)
    other = sample.meta @ meta[:-1] + meta[-1]
    views = np.stack([sample.calibrated([text]), sample.calibrated([other])])
    return QualityModel(terms, terms != 0, fit[-1], meta, views, sample.calibrated([text, other]))


def _sums(parts: DataFrame, size: int) -> np.ndarray:
    """Add up (place, amount) rows of all tasks; `size` is fixed, whatever the number of documents."""
    out = np.zeros(size)
    rows = parts.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    out[rows.column("place").to_numpy()] = rows.column("amount").to_numpy()
    return out


def _as_rows(total: np.ndarray) -> pa.RecordBatch:
    place = np.flatnonzero(total)
    return pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "amount"])


def term_rarity(documents: DataFrame, settings: CoTrainingSettings) -> np.ndarray:
    """Logarithm of all documents over those with a term; 0 for terms in too few of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERM_IDS + 1)
        for batch in batches:
            total[-1] += batch.num_rows
            for _, terms in _terms(batch.column("text")):
                total[:-1] += np.bincount(terms, minlength=TERM_IDS)
        yield _as_rows(total)

    found = _sums(documents.select("text").mapInArrow(count, "place long, amount double"), TERM_IDS + 1)
    return np.where(found[:-1] >= settings.min_documents, np.log(max(1.0, found[-1]) / np.maximum(found[:-1], 1)), 0)


def exchange_labels(documents: DataFrame, model: QualityModel, figures: int, settings: CoTrainingSettings) -> tuple[np.ndarray, np.ndarray]:
    """First guesses at the weights of both views, from all documents that the other view is sure of.

    Terms get the logarithm of how much more often good documents hold them than bad ones. Metadata get
    the direction that separates the means of both kinds best (linear discriminant).
    """
    # For bad and good documents: number and terms; then number, sums and products of the figures.
    square = 1 + figures + figures * figures
    shift = 2 * (TERM_IDS + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shift + 2 * square)
        by_text, by_meta = total[:shift].reshape(2, -1), total[shift:].reshape(2, -1)
        for batch in batches:
            if not batch.num_rows:
                continue
            found, known = list(_terms(batch.column("text"))), _metadata(batch)
            text, meta, _ = model.score_parts(found, known)
            for kind in (0, 1):
                sure = (meta if kind else 1 - meta) >= settings.sure
                by_text[kind, -1] += sure.sum()
                for document, terms in found:
                    by_text[kind, :-1] += np.bincount(terms[sure[document]], minlength=TERM_IDS)
                own = known[(text if kind else 1 - text) >= settings.sure]
                by_meta[kind] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        yield _as_rows(total)

    total = _sums(documents.mapInArrow(add, "place long, amount double"), shift + 2 * square)
    by_text, by_meta = total[:shift].reshape(2, -1), total[shift:].reshape(2, -1)
    share = (by_text[:, :-1] + 1) / (by_text[:, -1:] + 2)
    terms = np.where((by_text[:, :-1].sum(0) >= settings.min_documents) & (by_text[:, -1].min() > 0), np.log(share[1] / share[0]), 0)
    if by_meta[:, 0].min() == 0:
        return terms, np.zeros(figures)
    means = by_meta[:, 1 : 1 + figures] / by_meta[:, :1]
    spread = sum(m[1 + figures :].reshape(figures, figures) / m[0] - np.outer(x, x) for m, x in zip(by_meta, means, strict=True))
    return terms, np.linalg.solve(spread + 0.01 * np.eye(figures), means[1] - means[0])


def _inputs(documents: DataFrame) -> list:
    """doc_id, text, source and lang; missing source and language columns count as null."""
    names = [F.col(c).cast("string").alias(c) if c in documents.columns else F.lit(None).cast("string").alias(c) for c in ("text", "source", "lang")]
    return [F.col("doc_id").cast("long").alias("doc_id"), *names]


def train_quality_model(documents: DataFrame, labels: DataFrame, settings: CoTrainingSettings = CoTrainingSettings()) -> QualityModel | None:
    """Co-train on labelled and all other documents; None without labelled examples of both kinds.

    `labels` has doc_id, quality and toxic. A document is good with quality 1 and toxic 0. Every round
    but the last reads all texts once.
    """
    good = F.when((F.min("quality") > 0) & (F.coalesce(F.max("toxic"), F.lit(0)) == 0), 1).otherwise(0)
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(good.cast("long").alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id")).limit(settings.labelled)
    held = F.pmod(F.xxhash64(F.lit(4), "doc_id"), F.lit(settings.held_out)) == 0
    inputs = documents.select(*_inputs(documents))
    rows = inputs.join(F.broadcast(chosen), "doc_id").withColumn("held", held)
    rows = rows.mapInArrow(_examples, "good long, held boolean, terms binary, meta binary").collect()
    good, held = np.array([r[0] for r in rows], int), np.array([r[1] for r in rows], bool)
    if not all(((good == k) & part).any() for k in (0, 1) for part in (held, ~held)):
        return None
    terms = TermMatrix([np.frombuffer(r[2], np.int32) for r in rows], term_rarity(inputs, settings))
    sample = Sample(good.astype(float), held, terms, DenseMatrix(np.stack([np.frombuffer(r[3]) for r in rows])))
    figures = sample.meta.shape[1]
    model = fit_views(sample, np.zeros(TERM_IDS), np.zeros(figures))
    for _ in range(settings.rounds - 1):
        model = fit_views(sample, *exchange_labels(inputs, model, figures, settings))
    return model


def score_quality(documents: DataFrame, model: QualityModel | None, settings: CoTrainingSettings = CoTrainingSettings()) -> DataFrame:
    """Scores and verdict per document: doc_id, text_score, metadata_score, score and kept.

    `documents` has doc_id and text, and source and lang if known; other columns are ignored.
    A document is kept with a combined score of at least the threshold. Null texts and texts
    without a word have a score of 0. Without a model all other documents have a score of 1.
    """
    return _scored(documents.select(*_inputs(documents)), model, settings, ["doc_id"])


def _scored(inputs: DataFrame, model: QualityModel | None, settings: CoTrainingSettings, carried: list[str]) -> DataFrame:
    """Scores and verdict of every row, behind the columns that are carried along."""
    threshold = settings.threshold
    names = [*carried, "text_score", "metadata_score", "score", "kept"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(batch) if model else np.ones((3, batch.num_rows))
                columns = [pa.array(s) for s in scores * np.array([len((t or "").strip()) > 0 for t in batch.column("text").to_pylist()])]
                kept = pa.array(columns[2].to_numpy() >= threshold)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), *columns, kept], names)

    schema = StructType([inputs.schema[c] for c in carried])
    for name in names[len(carried) :]:
        schema = schema.add(name, "boolean" if name == "kept" else "double")
    return inputs.mapInArrow(score, schema)


def keep_good(documents: DataFrame, model: QualityModel | None, settings: CoTrainingSettings = CoTrainingSettings()) -> DataFrame:
    """The documents that `score_quality` keeps, with all their columns and repeated rows; each row is judged by itself."""
    row = F.struct(*(F.col(c) for c in documents.columns)).alias("row")
    return _scored(documents.select(*_inputs(documents), row), model, settings, ["row"]).where("kept").select("row.*")


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of the whole `documents` table, trained on `labels`."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_quality(documents, train_quality_model(documents, spark.read.parquet(f"{sf_dir}/labels.parquet")))
