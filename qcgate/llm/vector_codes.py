"""Compress vectors to short codes with product quantisation and exact, pivot-pruned assignment.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest entry of a
codebook. Codebooks follow from some rounds of assigning parts and averaging them. Most distances
are never evaluated: the distances of all parts to a few fixed pivots are computed once and kept,
each round adds those of the entries, and the difference of the two is a lower bound (LAESA). Entries
are tried from the lowest bound on, and those whose bound exceeds the best distance are skipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qcgate.llm.storage import stored

#: Components beyond this are refused, so that sums of squares fit into 64 bits.
LARGEST = 1 << 26
#: Entries that are tried at a time, and vectors that are held at a time.
TRIED = 16
SLICE = 1024
CODES = "vec_id long, label string, code string, error long"


@dataclass(frozen=True)
class CodeSettings:
    """`entries` per codebook, at most 256; components are multiplied by `scale` and rounded down."""

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024
    pivots: int = 6


def choose_pivots(entries: np.ndarray, number: int) -> np.ndarray:
    """Entries far from each other: each next one has the largest distance to those chosen."""
    chosen = [0]
    nearest = ((entries - entries[0]) ** 2).sum(1)
    while len(chosen) < min(number, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((entries - entries[chosen[-1]]) ** 2).sum(1))
    return entries[chosen]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of points (rows) to pivots (columns)."""
    return np.sqrt(np.stack([((points - p) ** 2).sum(1) for p in pivots], 1).astype(float))


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest entry; the lower number wins ties.

    Distances are whole numbers. A bound only rules an entry out when it exceeds the best distance by
    more than the rounding of the square roots.
    """
    of_entries = pivot_distances(entries, pivots)
    bound = np.zeros((len(points), len(entries)))
    for k in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, k, None] - of_entries[:, k]), out=bound)
    order = np.argsort(bound, axis=1)
    bound = np.take_along_axis(bound, order, 1)
    number = np.zeros(len(points), np.int64)
    best = np.full(len(points), np.iinfo(np.int64).max)
    rows = np.arange(len(points))
    for first in range(0, len(entries), TRIED):
        reach = np.sqrt(best[rows].astype(float)) * (1 + 1e-9) + 1e-6
        rows = rows[bound[rows, first] <= reach]
        if not len(rows):
            break
        tried = order[rows, first : first + TRIED]
        distance = ((points[rows, None] - entries[tried]) ** 2).sum(2)
        least = distance.min(1)
        # Among equally near entries, the one with the lowest number.
        found = np.where(distance == least[:, None], tried, len(entries)).min(1)
        better = (least < best[rows]) | ((least == best[rows]) & (found < number[rows]))
        best[rows[better]], number[rows[better]] = least[better], found[better]
    return number, best


def _whole_numbers(batches: Iterator[pa.RecordBatch], length: int, settings: CodeSettings) -> Iterator[pa.RecordBatch]:
    """Vectors as whole numbers; drops nulls, other lengths, and vectors with a null or non-finite component."""
    for batch in batches:
        vectors = batch.column("embedding")
        sizes = vectors.value_lengths().fill_null(-1).to_numpy()
        right = np.flatnonzero(sizes == length)
        batch = batch.take(pa.array(right))
        values = batch.column("embedding").flatten().cast(pa.float64()).fill_null(np.nan).to_numpy().reshape(-1, length)
        good = np.isfinite(values).all(1)
        values = np.floor(values[good] * settings.scale)
        if (np.abs(values) > LARGEST).any():
            raise ValueError(f"a scaled component exceeds {LARGEST}")
        batch = batch.filter(pa.array(good))
        packed = pa.array([v.tobytes() for v in values.astype(np.int64)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), packed], ["vec_id", "label", "vector"])


def _table(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(first, SLICE) for first in range(0, batch.num_rows, SLICE))


def _assign(batch: pa.RecordBatch, books: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position, the parts of a batch with their entries' numbers and squared distances."""
    points = _table(batch.column("vector"), np.int64).reshape(batch.num_rows, len(books), -1)
    distances = _table(batch.column("distances"), np.float64).reshape(batch.num_rows, len(books), -1)
    for k, (entries, own) in enumerate(zip(books, pivots, strict=True)):
        yield points[:, k], *nearest_entries(points[:, k], distances[:, k], entries, own)


def _entry_sums(vectors: DataFrame, books: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and numbers of the parts assigned to each entry; a task sends one row per entry."""
    shape = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in _slices(batches):
            for k, (points, number, _) in enumerate(_assign(batch, books, pivots)):
                np.add.at(sums[k], number, points)
                counts[k] += np.bincount(number, minlength=shape[1])
        used = np.flatnonzero(counts)
        totals = np.concatenate([counts.reshape(-1, 1), sums.reshape(len(counts.ravel()), -1)], 1)[used]
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, totals.T)], names)

    names = ["entry", "n", *(f"c{i}" for i in range(shape[2]))]
    parts = vectors.mapInArrow(add, ", ".join(f"{n} long" for n in names))
    rows = np.array(parts.groupBy("entry").agg(*(F.sum(n) for n in names[1:])).collect(), np.int64).reshape(-1, len(names))
    sums, counts = np.zeros((shape[0] * shape[1], shape[2]), np.int64), np.zeros(shape[0] * shape[1], np.int64)
    counts[rows[:, 0]], sums[rows[:, 0]] = rows[:, 1], rows[:, 2:]
    return sums.reshape(shape), counts.reshape(shape[:2])


def encode_vectors(vectors: DataFrame, settings: CodeSettings = CodeSettings()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (vec_id, label, code, error), and the codebooks as parts x entries x components.

    `vectors` has vec_id, embedding and, if known, label; other columns are ignored. The vector
    with the smallest vec_id sets the length. Vectors that are null, have another length, or hold a null
    or non-finite component get no code. Codebooks start as the parts of the vectors with the smallest
    vec_ids (rows with the same vec_id by their content); entries without parts stay as they are. `code` has two hex digits per
    part, `error` is the squared distance to the entries. Without any vector both results are empty.
    """
    spark = vectors.sparkSession
    label = F.col("label").cast("string") if "label" in vectors.columns else F.lit(None).cast("string")
    values = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), label.alias("label"), values.alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    first = rows.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") >= settings.parts)).orderBy("vec_id", "embedding").limit(1).collect()
    length = len(first[0]["embedding"]) if first else 0
    if length % settings.parts:
        raise ValueError(f"vectors of {length} components can't be cut into {settings.parts} equal parts")
    if not length:
        return spark.createDataFrame([], CODES), np.zeros((settings.parts, 0, 0), np.int64)

    whole = rows.mapInArrow(lambda it: _whole_numbers(it, length, settings), "vec_id long, label string, vector binary")
    start = whole.orderBy("vec_id", "vector").limit(settings.entries).select("vector").collect()
    start = np.stack([np.frombuffer(r[0], np.int64) for r in start]).reshape(len(start), settings.parts, -1)
    books = np.ascontiguousarray(start.transpose(1, 0, 2))
    pivots = [choose_pivots(entries, settings.pivots) for entries in books]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _table(batch.column("vector"), np.int64).reshape(batch.num_rows, settings.parts, -1)
            found = np.concatenate([pivot_distances(points[:, k], own) for k, own in enumerate(pivots)], 1)
            packed = pa.array([row.tobytes() for row in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, packed], [*batch.schema.names, "distances"])

    # Written once: every round reads the pivot distances instead of computing them.
    measured = stored(whole.mapInArrow(measure, "vec_id long, label string, vector binary, distances binary"))
    for _ in range(settings.rounds):
        sums, counts = _entry_sums(measured, books, pivots)
        books = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            _, numbers, errors = zip(*_assign(batch, books, pivots), strict=True)
            codes = [row.tobytes().hex() for row in np.stack(numbers, 1).astype(np.uint8)]
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(np.sum(errors, 0))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return measured.mapInArrow(code, CODES), books


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of the whole `embeddings` table, with the errors summed by label and a digest of the codebooks."""
    codes, books = encode_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    codes = stored(codes)
    # One row per label, written first, so that Spark knows the size and doesn't shuffle the codes by a common label.
    sums = stored(codes.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = codes.join(sums, F.col("label").eqNullSafe(F.col("group")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
