"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A short item has a tiny Jaccard similarity with a long document. Items are therefore partitioned
by size, and documents are cut, for each partition, into overlapping windows little longer than
its items. An item and the window around its copy share MinHash values with near certainty;
what shares one is verified by the exact share of the item's shingles in the document.

Items of a few shingles are looked up by these shingles themselves, since so few could all miss the
MinHash values. Items under five words count as one shingle of their own length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qcgate.llm.words import SHINGLE_WORDS, find_words, shingles

BLOCK = 8
#: Items with up to so many shingles are looked up exactly.
FEW = 24


@dataclass(frozen=True)
class ContainmentSettings:
    """An item is contained when a document has at least `percent` of its shingles.

    Item and window then share at least three tenths of their union, so an item of more than `FEW`
    shingles escapes all `hashes` with a probability near 0.7 ** hashes. `items` are searched for at a time.
    """

    percent: int = 75
    hashes: int = 48
    items: int = 20_000


class ItemIndex:
    """Shingle sets and MinHash values of benchmark items, by size partition."""

    def __init__(self, ids: list, texts: list[str], settings: ContainmentSettings):
        draw = np.random.Generator(np.random.PCG64(10))
        self.factors = draw.integers(0, 1 << 31, settings.hashes).astype(np.uint32) * np.uint32(2) + np.uint32(1)
        self.shifts = draw.integers(0, 1 << 32, settings.hashes).astype(np.uint32)
        self.ids, self.percent, self.sets, self.length = ids, settings.percent, [], []
        for words in find_words(pa.array(texts, pa.string())):
            sizes = np.minimum(np.diff(words.bounds()), SHINGLE_WORDS)
            found = {k: shingles(words, k) for k in set(sizes.tolist()) if k}
            for t, k in enumerate(sizes.tolist()):
                hashes, starts = found.get(k, (np.zeros(0, np.uint64), np.zeros(t + 2, int)))
                self.sets.append(np.unique(hashes[starts[t] : starts[t + 1]]))
                self.length.append(k)
        # Sorted shingles of the short items, by length of the shingles, and the item of each.
        self.few = {}
        for k in sorted({k for k, own in zip(self.length, self.sets, strict=True) if 0 < len(own) <= FEW}):
            own = [i for i, x in enumerate(self.sets) if self.length[i] == k and 0 < len(x) <= FEW]
            hashes, item = np.concatenate([self.sets[i] for i in own]), np.repeat(own, [len(self.sets[i]) for i in own])
            order = np.argsort(hashes, kind="stable")
            self.few[k] = hashes[order], item[order]
        partitions: dict[int, list[int]] = {}
        for i, own in enumerate(self.sets):
            if len(own) > FEW:
                partitions.setdefault(max(BLOCK, 1 << (len(own) - 1).bit_length()), []).append(i)
        self.partitions = []
        for size, items in sorted(partitions.items()):
            heads = np.stack([self.heads(self.sets[i], np.array([0]))[:, 0] for i in items])
            order = np.argsort(heads, axis=0, kind="stable")
            self.partitions.append((size, np.array(items), np.take_along_axis(heads, order, 0).T, order.T))

    def heads(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """MinHash values of runs of shingles, one row per hash function."""
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        out = np.empty((len(self.factors), len(starts)), np.uint32)
        for i, (factor, shift) in enumerate(zip(self.factors, self.shifts, strict=True)):
            out[i] = np.minimum.reduceat((short ^ shift) * factor, starts)
        return out

    def candidates(self, hashes: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        """Pairs (text, item) that share a MinHash value within a window."""
        counts = -(-np.diff(starts) // BLOCK)
        text = np.repeat(np.arange(len(counts)), counts)
        if not len(text):
            return set()
        first = np.cumsum(counts) - counts
        blocks = self.heads(hashes, starts[text] + BLOCK * (np.arange(len(text)) - first[text]))
        found = set()
        for size, items, heads, order in self.partitions:
            window = blocks.copy()
            for step in range(1, size // BLOCK + 1):
                near = text[step:] == text[:-step]
                np.minimum(window[:, :-step], blocks[:, step:], out=window[:, :-step], where=near)
            for i in range(len(heads)):
                left = np.searchsorted(heads[i], window[i])
                hit = np.flatnonzero(heads[i][np.minimum(left, len(items) - 1)] == window[i])
                for w in hit:
                    k = left[w]
                    while k < len(items) and heads[i][k] == window[i][w]:
                        found.add((int(text[w]), int(items[order[i][k]])))
                        k += 1
        return found

    def short_items(self, hashes: np.ndarray, starts: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """Yield (text, item, shared shingles) for short items with shingles of k words, from the shingles of texts."""
        known, item = self.few[k]
        at = np.searchsorted(known, hashes)
        hit = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == hashes)
        pairs = np.unique(np.stack([np.searchsorted(starts, hit, "right") - 1, at[hit]], 1), axis=0)
        # A shingle of several items stands several times in the list.
        copies = np.searchsorted(known, known[pairs[:, 1]], "right") - pairs[:, 1]
        place = np.repeat(pairs[:, 1] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
        found, shared = np.unique(np.stack([np.repeat(pairs[:, 0], copies), item[place]], 1), axis=0, return_counts=True)
        for (t, i), n in zip(found.tolist(), shared.tolist(), strict=True):
            if 100 * n >= self.percent * len(self.sets[i]):
                yield t, i, n

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield (text, item, shared shingles) for items contained in the texts."""
        for words in find_words(texts):
            hashes, starts = shingles(words)
            for k in self.few:
                own = (hashes, starts) if k == SHINGLE_WORDS else shingles(words, k)
                yield from ((words.first_text + t, i, n) for t, i, n in self.short_items(*own, k))
            for t, i in sorted(self.candidates(hashes, starts)) if self.partitions else ():
                shared = int(np.isin(self.sets[i], hashes[starts[t] : starts[t + 1]]).sum())
                if 100 * shared >= self.percent * len(self.sets[i]):
                    yield words.first_text + t, i, shared


def _indexes(benchmark: DataFrame, settings: ContainmentSettings) -> Iterator[ItemIndex]:
    """Indexes of all items, `items` of them at a time."""
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    ids, texts = [], []
    for row in rows.distinct().toLocalIterator():
        ids.append(row[0]), texts.append(row[1])
        if len(ids) == settings.items:
            yield ItemIndex(ids, texts, settings)
            ids, texts = [], []
    if ids:
        yield ItemIndex(ids, texts, settings)


def find_contained_items(
    documents: DataFrame, benchmark: DataFrame, settings: ContainmentSettings = ContainmentSettings()
) -> DataFrame:
    """Benchmark items contained in documents: doc_id, item_id, n_shared and containment.

    `documents` has doc_id and text, `benchmark` item_id and text; other columns are ignored.
    Items are a question set that is searched for in all documents, in blocks of bounded size.
    Words are split at white space after A-Z are lower-cased. Null and empty texts contain
    nothing and are contained nowhere; an item of fewer than five words is found wherever these
    stand consecutively. Repeated rows of `documents` give repeated results.
    """
    names = ["doc_id", "item_id", "n_shared", "containment"]
    out = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, n_shared long, containment double")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    for index in _indexes(benchmark, settings):
        sent = documents.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            own = sent.value
            for batch in batches:
                hits = np.array(list(own.search(batch.column("text"))), np.int64).reshape(-1, 3)
                ids = batch.column("doc_id").take(pa.array(hits[:, 0]))
                items = pa.array([own.ids[i] for i in hits[:, 1]], pa.int64())
                share = hits[:, 2] / np.array([max(1, len(own.sets[i])) for i in hits[:, 1]])
                yield pa.RecordBatch.from_arrays([ids, items, pa.array(hits[:, 2]), pa.array(share, pa.float64())], names)

        out = out.union(texts.mapInArrow(search, out.schema))
    return out


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: ContainmentSettings = ContainmentSettings()
) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns and repeated rows."""
    for index in _indexes(benchmark, settings):
        sent = documents.sparkSession.sparkContext.broadcast(index)
        place = documents.columns.index("text")

        def keep(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[t for t, _, _ in sent.value.search(batch.column(place))]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of `benchmark` contained in any row of the whole `documents` table."""
    return find_contained_items(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
