"""Jaccard join of documents on word n-grams, and its near-duplicate groups.

Two documents link when their sets of 5-word shingles overlap by at least three quarters of
the union. Signatures are combinations of k tokens, each the head of the document's token
list under one of many fixed random orders; similar documents share such a combination with
near certainty, and a passage or phrase that many unrelated documents repeat does not by
itself produce one. Documents that share a combination form families, and every link within a
family is verified on the exact sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qcgate.llm.components import connected_components
from qcgate.llm.storage import stored
from qcgate.llm.words import find_words, mix, shingles

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"


@dataclass(frozen=True)
class JoinSettings:
    """How documents are compared.

    A pair at the threshold shares none of the `combinations` with a probability of
    (1 - threshold ** tokens) ** combinations: 2.5e-7 with these values.
    `block_words` bounds the shingles that one comparison task holds.
    """

    percent: int = 75
    tokens: int = 4
    combinations: int = 40
    block_words: int = 2_000_000
    pivots: int = 100


def _signatures(batches: Iterator[pa.RecordBatch], settings: JoinSettings) -> Iterator[pa.RecordBatch]:
    orders = settings.tokens * settings.combinations
    draw = np.random.Generator(np.random.PCG64(5))
    factors = draw.integers(0, 1 << 31, orders).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 1 << 32, orders).astype(np.uint32)
    numbers = np.arange(settings.combinations, dtype=np.uint64)
    for batch in batches:
        sizes, set_a, set_b, keys = [], [], [], []
        for words in find_words(batch.column("text")):
            hashes, starts = shingles(words)
            counts = np.diff(starts)
            n, a, b = (np.zeros(words.n_texts, np.uint64) for _ in range(3))
            combined = np.zeros((words.n_texts, settings.combinations), np.uint64)
            full = np.flatnonzero(counts)
            for t in full:
                own = np.sort(hashes[starts[t] : starts[t + 1]])
                own = own[np.concatenate([[True], own[1:] != own[:-1]])]
                n[t], a[t], b[t] = len(own), own.sum(), mix(own).sum()
            if len(full):
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                heads = np.empty((orders, len(full)), np.uint32)
                for i in range(orders):
                    heads[i] = np.minimum.reduceat((short ^ shifts[i]) * factors[i], starts[:-1][full])
                heads = heads.astype(np.uint64).reshape(settings.combinations, settings.tokens, -1)
                key = np.broadcast_to(numbers[:, None], heads.shape[::2]).copy()
                for i in range(settings.tokens):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + heads[:, i])
                combined[full] = key.T
            sizes.append(n), set_a.append(a), set_b.append(b), keys.append(combined)
        if not sizes:
            continue
        flat = np.concatenate(keys).view(np.int64)
        lists = pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * settings.combinations, flat.ravel())
        columns = [batch.column("doc_id")] + [pa.array(np.concatenate(x).view(np.int64)) for x in (sizes, set_a, set_b)]
        yield pa.RecordBatch.from_arrays([*columns, lists], ["doc_id", "n_shingles", "set_a", "set_b", "keys"])


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a sorted stream of Arrow batches into one table per value of `keys`."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        change[0] = last is not None and last != tuple(c[0] for c in columns)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        last = tuple(c[-1] for c in columns)
        cuts = [0, *np.flatnonzero(change), batch.num_rows]
        for i, (s, e) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if i and held:
                yield pa.Table.from_batches(held)
                held = []
            if e > s:
                held.append(batch.slice(s, e - s))
    if held:
        yield pa.Table.from_batches(held)


def _links(texts: pa.Array, old: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is linked among these texts; pairs of two `old` texts are left out.

    Texts already connected with each other aren't compared again.
    """
    sets = []
    for words in find_words(texts):
        hashes, starts = shingles(words)
        sets += [np.unique(hashes[s:e]) for s, e in zip(starts[:-1], starts[1:], strict=True)]
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 0]
    sizes = sizes[order]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1] if len(order) else None
    group = np.arange(len(order))
    present = np.zeros(starts[-1] + 1, np.int32)
    for i in range(1, len(order)):
        low = int(np.searchsorted(sizes, -(-percent * sizes[i] // 100)))
        apart = group[low:i] != group[i]
        if old[order[i]]:
            apart &= ~old[order[low:i]]
        if not apart.any():
            continue
        own = tokens[starts[i] : starts[i + 1]]
        present[own] = 1
        shared = np.add.reduceat(present[tokens[starts[low] : starts[i]]], starts[low:i] - starts[low])
        present[own] = 0
        for j in low + np.flatnonzero(apart & (100 * shared >= percent * (sizes[low:i] + sizes[i] - shared))):
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                yield int(order[j]), int(order[i])


def _verified(batches: Iterator[pa.RecordBatch], keys: list[str], percent: int) -> Iterator[pa.RecordBatch]:
    for table in runs(batches, keys):
        ids = table.column("doc_id").to_numpy()
        old = table.column("old").to_numpy(zero_copy_only=False).astype(bool)
        text = table.column("text").combine_chunks()
        found = np.array(list(_links(text, old, percent)), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], ["a", "b"])


def _compare(texts: DataFrame, keys: list[str], settings: JoinSettings) -> DataFrame:
    """Edges (a, b) between linked texts that share the values of `keys`."""
    dealt = texts.select(*keys, "doc_id", "old", "text").repartition(*keys).sortWithinPartitions(*keys)
    percent = settings.percent
    return dealt.mapInArrow(lambda it: _verified(it, keys, percent), "a long, b long")


def _family_links(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Verified links within families; `members` has (family, doc_id, n_shingles, text).

    A family of more than `block_words` shingles is cut into blocks. Each block is compared
    within itself and with some pivots of the family, which connects nearly all that belongs
    together. What is then outside the family's largest group is compared with every block, in
    portions, so no link is lost and no task holds more than two blocks.
    """
    size = F.ceil(F.sum("n_shingles") / settings.block_words).cast("int").alias("blocks")
    families = members.groupBy("family").agg(size)
    large = stored(families.where("blocks > 1"))
    if large.isEmpty():
        return _compare(members.withColumn("old", F.lit(False)), ["family"], settings)

    spread = F.xxhash64("doc_id")
    small = members.join(large, "family", "left_anti").withColumn("old", F.lit(False))
    wide = stored(members.join(large, "family").withColumn("block", F.pmod(spread, "blocks").cast("int")))
    share = settings.pivots / F.sum(F.lit(1))
    pivots = wide.join(wide.groupBy("family").agg(share.alias("share")), "family")
    pivots = pivots.where(F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    copies = pivots.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    first = wide.withColumn("old", F.lit(False)).unionByName(copies.drop("share").withColumn("old", F.lit(True)))
    edges = stored(_compare(first, ["family", "block"], settings).union(_compare(small, ["family"], settings)))

    groups = connected_components(edges)
    placed = wide.join(groups, wide["doc_id"] == groups["node"], "left")
    placed = stored(placed.select(*wide.columns, F.coalesce("component", "doc_id").alias("component")))
    largest = placed.groupBy("family", "component").count().groupBy("family").agg(F.max_by("component", "count").alias("main"))
    rest = placed.join(largest, "family").where("component != main")
    words = rest.groupBy("family").agg(F.ceil(F.sum("n_shingles") / settings.block_words).cast("int").alias("portions"))
    rest = rest.join(words, "family").withColumn("portion", F.pmod(F.xxhash64(F.lit(9), "doc_id"), "portions").cast("int"))
    new = rest.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    stay = placed.join(words, "family").withColumn("portion", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)))
    columns = ["family", "block", "portion", "doc_id", "text"]
    second = new.select(*columns, F.lit(False).alias("old")).union(stay.select(*columns, F.lit(True).alias("old")))
    return edges.union(_compare(second, ["family", "block", "portion"], settings))


def near_duplicate_groups(documents: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Group documents whose 5-word shingle sets link them, directly or through others.

    `documents` has `doc_id` (integer) and `text`; other columns are ignored. Returns one row
    per input row: doc_id, n_shingles (size of its set) and component_id (the smallest doc_id
    that links reach, itself included).

    Words are split at white space after A-Z are lower-cased. A text of fewer than five words
    has one shingle, the whole sequence. Null and empty texts, and texts of white space, have
    none and link with nothing. A null doc_id has a null component_id and links with nothing.
    """
    source = documents.select(documents["doc_id"].cast("long").alias("doc_id"), documents["text"].cast("string").alias("text"))
    index = stored(source.mapInArrow(lambda it: _signatures(it, settings), SIGNATURE_SCHEMA))
    same = ["set_a", "set_b", "n_shingles"]
    usable = index.where("n_shingles > 0 and doc_id is not null")
    classes = stored(usable.groupBy(*same).agg(F.min_by("keys", "doc_id").alias("keys"), F.min("doc_id").alias("first_id")))
    keys = classes.select("first_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("first_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(keys.join(shared, "key").select("a", F.col("first_id").alias("b")))

    members = families.join(classes.select("n_shingles", F.col("first_id").alias("node")), "node")
    members = members.select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "n_shingles")
    groups = connected_components(_family_links(source.join(members, "doc_id"), settings))
    roots = classes.join(groups, classes["first_id"] == groups["node"], "left")
    roots = roots.select(*same, F.coalesce("component", "first_id").alias("component_id"))
    found = usable.select("doc_id", *same).join(roots, same).select("doc_id", "n_shingles", "component_id")
    alone = index.where("n_shingles = 0 or doc_id is null")
    return found.union(alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole `documents` table."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
