"""Show how document filters interact: what each removes in every possible order.

Four filters judge a document alone; the last one rejects texts that a document with a smaller id
already has. The documents arrive as a stream. A keyed state holds the smallest id of each text so
far, and every document counts under the set (mask) of filters that it fails. When a smaller id
arrives, the count of the earlier holder is taken back and entered again with the duplicate filter
in its mask. The result follows from the counters, whatever the number of documents.
"""

from __future__ import annotations

import itertools
import json
import math
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qcgate.llm.layout import counts_between
from qcgate.llm.storage import shared_folder
from qcgate.llm.words import find_words

FILTERS = "ABCDE"
#: Texts that share one state, on average.
BUCKET_TEXTS = 500
DUPLICATE = 1 << FILTERS.index("E")
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#$%&*|")] = True

_CLASS = "part string, mask int, good int, toxic int"


def failed_filters(texts: pa.Array) -> np.ndarray:
    """Mask of the filters A to D that each text fails; bit 0 is A. Null texts count as empty.

    A: under 100 words. B: under 80 % of the words are different. C: over 10 % of the characters are
    capitals A-Z. D: a character of `#$%&*|`. Words are separated by white space, their case counts.
    """
    masks = [np.zeros(0, np.int64)]
    for words in find_words(texts, lower=False):
        spans = words.text_start[:-1], words.text_start[1:]
        n_words = np.bincount(words.text, minlength=words.n_texts)
        order = np.lexsort((words.hash, words.text))
        text, word = words.text[order], words.hash[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (word[1:] != word[:-1])
        different = np.bincount(text[new], minlength=words.n_texts)
        capitals, characters = (counts_between(t[words.data], *spans) for t in (_CAPITAL, _CHARACTER))
        fails = n_words < 100, 100 * different < 80 * n_words, 100 * capitals > 10 * characters, counts_between(_SYMBOL[words.data], *spans) > 0
        masks.append(sum(f.astype(np.int64) << i for i, f in enumerate(fails)))
    return np.concatenate(masks)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column("doc_id"), batch.column("part"), batch.column("key"), pa.array(failed_filters(batch.column("text")), pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "key", "mask"])


def _gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per text and class in each batch, so that a text with very many copies sends few rows to its state."""
    for frame in frames:
        grouped = frame.groupby(["key", "part", "mask", "good", "toxic"], sort=False)["doc_id"]
        yield grouped.agg(n="size", doc_id="min").reset_index()


def _track(bucket: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of the counters that new documents with the texts of one bucket cause.

    The state holds, for each text, the smallest id so far and the class it counts under. New documents
    count as duplicates at first. If one has a smaller id than any before, it loses that mark, and the
    earlier holder of the smallest id gets it.
    """
    holders = json.loads(state.get[0]) if state.exists else {}
    changes: Counter = Counter()
    for frame in frames:
        columns = (frame[c].tolist() for c in ("key", "doc_id", "part", "mask", "good", "toxic", "n"))
        for key, doc_id, part, mask, good, toxic, n in zip(*columns, strict=True):
            changes[part, mask | DUPLICATE, good, toxic] += n
            found, earlier = [doc_id, part, mask, good, toxic], holders.get(key)
            if earlier is not None and earlier <= found:
                continue
            holders[key] = found
            changes[part, mask | DUPLICATE, good, toxic] -= 1
            changes[part, mask, good, toxic] += 1
            if earlier is not None:
                _, part, mask, good, toxic = earlier
                changes[part, mask, good, toxic] -= 1
                changes[part, mask | DUPLICATE, good, toxic] += 1
    state.update((json.dumps(holders),))
    yield pd.DataFrame([(*entry, n) for entry, n in changes.items() if n], columns=["part", "mask", "good", "toxic", "n"])


def count_failures(spark: SparkSession, path: str, labels: DataFrame, batches: int = 4) -> DataFrame:
    """Documents by part, mask of failed filters, and labels: part, mask, good, toxic and n.

    `path` names a Parquet table with doc_id, text and lang, which is streamed in up to `batches`
    micro-batches of whole files. `labels` has doc_id, quality and toxic; a document with several labels
    is good or toxic if any of them says so. A null lang counts as an empty part. Rows without
    a doc_id come after all others of the same text; rows with the same one are told apart by part and mask.
    """
    table = spark.read.parquet(path)
    files = math.ceil(len(table.inputFiles()) / batches)
    # Written as a pattern, since a stream takes a table of a single file only in this way.
    source = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, files)).parquet(source)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stream.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.md5(text).alias("key"), text.alias("text"),
    )
    judged = rows.mapInArrow(_judge, "doc_id long, part string, key string, mask int")
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    known = known.agg(*(F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    marked = judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    gathered = marked.mapInPandas(_gather, f"key string, {_CLASS}, n long, doc_id long")
    # About as many texts share a state in every collection, since one call for each text would cost more than the work.
    bucket = F.pmod(F.xxhash64("key"), F.lit(1 + table.count() // BUCKET_TEXTS))
    changes = gathered.withColumn("bucket", bucket).groupBy("bucket").applyInPandasWithState(_track, f"{_CLASS}, n long", "holders string", "append", "NoTimeout")

    folder = f"{shared_folder(spark)}/audit/{uuid.uuid4().hex}"
    classes = ["part", "mask", "good", "toxic"]

    def keep(batch: DataFrame, number: int) -> None:
        # A batch that is run again after a failure writes the same changes to the same place.
        batch.groupBy(*classes).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    query = changes.writeStream.foreachBatch(keep).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    if not files:  # a table without files starts no batch
        return spark.createDataFrame([], f"{_CLASS}, n long")
    found = spark.read.schema(f"{_CLASS}, n long, batch int").parquet(f"{folder}/changes")
    return found.groupBy(*classes).agg(F.sum("n").alias("n")).where("n != 0")


def _steps() -> list[tuple]:
    """What each step of each order does with documents of each mask."""
    rows = []
    for order in map("".join, itertools.permutations(FILTERS)):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            for mask in range(1 << len(FILTERS)):
                earlier, fails = bool(mask & before), bool(mask & own)
                rows.append((order, step, name, mask, not earlier and not fails, fails and not earlier, fails and earlier, mask == own))
            before |= own
    return rows


def order_effects(counts: DataFrame) -> DataFrame:
    """Effects of every step of all orders of the filters, by part, from the counts by mask.

    kept, removed, redundant (failing, but removed earlier), unique_fails (failing only this filter),
    good_lost and toxic_lost (removed here), and shapley: what the filter removes, summed over all orders.
    """
    steps = counts.sparkSession.createDataFrame(
        _steps(), "filter_order string, step int, filter string, mask int, stays boolean, goes boolean, gone boolean, only boolean"
    )
    total = lambda condition, name: F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
    effects = counts.join(F.broadcast(steps), "mask").groupBy("part", "filter_order", "step", "filter").agg(
        total(F.col("stays"), "kept"), total(F.col("goes"), "removed"), total(F.col("gone"), "redundant"), total(F.col("only"), "unique_fails"),
        total(F.col("goes") & (F.col("good") == 1), "good_lost"), total(F.col("goes") & (F.col("toxic") == 1), "toxic_lost"),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")
    return effects.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", shapley)


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Effects of all orders of the five filters on the whole `documents` table, by language."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return order_effects(count_failures(spark, f"{sf_dir}/documents.parquet", labels))
