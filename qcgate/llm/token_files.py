"""Write the token ids of a document collection as compressed files, and read them back.

A folder of token files is a Parquet table whose rows are chunks of whole documents in ascending
doc_id order. A chunk lists its documents and holds their ids as independently coded, checksummed
blocks (see `id_coder`), so that any chunk can be read without the others.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qcgate.llm.id_coder import BLOCK_IDS, LANES, decode_ids, encode_ids
from qcgate.llm.storage import shared_folder
from qcgate.llm.words import Words, find_words

CHUNK = (
    "part int, chunk int, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
    "blocks array<struct<n_ids: int, crc32: long, data: binary>>"
)
_BLOCKS = pa.list_(pa.struct([("n_ids", pa.int32()), ("crc32", pa.int64()), ("data", pa.binary())]))
_CHUNK_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), _BLOCKS]
_NAMES = ["part", "chunk", "n_ids", "doc_ids", "doc_lengths", "blocks"]


@dataclass(frozen=True)
class TokenSettings:
    """`end` is appended to every document. A chunk ends with the document that fills `chunk_ids`.

    `by_word` says that the tokenizer drops white space and never looks across it. Every
    different word is then encoded once and remembered, with the same result.
    """

    end: int = 1
    by_word: bool = False
    chunk_ids: int = BLOCK_IDS * LANES // 2


class WordEncoder:
    """Encodes texts word by word and remembers words of up to eight ids, in a table of fixed size."""

    SLOTS, MOST = 1 << 21, 8

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.key = np.zeros(self.SLOTS, np.uint64)
        self.size = np.zeros(self.SLOTS, np.int8)
        self.ids = np.zeros((self.SLOTS, self.MOST), np.int32)

    def _look_up(self, words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words, a word after the other, and how many each has."""
        data = words.data.tobytes()
        texts = [data[s:e].decode() for s, e in zip(words.start[which].tolist(), words.end[which].tolist(), strict=True)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, sizes.sum()), sizes

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and how many each text has."""
        # Words of more than 64 bytes are not remembered, since hashes of long texts can be made to agree.
        short = words.end - words.start <= 64
        slot = (words.hash & np.uint64(self.SLOTS - 1)).astype(np.int64)
        missing = np.flatnonzero(short & (self.key[slot] != words.hash))
        missing = missing[np.unique(words.hash[missing], return_index=True)[1]]
        found, sizes = self._look_up(words, missing)
        fits = sizes <= self.MOST
        at = slot[missing]
        # Of two words with one slot, the later one stays: its key, size and ids are written last.
        self.key[at[fits]], self.size[at[fits]] = words.hash[missing[fits]], sizes[fits]
        rows = np.zeros((len(at), self.MOST), np.int32)
        rows[np.arange(self.MOST) < np.where(fits, sizes, 0)[:, None]] = found[np.repeat(fits, sizes)]
        self.ids[at[fits]] = rows[fits]

        # Long words, and those that another word of these texts drove out of the table.
        left = np.flatnonzero(~short | (self.key[slot] != words.hash))
        rare, rare_sizes = self._look_up(words, left)
        sizes = self.size[slot].astype(np.int64)
        sizes[left] = rare_sizes
        known = np.ones(len(slot), bool)
        known[left] = False
        out = np.empty(sizes.sum(), np.int64)
        of_known = np.repeat(known, sizes)
        out[of_known] = self.ids[slot[known]][np.arange(self.MOST) < sizes[known, None]]
        out[~of_known] = rare
        return out, np.bincount(words.text, sizes, words.n_texts).astype(np.int64)


@lru_cache(maxsize=1)
def _word_encoder(model: str) -> WordEncoder:
    """One encoder per Python process, so that the tasks it runs share the words they know."""
    return WordEncoder(Tokenizer.from_str(model))


def _encoded(column: pa.Array, tokenizer: Tokenizer, words: WordEncoder | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (ids, ids per text) for runs of texts; null texts count as empty."""
    if words is not None:
        yield from map(words.encode, find_words(column, lower=False))
        return
    texts = [t or "" for t in column.to_pylist()]
    for first in range(0, len(texts), 256):
        found = [e.ids for e in tokenizer.encode_batch_fast(texts[first : first + 256], add_special_tokens=False)]
        yield np.array([i for ids in found for i in ids], np.int64), np.array([len(ids) for ids in found], np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], model: str, settings: TokenSettings) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    words = _word_encoder(model) if settings.by_word else None
    tokenizer = words.tokenizer if words else Tokenizer.from_str(model)
    part, number = TaskContext.get().partitionId(), 0
    doc_ids, lengths, ids, held = [], [], [], 0

    def chunk() -> pa.RecordBatch:
        blocks = [{"n_ids": n, "crc32": crc, "data": data} for n, crc, data in encode_ids(np.concatenate(ids))]
        row = [part, number, held, [d for x in doc_ids for d in x], np.concatenate(lengths).tolist(), blocks]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _CHUNK_TYPES, strict=True)], _NAMES)

    for batch in batches:
        first = 0
        for found, sizes in _encoded(batch.column("text"), tokenizer, words):
            ids.append(np.insert(found, np.cumsum(sizes), settings.end))
            lengths.append(sizes + 1)
            doc_ids.append(batch.column("doc_id").slice(first, len(sizes)).to_pylist())
            first, held = first + len(sizes), held + len(ids[-1])
            if held >= settings.chunk_ids:
                yield chunk()
                doc_ids, lengths, ids, held, number = [], [], [], 0, number + 1
    if held:
        yield chunk()


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, settings: TokenSettings = TokenSettings()) -> None:
    """Encode all documents and write their ids to a new folder, in ascending doc_id order.

    `documents` has doc_id and text; other columns are ignored. `tokenizer` is the path of a file
    of the tokenizers library, read by the driver only. Null texts count as empty and have the end
    id alone. Rows without a doc_id come first; rows with the same one are ordered by text.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Equal ids fall into one range, so that the order of their rows is the same in every run.
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(lambda batches: _chunks(batches, model.value, settings), CHUNK).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, convert, schema: str) -> DataFrame:
    """Decode all chunks of a folder and convert each to rows.

    `convert(doc_ids, start, lengths, ids)` gets the documents of a chunk, the number of ids before
    it in the whole folder, and all its ids in order; it returns a record batch of `schema`. A damaged block raises an error.
    """
    chunks = spark.read.parquet(folder)
    # One row per written part, then one per chunk of a part: no window sees documents.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    earlier = F.sum("part_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(earlier, F.lit(0)).alias("part_start"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    starts = chunks.select("part", "chunk", F.coalesce(inside, F.lit(0)).alias("chunk_start")).join(parts, "part")
    starts = starts.select("part", "chunk", (F.col("part_start") + F.col("chunk_start")).alias("start"))
    placed = chunks.join(F.broadcast(starts), ["part", "chunk"]).select("start", "doc_ids", "doc_lengths", "blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, doc_ids, lengths, blocks = (c[i].as_py() for c in batch.columns)
                ids = decode_ids([(b["n_ids"], b["crc32"], b["data"]) for b in blocks])
                yield convert(doc_ids, start, np.array(lengths), ids)

    return placed.mapInArrow(decode, schema)


def _digest(doc_ids: list, start: int, lengths: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    ends, data = np.cumsum(lengths), ids.astype("<u4")
    sums = [zlib.crc32(data[e - n : e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
    columns = [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token files of the whole `documents` table, read back as one row per document.

    Gives where each document's ids begin, how many it has, and their CRC-32 as little-endian
    32-bit integers. The tokenizer's folder defaults to the environment variable TOKENIZER_DIR.
    """
    folder = f"{shared_folder(spark)}/tokens/{uuid.uuid4().hex}"
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer, folder, TokenSettings(by_word=True))
    return read_token_files(spark, folder, _digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
