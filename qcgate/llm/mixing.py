"""Interleave sources so that every stretch of the mixture follows the target weights.

Each source is cut into blocks of equal size. A block's release time and deadline follow from
the weight of its source, as in Pfair scheduling; running the released block with the earliest
deadline in each slot keeps every source within less than one block of its target at any time.

The schedule is worked out in periods, each on its own. How many blocks of each source run before a
period is settled first: the whole part of its target, and one more for the largest remainders. Blocks
whose time spans that border are held to it, which always leaves a schedule.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qcgate.llm.storage import stored

PERIOD = 1000
BLOCK_CHARS = 200_000
SLICE_ROWS = 20_000
#: Weights are used as whole numbers that add up to about this.
WEIGHT_UNITS = 1 << 40


def whole_weights(weights: Mapping[str, float]) -> dict[str, int]:
    """Weights as whole numbers, at least one each."""
    total = sum(weights.values())
    return {s: max(1, round(w / total * WEIGHT_UNITS)) for s, w in weights.items()}


def blocks_before(weights: Sequence[int], slot: int) -> list[int]:
    """How many blocks of each source run before a slot at the border of two periods."""
    total = sum(weights)
    done = [slot * w // total for w in weights]
    by_rest = sorted(range(len(weights)), key=lambda i: (-(slot * weights[i] % total), i))
    for i in by_rest[: slot - sum(done)]:
        done[i] += 1
    return done


def schedule(weights: Sequence[int], first: int, end: int) -> Iterator[tuple[int, int, int]]:
    """Yield (slot, source, block) from slot `first` up to `end`, by earliest deadline among released blocks.

    Block k of a source with share w may run from slot floor(k / w) on and must run before slot
    ceil((k + 1) / w).
    """
    total = sum(weights)
    done, last = blocks_before(weights, first), blocks_before(weights, end)
    waiting: list[tuple[int, int]] = []
    ready: list[tuple[int, int]] = []

    def release(source: int) -> None:
        if done[source] < last[source]:
            heapq.heappush(waiting, (max(first, done[source] * total // weights[source]), source))

    for source in range(len(weights)):
        release(source)
    for slot in range(first, end):
        while waiting and waiting[0][0] <= slot:
            source = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (min(end, -(-(done[source] + 1) * total // weights[source])), source))
        source = heapq.heappop(ready)[1]
        yield slot, source, done[source]
        done[source] += 1
        release(source)


def interleave(
    documents: DataFrame,
    size: Column,
    power: float = 0.5,
    weights: Mapping[str, float] | None = None,
    block_size: int = BLOCK_CHARS,
    period: int = PERIOD,
) -> DataFrame:
    """Order all documents into a mixture of their sources.

    Adds `mix_block` (number of the block within its source) and `mix_slot` (place of the block
    in the mixture) to the columns of `documents`, which need `doc_id` and `source`; the result
    is sorted by slot. `size` says how much a document adds to a block, e.g. its characters.

    `weights` gives the target share of each source; without it, a source's weight is its size
    to the power `power`. A source missing there gets the smallest weight given. No document is
    dropped or repeated: where a source ends, its later slots stay empty. A document belongs to
    the block in which it begins. A null source counts as a source of its own, a null size as 0.
    Within a source, documents are shuffled by a hash of all their plain columns; those with equal
    hashes follow doc_id and size. The driver holds one row per source. Periods are scheduled by Spark
    tasks, up to the last slot that a source needs.
    """
    names, spark = documents.columns, documents.sparkSession
    rows = documents.withColumn("mix_source", F.coalesce(F.col("source").cast("string"), F.lit("")))
    rows = rows.withColumn("mix_size", F.coalesce(size.cast("long"), F.lit(0)))
    totals = rows.groupBy("mix_source").agg(F.sum("mix_size").alias("size"), F.count("*").alias("n")).orderBy("mix_source").collect()
    shares = {r.mix_source: max(1, r.size) ** power for r in totals}
    if weights is not None:
        shares = {s: weights.get(s, min(weights.values())) for s in shares}
    whole = list(whole_weights(shares).values()) if shares else [1]
    n_blocks = [1 + r.size // block_size for r in totals]
    period = max(period, 10 * len(whole))
    periods = max((-(-n * sum(whole) // (w * period)) for n, w in zip(n_blocks, whole)), default=0)
    sources = [r.mix_source for r in totals]

    def plan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number in (n for frame in frames for n in frame["id"].tolist()):
            found = [(sources[i], block, slot) for slot, i, block in schedule(whole, number * period, (number + 1) * period) if block < n_blocks[i]]
            yield pd.DataFrame(found, columns=["mix_source", "mix_block", "mix_slot"])

    # Written first, so that Spark knows the size and joins a small table without shuffling the documents.
    slots = stored(spark.range(periods).mapInPandas(plan, "mix_source string, mix_block long, mix_slot long"))

    slices = spark.createDataFrame([(r.mix_source, 1 + r.n // SLICE_ROWS) for r in totals], "mix_source string, mix_slices long")
    rows = rows.join(F.broadcast(slices), "mix_source")
    plain = [c for c, kind in documents.dtypes if "map<" not in kind and "variant" not in kind]
    rows = rows.withColumn("mix_spread", F.xxhash64(F.lit(3), *(F.col(f"`{c}`") for c in plain)))
    rows = rows.withColumn("mix_slice", F.pmod("mix_spread", "mix_slices"))
    inner = Window.partitionBy("mix_source", "mix_slice").orderBy("mix_spread", "doc_id", "mix_size").rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy("mix_source").orderBy("mix_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("mix_source", "mix_slice").agg(F.sum("mix_size").alias("mix_size"))
    starts = starts.select("mix_source", "mix_slice", F.coalesce(F.sum("mix_size").over(outer), F.lit(0)).alias("mix_start"))
    placed = rows.withColumn("mix_before", F.coalesce(F.sum("mix_size").over(inner), F.lit(0))).join(starts, ["mix_source", "mix_slice"])
    placed = placed.withColumn("mix_block", F.floor((F.col("mix_start") + F.col("mix_before")) / block_size))
    placed = placed.join(slots, ["mix_source", "mix_block"]).select(*names, "mix_block", "mix_slot")
    return placed.repartitionByRange("mix_slot", "doc_id").sortWithinPartitions("mix_slot", "doc_id")


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mixture order of the whole `documents` table, with sources weighted by the root of their size."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sizes = documents.select("doc_id", "source", F.length("text").alias("chars"))
    return interleave(sizes, F.col("chars"))
