"""Distributed ranks and exact quantiles.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one buffer, and a window without a partition runs in one task. Neither holds
when one group may carry a third of all rows, so exact ranks are computed here
the way a distributed sort does it:

1. collapse repeated values to (keys, value, weight) with a map-side combined
   aggregate, so a hot value costs one row;
2. range-partition and sort by (keys, value): each task holds a contiguous
   slice of the global order;
3. compute running weights inside each slice and group (a window whose
   partitions are bounded by the slice size);
4. turn per-slice totals - a table with at most one row per slice and group -
   into offsets, and broadcast them back;
5. the row whose cumulative range covers a wanted rank holds its value.

Only the tiny offset and target tables are broadcast; their size is bounded by
the number of slices plus the number of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _slices(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def value_weights(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Distinct non-null (keys, value) with their number of occurrences ``_w``."""
    return values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w"))


def ranked_weights(freq: DataFrame, keys: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """Distinct (keys, value) with weight and global rank span [_first, _end) within its group."""
    keys = list(keys)
    ranged = freq.repartitionByRange(_slices(freq, partitions), *keys, value).withColumn(
        "_pid", F.spark_partition_id()
    )
    # Running weight inside each (slice, group); a slice is a bounded range of
    # the global order, so no window partition outgrows it.
    inside = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_cum", F.sum("_w").over(inside))
    totals = local.groupBy("_pid", *keys).agg(F.max("_cum").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *keys, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    spans = local.join(F.broadcast(offsets), ["_pid", *keys]) if keys else local.join(
        F.broadcast(offsets), ["_pid"]
    )
    return spans.select(
        *keys,
        value,
        "_w",
        (F.col("_off") + F.col("_cum") - F.col("_w")).alias("_first"),
        (F.col("_off") + F.col("_cum")).alias("_end"),
    )


def exact_quantiles(
    values: DataFrame,
    keys: list[str],
    value: str,
    probs: list[float],
    names: list[str],
    partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles per group: linear interpolation at rank (n-1)p of the sorted values.

    Returns keys, n (non-null values) and one column per name.
    """
    return weighted_quantiles(value_weights(values, keys, value), keys, value, probs, names, partitions)


def weighted_quantiles(
    freq: DataFrame,
    keys: list[str],
    value: str,
    probs: list[float],
    names: list[str],
    partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles from distinct values and their weights (see ``value_weights``)."""
    keys = list(keys)
    spans = ranked_weights(freq, keys, value, partitions)
    counts = freq.groupBy(*keys).agg(F.sum("_w").alias("n"))
    wanted = F.array(
        *[F.struct(F.lit(i).alias("q"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)]
    )
    targets = counts.select(*keys, "n", F.inline(wanted))
    pos = (F.col("n") - 1) * F.col("p")
    targets = targets.select(
        *keys, "q", F.floor(pos).alias("lo"), F.ceil(pos).alias("hi"), (pos - F.floor(pos)).alias("frac")
    )
    ends = targets.select(*keys, "q", "frac", F.inline(F.array(
        F.struct(F.lit(0).alias("side"), F.col("lo").alias("r")),
        F.struct(F.lit(1).alias("side"), F.col("hi").alias("r")),
    )))
    cond = [(F.col("r") >= F.col("_first")) & (F.col("r") < F.col("_end"))]
    s, e = spans.alias("s"), F.broadcast(ends).alias("e")
    join_cond = [F.col(f"s.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys] + cond
    hits = s.join(e, join_cond).select(*[F.col(f"e.{k}").alias(k) for k in keys], "q", "frac", "side", F.col(f"s.{value}").alias("v"))
    per_q = hits.groupBy(*keys, "q").agg(
        F.max(F.when(F.col("side") == 0, F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("side") == 1, F.col("v"))).alias("v_hi"),
        F.first("frac").alias("frac"),
    )
    q = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")
    wide = per_q.groupBy(*keys).agg(*[F.max(F.when(F.col("q") == i, q)).alias(nm) for i, nm in enumerate(names)])
    if keys:
        return counts.join(wide, keys, "left")
    return counts.crossJoin(wide)


def approx_quantiles(
    values: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str], accuracy: int
) -> DataFrame:
    """Quantiles from a mergeable sketch: bounded memory per group, rank error about n/accuracy."""
    pa = F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy)
    agg = values.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), pa.alias("_q")
    )
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def global_row_number(df: DataFrame, order: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """1-based position of each row in the total order, without a single-partition window.

    ``order`` should make rows unique. Rows are range-partitioned and sorted;
    each slice numbers its rows, and slice sizes become offsets.
    """
    ranged = (
        df.repartitionByRange(_slices(df, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    out = ranged.join(F.broadcast(offsets), ["_pid"])
    cols = [c for c in df.columns]
    return out.select(*cols, (F.col("_off") + F.col("_local") + 1).cast("int").alias(name))

