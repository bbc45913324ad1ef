"""Collapse logged conversations that are a beginning of longer ones, and render the rest.

Chat logs often hold a snapshot after every turn. A rolling hash identifies each beginning of
each conversation; a conversation whose whole hash is the beginning of a longer one is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 256


def _numbered(conversations: DataFrame, block_turns: int) -> DataFrame:
    """Turns with their position from 1 and the rolling hashes up to them.

    Positions and hashes are built per block of turns, and carried on over the blocks, so a
    conversation of any length is spread over many tasks.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = turns.distinct().withColumn("block", F.floor(F.col("turn") / block_turns))
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    sizes = turns.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    offsets = sizes.select("conv_id", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    placed = turns.withColumn("place", F.row_number().over(within)).join(offsets, ["conv_id", "block"])
    placed = placed.withColumn("place", F.col("place") + F.col("offset")).drop("offset")
    for name, seed in (("hash_a", 1), ("hash_b", 2)):
        placed = placed.withColumn(name, F.xxhash64(F.lit(seed), "place", "role", "text"))

    sums = placed.groupBy("conv_id", "block").agg(F.bit_xor("hash_a").alias("a"), F.bit_xor("hash_b").alias("b"))
    carried = sums.select(
        "conv_id", "block", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in ("a", "b"))
    )
    upto = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rolled = placed.join(carried, ["conv_id", "block"])
    for name, carry in (("hash_a", "a"), ("hash_b", "b")):
        rolled = rolled.withColumn(name, F.bit_xor(name).over(upto).bitwiseXOR(F.col(carry)))
    return rolled.drop("a", "b", "block", "turn")


def _rendered(role: Column, text: Column) -> Column:
    """One turn between its markers; markers inside the role or text are broken up."""
    role, text = (F.replace(c, F.lit("<|"), F.lit("< |")) for c in (role, text))
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def format_conversations(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Render every conversation that is not the beginning of another.

    `conversations` has conv_id, turn, role and text; other columns are ignored. Returns
    conv_id, part, n_turns and text. A part holds up to `block_turns` turns, so that very long
    conversations become several rows; joining the parts in order gives the whole.

    Turns are ordered by turn number, then role and text. Rows that are equal in all four
    columns count once. Of conversations with the same turns, the one with the smallest conv_id
    stays. A null role counts as user, a null text as empty and a null turn number as 0; rows
    without conv_id belong to no conversation and are left out.
    """
    turns = _numbered(conversations, block_turns)
    hashes = ["n_turns", "hash_a", "hash_b"]
    last = F.struct("place", "hash_a", "hash_b")
    whole = turns.groupBy("conv_id").agg(F.max(last).alias("last"))
    whole = whole.select("conv_id", F.col("last.place").alias("n_turns"), "last.hash_a", "last.hash_b")
    unique = whole.groupBy(*hashes).agg(F.min("conv_id").alias("conv_id"))

    longer = turns.join(whole.select("conv_id", "n_turns"), "conv_id").where("place < n_turns")
    beginnings = longer.select(F.col("place").alias("n_turns"), "hash_a", "hash_b").distinct()
    kept = unique.join(beginnings, hashes, "left_anti").select("conv_id", "n_turns")

    part = F.floor((F.col("place") - 1) / block_turns).alias("part")
    lines = turns.join(kept, "conv_id").select(
        "conv_id", part, "n_turns", F.struct("place", _rendered(F.col("role"), F.col("text")).alias("line")).alias("turn")
    )
    lines = lines.groupBy("conv_id", "part", "n_turns").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return lines.select("conv_id", "part", "n_turns", F.array_join("turns.line", "").alias("text"))


def chat_format(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rendered conversations of the whole `conversations` table."""
    return format_conversations(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
