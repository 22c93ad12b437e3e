"""Logged conversations as training text, without the snapshots that longer logs contain.

A chat service that logs the whole conversation after every turn leaves many
prefixes of the same one. A rolling hash over the turns names each prefix; a
conversation whose full hash occurs as a proper prefix of another is dropped
before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.llm.staging import staged

TURNS_PER_BLOCK = 1000


def _said(conversations: DataFrame) -> DataFrame:
    """The turns of known conversations, with 128 bits that name their text."""
    text = F.coalesce("text", F.lit(""))
    return conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.xxhash64(text).alias("said1"), F.xxhash64(F.lit("second"), text).alias("said2"))


def placed_turns(turns: DataFrame) -> DataFrame:
    """Each distinct turn with its place from 1 in its conversation, and the conversation's length.

    Turns are ordered by turn (nulls first), role and a hash of the text.
    Ranges of turn numbers are counted on their own and then chained, so one
    endless conversation is shared out among tasks.
    """
    turns = turns.distinct().withColumn("block", F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-1)).cast("long"))
    blocks = turns.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    every = Window.partitionBy("conv_id")
    before = F.sum("n").over(every.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("conv_id", "block", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(every).alias("turns"))
    order = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "role", "said1", "said2")
    return turns.withColumn("in_block", F.row_number().over(order)).join(blocks, ["conv_id", "block"]).select(
        "conv_id", "block", (F.col("before") + F.col("in_block")).alias("place"), "turns", "role", "said1", "said2", *(c for c in ["text"] if c in turns.columns))


def prefix_hashes(placed: DataFrame) -> DataFrame:
    """(conv_id, place, turns, hash1, hash2): 128 bits that name the first ``place`` turns of each conversation."""
    hashed = placed.select("conv_id", "block", "place", "turns", F.xxhash64("place", "role", "said1").alias("turn1"), F.xxhash64("said2", "role", "place").alias("turn2"))
    totals = hashed.groupBy("conv_id", "block").agg(F.bit_xor("turn1").alias("sum1"), F.bit_xor("turn2").alias("sum2"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)

    def chained(k: int) -> Column:
        return F.col(f"run{k}").bitwiseXOR(F.coalesce(f"before{k}", F.lit(0))).alias(f"hash{k}")

    before = totals.select("conv_id", "block", F.bit_xor("sum1").over(earlier).alias("before1"), F.bit_xor("sum2").over(earlier).alias("before2"))
    runs = hashed.select("conv_id", "block", "place", "turns", F.bit_xor("turn1").over(so_far).alias("run1"), F.bit_xor("turn2").over(so_far).alias("run2"))
    return runs.join(before, ["conv_id", "block"]).select("conv_id", "place", "turns", chained(1), chained(2))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns, copies) of the conversations that no longer one begins with.

    Of equal conversations the smallest conv_id stays; copies counts them.
    """
    placed = placed_turns(_said(conversations).drop("text"))
    prefixes = staged(prefix_hashes(placed), "prefixes")
    name = ["place", "hash1", "hash2"]
    proper = prefixes.where("place < turns").select(name).distinct()
    whole = prefixes.where("place = turns").groupBy(name).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    return whole.join(proper, name, "left_anti").select("conv_id", F.col("place").alias("turns"), "copies")


def rendered_turn(role: Column, text: Column) -> Column:
    """A turn between markers; text cannot contain a marker of its own."""
    plain = lambda value: F.replace(value, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), plain(role), F.lit("|>\n"), plain(text), F.lit("\n<|end|>\n"))


def render_conversations(conversations: DataFrame) -> DataFrame:
    """The maximal conversations as text: conv_id, part, turns, copies, text.

    A conversation is one row, or one row for every 1,000 turns, numbered by
    part from 0; the parts joined in order are its text. Rows with a null
    conv_id belong to no conversation and are left out; a null role or text
    counts as empty, and repeated rows count once.
    """
    kept = maximal_conversations(conversations).select(F.col("conv_id").alias("kept_id"), "copies")
    placed = placed_turns(_said(conversations).join(kept, F.col("conv_id") == F.col("kept_id"), "left_semi"))
    part = F.floor((F.col("place") - 1) / TURNS_PER_BLOCK).cast("int")
    turns = placed.join(kept, F.col("conv_id") == F.col("kept_id")).select(
        "conv_id", part.alias("part"), "turns", "copies", F.struct("place", rendered_turn(F.col("role"), F.col("text")).alias("text")).alias("said"))
    parts = turns.groupBy("conv_id", "part", "turns", "copies").agg(F.array_sort(F.collect_list("said")).alias("said"))
    return parts.select("conv_id", "part", "turns", "copies", F.array_join("said.text", "").alias("text"))


def training_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal conversation, rendered."""
    return render_conversations(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
