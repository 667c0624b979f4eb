"""Renders logged conversations as training text, without logs that a longer one repeats.

Chat services often log a conversation again after each turn.  Each log then is a prefix of
the next.  A rolling hash names every prefix of every conversation: the exclusive-or of its
turns' hashes, each taken with the turn's position.  Anti-joins on these hashes drop the
conversations that are a proper prefix of another, and all but the first of equal ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id) of each conversation that no other one repeats.

    ``turns`` has conv_id, turn, role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.withColumn("n", F.row_number().over(order))
    rolling = order.rowsBetween(Window.unboundedPreceding, 0)
    hashes = (F.bit_xor(F.xxhash64("n", "role", F.col("text").isNull(), "text", F.lit(seed))).over(rolling) for seed in (1, 2))
    prefixes = numbered.select("conv_id", "n", *(h.alias(f"h{i}") for i, h in enumerate(hashes)))
    prefixes = prefixes.withColumn("last", F.max("n").over(Window.partitionBy("conv_id")))
    whole = prefixes.filter("n = last").groupBy("n", "h0", "h1").agg(F.min("conv_id").alias("conv_id"))
    shorter = prefixes.filter("n < last").select("n", "h0", "h1").distinct()
    return whole.join(shorter, ["n", "h0", "h1"], "left_anti").select("conv_id")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text): each maximal conversation in turn order with role markers.

    Repeated rows count once.  Turns are ordered by number, then role and text.  A null role
    is written as ``user`` and a null text as an empty one.  Rows with a null conv_id are left
    out.  Markers inside a text are broken up by a space, so a text can't open a turn.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").filter("conv_id IS NOT NULL").distinct()
    kept = turns.join(maximal_conversations(turns), "conv_id", "left_semi")
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    said = F.concat(F.lit(START), F.coalesce("role", F.lit("user")), F.lit("\n"), text, F.lit(END))
    turn = F.struct("turn", "role", "text", said.alias("said"))
    grouped = kept.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.size("turns").alias("n_turns"), F.array_join("turns.said", "\n").alias("text"))
