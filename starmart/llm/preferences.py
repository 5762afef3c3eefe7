"""Preference examples from pairs of conversations that start alike.

The turns that the chosen and the rejected conversation share from the start are rendered once
as the prompt; what follows in each is its completion, in which only the assistant's own words
count for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns in one output row. Longer conversations go on in further rows, so none has to fit in a task.
BLOCK_TURNS = 64
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _side(turns: DataFrame, pair_col: str, name: str) -> DataFrame:
    """One row per turn number, with its distinct (role, text) entries in order."""
    turn = turns.select(F.col(pair_col).alias("pair"), F.coalesce(F.col("turn").cast("long"), F.lit(2**62)).alias("turn"),
                        F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    return turn.groupBy("pair", "turn").agg(F.array_sort(F.collect_list(F.struct("role", "text"))).alias(name))


def _segments(entries: Column) -> Column:
    """Rendered text in pieces, with ``train`` true for what the assistant says."""
    return F.flatten(F.transform(entries, lambda e: F.array(
        F.struct(F.concat(F.lit(TURN_START), e["role"], F.lit("\n")).alias("text"), F.lit(False).alias("train")),
        F.struct(F.concat(e["text"], F.lit(TURN_END)).alias("text"), (e["role"] == "assistant").alias("train")),
        F.struct(F.lit("\n").alias("text"), F.lit(False).alias("train")))))


def format_preferences(chosen: DataFrame, rejected: DataFrame, pair_col: str = "pair_id", block_turns: int = BLOCK_TURNS) -> DataFrame:
    """(pair, block, n_common, prompt, chosen, rejected) from two tables of turns (pair, turn, role, text).

    ``n_common`` is the number of turns before the first difference. ``chosen`` and ``rejected``
    are lists of (text, train). Block 0 holds the turns numbered below ``block_turns``, and so on;
    read in order, the blocks give the whole conversations. Repeated rows count once; different
    rows for one turn follow each other by role and text. A null role is the user's, a null text
    is empty, a null turn comes last. A conversation that exists on one side only has an empty
    completion on the other. Other columns are ignored.
    """
    both = _side(chosen, pair_col, "c").join(_side(rejected, pair_col, "r"), ["pair", "turn"], "full")
    differ = both.where(~F.col("c").eqNullSafe(F.col("r"))).groupBy("pair").agg(F.min("turn").alias("split"))
    turns = both.join(differ, "pair", "left").withColumn("common", F.col("split").isNull() | (F.col("turn") < F.col("split")))
    common = turns.groupBy("pair").agg(F.sum(F.col("common").cast("long")).alias("n_common"))

    def part(keep: Column, side: str) -> Column:
        rows = F.array_sort(F.collect_list(F.when(keep & F.col(side).isNotNull(), F.struct("turn", side))))
        return _segments(F.flatten(F.transform(rows, lambda t: t[side])))

    blocks = turns.groupBy("pair", F.floor(F.col("turn") / block_turns).alias("block")).agg(
        F.array_join(F.transform(part(F.col("common"), "c"), lambda s: s["text"]), "").alias("prompt"),
        part(~F.col("common"), "c").alias("chosen"), part(~F.col("common"), "r").alias("rejected"))
    return blocks.join(common, "pair").select(F.col("pair").alias(pair_col), "block", "n_common", "prompt", "chosen", "rejected")
