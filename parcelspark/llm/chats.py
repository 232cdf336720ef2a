"""Logged conversations as training texts, each in its longest form only.

A chat log often holds a snapshot of a conversation after every turn.  Rolling hashes of the first 1, 2, 3 ...
turns tell which conversations are the beginning of a longer one; an anti-join keeps the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Marks of a turn's start and end.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text that can't be taken for a mark."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def maximal_conversations(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """(key, n_turns) of the conversations that no longer one begins with; of equal ones, that with the least key."""
    said = F.xxhash64(F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")))
    # Only hashes are shuffled here, not texts.
    rows = turns.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.col(role).alias("role"), said.alias("said"))
    in_order = Window.partitionBy("key").orderBy("turn", "role", "said")
    rows = rows.distinct().withColumn("n_turns", F.row_number().over(in_order))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        "key", "n_turns", F.lead("n_turns").over(in_order).isNull().alias("whole"),
        F.bit_xor(F.xxhash64("n_turns", "said")).over(so_far).alias("prefix"),
        F.bit_xor(F.xxhash64("said", "n_turns")).over(so_far).alias("prefix_2"),
    )
    same = ["n_turns", "prefix", "prefix_2"]
    whole = rows.filter("whole").groupBy(same).agg(F.min("key").alias(key))
    return whole.join(rows.filter("not whole").select(same).distinct(), same, "left_anti").select(key, "n_turns")


def format_chats(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """(key, n_turns, text): the maximal conversations, with marks around each turn.

    Turns are ordered by ``turn`` (null first), then role and text; repeated rows count once.  A null role reads
    ``unknown``, a null text is empty, and turns without a key are left out, as no conversation is known for them.
    Marks within a text get a space, so that they stay text.
    """
    kept = maximal_conversations(turns, key, turn, role, text).withColumnRenamed(key, "_key")
    said = F.struct(
        F.col(turn).alias("turn"), F.col(role).alias("role"),
        F.xxhash64(F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))).alias("said"), F.col(text).alias("text"),
    )
    whole = turns.select(F.col(key).alias("_key"), said.alias("said")).join(kept, "_key")
    whole = whole.groupBy("_key", "n_turns").agg(F.array_distinct(F.array_sort(F.collect_list("said"))).alias("said"))
    written = F.transform("said", lambda s: F.concat(
        F.lit(TURN_START), _plain(F.coalesce(s.role, F.lit("unknown"))), F.lit("\n"), _plain(s.text), F.lit(TURN_END),
    ))
    return whole.select(F.col("_key").alias(key), F.col("n_turns").cast("long"), F.array_join(written, "\n").alias("text"))
