"""Logged chats into training texts, one for each conversation that no longer one continues.

Chat services log a conversation again after every turn, so a log holds many snapshots
that are the beginning of a longer one. Each turn gets a rolling hash of everything up to
it; a conversation whose last hash occurs before the end of another is a snapshot and goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 1000
TEMPLATE = ("<|im_start|>", "<|im_end|>\n")


def _cleaned(turns: DataFrame) -> DataFrame:
    return (turns.where(F.col("conv_id").isNotNull())
            .select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("part", F.greatest(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(0))))


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, a, b): two hashes of each conversation up to and with each turn.

    The running hash is an exclusive or of hashes that contain the turn's number. Parts of
    a conversation are summed up first, so that one long conversation spreads over tasks.
    """
    marks = turns.select("conv_id", "part", "turn", *[F.xxhash64(F.lit(seed), "turn", "role", "text").alias(name)
                                                      for seed, name in ((1, "a"), (2, "b"))]).distinct()
    by_turn = marks.groupBy("conv_id", "part", "turn").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = by_turn.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    before = parts.select("conv_id", "part", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in "ab"])
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    within = by_turn.select("conv_id", "part", "turn", *[F.bit_xor(c).over(so_far).alias(c) for c in "ab"])
    return within.join(before, ["conv_id", "part"]).select(
        "conv_id", "turn", *[F.col(c).bitwiseXOR(F.col(f"{c}0")).alias(c) for c in "ab"])


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_equal): conversations that are not the beginning of a longer one.

    Of equal conversations the smallest id stays; ``n_equal`` counts them.
    """
    prefixes = _prefix_hashes(_cleaned(turns))
    last = prefixes.groupBy("conv_id").agg(F.max("turn").alias("last"))
    marked = prefixes.join(last, "conv_id")
    continued = marked.where("turn < last").select("turn", "a", "b").distinct()
    whole = marked.where("turn = last").groupBy("turn", "a", "b").agg(F.min("conv_id").alias("conv_id"),
                                                                      F.count("*").alias("n_equal"))
    return whole.join(continued, ["turn", "a", "b"], "left_anti").select("conv_id", "n_equal")


def _rendered() -> Column:
    start, end = TEMPLATE
    # The template's own marks would end a turn early if a text held them.
    plain = [F.replace(F.col(c), F.lit("<|"), F.lit("< |")) for c in ("role", "text")]
    return F.concat(F.lit(start), plain[0], F.lit("\n"), plain[1], F.lit(end))


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_equal, text): maximal conversations in the chat template, one row for each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns stand in order of
    their numbers, a null number first; rows of one number by role, then text; repeated rows
    count once; null roles and texts are empty; rows without ``conv_id`` belong to no
    conversation and are left out.
    """
    kept = maximal_conversations(turns)
    pieces = _cleaned(turns).select("conv_id", F.struct("turn", "role", "text", _rendered().alias("piece")).alias("t"))
    whole = pieces.join(kept, "conv_id").groupBy("conv_id", "n_equal").agg(F.array_sort(F.collect_set("t")).alias("t"))
    return whole.select("conv_id", F.size("t").alias("n_turns"), "n_equal",
                        F.array_join(F.col("t.piece"), "").alias("text"))
