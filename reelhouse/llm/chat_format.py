"""Render logged conversations as training text, each once and at full length.

Chat logs hold a snapshot after every turn, so most conversations are the beginning
of a longer one.  A rolling hash over the turns gives every prefix of a conversation
a key.  A conversation whose own key is among the prefixes of longer ones is left out
by an anti-join; of equal ones the smallest id stays.  What remains is rendered.

Conversations of any length are handled in blocks of ``BLOCK`` turns: hashes run within
a block and start from the combined hash of the blocks before it, and a conversation
is rendered as one text per block.

A turn that is logged twice counts once.  Turns with one number but different
content all count, in the order of their content.  Rows without a conversation or
turn number belong to no conversation and are left out.  A null role is rendered as
``unknown``, a null text as empty; both differ from their written-out forms when
conversations are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import read, stage

BLOCK = 1024
MARKER = r"<\|(im_start|im_end)\|>"
SIGNATURE = ["turns", "hash_a", "hash_b"]


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, its number of turns ``all_turns``, and the :data:`SIGNATURE` up to each turn.

    A turn's hash covers its number, so the exclusive-or of the hashes so far
    identifies the sequence.
    """
    content = ["turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    hashed = turns.select("conv_id", "turn", F.floor(F.col("turn") / BLOCK).alias("block"),
                          F.xxhash64(F.lit(1), *content).alias("a"),
                          F.xxhash64(F.lit(2), *content).alias("b")).distinct()
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (hashed.groupBy("conv_id", "block")
              .agg(F.count("*").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
              .select("conv_id", "block", F.sum("n").over(Window.partitionBy("conv_id")).alias("all_turns"),
                      *[F.coalesce(f(c).over(before), F.lit(0)).alias(f"{c}_before")
                        for f, c in ((F.sum, "n"), (F.bit_xor, "a"), (F.bit_xor, "b"))]))
    so_far = (Window.partitionBy("conv_id", "block").orderBy("turn", "a", "b")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (hashed.withColumns({"n": F.count("*").over(so_far), "xa": F.bit_xor("a").over(so_far),
                                "xb": F.bit_xor("b").over(so_far)})
            .join(blocks, ["conv_id", "block"])
            .select("conv_id", "all_turns", (F.col("n_before") + F.col("n")).alias("turns"),
                    F.col("a_before").bitwiseXOR(F.col("xa")).alias("hash_a"),
                    F.col("b_before").bitwiseXOR(F.col("xb")).alias("hash_b")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``copies`` of the conversations that no longer one begins with."""
    prefixes = stage(prefix_hashes(turns), "prefixes")
    whole = F.col("turns") == F.col("all_turns")
    return (prefixes.filter(whole).groupBy(*SIGNATURE)
            .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
            .join(prefixes.filter(~whole).select(*SIGNATURE).distinct(), SIGNATURE, "left_anti")
            .select("conv_id", "copies"))


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``n_turns``, ``text`` and ``copies`` of the maximal conversations.

    Marker strings inside a text are spaced out, so that they cannot end a turn.
    """
    turns = turns.select("conv_id", "turn", "role", "text").dropna(subset=["conv_id", "turn"])
    rendered = lambda t: F.concat(
        F.lit("<|im_start|>"), F.coalesce(t["role"], F.lit("unknown")), F.lit("\n"),
        F.regexp_replace(F.coalesce(t["text"], F.lit("")), MARKER, r"<| $1 |>"), F.lit("<|im_end|>\n"))
    return (turns.join(maximal_conversations(turns), "conv_id")
            .groupBy("conv_id", F.floor(F.col("turn") / BLOCK).alias("part"))
            .agg(F.sort_array(F.collect_set(F.struct("turn", F.xxhash64("role", "text"), "role", "text")))
                 .alias("said"), F.first("copies").alias("copies"))
            .select("conv_id", "part", F.size("said").alias("n_turns"),
                    F.array_join(F.transform("said", rendered), "").alias("text"), "copies"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation of the chat log as training text."""
    return format_chats(read(spark, folder, "conversations"))
