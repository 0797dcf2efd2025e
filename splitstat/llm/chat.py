"""Chat logs as training text, each conversation once and in full.

A service that logs a conversation after every turn leaves many snapshots, each
the start of the next.  Fingerprints of all prefixes, built up turn by turn,
tell which conversations are the start of a longer one; only the longest stay
and are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splitstat.session import materialize

#: Conversations are numbered and rendered in blocks of this many turns, so
#: that one of any length is spread over tasks.
BLOCK = 256


def _before(rows: DataFrame, *sums) -> DataFrame:
    """Add aggregates over all earlier blocks of the same conversation."""
    blocks = rows.groupBy("conv_id", "block").agg(*[f.alias(name) for name, f, _ in sums])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(blocks.select("conv_id", "block", *[
        F.coalesce(again(name).over(earlier), F.lit(0).cast("long")).alias(name) for name, _, again in sums]), ["conv_id", "block"])


def prefixes(turns: DataFrame) -> DataFrame:
    """Each distinct turn with its ``place`` from 1 and fingerprints ``a``, ``b``
    of the conversation up to it; ``own_a``, ``own_b`` are the turn's part."""
    rows = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    rows = rows.withColumn("block", F.floor(F.coalesce("turn", F.lit(2**31 - 1)) / BLOCK))
    order = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_last(), F.xxhash64("role", "text"))
    rows = _before(rows.withColumn("at", F.row_number().over(order)), ("n", F.count("*"), F.sum))
    rows = rows.withColumn("place", F.col("at") + F.col("n")).withColumns(
        {"own_a": F.xxhash64("place", "role", "text"), "own_b": F.xxhash64("text", "place", "role")})
    so_far = Window.partitionBy("conv_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"in_a": F.bit_xor("own_a").over(so_far), "in_b": F.bit_xor("own_b").over(so_far)})
    rows = _before(rows, ("pre_a", F.bit_xor("own_a"), F.bit_xor), ("pre_b", F.bit_xor("own_b"), F.bit_xor))
    return rows.select("conv_id", "place", "role", "text", "own_a", "own_b",
                       F.col("in_a").bitwiseXOR(F.col("pre_a")).alias("a"), F.col("in_b").bitwiseXOR(F.col("pre_b")).alias("b"))


def maximal(known: DataFrame) -> DataFrame:
    """``conv_id, n_turns`` of the conversations that start no longer one; of
    equal ones, that with the smallest id.  ``known`` is what ``prefixes`` gives."""
    whole = known.groupBy("conv_id").agg(F.max("place").alias("n_turns"), F.max_by(F.struct("a", "b"), "place").alias("end"))
    once = whole.groupBy("n_turns", "end.a", "end.b").agg(F.min("conv_id").alias("conv_id"))
    # What stood before any turn but the first is the start of a longer conversation.
    starts = known.where("place > 1").select((F.col("place") - 1).alias("n_turns"), F.col("a").bitwiseXOR(F.col("own_a")).alias("a"),
                                             F.col("b").bitwiseXOR(F.col("own_b")).alias("b")).distinct()
    return once.join(starts, ["n_turns", "a", "b"], "left_anti").select("conv_id", "n_turns")


def rendered(turns: DataFrame) -> DataFrame:
    """``conv_id, part, n_turns, text``: the maximal conversations in chat markup.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a repeated row
    counts once, turns with equal or no number have a fixed order, and rows
    without a conversation are left out.  A part holds up to 256 turns.  A
    null role reads ``unknown`` and a null text is empty.  Markup inside a
    text is broken up, so that no text can pose as a turn.
    """
    known = materialize(prefixes(turns), "turn-prefixes")
    said = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"),
                    F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")), F.lit("<|im_end|>\n"))
    part = F.floor((F.col("place") - 1) / BLOCK).alias("part")
    return known.join(maximal(known), "conv_id").groupBy("conv_id", part, "n_turns").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", said.alias("said")))), lambda t: t["said"]), "").alias("text"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: every maximal conversation as training text."""
    return rendered(spark.read.parquet(f"{data_dir}/conversations.parquet"))
