"""Chat formatting: keep the longest state of each logged conversation and render it as one text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admetrics.llm.tables import stored

_KEY = ["length", "h1", "h2"]


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, length, h1, h2, turns): a rolling 128-bit hash of each conversation's first `length` turns.

    Exact repeats of a turn row count once; turns order by number, then role, then text hash.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = turns.where("conv_id is not null").select(
        "conv_id", "turn", "role", F.xxhash64(text).alias("t1"), F.xxhash64(F.lit("t"), text).alias("t2")).distinct()
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("turn", "role", "t1", "t2")
    numbered = narrow.withColumn("length", F.row_number().over(ordered))
    own1, own2 = F.xxhash64("length", "role", "t1"), F.xxhash64("t2", "role", "length", F.lit("r"))
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    rolled = (numbered.withColumns({"_1": own1, "_2": own2})
              .withColumns({"h1": F.bit_xor("_1").over(upto), "h2": F.bit_xor("_2").over(upto)}))
    final = F.lead("length").over(ordered).isNull()
    return rolled.select("conv_id", *_KEY, final.alias("final"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, length, copies) of conversations that are no beginning of a longer one.

    Of equal conversations the one with the smallest id stays; `copies` counts them all.
    """
    hashes = stored(turns.sparkSession, prefix_hashes(turns), "turn_prefixes")
    whole = hashes.where("final").groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    beginnings = hashes.where("not final").select(*_KEY).distinct()
    return whole.join(beginnings, _KEY, "left_anti").select("conv_id", "length", "copies")


def format_conversations(turns: DataFrame, opening: str = "<|", closing: str = "|>\n") -> DataFrame:
    """One row per maximal conversation of `turns` (conv_id, turn, role, text): its id, turns, copies and text.

    Logs often hold every state of a growing conversation; only the longest one is rendered. Each
    turn becomes a role line and its text; a null role reads `unknown`, a null text is empty.
    Rows without a conv_id belong to no conversation and are left out. Other columns are ignored.
    """
    kept = stored(turns.sparkSession, maximal_conversations(turns), "maximal_conversations")
    said = F.struct("turn", "role", F.xxhash64(F.coalesce("text", F.lit(""))).alias("t1"),
                    F.xxhash64(F.lit("t"), F.coalesce("text", F.lit(""))).alias("t2"),
                    F.coalesce("text", F.lit("")).alias("text"))
    line = lambda x: F.concat(F.lit(opening), F.coalesce(x["role"], F.lit("unknown")), F.lit(closing), x["text"])
    return (
        turns.select("conv_id", "turn", "role", "text").join(kept.select("conv_id"), "conv_id", "left_semi")
        .groupBy("conv_id").agg(F.sort_array(F.collect_set(said)).alias("said"))
        .select("conv_id", F.array_join(F.transform("said", line), "\n").alias("text"))
        .join(kept, "conv_id")
        .select("conv_id", F.col("length").alias("n_turns"), "copies", "text")
    )
