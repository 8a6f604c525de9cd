"""Formatting pairs of conversations for preference training.

A chosen and a rejected conversation usually begin alike.  The longest run of turns that both
share is written once as the prompt; what follows in each is its completion.  A mask says
which characters of a completion the model is trained on: the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What stands before, between and after role and text of a turn.
OPENING, BETWEEN, CLOSING = "<|im_start|>", "\n", "<|im_end|>\n"


def _written(turn: Column) -> Column:
    """A turn in the template; marks that its text or role holds are broken by a space."""
    plain = lambda x: F.regexp_replace(F.coalesce(x, F.lit("")), r"<\|(im_(?:start|end)\|>)", "< |$1")
    return F.concat(F.lit(OPENING), plain(turn["role"]), F.lit(BETWEEN), plain(turn["text"]), F.lit(CLOSING))


def preference_records(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One record for each ``pair_id`` of ``chosen`` and ``rejected`` (pair_id, turn, role, text).

    Returns ``pair_id``, ``prompt``, ``prompt_turns``, and for each side the completion and
    its mask: ``chosen``, ``chosen_mask``, ``rejected``, ``rejected_mask``.  A mask is an array
    of (start, stop) in characters of the completion, each from after the role of an assistant
    turn to the end of its closing mark.

    Turns are taken in order of their number, null last, then role and text.  Null text is
    empty, and so is a null role.  A side without turns, or with no more than the other shares,
    has an empty completion.  Repeated turns are turns.  Other columns are not read.
    """
    place = Window.partitionBy("pair_id", "side").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    sides = [
        df.select("pair_id", F.lit(side).alias("side"), "turn", "role", "text") for side, df in (("chosen", chosen), ("rejected", rejected))
    ]
    turns = sides[0].union(sides[1]).withColumn("place", F.row_number().over(place))
    turn = F.struct("role", "text")
    both = turns.groupBy("pair_id", "place").agg(
        *[F.max(F.when(F.col("side") == side, turn)).alias(side) for side in ("chosen", "rejected")]
    )

    so_far = Window.partitionBy("pair_id").orderBy("place")
    both = both.withColumn("shared", F.min(F.col("chosen").eqNullSafe(F.col("rejected"))).over(so_far))
    records = [F.count_if("shared").cast("int").alias("prompt_turns"), _joined(F.when(F.col("shared"), _written(F.col("chosen")))).alias("prompt")]
    for side in ("chosen", "rejected"):
        own = F.when(~F.col("shared") & F.col(side).isNotNull(), _written(F.col(side)))
        both = both.withColumn(f"{side}_text", own)
        both = both.withColumn(f"{side}_stop", F.sum(F.length(f"{side}_text")).over(so_far))
        start = F.col(f"{side}_stop") - F.length(f"{side}_text") + len(OPENING) + len("assistant") + len(BETWEEN)
        span = F.struct(start.cast("int").alias("start"), F.col(f"{side}_stop").cast("int").alias("stop"))
        trained = F.col(f"{side}_text").isNotNull() & (F.col(f"{side}.role") == "assistant")
        records += [_joined(F.col(f"{side}_text")).alias(side), F.sort_array(F.collect_list(F.when(trained, span))).alias(f"{side}_mask")]
    found = both.groupBy("pair_id").agg(*records)
    return found.select("pair_id", "prompt", "prompt_turns", "chosen", "chosen_mask", "rejected", "rejected_mask")


def _joined(text: Column) -> Column:
    """The non-null texts of a group in order of their place, as one."""
    placed = F.sort_array(F.collect_list(F.when(text.isNotNull(), F.struct("place", text.alias("text")))))
    return F.array_join(F.transform(placed, lambda x: x["text"]), "")
