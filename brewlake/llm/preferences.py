"""Preference data for training on pairs of conversations.

Each pair holds a chosen and a rejected conversation that begin alike.  The
turns they share are rendered once as the prompt; what follows in each becomes
a completion, cut into segments that say whether their text is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|{role}|>\n", "\n"

def _head(turn: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(after))

def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))

def _segments(turns: Column, trained_role: str) -> Column:
    """Two segments a turn: its heading, never trained on, and its text, trained on if it has the trained role."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_head(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(t).alias("text"), F.coalesce(t["role"] == trained_role, F.lit(False)).alias("trained")))))

def _joined(segments: Column) -> Column:
    return F.concat_ws("", F.transform(segments, lambda s: s["text"]))

def format_preferences(chosen: DataFrame, rejected: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per pair from two tables of turns (``conv_id``, ``turn``, ``role``, ``text``), paired by ``conv_id``.

    Returns conv_id, shared_turns, prompt, chosen, rejected (texts) and chosen_segments, rejected_segments (arrays of
    text and trained, which joined give the completion).  Turns are ordered by number, then role and text, nulls
    first; repeated rows count once.  Null roles and texts equal each other and are rendered empty.  If one
    conversation begins with all of the other, the shorter one's completion is empty.  Pairs that lack a side, and
    turns without ``conv_id``, are left out.  Other columns are ignored.
    """
    turn = F.struct("turn", "role", "text")
    sides = [df.select("conv_id", turn.alias("t"), F.lit(side).alias("side")).filter(F.col("conv_id").isNotNull())
             for side, df in (("c", chosen), ("r", rejected))]
    pairs = (sides[0].unionByName(sides[1]).groupBy("conv_id")
             .agg(*[F.sort_array(F.collect_set(F.when(F.col("side") == s, F.col("t")))).alias(s) for s in "cr"])
             .filter((F.size("c") > 0) & (F.size("r") > 0)))
    same = F.zip_with("c", "r", lambda a, b: F.coalesce(
        a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]) & a["turn"].eqNullSafe(b["turn"])
        & a.isNotNull() & b.isNotNull(), F.lit(False)))
    first_other = F.array_position(same, False)
    shared = F.when(first_other > 0, first_other - 1).otherwise(F.size("c")).cast("int")
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side), F.lit(1)))
    return (pairs.withColumn("shared_turns", shared)
            .select("conv_id", "shared_turns",
                    _joined(_segments(F.slice("c", F.lit(1), F.col("shared_turns")), trained_role)).alias("prompt"),
                    _segments(rest("c"), trained_role).alias("chosen_segments"),
                    _segments(rest("r"), trained_role).alias("rejected_segments"))
            .select("conv_id", "shared_turns", "prompt", _joined(F.col("chosen_segments")).alias("chosen"),
                    _joined(F.col("rejected_segments")).alias("rejected"), "chosen_segments", "rejected_segments"))
