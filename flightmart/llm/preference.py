"""Preference pairs for training: one prompt, a chosen and a rejected completion.

Two conversations that begin alike are split where they first differ.  What they share becomes the
prompt, rendered once; the rest of each becomes a completion with the spans to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPENING, CLOSING = "<|{role}|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``chosen`` or ``rejected``; both have ``conv_id``, ``turn``, ``role``, ``text``.

    Returns ``conv_id``, ``shared_turns``, ``prompt``, and for each side its completion and
    ``*_spans``: the character ranges (``start`` inclusive, ``stop`` exclusive) of assistant text
    with its end mark.  All else is masked, so that marks which occur in a text do no harm.

    Turns count in the order of their numbers; a turn that is repeated exactly counts once.  Null
    texts are empty, turns without a role are ``unknown``.  If one side is missing, or is the
    beginning of the other, its completion is empty; if both are equal, all is prompt.
    """
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), text.alias("text")).alias("t")
    sides = [chosen.select("conv_id", F.lit("c").alias("side"), turn), rejected.select("conv_id", F.lit("r").alias("side"), turn)]
    lists = sides[0].unionByName(sides[1]).groupBy("conv_id").agg(
        *[F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("t")))).alias(side) for side in ("c", "r")]
    )
    same = F.zip_with("c", "r", _equal_turns)
    difference = F.array_position(same, F.lit(False))
    split = lists.withColumn("shared_turns", F.when(difference == 0, F.size("c")).otherwise(difference - 1).cast("int"))
    rest = {side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side), F.lit(1))) for side in ("c", "r")}
    return split.select(
        "conv_id",
        "shared_turns",
        _rendered(F.slice("c", F.lit(1), F.col("shared_turns"))).alias("prompt"),
        _rendered(rest["c"]).alias("chosen"),
        _spans(rest["c"]).alias("chosen_spans"),
        _rendered(rest["r"]).alias("rejected"),
        _spans(rest["r"]).alias("rejected_spans"),
    )


def _equal_turns(a: Column, b: Column) -> Column:
    """False, never null, where one side has no turn left."""
    return a.isNotNull() & b.isNotNull() & (a["role"] == b["role"]) & (a["text"] == b["text"])


def _opening(turn: Column) -> Column:
    before, after = OPENING.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), t["text"], F.lit(CLOSING))), "")


def _spans(turns: Column) -> Column:
    """Character ranges of what to learn from, in the rendered turns."""
    span = "struct<start:int,stop:int>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(_opening(turn))
        end = begin + F.length(turn["text"]) + len(CLOSING)
        found = F.array(F.struct(begin.alias("start"), end.alias("stop")))
        learned = F.when(turn["role"] == TRAINED_ROLE, F.concat(done["spans"], found)).otherwise(done["spans"])
        return F.struct(end.alias("at"), learned.alias("spans"))

    return F.aggregate(turns, start, add, lambda done: done["spans"])
