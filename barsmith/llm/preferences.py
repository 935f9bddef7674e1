"""Training text for preference pairs of conversations.

A pair is a chosen and a rejected conversation that usually begin alike. Their
longest common prefix of turns is rendered once, as the prompt. What follows in
each is a completion. If both go on with a turn of the same role, its header
also belongs to the prompt, so the completions start with the replies
themselves. Loss masks mark the characters of each completion to learn from:
the assistant's replies with their end marks, not headers or other roles.

A turn reads ``<|role|>``, line break, text, ``<|end|>``, line break. Where a
text or role itself holds ``<|``, a space is put between the two characters, so
no message can fake a turn.

Defined results: a null conversation has no turns; null roles and texts read as
empty; equal conversations give two empty completions; if one continues the
other, the shorter one's completion is empty; repeated pairs are repeated;
other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _safe(text: Column) -> Column:
    return F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit("<|"), F.lit("< |"))


def _pieces(turns: Column) -> Column:
    """Header and body of every turn in order, each with whether it is learned from."""
    both = F.transform(
        turns,
        lambda t: F.array(
            F.struct(F.concat(F.lit("<|"), _safe(t["role"]), F.lit("|>\n")).alias("text"), F.lit(False).alias("learn")),
            F.struct(
                F.concat(_safe(t["text"]), F.lit("<|end|>\n")).alias("text"),
                F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learn"),
            ),
        ),
    )
    return F.coalesce(F.flatten(both), F.expr("cast(array() as array<struct<text:string,learn:boolean>>)"))


def _text(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def _mask(pieces: Column) -> Column:
    """Start and end of every learned stretch of the joined pieces."""
    none = F.expr("struct(0 as at, cast(array() as array<struct<start:int,end:int>>) as spans)")

    def add(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece["text"])
        more = F.array_append(state["spans"], F.struct(state["at"].alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["learn"], more).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(pieces, none, add, lambda state: state["spans"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Prompt, completions and loss masks of each pair.

    Reads ``pair_id`` and the turn lists ``chosen`` and ``rejected``, arrays of
    structs with role and text. Returns pair_id, common_turns, prompt, chosen,
    chosen_mask, rejected and rejected_mask; masks are arrays of (start, end)
    character positions in their completion.
    """
    both = pairs.select("pair_id", _pieces(F.col("chosen")).alias("c"), _pieces(F.col("rejected")).alias("r"))
    differs = F.array_position(F.zip_with("c", "r", lambda a, b: ~a.eqNullSafe(b)), True)
    shared = F.when(differs == 0, F.size("c")).otherwise(differs - 1).cast("int")
    split = both.withColumn("n", shared).select(
        "pair_id",
        "n",
        F.slice("c", 1, F.col("n")).alias("p"),
        *(F.slice(side, F.col("n") + 1, F.size(side) + 1).alias(side) for side in "cr"),
    )
    return split.select(
        "pair_id",
        F.expr("n div 2").cast("int").alias("common_turns"),
        _text(F.col("p")).alias("prompt"),
        _text(F.col("c")).alias("chosen"),
        _mask(F.col("c")).alias("chosen_mask"),
        _text(F.col("r")).alias("rejected"),
        _mask(F.col("r")).alias("rejected_mask"),
    )
