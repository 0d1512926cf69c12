"""Preference pairs as training examples: one prompt, two masked completions.

A pair holds two conversations, a chosen and a rejected one, that usually
share their first turns. The longest run of equal first turns is rendered once
as the prompt; the turns after it become the two completions. Only what the
assistant says in a completion is to be learned, so each completion carries
the character spans of its assistant turns as a mask.

Everything is a grouped aggregate and array functions, without Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turn_parts(turn: Column) -> tuple[Column, Column]:
    """A turn's header, and its text with any turn markers in it broken up."""
    text = F.regexp_replace(F.coalesce(turn["text"], F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit("\n")), text


def _render(turns: Column) -> Column:
    def one(turn: Column) -> Column:
        head, text = _turn_parts(turn)
        return F.concat(head, text, F.lit(f"{TURN_END}\n"))
    return F.array_join(F.transform(turns, one), "")


def _mask(turns: Column) -> Column:
    """Spans ``(start, end)`` of assistant text and its end marker, in characters."""
    def step(done: Column, turn: Column) -> Column:
        head, text = _turn_parts(turn)
        start = done["at"] + F.length(head)
        end = start + F.length(text) + len(TURN_END)
        spans = F.when(turn["role"] == "assistant", F.concat(done["spans"], F.array(
            F.struct(start.alias("start"), end.alias("end"))))).otherwise(done["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                       lambda done: done["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: ``pair_id, prompt, chosen, chosen_mask, rejected, rejected_mask,
    n_prompt_turns``.

    ``turns`` has ``pair_id``, ``is_chosen`` (boolean), ``turn`` (its place),
    ``role`` and ``text``; other columns are ignored. Turns are equal if role
    and text are, nulls included; a null role or text renders as empty. Exact
    repeats of a turn count once, and different rows at one place follow each
    other by role and text. Rows without a ``pair_id``, ``is_chosen`` or
    ``turn`` belong nowhere and are left out. If one side is missing or ends
    with the prompt, its completion is empty and has no mask.
    """
    turn = F.struct("turn", "role", "text")
    sides = turns.where(F.col("pair_id").isNotNull() & F.col("turn").isNotNull()
                        & F.col("is_chosen").isNotNull()) \
        .groupBy("pair_id").agg(
            F.sort_array(F.collect_set(F.when(F.col("is_chosen"), turn))).alias("c"),
            F.sort_array(F.collect_set(F.when(~F.col("is_chosen"), turn))).alias("r"))
    same = F.zip_with("c", "r", lambda a, b: a["role"].eqNullSafe(b["role"])
                      & a["text"].eqNullSafe(b["text"]) & a["turn"].isNotNull()
                      & b["turn"].isNotNull())
    first_change = F.array_position(F.transform(same, lambda x: F.coalesce(x, F.lit(False))), False)
    cut = sides.withColumn("n", F.when(first_change > 0, first_change - 1)
                           .otherwise(F.size("c")).cast("int"))
    rest = {side: F.slice(side, F.col("n") + 1, F.greatest(F.size(side) - F.col("n"), F.lit(0)))
            for side in ("c", "r")}
    return cut.select(
        "pair_id", _render(F.slice("c", 1, F.col("n"))).alias("prompt"),
        _render(rest["c"]).alias("chosen"), _mask(rest["c"]).alias("chosen_mask"),
        _render(rest["r"]).alias("rejected"), _mask(rest["r"]).alias("rejected_mask"),
        F.col("n").alias("n_prompt_turns"))
