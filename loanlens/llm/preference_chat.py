"""Preference data for chat models: one prompt and two masked completions per pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render_turn(role: Column, text: Column) -> Column:
    """One turn in the chat template; a null role is ``unknown``, a null text is empty."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("<|end|>\n"))


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text", trained_role: str = "assistant",
) -> DataFrame:
    """Format pairs of conversations, given as one row per turn and matched by id.

    One row per id: ``conv_id, prompt, shared_turns, chosen, rejected``.  ``prompt``
    renders the longest run of first turns that agree in role and text.  The turns after
    it make the completions, arrays of ``(text, trained)`` in order: ``trained`` is true
    for turns of ``trained_role`` and masks all others.  Texts joined after the prompt
    give each conversation back.

    Turns are ordered by turn number, null first, then by role and text, so repeated turn
    numbers have one result; exact copies of a turn stay.  Equal conversations have empty
    completions, and so has a side that lacks the id.  Rows with a null id are left out,
    since nothing tells their conversation.  Other columns are not read.
    """

    def turns(side: DataFrame, name: str) -> DataFrame:
        turn = F.struct(F.col(turn_column).alias("turn"), F.col(role_column).alias("role"), F.col(text_column).alias("text"))
        named = side.select(F.col(id_column).alias("conv_id"), turn.alias("turn")).where("conv_id is not null")
        return named.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias(name))

    both = turns(chosen, "good").join(turns(rejected, "bad"), "conv_id", "full")
    both = both.select("conv_id", *(F.coalesce(name, F.slice(F.coalesce("good", "bad"), 1, 0)).alias(name) for name in ("good", "bad")))
    agree = F.zip_with("good", "bad", lambda a, b: a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differs = F.array_position(agree, F.lit(False))
    both = both.withColumn("shared_turns", F.when(differs > 0, differs - 1).otherwise(F.size("good")).cast("int"))

    def completion(name: str) -> Column:
        rest = F.slice(name, F.col("shared_turns") + 1, F.size(name))
        return F.transform(rest, lambda t: F.struct(render_turn(t["role"], t["text"]).alias("text"), t["role"].eqNullSafe(F.lit(trained_role)).alias("trained"))).alias(name)

    prompt = F.array_join(F.transform(F.slice("good", 1, F.col("shared_turns")), lambda t: render_turn(t["role"], t["text"])), "")
    return both.select("conv_id", prompt.alias("prompt"), "shared_turns", completion("good").alias("chosen"), completion("bad").alias("rejected"))
