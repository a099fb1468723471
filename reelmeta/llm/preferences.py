"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations begin with become the prompt, rendered once.
What follows in each is its completion. Only the assistant's turns in it are
trained on; all others are masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANSWERING = "assistant"


def render(turn: Column) -> Column:
    """A turn as text: its role, its words and an end mark."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"),
                    F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation ID that both tables hold: ``conv_id``,
    ``n_prompt_turns``, ``prompt``, ``chosen`` and ``rejected`` (arrays of
    ``text`` and ``trained``) and ``usable``.

    Turns are taken in order of ``turn_col`` (null first); repeated rows count
    once, and of turns with equal numbers the smaller role and text come
    first. Null roles render as ``unknown`` and null texts as empty. A pair is
    usable if both completions have a trained turn. Equal conversations have
    empty completions. Null IDs are left out, further columns are ignored, and
    empty tables give no rows. The turns of one conversation must fit a row."""
    def whole(turns: DataFrame, name: str) -> DataFrame:
        turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).cast("string").alias("role"),
                        F.col(text_col).cast("string").alias("text"))
        return (turns.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("conv_id"))
                .agg(F.array_sort(F.collect_set(turn)).alias(name)))

    pairs = whole(chosen, "a").join(whole(rejected, "b"), "conv_id")
    said = lambda t: F.struct(t["role"], t["text"])
    equal = F.zip_with("a", "b", lambda x, y: x.isNotNull() & y.isNotNull() & said(x).eqNullSafe(said(y)))
    differs = F.array_position(equal, F.lit(False))
    pairs = pairs.withColumn("n_prompt_turns", F.when(differs > 0, differs - 1).otherwise(F.size("a")).cast("int"))

    def completion(name: str) -> Column:
        rest = F.slice(name, F.col("n_prompt_turns") + 1, F.size(name))
        return F.transform(rest, lambda t: F.struct(render(t).alias("text"),
                                                    F.coalesce(t["role"] == ANSWERING, F.lit(False)).alias("trained")))
    prompt = F.array_join(F.transform(F.slice("a", F.lit(1), F.col("n_prompt_turns")), render), "")
    formatted = pairs.select("conv_id", "n_prompt_turns", prompt.alias("prompt"), completion("a").alias("chosen"),
                             completion("b").alias("rejected"))
    trained = lambda name: F.exists(name, lambda s: s["trained"])
    return formatted.withColumn("usable", trained("chosen") & trained("rejected"))
