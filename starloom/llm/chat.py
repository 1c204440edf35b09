"""Preference pairs as one prompt and two completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Markers around a turn: role after the first, text after the line break.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def conversations(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                  into: str = "turns") -> DataFrame:
    """One row per conversation: its id and ``into``, the turns in order as role
    and text. Repeated turns are kept; equal turn numbers are ordered by role,
    then text. Each turn without an id is a conversation of its own, since nothing
    tells which of them belong together."""
    rows = turns.select(F.col(id).alias("id"), F.struct(F.col(turn).alias("n"), F.col(role).alias("role"), F.col(text).alias("text")).alias("turn"),
                        F.when(F.col(id).isNull(), F.monotonically_increasing_id()).alias("alone"))
    ordered = F.transform(F.array_sort(F.collect_list("turn")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("id", "alone").agg(ordered.alias("turns")).select(F.col("id").alias(id), F.col("turns").alias(into))


def _segments(turns: Column) -> Column:
    """Rendered turns in pieces, each marked whether it is trained on."""
    def clean(text: Column) -> Column:  # a marker inside a text must not open or close a turn
        text = F.coalesce(text, F.lit(""))
        return F.replace(F.replace(text, F.lit(OPEN), F.lit("< |im_start|>")), F.lit(CLOSE), F.lit("< |im_end|>"))

    def piece(text: Column, train: Column) -> Column:
        return F.struct(text.alias("text"), train.alias("train"))

    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(F.lit(OPEN), clean(t["role"]), F.lit("\n")), F.lit(False)),
        piece(F.concat(clean(t["text"]), F.lit(CLOSE)), F.coalesce(t["role"] == TRAINED_ROLE, F.lit(False))),
        piece(F.lit("\n"), F.lit(False)))))


def format_preferences(pairs: DataFrame, id: str = "conv_id", chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Render each pair of conversations for preference training.

    The turns that both conversations open with are rendered once, as ``prompt``.
    What follows on either side becomes ``chosen`` and ``rejected``: pieces of text
    with ``train`` true for the assistant's words and the marker that ends them.
    Joined, the prompt and a side's pieces are that whole conversation.

    ``shared_turns`` counts the prompt's turns. ``contrast`` is false if a side has
    nothing after the prompt, so that there is nothing to compare. Null
    conversations count as empty, null turns are left out, null roles and texts are
    rendered empty, and a null equals a null. Returns one row for each pair.
    """
    def present(turns: str) -> Column:
        return F.filter(F.coalesce(F.col(turns), F.array().cast(pairs.schema[turns].dataType)), lambda t: t.isNotNull())

    row = pairs.select(F.col(id).alias("id"), present(chosen).alias("a"), present(rejected).alias("b"))
    same = F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y))
    first = F.array_position(same, F.lit(False)).cast("int")
    row = row.withColumn("n", F.when(first > 0, first - 1).otherwise(F.size("a")))

    def after(turns: str) -> Column:
        return F.slice(F.col(turns), F.col("n") + 1, F.size(turns))

    prompt = F.array_join(F.transform(_segments(F.slice("a", F.lit(1), F.col("n"))), lambda s: s["text"]), "")
    return row.select(
        F.col("id").alias(id), prompt.alias("prompt"), _segments(after("a")).alias("chosen"), _segments(after("b")).alias("rejected"),
        F.col("n").alias("shared_turns"), ((F.size("a") > F.col("n")) & (F.size("b") > F.col("n"))).alias("contrast"))
