"""Format preference pairs of conversations for training.

A pair shares its first turns.  The longest common turn prefix is rendered once
as the prompt; what follows in the chosen and in the rejected conversation
becomes two completions, each a list of pieces with a mask that says whether a
piece is trained on (only what the assistant says is).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN = "<|im_start|>"
END = "<|im_end|>\n"


def _conversations(turns: DataFrame, id_col: str, side: str) -> DataFrame:
    """One row per conversation with its turns in order, repeated rows once."""
    said = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy(F.col(id_col).alias(f"id_{side}"))
            .agg(F.array_sort(F.collect_set(said)).alias(side))
            .withColumn(side, F.transform(side, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))))


def _header(turn: Column, begin: str) -> Column:
    return F.concat(F.lit(begin), turn["role"], F.lit("\n"))


def _completion(turns: Column, trained_role: str, begin: str, end: str) -> Column:
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(_header(t, begin), F.lit(False)),
        piece(F.concat(t["text"], F.lit(end)), t["role"] == trained_role))))


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id",
                       trained_role: str = "assistant", begin: str = BEGIN, end: str = END) -> DataFrame:
    """Per pair (rows of both tables with the same id): ``shared_turns``,
    ``prompt``, and ``chosen`` and ``rejected`` as arrays of (text, trained).

    Both tables have the id, ``turn``, ``role`` and ``text``.  Turns are ordered by
    number, then role and text; repeated rows count once, missing roles and
    texts are empty.  Equal conversations give a whole prompt and two empty
    completions; a conversation with no partner has an empty prompt and one
    empty completion.  Every conversation is one row, so it must fit into an
    executor's memory, as its prompt has to."""
    same = F.col("id_chosen").eqNullSafe(F.col("id_rejected"))
    none = F.array().cast("array<struct<role:string,text:string>>")
    pairs = (_conversations(chosen, id_col, "chosen")
             .join(_conversations(rejected, id_col, "rejected"), same, "full_outer")
             .select(F.coalesce("id_chosen", "id_rejected").alias("id"),
                     F.coalesce("chosen", none).alias("a"), F.coalesce("rejected", none).alias("b")))
    # Turns past the end of the shorter conversation are null there, so they differ.
    differs = F.zip_with("a", "b", lambda x, y: ~x.eqNullSafe(y))
    first = F.array_position(differs, True)
    shared = F.when(first == 0, F.size("a")).otherwise(first - 1).cast("int")
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side), F.lit(1)))
    prompt = F.array_join(F.transform(F.slice("a", F.lit(1), F.col("shared_turns")), lambda t: F.concat(
        _header(t, begin), t["text"], F.lit(end))), "")
    return pairs.withColumn("shared_turns", shared).select(
        F.col("id").alias(id_col), "shared_turns", prompt.alias("prompt"),
        _completion(rest("a"), trained_role, begin, end).alias("chosen"),
        _completion(rest("b"), trained_role, begin, end).alias("rejected"))
