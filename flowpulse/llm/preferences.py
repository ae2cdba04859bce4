"""Format pairs of a preferred and a rejected conversation for preference training.

The turns that both conversations begin with are rendered once, as the prompt. What follows is the
chosen and the rejected completion, each a list of pieces with a mask: the loss counts only what the
assistant writes, not the headers of turns nor what others say in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowpulse.llm.tables import pick

#: Marks around a turn. In texts they are broken with a space, so that a text can't forge a turn.
START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def conversations(turns: DataFrame, name: str) -> DataFrame:
    """One row per conv_id with the sorted turns in column ``name``; repeated rows count once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return (pick(turns, "conv_id", "turn", "role", "text").filter(F.col("conv_id").isNotNull())
            .groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias(name)))


def common_turns(one: Column, other: Column) -> Column:
    """How many turns two conversations share, from the first on, by role and text."""
    same = F.zip_with(one, other, lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    differs = F.array_position(same, False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")


def header(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"))


def body(turn: Column) -> Column:
    text = turn["text"]
    for mark in (START, END):
        text = F.replace(text, F.lit(mark), F.lit(mark.replace("<|", "<| ")))
    return F.concat(text, F.lit(f"{END}\n"))


def completion(turns: Column) -> Column:
    """Pieces of text in order; ``train`` says whether the loss counts a piece."""
    def pieces(turn: Column) -> Column:
        return F.array(F.struct(header(turn).alias("text"), F.lit(False).alias("train")),
                       F.struct(body(turn).alias("text"), (turn["role"] == TRAINED_ROLE).alias("train")))
    return F.flatten(F.transform(turns, pieces))


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One training example per conversation that both tables (conv_id, turn, role, text) hold.

    Returns conv_id, prompt_turns, prompt, and the pieces (text, train) of ``chosen`` and ``rejected``.
    Where both conversations are the same, both completions are empty. A null role counts as user, a
    null text as empty; turns without conv_id belong to no conversation and are left out, as are
    conversations that only one table holds. An example is one row, as a document is.
    """
    pairs = conversations(chosen, "one").join(conversations(rejected, "other"), "conv_id")
    pairs = pairs.withColumn("prompt_turns", common_turns(F.col("one"), F.col("other")))

    def rest(turns: str) -> Column:
        return completion(F.slice(turns, F.col("prompt_turns") + 1, F.size(turns)))

    prompt = F.slice("one", F.lit(1), F.col("prompt_turns"))
    return pairs.select("conv_id", "prompt_turns",
                        F.array_join(F.transform(prompt, lambda t: F.concat(header(t), body(t))), "").alias("prompt"),
                        rest("one").alias("chosen"), rest("other").alias("rejected"))
