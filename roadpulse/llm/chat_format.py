"""Format preference data: one prompt and two masked completions per pair.

A pair holds two conversations, the chosen and the rejected one.  The turns that
both begin with are rendered once as the prompt; what follows in each is rendered
as its completion, with the character spans on which a model is to be trained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text in which no marker of the format can be read."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _render(turns: Column) -> Column:
    pieces = F.transform(
        turns,
        lambda t: F.concat(F.lit(TURN_START), _plain(t["role"]), F.lit("\n"), _plain(t["text"]), F.lit(TURN_END + "\n")),
    )
    return F.array_join(pieces, "")


def _trained_spans(turns: Column, trained_role: str) -> Column:
    """Start and end (exclusive) of what the trained role says, its end marker included."""
    nothing = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + len(TURN_START) + F.length(_plain(t["role"])) + 1
        end = start + F.length(_plain(t["text"])) + len(TURN_END)
        spans = F.when(
            t["role"] == trained_role, F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        ).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda s: s["spans"])


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Return one row per ``pair_id`` with its prompt and both completions.

    ``turns`` has ``pair_id``, ``chosen`` (boolean: which conversation), ``turn``,
    ``role`` and ``text``; further columns are ignored.  Turns are put in order of
    ``turn`` (NULL first), ties by role and text; repeated rows are repeated turns.
    Turns are equal if role and text are, NULL equal to NULL.  Columns:
    ``n_prompt_turns``; ``prompt``, ``chosen`` and ``rejected`` (text);
    ``chosen_spans`` and ``rejected_spans`` (parts of the completions to train on;
    all else is masked); ``usable``: both completions have such a part.  A pair
    with a missing or identical side stays, with ``usable`` false.

    Each pair is one row of output, so its turns are gathered by pair.
    """
    turn = F.struct("turn", "role", "text")
    pairs = turns.groupBy("pair_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("chosen"), turn))).alias("a"),
        F.sort_array(F.collect_list(F.when(~F.col("chosen"), turn))).alias("b"),
    )
    same = F.zip_with("a", "b", lambda x, y: x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    # Beyond the end of the shorter side both fields of one turn are NULL; its length bounds the prefix.
    shorter = F.least(F.size("a"), F.size("b"))
    first_other = F.array_position(F.col("same"), F.lit(False)).cast("int")
    pairs = (
        pairs.withColumn("same", same)
        .withColumn("n_prompt_turns", F.when(first_other == 0, shorter).otherwise(F.least(first_other - 1, shorter)))
        .withColumn("head", F.slice("a", F.lit(1), F.col("n_prompt_turns")))
        .withColumn("a", F.slice("a", F.col("n_prompt_turns") + 1, F.size("a")))
        .withColumn("b", F.slice("b", F.col("n_prompt_turns") + 1, F.size("b")))
    )
    return pairs.select(
        "pair_id", "n_prompt_turns",
        _render(F.col("head")).alias("prompt"),
        _render(F.col("a")).alias("chosen"),
        _render(F.col("b")).alias("rejected"),
        _trained_spans(F.col("a"), trained_role).alias("chosen_spans"),
        _trained_spans(F.col("b"), trained_role).alias("rejected_spans"),
    ).withColumn("usable", (F.size("chosen_spans") > 0) & (F.size("rejected_spans") > 0))
