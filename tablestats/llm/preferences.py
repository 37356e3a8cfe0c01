"""Preference pairs for chat models: a shared prompt and two masked completions.

The longest common prefix of turns of a chosen and a rejected conversation is rendered once, as
the prompt.  What follows it is rendered for either side, with the spans that a trainer should
learn from: the text of assistant turns and the mark that ends them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|turn|>", "<|end|>\n"


def conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key, turns``: one row a conversation, its turns in order as structs of role and text.

    Repeated rows count once; turns that share a number follow each other by role and text, and turns
    with a NULL key are one conversation.  A conversation is one record, which its rendered form has to be anyway.
    """
    turn = F.struct("turn", "role", "text")
    listed = turns.select(F.col(f"`{key}`").alias("key"), turn.alias("t")).distinct().groupBy("key").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return listed.select("key", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns the two conversations share at their start; NULL roles and texts equal each other."""
    equal = F.transform(F.arrays_zip(chosen.alias("a"), rejected.alias("b")), lambda p: p["a"].eqNullSafe(p["b"]))
    first_other = F.array_position(equal, F.lit(False))
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(equal)).cast("int")


def escaped(said: Column) -> Column:
    """Text that holds no mark: every ``<|`` gets one more ``|``, which a reader takes away again."""
    return F.replace(said, F.lit("<|"), F.lit("<||"))


def _head(turn: Column) -> Column:
    """The mark and the role; a NULL role is ``user``, and line breaks in a role become spaces."""
    role = F.translate(F.coalesce(turn["role"], F.lit("user")), "\n", " ")
    return F.concat(F.lit(TURN_START), escaped(role), F.lit("\n"))


def render_turn(turn: Column) -> Column:
    """One turn as text: its role on the first line, then what was said.

    Marks inside a text are escaped, so nothing that is said can look like another turn.
    """
    return F.concat(_head(turn), escaped(F.coalesce(turn["text"], F.lit(""))), F.lit(TURN_END))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, render_turn), "")


def _spans(turns: Column) -> Column:
    """``start, end`` in characters of what to learn from in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(acc: Column, t: Column) -> Column:
        end = acc["at"] + F.length(render_turn(t))
        span = F.struct((acc["at"] + F.length(_head(t))).alias("start"), (end - 1).alias("end"))
        return F.struct(end.alias("at"), F.when(t["role"] == "assistant", F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda acc: acc["spans"])


def format_preferences(pairs: DataFrame, key: str = "pair_id", chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``key, n_common, prompt, chosen, chosen_spans, rejected, rejected_spans, usable`` for every pair.

    ``chosen`` and ``rejected`` are arrays of turns (structs of role and text).  Spans count
    characters of their completion and end before the line break that closes the turn.  ``usable`` is false where there is nothing to
    prefer or to learn: equal conversations, or a side without an assistant turn after the prompt.
    A NULL conversation is one without turns.  Other columns of ``pairs`` are left out.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    two = pairs.select(F.col(f"`{key}`").alias(key), F.coalesce(F.col(f"`{chosen}`"), empty).alias("a"), F.coalesce(F.col(f"`{rejected}`"), empty).alias("b"))
    two = two.withColumn("n_common", common_turns(F.col("a"), F.col("b")))
    rest = lambda side: F.slice(side, F.col("n_common") + 1, F.greatest(F.size(side) - F.col("n_common"), F.lit(0)))
    split = two.select(key, "n_common", F.slice("a", F.lit(1), F.col("n_common")).alias("p"), rest(F.col("a")).alias("a"), rest(F.col("b")).alias("b"))
    out = split.select(key, "n_common", _rendered(F.col("p")).alias("prompt"), _rendered(F.col("a")).alias("chosen"), _spans(F.col("a")).alias("chosen_spans"),
                       _rendered(F.col("b")).alias("rejected"), _spans(F.col("b")).alias("rejected_spans"))
    return out.withColumn("usable", (F.size("chosen_spans") > 0) & (F.size("rejected_spans") > 0))
