"""Format preference pairs for training.

A pair is two conversations of which the first is preferred. The turns that both
begin with are rendered once, as the prompt. What follows is rendered for each,
with a mask: the model is trained on the assistant's turns only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.text import bind


def role(turn: Column) -> Column:
    """Who speaks; a turn without a role is the user's."""
    return F.coalesce(turn["role"], F.lit("user"))


def render(turn: Column) -> Column:
    """One turn as text: a line with the role, the text, an end mark. A mark inside the
    text gets a space after its first character, so that it can't pass for a turn."""
    text = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), role(turn), F.lit("|>\n"), text, F.lit("<|end|>\n"))


def shared_turns(a: Column, b: Column) -> Column:
    """How many turns, from the first on, are equal in role and text."""
    same = lambda i: (role(F.get(a, i)) == role(F.get(b, i))) & F.get(a, i)["text"].eqNullSafe(F.get(b, i)["text"])
    both = F.least(F.size(a), F.size(b))
    places = F.when(both > 0, F.sequence(F.lit(0), both - 1)).otherwise(F.array().cast("array<int>"))
    return F.coalesce(F.array_min(F.filter(places, lambda i: ~same(i))), both)


def completion(turns: Column, start: Column) -> Column:
    """Struct of ``text``, the turns from ``start`` on, and ``mask``: the spans
    (start, end) of the assistant's turns in it, in characters."""
    rest = F.slice(turns, start + 1, F.size(turns))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def place(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(render(turn))
        span = F.array(F.struct(state["at"].alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"))

    return bind(rest, lambda r: F.struct(
        F.array_join(F.transform(r, render), "").alias("text"), F.aggregate(r, begin, place, lambda s: s["mask"]).alias("mask"),
    ))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with ``prompt``, ``chosen_text``, ``chosen_mask``,
    ``rejected_text`` and ``rejected_mask`` in place of the two conversations,
    arrays of (role, text).

    A null conversation counts as empty, a null role as the user, a null text as
    empty. If one conversation begins with the whole other one, the shorter has an
    empty completion. Other columns pass through; those of the same names are
    replaced.
    """
    made = ["prompt", "chosen_text", "chosen_mask", "rejected_text", "rejected_mask"]
    kept = [c for c in pairs.columns if c not in (chosen, rejected, *made)]
    turns = lambda c: F.coalesce(F.col(c), F.array().cast("array<struct<role:string,text:string>>"))

    def formatted(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return bind(shared_turns(a, b), lambda n: F.struct(
            F.array_join(F.transform(F.slice(a, 1, n), render), "").alias("prompt"),
            completion(a, n).alias("a"), completion(b, n).alias("b"),
        ))

    out = pairs.select(*kept, bind(F.struct(turns(chosen).alias("a"), turns(rejected).alias("b")), formatted).alias("_pair"))
    return out.select(
        *kept, "_pair.prompt", F.col("_pair.a.text").alias("chosen_text"), F.col("_pair.a.mask").alias("chosen_mask"),
        F.col("_pair.b.text").alias("rejected_text"), F.col("_pair.b.mask").alias("rejected_mask"),
    )
