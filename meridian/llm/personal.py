"""Find personal data in texts.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
They then serve as seeds: the words in front of them, together with their kind,
are patterns. Other texts behind the same words are instances if they could be
that kind of data in an unusual spelling, such as ``anna(at)mail.example`` or
``555 123 4567``. Patterns and instances score each other in turns over the whole
corpus: a pattern by the share of its instances that are believed, an instance by
the patterns that point to it. Instances of patterns with a high score are
personal data too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.spread import join_counted
from meridian.sinks import saved
from meridian.sources import read_table

KINDS = ("email", "ip", "card", "phone")
CONTEXT_WORDS = 2
ROUNDS = 3
TRUSTED = 0.8
# Different seeds that a pattern must have.
LEAST_SEEDS = 3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is never entered in its middle, which keeps long ones cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Unusual spellings. Every group of a number ends where a word ends.
_AT = re.compile(r"@|[-_.]at[-_.]|[\[({<] ?at ?[\])}>] ?", re.IGNORECASE)
_HOST = re.compile(r"\w[\w-]*+(?:(?:\.| ?[\[({<] ?dot ?[\])}>] ?)\w[\w-]*+)*+", re.IGNORECASE)
_GROUP = r"\(?[0-9][0-9()./-]*+(?![^\s,;:!?'\"])"
_NUMBERS = re.compile(rf"(?<![^\s:'\"]){_GROUP}(?: {_GROUP})*+")
_HOST_NUMBER = re.compile(
    r"(?<![^\s('\"])(?:[0-9]{1,3}(?:(?:\[\.\]|\(\.\))[0-9]{1,3}){3}|(?:[0-9a-f]{1,4}::?){3,7}[0-9a-f]{1,4})(?!\w)", re.IGNORECASE
)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the data found by form, in order; ``kind`` indexes
    ``KINDS``. Within a kind, matches are leftmost and don't overlap."""
    found = [(s, 0, e) for s, e in _emails(text)]
    if _DIGIT.search(text):
        digits = lambda m: re.sub(r"[^0-9]", "", m.group())
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 12 <= len(d := digits(m)) <= 19 and _luhn(d)]
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return sorted(found)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for at in _AT.finditer(text):
        start = at.start()
        if start > free + 1 and text[start] in "[({<" and text[start - 1] == " ":
            start -= 1
        end = start
        while start > free and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        free = max(free, at.end())
        host = _HOST.match(text, at.end()) if start < end else None
        if host:
            free = host.end()
            yield start, free


def possible_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what could be personal data in an unusual spelling, in
    order. A number may be listed under two kinds."""
    found = [(s, 0, e) for s, e in _addresses(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _HOST_NUMBER.finditer(text)]
        for m in _NUMBERS.finditer(text):
            n = len(_DIGIT.findall(m.group()))
            end = m.start() + len(m.group().rstrip("(./-"))
            found += [(m.start(), k, end) for k, least, most in ((2, 12, 19), (3, 6, 15)) if least <= n <= most]
    return sorted(found)


def _context(text: str, start: int) -> str:
    """The words right before a position, on the same line."""
    window = 64
    while True:
        low = max(0, start - window)
        before = text[low:start].rpartition("\n")[2].lower().split()
        if low == 0 or len(before) > CONTEXT_WORDS or "\n" in text[low:start]:
            return " ".join(before[-CONTEXT_WORDS:])
        window *= 4


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


_FOUND = (
    "id {id}, base array<struct<start: int, kind: int, end: int>>, base_sha256 string, "
    "near array<struct<start: int, end: int, kind: int, known: boolean, context: string, value: string>>"
)


def _find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for key, text in zip(frame["id"], frame["text"]):
            text = text or ""
            base = base_spans(text)
            near = [(s, e, k, True, _context(text, s), text[s:e]) for s, k, e in base]
            i = 0
            for s, k, e in possible_spans(text):
                while i < len(base) and base[i][2] <= s:
                    i += 1
                if i == len(base) or base[i][0] >= e:
                    near.append((s, e, k, False, _context(text, s), text[s:e]))
            rows.append((key, base, hashlib.sha256(_written(base).encode()).hexdigest(), near))
        yield pd.DataFrame(rows, columns=["id", "base", "base_sha256", "near"])


def score_patterns(near: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(context, kind, score, seeds, n) from rows of (context, kind, value, known),
    where ``known`` says that the value was found by its form; ``n`` counts the
    different values behind the context.

    A seed counts 1 in every round. Another value counts as the best pattern that
    points to it, once a round has scored the patterns, and 0 before.
    """
    pattern, value = ["context", "kind"], ["kind", "value"]
    edges = saved(near.where("context <> ''").groupBy("context", "kind", "value").agg(F.max("known").alias("known")), "pattern-edges")
    seeds = edges.groupBy(pattern).agg(F.count_if("known").alias("seeds"), F.count(F.lit(1)).alias("n")).where("seeds > 0")
    edges = saved(join_counted(edges, saved(seeds, "pattern-seeds"), pattern, "n").drop("n"), "pattern-graph")
    belief = edges.withColumn("belief", F.col("known").cast("double"))
    for left in range(rounds, 0, -1):
        scores = belief.groupBy(pattern).agg(F.avg("belief").alias("score"), F.max("seeds").alias("seeds"), F.count(F.lit(1)).alias("n"))
        scores = saved(scores, "pattern-scores")
        if left > 1:
            pointed = join_counted(edges, scores.drop("seeds"), pattern, "n").drop("n")
            best = saved(pointed.groupBy(value).agg(F.max("score").alias("best"), F.count(F.lit(1)).alias("n")), "value-scores")
            belief = join_counted(edges, best, value, "n").withColumn("belief", F.when(F.col("known"), 1.0).otherwise(F.col("best")))
    return scores


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text", trusted: float = TRUSTED) -> DataFrame:
    """One row per document: its id, ``base`` (spans found by form), ``base_sha256``
    (of them written as kind:start:end) and ``spans`` (these and the discovered
    ones), arrays of (start, kind, end) in code points, end exclusive.

    Null texts count as empty. Rows that repeat an id get each other's
    discoveries. An empty table gives no rows.
    """
    own = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    found = saved(own.mapInPandas(_find, _FOUND.format(id=own.schema["id"].dataType.simpleString())), "personal-data")
    near = found.select("id", F.inline("near"))
    good = score_patterns(near).where((F.col("score") >= trusted) & (F.col("seeds") >= LEAST_SEEDS))
    behind = join_counted(near.where("NOT known"), saved(good, "trusted-patterns"), ["context", "kind"], "n")
    # What could be of two kinds gets the one with the better pattern.
    discovered = (
        behind.groupBy("id", "start", "end").agg(F.max(F.struct("score", "seeds", "kind"))["kind"].alias("kind"))
        .groupBy("id").agg(F.collect_set(F.struct("start", "kind", "end")).alias("more"))
    )
    f, d = found.alias("f"), discovered.alias("d")
    spans = F.sort_array(F.concat("f.base", F.coalesce(F.col("d.more"), F.slice("f.base", 1, 0))))
    return f.join(d, F.col("f.id") == F.col("d.id"), "left").select(
        F.col("f.id").alias(id), "f.base", "f.base_sha256", spans.alias("spans")
    )


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data, and of what kind."""
    found = find_personal_data(read_table(spark, tables, "documents"))
    names = F.array(*map(F.lit, KINDS))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    written = F.transform("spans", lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return found.select("doc_id", *map(count, range(4)), "base_sha256", F.array_join(written, ",").alias("spans"))
