"""Quality filtering by weak supervision.

Simple rules vote good (1), bad (0) or abstain (-1) on every document. No rule
is trusted by itself: expectation-maximisation estimates how often each one is
right from how the rules agree over the whole corpus, and a document is kept
when its posterior probability of being good is high enough.

The corpus is reduced to counted vote patterns before the estimation (at most 3
to the number of rules), so the estimation costs the same whatever its size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.text import bind, windows, words
from meridian.sinks import saved
from meridian.sources import read_table

REPEAT_WINDOW = 8
ROUNDS = 20
KEEP_FROM = 0.5

SIGNALS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters",
]


# Starting belief on how often a rule votes (abstain, bad, good), and the weight
# it keeps in every round as a share of all documents. It pins down which of the
# two classes is the good one.
START_GOOD, START_BAD, START_WEIGHT = (0.3, 0.005, 0.695), (0.3, 0.25, 0.45), 0.05


@dataclass
class VoteModel:
    """``good``: the share of good documents. ``on_good[i]``/``on_bad[i]``: how
    often rule i abstains, votes bad and votes good on such documents."""

    good: float
    on_good: list[tuple[float, ...]]
    on_bad: list[tuple[float, ...]]


def _repeated_words(w: Column, size: int) -> Column:
    """Words covered by the windows of ``size`` words that occur twice or more."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, i: F.least(F.lit(size), F.coalesce(F.get(starts, i + 1) - p, F.lit(size))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated_starts(placed: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(placed, i)["h"] == x["h"], F.lit(False))
        twice = F.filter(placed, lambda x, i: same(x, i + 1) | same(x, i - 1))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        # The sort is only needed where some window repeats.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bind(bind(placed, repeated_starts), covered)
        )

    return bind(windows(w, size), count)


def text_signals(text: Column) -> Column:
    """Struct of the counts that the rules look at (``SIGNALS``), from one text.

    A null text counts as empty. ``word_chars``: code points in words;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word
    that equal an earlier line; ``n_repeat_words``: words in 8-word windows that
    occur twice or more.
    """
    t = F.coalesce(text, F.lit(""))
    only = lambda drop: F.length(F.regexp_replace(t, drop, ""))
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"\S"))
    by_line = bind(lines, lambda v: F.struct(F.size(v).alias("n"), F.size(F.array_distinct(v)).alias("d")))
    by_word = bind(words(t), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w, REPEAT_WINDOW).alias("r")))
    return bind(
        F.struct(by_line.alias("l"), by_word.alias("w")),
        lambda s: F.struct(
            s["w"]["n"].cast("long").alias("n_words"),
            only(r"\s+").cast("long").alias("word_chars"),
            only(r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
            (s["l"]["n"] - s["l"]["d"]).cast("long").alias("n_dup_lines"),
            s["w"]["r"].cast("long").alias("n_repeat_words"),
            s["l"]["n"].cast("long").alias("n_lines"),
            only(r"[^A-Z]+").cast("long").alias("n_capitals"),
            only(r"\P{L}+").cast("long").alias("n_letters"),
        ),
    )


def rule_votes(s: Column) -> list[Column]:
    """One vote per rule: 1 good, 0 bad, -1 abstain.

    A rule votes good only on a trait that any length of text can show, or the
    estimation would learn to tell long texts from short ones.
    """
    n, chars = F.greatest(s["n_words"], F.lit(1)), F.greatest(s["word_chars"], F.lit(1))
    lines = F.greatest(s["n_lines"], F.lit(1))

    def vote(bad: Column, good: Column | None = None) -> Column:
        return F.when(bad, 0).when(F.lit(False) if good is None else good, 1).otherwise(-1)

    symbols, capitals, letters = (s[c] / chars for c in ("n_symbols", "n_capitals", "n_letters"))
    length = chars / n
    return [
        vote(symbols > 0.03, symbols < 0.005),
        vote(capitals > 0.3, capitals < 0.1),
        vote((length < 1.5) | (length > 15), (length > 2.5) & (length < 8)),
        vote((s["n_lines"] > 3) & (s["n_dup_lines"] / lines > 0.2)),
        vote(s["n_repeat_words"] / n > 0.2),
        vote(letters < 0.85, letters > 0.95),
    ]


def posterior(votes: Column, model: VoteModel) -> Column:
    """Probability that a document is good, given its votes."""
    start, *weights = log_odds(model)
    odds = F.lit(start)
    for i, (abstain, down, up) in enumerate(weights):
        odds = odds + F.when(votes[i] == 1, up).when(votes[i] == 0, down).otherwise(abstain)
    return 1 / (1 + F.exp(-odds))


def log_odds(model: VoteModel) -> list:
    """The log odds of a good document before any vote, then for each rule what
    its abstaining, its bad and its good vote add to them."""
    rules = [tuple(math.log(g / b) for g, b in zip(*rates)) for rates in zip(model.on_good, model.on_bad)]
    return [math.log(model.good / (1 - model.good)), *rules]


def fit_votes(votes: DataFrame, n_rules: int, rounds: int = ROUNDS) -> VoteModel:
    """Estimate how the rules vote on good and on bad documents, from a column
    ``votes`` of all documents. An empty table gives the starting belief.

    Spark counts the documents of every vote pattern. There are at most 3 to the
    number of rules patterns, so the rounds run on these counts alone.
    """
    model = VoteModel(0.8, [START_GOOD] * n_rules, [START_BAD] * n_rules)
    counted = votes.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).orderBy("votes").collect()
    if not counted:
        return model
    n = np.array([row["n"] for row in counted], float)
    # voted[p, i, v]: 1 where rule i votes v - 1 in pattern p.
    voted = np.eye(3)[np.array([row["votes"] for row in counted]) + 1]
    kept = START_WEIGHT * n.sum()

    def rates(weight: np.ndarray, start: tuple[float, ...]) -> list[tuple[float, ...]]:
        shares = (np.tensordot(weight, voted, 1) + kept * np.array(start)) / (weight.sum() + kept)
        return [tuple(map(float, rule)) for rule in shares]

    for _ in range(rounds):
        start, *weights = log_odds(model)
        good = n / (1 + np.exp(-start - (voted * np.array(weights)).sum(axis=(1, 2))))
        share = float(good.sum() / n.sum())
        model = VoteModel(min(0.999, max(0.001, share)), rates(good, START_GOOD), rates(n - good, START_BAD))
    return model


def judge(signals: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Extend the struct column ``quality`` (from ``text_signals``) by the rule
    ``votes``, the posterior ``p_good``, ``base_failed`` (fewer than 20 words, or
    over 30% of the words in repeated windows) and ``kept``. The counts are
    written once and read for the estimation and for the verdict."""
    q = F.col("quality")
    votes = rule_votes(q)
    voted = saved(signals.withColumn("quality", F.struct("quality.*", F.array(*votes).alias("votes"))), "quality-signals")
    p = posterior(q["votes"], fit_votes(voted.select(q["votes"].alias("votes")), len(votes)))
    failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
    kept = ~failed & (p >= keep_from)
    return voted.withColumn(
        "quality", F.struct("quality.*", p.alias("p_good"), failed.alias("base_failed"), kept.alias("kept"))
    )


def keep_good(docs: DataFrame, text: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents worth keeping, with their own columns unchanged.

    Null and empty texts have no words and go. Repeated rows are judged alike.
    An empty table stays empty.
    """
    packed = docs.select(F.struct("*").alias("row"), text_signals(F.col(text)).alias("quality"))
    return judge(packed, keep_from).where("quality.kept").select("row.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document, one row per document."""
    # Null texts are counted as empty; the text itself isn't needed past the counts.
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    signals = docs.select("doc_id", text_signals(F.col("text")).alias("quality"))
    q = F.col("quality")
    return judge(signals).select(
        "doc_id",
        *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")],
    )
