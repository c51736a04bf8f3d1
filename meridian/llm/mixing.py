"""Mix sources of documents to target weights.

Every source gets a word target. Its documents are then all taken at the same
rate, target over source size, which leaves a fraction of a copy per document.
Pivotal rounding settles the fractions: two open documents trade words, at
random but without changing their sum, until one of them is taken whole or not
at all. The one still open goes on to meet the next. This runs in small groups,
whose last open documents meet again in fewer groups, until one is left per
source; of that one, just the words still due are taken.

Chance comes from hashes of the ids, so reruns give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.text import bind, words
from meridian.operators.ranking import running_total
from meridian.sinks import saved
from meridian.sources import read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
GROUP = 64


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code point order, null last, take the weights in turn and split
    ``share`` times all words by them. A target stops at ``most`` times its
    source's size; what is over is split again among the others.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = running_total(per_source, [F.col("source").asc_nulls_last()], F.lit(1), "place")
    turn = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")
    weighted = saved(placed.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)), "sources")
    cap = F.col("source_size") * F.lit(float(most))
    per_weight, n_full = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(per_weight)
        now = weighted.agg(
            F.sum("source_size").alias("size"), F.count(F.when(full, 1)).alias("n_full"),
            F.sum(F.when(full, cap).otherwise(0.0)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if now["n_full"] == n_full or not now["weight"]:
            break
        n_full, per_weight = now["n_full"], (share * now["size"] - now["given"]) / now["weight"]
    target = F.least(cap, F.col("weight") * F.lit(per_weight)) if now["weight"] else cap
    return weighted.select("source", "source_size", target.alias("target"))


def _meet(a: Column, b: Column) -> Column:
    """Let two open documents trade words; struct of the one still ``open`` and
    the one ``settled``, whose ``part`` is now 0 or 1."""
    has_a, has_b = a["part"] * a["size"], b["part"] * b["size"]
    room_a, room_b = a["size"] - has_a, b["size"] - has_b
    a_gains, b_gains = F.least(room_a, has_b), F.least(room_b, has_a)
    chance = F.pmod(F.xxhash64(a["id"], b["id"], F.lit(7)), F.lit(1_000_003)) / 1_000_003

    def to(unit: Column, part: Column) -> Column:
        return F.struct(unit["id"].alias("id"), unit["size"].alias("size"), unit["whole"].alias("whole"), part.alias("part"))

    def result(still_open: Column, settled: Column) -> Column:
        return F.struct(still_open.alias("open"), settled.alias("settled"))

    one, none = F.lit(1.0), F.lit(0.0)
    # Each gains in proportion to what the other could, which keeps the expected part of both.
    return (
        F.when(
            chance * (a_gains + b_gains) < b_gains,
            F.when(room_a <= has_b, result(to(b, (has_b - room_a) / b["size"]), to(a, one)))
            .otherwise(result(to(a, (has_a + has_b) / a["size"]), to(b, none))),
        )
        .when(has_a <= room_b, result(to(b, (has_b + has_a) / b["size"]), to(a, none)))
        .otherwise(result(to(a, (has_a - room_b) / a["size"]), to(b, one)))
    )


def _meet_all(units: Column) -> Column:
    start = F.struct(F.get(units, 0).alias("open"), F.slice(units, 1, 0).alias("settled"))

    def step(state: Column, unit: Column) -> Column:
        return bind(
            _meet(state["open"], unit),
            lambda m: F.struct(m["open"].alias("open"), F.concat(state["settled"], F.array(m["settled"])).alias("settled")),
        )

    return F.aggregate(F.slice(units, 2, F.size(units)), start, step)


def _round_parts(units: DataFrame) -> DataFrame:
    """Rows of (source, id, size, whole, part) with every part settled to 0 or 1,
    but for one row per source."""
    groups, done = max(1, -(-units.count() // GROUP)), []
    while True:
        unit = F.struct("id", "size", "whole", "part")
        key = F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group")
        met = saved(
            units.groupBy("source", key).agg(F.sort_array(F.collect_list(unit)).alias("units"))
            .select("source", bind(F.col("units"), _meet_all).alias("met")),
            "mix-round",
        )
        done.append(met.select("source", F.inline("met.settled")))
        units = met.select("source", "met.open.*")
        if groups == 1:
            break
        groups = -(-groups // GROUP)
    for part in done:
        units = units.unionByName(part)
    return units


def mix_sources(
    docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text",
    weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES,
) -> DataFrame:
    """One row per document: its id, ``source``, ``size`` in words, its source's
    ``source_size`` and ``target``, and ``taken``, the words that the mix takes of
    it, repeats counted.

    A null source is a source of its own. Null and empty texts have size 0 and
    nothing is taken of them. Repeated rows are taken one by one; ids should be
    unique for an even spread of work. An empty table gives no rows.
    """
    sized = saved(
        docs.select(F.col(id).alias("id"), F.col(source).alias("source"), F.size(words(F.col(text))).cast("long").alias("size")),
        "document-sizes",
    )
    targets = saved(source_targets(sized, weights, share, most), "mix-targets")
    s, t = sized.alias("s"), targets.alias("t")
    rate = F.coalesce(F.try_divide(F.col("t.target"), F.col("t.source_size").cast("double")), F.lit(0.0))
    rated = s.join(t, F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.source", "s.id", "s.size", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part")
    )
    loose = (F.col("part") > 0) & (F.col("size") > 0)
    mixed = _round_parts(rated.where(loose)).unionByName(rated.where(~loose)).alias("m")
    taken = F.col("m.whole") * F.col("m.size") + F.round(F.col("m.part") * F.col("m.size")).cast("long")
    return mixed.join(t, F.col("m.source").eqNullSafe(F.col("t.source"))).select(
        F.col("m.id").alias(id), F.col("m.source").alias(source), "m.size", "t.source_size", "t.target", taken.alias("taken")
    )


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How much the training mix takes of every document."""
    mix = mix_sources(read_table(spark, tables, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")
