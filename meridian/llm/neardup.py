"""Join documents that share most of their word shingles.

Documents with the same set of shingles form a class, and classes are compared.
MinHash values bring likely pairs together: classes that agree on a band of four
values meet. There, pairs compare their values a few at a time and drop out once
it is improbable that they reach the threshold, given the matches so far. The
rest are compared on all shingles.

Bands with the same members would compare the same pairs, so one of them is kept.
A band with many members is split in blocks that meet two by two, and links are
counted where they are found, so large groups of near copies are never written
out pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.components import components
from meridian.llm.grams import mix, shingles, whole_groups
from meridian.sinks import saved
from meridian.sources import read_table

SHINGLE = 5
SIMILAR = 0.8
# 24 bands of 4 values miss a pair of similarity 0.8 three times in a million.
BANDS, BAND_VALUES = 24, 4
STEP = 16
TOLERANCE = 1e-6
BLOCK = 256

_SEEDS = mix(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def min_hashes(grams: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a text's shingles."""
    low = np.full(len(_SEEDS), np.iinfo(np.uint32).max, np.uint32)
    for part in np.array_split(grams, len(grams) // 4096 + 1):
        np.minimum(low, ((part[:, None] * _SEEDS) >> np.uint64(32)).astype(np.uint32).min(axis=0), out=low)
    return low


def least_matches(n: int, similar: float, tolerance: float = TOLERANCE) -> int:
    """Fewest matches among ``n`` MinHash values with which a pair still has a
    probability of ``tolerance`` to be ``similar``, all similarities being equally
    likely before."""
    below = 0.0
    for matches in range(n + 1):
        below += math.comb(n + 1, matches) * similar**matches * (1 - similar) ** (n + 1 - matches)
        if below >= tolerance:
            return matches
    return n


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share, as a square matrix."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    owner, order = owner[shared], np.argsort(column, kind="stable")
    total = np.zeros((len(sets), len(sets)), np.float32)
    column, owner = column[order], owner[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        total += held @ held.T
    return total


def similar_pairs(values: np.ndarray, sets: list[np.ndarray], similar: float) -> np.ndarray:
    """Matrix of which two of the texts are similar: by MinHash values first, a few
    at a time, then by all shingles."""
    open_ = ~np.eye(len(sets), dtype=bool)
    a, b = np.nonzero(np.triu(open_))
    matches = np.zeros(len(a), np.int32)
    for start in range(0, values.shape[1], STEP):
        part = values[:, start : start + STEP]
        matches += (part[a] == part[b]).sum(axis=1, dtype=np.int32)
        stay = matches >= least_matches(start + part.shape[1], similar)
        a, b, matches = a[stay], b[stay], matches[stay]
        if not len(a):
            break
    found = np.zeros(open_.shape, bool)
    if len(a):
        shared, n = overlaps(sets), np.array([len(s) for s in sets])
        near = shared[a, b] >= similar * (n[a] + n[b] - shared[a, b]) - 1e-6
        found[a[near], b[near]] = found[b[near], a[near]] = True
    return found


def smallest_linked(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each text the smallest id among those that chains of links connect it with."""
    order = np.argsort(ids, kind="stable")
    near, low = near[np.ix_(order, order)], np.arange(len(ids))
    while True:
        lower = np.minimum(low, np.where(near, low, len(ids)).min(axis=1))
        lower = lower[lower]
        if (lower == low).all():
            break
        low = lower
    found = np.empty_like(ids)
    found[order] = ids[order][low]
    return found


def _signatures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for key, text in zip(frame["id"], frame["text"]):
            grams = shingles(text, SHINGLE)
            if len(grams):
                bands = mix(min_hashes(grams).reshape(BANDS, BAND_VALUES).astype(np.uint64) @ _SEEDS[:BAND_VALUES] + np.arange(BANDS, dtype=np.uint64))
                whole = [int(mix(grams).sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(mix(grams + np.uint64(1))).view(np.int64))]
                rows.append((key, *whole, bands.view(np.int64)))
        yield pd.DataFrame(rows, columns=["id", "set1", "set2", "bands"])


def _contents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        grams = [shingles(t, SHINGLE) for t in frame["text"]]
        yield frame.drop(columns="text").assign(
            grams=[g.tobytes() for g in grams], values=[min_hashes(g).tobytes() for g in grams]
        )


def _compare(similar: float):
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "place", rows=64):
            out = []
            for _, group in frame.drop_duplicates(["place", "id"]).groupby("place", sort=False):
                sets = [np.frombuffer(g, np.uint64) for g in group["grams"]]
                near = similar_pairs(np.stack([np.frombuffer(v, np.uint32) for v in group["values"]]), sets, similar)
                if not near.any():
                    continue
                # A pair counts in the first band that it shares, and between two blocks only across them.
                band, own = group["band"].iloc[0], group["own"].to_numpy()
                near &= overlaps([k[k < band] for k in group["bands"]]) == 0
                if group["other"].iloc[0] != group["first"].iloc[0]:
                    near &= own[:, None] != own
                ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
                lowest = smallest_linked(near, ids)
                for i in np.flatnonzero(near.any(axis=1)):
                    out.append((ids[i], lowest[i], int(copies[near[i]].sum())))
            yield pd.DataFrame(out, columns=["id", "near", "links"])

    return compare


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", similar: float = SIMILAR) -> DataFrame:
    """(id, class_id, n_links, n_copies), one row per document.

    ``class_id`` is the smallest id among the documents that chains of links
    connect. ``n_links`` counts the other documents whose similarity (shared over
    all shingles of five words) is at least ``similar``; ``n_copies`` counts those
    among them with exactly the same shingles.

    A text of one to four words is one shingle. Null texts and texts without a word
    are alone in their class. Ids must not be null; a repeated row is a copy.
    """
    own = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    signed = saved(own.mapInPandas(_signatures, f"id {kind}, set1 bigint, set2 bigint, bands array<bigint>"), "signatures")
    classes = saved(
        signed.groupBy("set1", "set2").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")),
        "shingle-classes",
    )

    member = classes.select("first", F.explode("bands").alias("band"))
    bands = member.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("first")).alias("members")).where("n > 1")
    bands = saved(bands.groupBy("n", "members").agg(F.min("band").alias("band")).select("band", "n"), "bands")
    meets = saved(member.join(bands, "band").groupBy("first").agg(F.collect_list(F.struct("band", "n")).alias("meets")), "meetings")

    c = classes.select("first", "copies")
    # Listed per document, so it grows with the corpus: merged, never broadcast.
    content = own.join(meets.hint("merge"), F.col("id") == F.col("first")).join(c, "first").select("id", "copies", "meets", "text")
    fields = "id {0}, copies bigint, meets array<struct<band: bigint, n: bigint>>, grams binary, values binary".format(kind)
    content = content.mapInPandas(_contents, fields)
    blocks = F.ceil(F.col("n") / BLOCK)
    block = F.pmod(F.xxhash64("id"), blocks)
    placed = (
        content.select("*", F.col("meets.band").alias("bands"), F.inline("meets")).drop("meets")
        .withColumn("own", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("first", F.least("own", "with")).withColumn("other", F.greatest("own", "with")).drop("with", "n")
        .withColumn("place", F.xxhash64("band", "first", "other"))
    )
    found = placed.repartition("place").sortWithinPartitions("place").mapInPandas(_compare(similar), f"id {kind}, near {kind}, links bigint")
    found = saved(found, "near-links")

    roots = components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = classes.select("set1", "set2", "first", "copies").join(links, F.col("first") == F.col("id"), "left").drop("id")
    grouped = grouped.join(roots, F.col("first") == F.col("node"), "left").select(
        "set1", "set2", F.coalesce("root", "first").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), "copies"
    )
    known = signed.select("id", "set1", "set2").join(grouped, ["set1", "set2"]).select("id", "class_id", "links", "copies").alias("k")
    ids = own.select("id").alias("o")
    empty = ids.join(known, F.col("o.id") == F.col("k.id"), "left_anti").select(
        F.col("o.id").alias(id), F.col("o.id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(0).cast("long").alias("n_copies")
    )
    return known.select(
        F.col("id").alias(id), "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), (F.col("copies") - 1).alias("n_copies")
    ).unionByName(empty)


def keep_one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id."""
    found = near_duplicates(docs, id, text)
    extra = saved(found.where(F.col(id) != F.col("class_id")).select(F.col(id).alias("extra")), "near-copies")
    return docs.join(extra.hint("merge"), docs[id] == extra["extra"], "left_anti")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near copies of every document, and how many it is linked to."""
    return near_duplicates(read_table(spark, tables, "documents"))
