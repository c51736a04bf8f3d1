"""Remove long byte strings that occur more than once in a corpus.

A byte goes if a string of 400 bytes that covers it also starts anywhere else. All
suffixes of a corpus are too many to sort, but a few are enough. An anchor is a
place whose next 32 bytes hash lower than those of its neighbours, so equal strings
have their anchors at equal places, and every string of 400 bytes has one among its
first 128. Only anchors whose next 273 bytes occur elsewhere are followed up. What
stands before and behind those is sorted, as a suffix array in either direction,
and the lengths shared by neighbours in both orders tell which strings of 400
bytes around the anchor repeat.

Documents with equal texts repeat as a whole, so one of them stands for all. So
does one anchor for those of its document with equal surroundings, as in a text
that goes round in circles.

A frequent passage still puts many anchors in one group. Such a group is split by longer
surroundings, for half of the possible strings each, until the parts are small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.grams import Prefixes, whole_groups
from meridian.llm.suffixes import deep_shallow_sort
from meridian.sinks import saved
from meridian.sources import read_table

LENGTH = 400
# An anchor is found within so many places; a power of two.
REACH = 128
SEED = 32
CORE = LENGTH - REACH + 1
SIDE = REACH - 1
# Anchors that one task compares at once.
GROUP_LIMIT = 20_000


def _sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``REACH`` consecutive values."""
    width = 1
    while width < REACH:
        values = pick(values[:-width], values[width:])
        width *= 2
    return values


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of a text, and a hash of the core behind each."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    prefixes = Prefixes(data)
    last = len(data) - CORE + 1
    seeds = prefixes.hashes(slice(0, last), slice(SEED, last + SEED))
    lowest = _sliding(seeds, np.minimum)
    edge = np.zeros(REACH - 1, np.uint64)
    # The lowest place of some window: its hash is the largest of its windows' minima.
    found = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), np.maximum) == seeds)
    return found, prefixes.hashes(found, found + CORE).view(np.int64)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for part in np.array_split(np.arange(len(frame)), len(frame) // 1024 + 1):
            found = [anchors(_bytes(t)) for t in frame["text"].iloc[part]]
            yield pd.DataFrame({
                "id": np.repeat(frame["id"].to_numpy()[part], [len(f[0]) for f in found]),
                "at": np.concatenate([f[0] for f in found] or [[]]).astype(np.int32),
                "core": np.concatenate([f[1] for f in found] or [[]]).astype(np.int64),
            })


_AROUND = "id {0}, ats array<int>, core binary, before binary, behind binary"


def _surroundings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What stands around the anchors: a strong hash of the core, the bytes before it
    in reverse, and the bytes behind it; with all anchors of the text that agree in it."""
    for frame in frames:
        rows = []
        for key, text, ats in zip(frame["id"], frame["text"], frame["ats"]):
            data, alike = _bytes(text), {}
            for at in np.sort(ats).tolist():
                core = hashlib.blake2b(data[at : at + CORE], digest_size=16).digest()
                around = core, data[max(0, at - SIDE) : at][::-1], data[at + CORE : at + CORE + SIDE]
                alike.setdefault(around, []).append(at)
            rows += [(key, places, *around) for around, places in alike.items()]
        yield pd.DataFrame(rows, columns=["id", "ats", "core", "before", "behind"])


def _lengths_shared(strings: pd.Series, groups: np.ndarray) -> np.ndarray:
    """(rows, REACH): a number per string and length, equal for strings of a group
    that begin with the same bytes."""
    padded = np.frombuffer(b"".join(s.ljust(REACH, b"\0") for s in strings), np.uint8).reshape(-1, REACH)
    order, shared = deep_shallow_sort(padded, groups)
    ranks = np.empty((len(order), REACH), np.int32)
    ranks[order] = np.cumsum(shared[:, None] < np.arange(REACH), axis=0, dtype=np.int32)
    return ranks


def _repeated(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans of repeated bytes around the anchors. With ``k`` bytes before the anchor,
    a string repeats if another of its group agrees in those and in ``SIDE - k`` behind."""
    for frame in whole_groups(frames, "place"):
        groups = pd.factorize(frame["place"])[0]
        before, behind = _lengths_shared(frame["before"], groups), _lengths_shared(frame["behind"], groups)
        n_before, n_behind = frame["before"].str.len().to_numpy(), frame["behind"].str.len().to_numpy()
        low, high = frame["low"].to_numpy(), frame["high"].to_numpy()
        least, most = np.full(len(frame), REACH), np.full(len(frame), -1)
        places = np.minimum(frame["ats"].str.len().to_numpy(), 2)
        for k in range(REACH):
            rows = np.flatnonzero((low <= k) & (k <= high) & (n_before >= k) & (n_behind >= SIDE - k))
            both = before[rows, k].astype(np.int64) << 32 | behind[rows, SIDE - k]
            same = np.unique(both, return_inverse=True)[1]
            rows = rows[np.bincount(same, places[rows])[same] > 1]
            least[rows], most[rows] = np.minimum(least[rows], k), k
        spans = []
        for i in np.flatnonzero(most >= 0):
            ats = np.asarray(frame["ats"].iat[i])
            starts, ends = ats - most[i], ats - least[i] + LENGTH
            new = np.concatenate([[True], starts[1:] > ends[:-1]])
            spans += [(frame["id"].iat[i], s, e) for s, e in zip(starts[new], ends[np.append(new[1:], True)])]
        yield pd.DataFrame(spans, columns=["id", "start", "end"])


def _split_large(places: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Split groups of more than ``limit`` anchors; returns the groups to compare and
    the spans that are known to repeat. A row stands for the strings with
    ``low`` to ``high`` bytes before the anchor; the upper half of them share at least
    the middle number of bytes before it, the lower half the rest behind."""
    done, known = [], []
    while True:
        sizes = saved(places.groupBy("place").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit), "large-groups")
        if sizes.isEmpty():
            break
        done.append(places.join(sizes, "place", "left_anti"))
        large = places.join(sizes.select("place"), "place")
        # With one string left to a row, the whole group is equal in it.
        start = F.col("at") - F.col("low")
        single = large.where("low = high").select("id", "low", F.explode("ats").alias("at"))
        known.append(single.select("id", start.alias("start"), (start + LENGTH).alias("end")))
        middle = F.floor((F.col("low") + F.col("high") + 1) / 2).cast("int")
        wide = large.where("low < high").withColumn("middle", middle)
        upper = wide.where(F.length("before") >= F.col("middle")).withColumn("low", F.col("middle")).withColumn(
            "place", F.xxhash64("place", F.lit(1), F.expr("substring(before, 1, middle)")))
        rest = F.lit(SIDE + 1) - F.col("middle")
        lower = wide.where(F.length("behind") >= rest).withColumn("high", F.col("middle") - 1).withColumn(
            "place", F.xxhash64("place", F.lit(2), F.expr(f"substring(behind, 1, {SIDE + 1} - middle)")))
        halves = saved(upper.unionByName(lower).drop("middle"), "split-groups")
        # One row can stand for several places of its text.
        twice = halves.groupBy("place").agg(F.sum(F.size("ats")).alias("n")).where("n > 1")
        places = saved(halves.join(twice.select("place"), "place", "left_semi"), "split-groups")
    spans = places.where("false").select("id", F.col("low").alias("start"), F.col("low").alias("end"))
    for part in known:
        spans = spans.unionByName(part)
    for part in done:
        places = places.unionByName(part)
    return places, spans


_CUT = "id {0}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept string"


def _cut(with_text: bool):
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, text, spans in zip(frame["id"], frame["text"], frame["spans"]):
                data, kept, end, removed, runs = _bytes(text), [], 0, 0, 0
                for span in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
                    if span[0] > end or not runs:
                        kept.append(data[end : span[0]])
                        runs, removed, end = runs + 1, removed + span[1] - span[0], span[1]
                    elif span[1] > end:
                        removed, end = removed + span[1] - end, span[1]
                left = b"".join([*kept, data[end:]])
                rows.append((key, len(data), removed, runs, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore") if with_text else None))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return cut


def drop_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", with_text: bool = True, limit: int = GROUP_LIMIT) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256, kept), one row per document:
    the size of the text in UTF-8, what was removed of it and in how many runs, and
    what is left (``kept``, null unless ``with_text``; a character of which only a
    part was removed is dropped from it, but not from the hash).

    Null texts count as empty. A repeated row is a copy, so it loses all its text of
    400 bytes or more, as does the first. Ids must not be null.
    """
    own = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    size = F.octet_length("text")
    digests = saved(own.where(size >= LENGTH).select("id", F.sha2("text", 256).alias("digest"), size.alias("size")), "text-digests")
    classes = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copied = saved(digests.join(classes, "digest").select("id", "first", "size"), "equal-texts")

    marked = own.mapInPandas(_anchors, f"id {kind}, at int, core bigint")
    marked = saved(marked.join(copied.where("id <> first").select("id"), "id", "left_anti"), "anchors")
    twice = marked.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
    suspects = saved(marked.join(twice, "core", "left_semi").groupBy("id").agg(F.collect_list("at").alias("ats")), "suspects")
    around = own.join(suspects, "id").mapInPandas(_surroundings, _AROUND.format(kind))
    places = saved(
        around.select("id", "ats", "before", "behind", F.xxhash64("core").alias("place"), F.lit(0).alias("low"), F.lit(SIDE).alias("high")),
        "anchor-surroundings",
    )
    groups, known = _split_large(places, limit)
    compared = groups.repartition("place").sortWithinPartitions("place").mapInPandas(_repeated, f"id {kind}, start int, end int")
    whole = copied.select("id", F.lit(0).alias("start"), F.col("size").alias("end"))
    spans = compared.unionByName(known).unionByName(whole)
    spans = saved(spans.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")
    cut = own.join(spans, "id", "left").mapInPandas(_cut(with_text), _CUT.format(kind))
    return cut.withColumnRenamed("id", id)


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a hash of what is left."""
    return drop_repeats(read_table(spark, tables, "documents"), with_text=False).drop("kept")
