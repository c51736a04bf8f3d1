"""Components of documents that share most of their word shingles, found through
signatures that differ in few places.

A signature holds 64 MinHash values of 16 bits. Two documents with 80% of their
shingles in common differ in 28 or more of them 14 times in a million. Signatures
are cut in 14 parts, so two that differ in at most 27 values differ in at most one
value of some part. Leaving out each value of a part in turn gives the keys under
which every such pair meets, without exception.

Only the components are wanted, so groups of near copies are not compared pair by
pair. Each document is compared with the hub that it meets most often. Buckets that
then hold a single component are done; in the others, documents outside the largest
component meet all members. Signatures screen these pairs, whole sets of shingles
confirm them, and each pair counts only under the first key that it shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.components import components
from meridian.llm.grams import Prefixes, mix, whole_groups
from meridian.llm.neardup import overlaps, smallest_linked
from meridian.llm.spread import join_counted
from meridian.sinks import saved
from meridian.sources import read_table

SHINGLE = 4
SIMILAR = 0.8
VALUES, PARTS = 64, 14
DISTANCE = 2 * PARTS - 1
BLOCK = 256
# Pairs of signatures that are compared at once.
PAIRS = 4096
# Documents that share fewer keys with their hub are left to the second comparison.
HUB_KEYS = 8

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_WORD = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
_SEEDS = mix(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_PART = np.repeat(np.arange(PARTS), [len(p) for p in np.array_split(np.arange(VALUES), PARTS)])
_STARTS = np.searchsorted(_PART, np.arange(PARTS))


def shingle_set(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, A-Z in lower case. A
    shorter text is one run; a text without a word has none."""
    prefixes = Prefixes(f" {text or ''} ".encode("utf-8", "replace").translate(_LOWER))
    edges = np.flatnonzero(np.diff(_IS_WORD[prefixes.bytes])) + 1
    words = prefixes.hashes(edges[::2], edges[1::2])
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        runs = mix(runs * np.uint64(3) + words[i : len(runs) + i])
    runs.sort()  # np.unique builds a hash table first, which takes several times as long
    is_new = np.ones(len(runs), bool)
    is_new[1:] = runs[1:] != runs[:-1]
    return runs[is_new]


def signature(grams: np.ndarray) -> np.ndarray:
    low = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(grams), 1024):
        np.minimum(low, (_SEEDS[:, None] * grams[start : start + 1024]).min(axis=1), out=low)
    return (low >> np.uint64(32)).astype(np.uint16)


def keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature and value, the key of the value's part without that value."""
    terms = (signatures.astype(np.uint64) + np.uint64(1)) * _SEEDS
    return mix(np.add.reduceat(terms, _STARTS, axis=1)[:, _PART] - terms + np.arange(VALUES, dtype=np.uint64))


def first_shared(differs: np.ndarray) -> np.ndarray:
    """The first value whose key two signatures share, given where they differ; each
    row must have a part with at most one difference."""
    errors = np.add.reduceat(differs, _STARTS, axis=1, dtype=np.int32)[:, _PART]
    return (errors - differs == 0).argmax(axis=1)


def meeting_pairs(place: np.ndarray, guest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of every guest and host of the same place, about ``PAIRS`` at a time.
    Rows are sorted by place."""
    guests, hosts = np.flatnonzero(guest), np.flatnonzero(~guest)
    first, last = (np.searchsorted(place[hosts], place[guests], side) for side in ("left", "right"))
    start = 0
    pairs = np.cumsum(last - first)
    while start < len(guests):
        done = pairs[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(pairs, done + PAIRS, "right")))
        n = (last - first)[start:end]
        nth = np.arange(n.sum()) - np.repeat(pairs[start:end] - n - done, n)
        yield np.repeat(guests[start:end], n), hosts[np.repeat(first[start:end], n) + nth]
        start = end


def _sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for key, text in zip(frame["id"], frame["text"]):
            grams = shingle_set(text)
            whole = [int(mix(grams).sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(mix(grams + np.uint64(1))).view(np.int64))]
            rows.append((key, len(grams), *whole, signature(grams).tobytes()))
        yield pd.DataFrame(rows, columns=["id", "n", "set1", "set2", "signature"])


def _with_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            found = keys(np.frombuffer(b"".join(frame["signature"]), np.uint16).reshape(-1, VALUES))
            yield frame.assign(keys=list(found.view(np.int64)))


def _near_hub(similar: float):
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, hub, grams = None, None, None
        for frame in frames:  # sorted by place, the hub first
            out = []
            for at, is_member, id, text in zip(frame["place"], frame["is_member"], frame["id"], frame["text"]):
                own = shingle_set(text)
                if not is_member:
                    place, hub, grams = at, id, own
                elif at == place:
                    shared = len(np.intersect1d(own, grams, assume_unique=True))
                    if shared >= similar * (len(own) + len(grams) - shared) - 1e-6:
                        out.append((id, hub))
            yield pd.DataFrame(out, columns=["a", "b"])

    return compare


def _screen(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in whole_groups(frames, "place"):
        signs = np.frombuffer(b"".join(frame["signature"]), np.uint16).reshape(-1, VALUES)
        roots, slots, kept = frame["root"].to_numpy(), frame["slot"].to_numpy(), np.zeros(len(frame), bool)
        # Most places hold a few rows, so pairs of many places are compared at once.
        for a, b in meeting_pairs(frame["place"].to_numpy(), frame["guest"].to_numpy(bool)):
            apart = roots[a] != roots[b]
            a, b = a[apart], b[apart]
            differs = signs[a] != signs[b]
            close = differs.sum(axis=1) <= DISTANCE
            a, b, differs = a[close], b[close], differs[close]
            if len(a):
                first = first_shared(differs) == slots[a]
                kept[a[first]] = kept[b[first]] = True
        yield frame.loc[kept, ["place", "id", "root"]]


def _confirm(similar: float):
    def confirm(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "place", rows=64):
            out = []
            for _, group in frame.drop_duplicates(["place", "id"]).groupby("place", sort=False):
                sets = [shingle_set(t) for t in group["text"]]
                n, shared, ids = np.array([len(s) for s in sets]), overlaps(sets), group["id"].to_numpy()
                near = shared >= similar * (n[:, None] + n - shared) - 1e-6
                out += [(a, b) for a, b in zip(ids, smallest_linked(near, ids)) if a != b]
            yield pd.DataFrame(out, columns=["a", "b"])

    return confirm


def _hub_links(own: DataFrame, met: DataFrame, kind: str, similar: float) -> DataFrame:
    """Links between documents and the hubs that they meet most often."""
    hubs = met.groupBy("key").agg(F.first("n").alias("n"), F.max(F.struct("degree", "id"))["id"].alias("hub"))
    pairs = join_counted(met.select("key", "id"), saved(hubs, "hubs"), "key", "n")
    shared = pairs.where("hub <> id").groupBy("id", "hub").agg(F.count(F.lit(1)).alias("keys")).where(F.col("keys") >= HUB_KEYS)
    member = saved(shared.groupBy("id").agg(F.max(F.struct("keys", "hub"))["hub"].alias("hub")), "hub-members")

    crowds = saved(member.groupBy("hub").agg(F.count(F.lit(1)).alias("members")), "hub-sizes")
    blocks = F.ceil(F.col("members") / BLOCK)
    member = join_counted(member, crowds, "hub", "members").select(
        "id", F.xxhash64("hub", F.pmod(F.xxhash64("id"), blocks)).alias("place"), F.lit(True).alias("is_member")
    )
    hub = crowds.select("hub", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block")).select(
        F.col("hub").alias("id"), F.xxhash64("hub", "block").alias("place"), F.lit(False).alias("is_member")
    )
    # Grows with the corpus: merged, never broadcast.
    placed = own.join(saved(member.unionByName(hub), "hub-places").hint("merge"), "id")
    return placed.repartition("place").sortWithinPartitions("place", "is_member").select("place", "is_member", "id", "text").mapInPandas(
        _near_hub(similar), f"a {kind}, b {kind}"
    )


def _other_links(own: DataFrame, classes: DataFrame, met: DataFrame, roots: DataFrame, kind: str, similar: float) -> DataFrame:
    """Links between members of one bucket that are not yet in one component."""
    rooted = met.join(roots.hint("merge"), met["id"] == roots["node"], "left").select("key", "slot", "id", F.coalesce("root", "id").alias("root"))
    rooted = saved(rooted, "rooted")
    sizes = rooted.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
    buckets = sizes.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("top")).where("n > top.n")
    buckets = saved(buckets.select("key", "n", F.col("top.root").alias("top"), (F.col("n") - F.col("top.n")).alias("n_guests")), "open-buckets")

    member = join_counted(rooted, buckets, "key", "n")
    hosts, guests = F.ceil(F.col("n") / BLOCK), F.ceil(F.col("n_guests") / BLOCK)
    block = lambda of: F.pmod(F.xxhash64("id"), of)
    every = lambda of: F.explode(F.sequence(F.lit(0).cast("long"), of - 1))
    placed = member.select("*", F.lit(False).alias("guest"), block(hosts).alias("host_block"), every(guests).alias("guest_block")).unionByName(
        member.where("root <> top").select("*", F.lit(True).alias("guest"), every(hosts).alias("host_block"), block(guests).alias("guest_block"))
    ).select("id", "root", "slot", "guest", F.xxhash64("key", "host_block", "guest_block").alias("place"))
    signed = placed.join(classes.select(F.col("first").alias("id"), "signature").hint("merge"), "id")
    screened = signed.repartition("place").sortWithinPartitions("place").mapInPandas(_screen, f"place bigint, id {kind}, root {kind}")
    close = own.join(saved(screened, "close").hint("merge"), "id")
    return close.repartition("place").sortWithinPartitions("place").select("place", "id", "text").mapInPandas(
        _confirm(similar), f"a {kind}, b {kind}"
    )


def similar_components(docs: DataFrame, id: str = "doc_id", text: str = "text", similar: float = SIMILAR) -> DataFrame:
    """(id, n_shingles, component_id, kept), one row per row of ``docs``.

    Documents are linked when at least ``similar`` of all shingles of four words of
    the two are in both. ``component_id`` is the smallest id that chains of links
    reach, and ``kept`` marks the document that has it.

    A text of one to three words is one shingle. Null texts and texts without a word
    have none and are linked with nothing. Rows that share an id count as one document
    for links. A row without an id is linked with nothing, has no component and is kept.
    """
    kind = docs.schema[id].dataType.simpleString()
    fields = f"id {kind}, n bigint, set1 bigint, set2 bigint, signature binary"
    own = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    signed = saved(own.mapInPandas(_sign, fields), "signatures")
    grouped = signed.where("n > 0").groupBy("set1", "set2").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature")
    )
    fields = f"set1 bigint, set2 bigint, first {kind}, copies bigint, signature binary, keys array<bigint>"
    classes = saved(grouped.mapInPandas(_with_keys, fields), "shingle-classes")

    member = classes.select(F.col("first").alias("id"), F.posexplode("keys").alias("slot", "key"))
    buckets = saved(member.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    met = join_counted(member, buckets, "key", "n").groupBy("id").agg(F.collect_list(F.struct("slot", "key", "n")).alias("met"), F.sum("n").alias("degree"))
    met = saved(met, "meetings").select("id", "degree", F.inline("met"))

    links = saved(_hub_links(own, met, kind, similar), "hub-links")
    others = saved(_other_links(own, classes, met, components(links), kind, similar), "other-links")
    roots = components(links.unionByName(others))

    named = classes.join(roots.hint("merge"), F.col("first") == F.col("node"), "left").select(
        F.struct("set1", "set2").alias("set"), "copies", F.coalesce("root", "first").alias("component_id")
    )
    with_words = join_counted(
        signed.where("n > 0").select("id", "n", F.struct("set1", "set2").alias("set")), saved(named, "named-classes"), "set", "copies"
    ).select("id", "n", "component_id")
    nameless = docs.where(F.col(id).isNull()).select(F.lit(0).cast(kind).alias("id"), F.col(text).alias("text"))
    nameless = nameless.mapInPandas(_sign, signed.schema).select(F.lit(None).cast(kind).alias("id"), "n", F.lit(None).cast(kind).alias("component_id"))
    return (
        with_words.unionByName(signed.where("n = 0").select("id", "n", F.col("id").alias("component_id"))).unionByName(nameless)
        .select(F.col("id").alias(id), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """The component of similar documents that every document belongs to."""
    return similar_components(read_table(spark, tables, "documents"))
