"""Draw documents that look like a target collection.

A document's features are its runs of one to three words, hashed into buckets. A bucket
gains weight when the target holds it more often than the documents do, and a document
weighs the sum over its features. Noise drawn from the document's id turns the weights
into scores whose highest ones are a sample without replacement.

Scores are ranked by a radix sort: counting sorts by one digit of the key after the
other, from the last to the first. Each pass counts the digits of every block of rows,
adds up the counts in order of digit and block, and so knows each row's next place.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.sinks import saved
from meridian.sources import read_table

BUCKETS = 10_000
RUN = 3  # words in the longest feature
LEAST_WORDS = 20
PERCENT = 5
SEED = 42

DIGIT_BITS = 12
BLOCK_BITS = 20  # rows that one task sorts at once

# A-Z in lower case; digits, letters and all bytes of non-ASCII characters stay.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def _shift_tables() -> np.ndarray:
    """Tables that advance a CRC-32 by 2**k zero bytes: one per k and byte of the CRC."""
    start = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    image = start[bits & 0xFF] ^ (bits >> np.uint32(8))  # one zero byte
    tables = []
    for _ in range(32):
        table = np.zeros((4, 256), np.uint32)
        for bit in range(32):
            table[bit // 8] ^= np.where(np.arange(256) >> bit % 8 & 1, image[bit], 0).astype(np.uint32)
        tables.append(table)
        image = _advance(table, image)  # twice as many
    return np.stack(tables)


def _advance(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0, crc & 0xFF] ^ table[1, crc >> 8 & 0xFF] ^ table[2, crc >> 16 & 0xFF] ^ table[3, crc >> 24]


_SHIFTS = _shift_tables()


def join_crcs(left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of joined strings from those of both parts and the right parts' sizes."""
    left = left.copy()
    for bit in range(int(sizes.max(initial=0)).bit_length()):
        at = np.flatnonzero(sizes >> bit & 1)
        left[at] = _advance(_SHIFTS[bit], left[at])
    return left ^ right


def features(text: str | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to three of them."""
    words = (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()
    runs = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    spaced = join_crcs(np.full(len(words), zlib.crc32(b" "), np.uint32), runs, sizes)
    found = [runs]
    for n in range(1, min(RUN, len(words))):
        runs = join_crcs(runs[:-1], spaced[n:], sizes[n:] + 1)
        found.append(runs)
    return len(words), np.concatenate(found) % np.uint32(buckets)


def _count(buckets: int):
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for frame in frames:
            for text in frame["text"]:
                total += np.bincount(features(text, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    return count


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket; one number per bucket."""
    counts = texts.mapInPandas(_count(buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(buckets, np.int64)
    for row in counts:
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target,
    rounded down."""
    size, t_all, s_all = len(target), int(target.sum()), int(source.sum())
    return np.array([
        math.floor(1000 * math.log((float(t) + 1) * (s_all + size) / ((float(s) + 1) * (t_all + size)))) for t, s in zip(target.tolist(), source.tolist())
    ], np.int64)


def noise(id: str, seed: int = SEED) -> int:
    """A draw from the standard Gumbel distribution, in thousandths, fixed by the id."""
    share = (int(hashlib.sha256(f"{seed}:{id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
    return math.floor(-1000 * math.log(-math.log(share)))


def _score(gains: np.ndarray, seed: int):
    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for id, text in zip(frame["id"], frame["text"]):
                n_words, found = features(text, len(gains))
                weight = int(gains[found].sum())
                rows.append((id, n_words, len(found), weight, weight + noise(id or "null", seed)))
            yield pd.DataFrame(rows, columns=["id", "n_words", "n_features", "weight", "score"])

    return score


def radix_places(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """Add ``place``, 0 for the first row in the order of ``keys``, taken as unsigned
    64-bit numbers, the first key first. Rows equal in all keys keep some order.

    Each pass is a stable counting sort by 12 bits of a key. A task sorts at most one
    block of a million rows; only the digit counts of all blocks are added up across
    them. Digits that are the same in all rows are skipped.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    rows = rows.select("*", *[k.alias(n) for k, n in zip(keys, names)]).withColumn("place", F.monotonically_increasing_id())
    rows = saved(rows.withColumn("_block", F.shiftright("place", BLOCK_BITS)), "unsorted")
    used = rows.agg(*[F.bit_or(n).bitwiseXOR(F.bit_and(n)).alias(n) for n in names]).first()
    for name in reversed(names):
        for low in range(0, 64, DIGIT_BITS):
            if not ((used[name] or 0) % (1 << 64) >> low) % (1 << DIGIT_BITS):
                continue
            rows = rows.withColumn("_digit", F.shiftrightunsigned(name, low).bitwiseAND((1 << DIGIT_BITS) - 1))
            counts = saved(rows.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("n")), "digit-counts")
            # One row per value of a digit.
            totals = counts.groupBy("_digit").agg(F.sum("n").alias("n"))
            before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
            digits = totals.select("_digit", before(Window.orderBy("_digit")).alias("_from"))
            offsets = counts.withColumn("_earlier", before(Window.partitionBy("_digit").orderBy("_block")))
            offsets = offsets.join(F.broadcast(digits), "_digit").select("_digit", "_block", (F.col("_from") + F.col("_earlier")).alias("_start"))
            within = F.row_number().over(Window.partitionBy("_block", "_digit").orderBy("place")) - 1
            rows = rows.withColumn("place", within).join(offsets, ["_block", "_digit"])
            rows = rows.withColumn("place", F.col("place") + F.col("_start")).drop("_digit", "_start")
            rows = saved(rows.withColumn("_block", F.shiftright("place", BLOCK_BITS)), "sorted-by-digit")
    return rows.drop("_block", *names)


def resample(
    docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", target_text: str = "text", percent: int = PERCENT, seed: int = SEED
) -> DataFrame:
    """(id, n_features, weight, score, rank), one row per row of ``docs``.

    ``rank`` is 1, 2, 3... for the ``percent`` of the documents of 20 words or more that
    have the highest scores, and null for all others. Of equal scores the smaller id
    comes first. Ids are whole numbers.

    Null texts, empty ones and those without a word have no features and weight zero.
    Repeated rows are ranked one after the other. A null id draws its own noise and
    comes last among equal scores.
    """
    gains = bucket_gains(bucket_counts(target.select(F.col(target_text).alias("text"))), bucket_counts(docs.select(F.col(text).alias("text"))))
    kind = docs.schema[id].dataType.simpleString()
    own = docs.select(F.col(id).cast("string").alias("id"), F.col(text).alias("text"))
    scored = own.mapInPandas(_score(gains, seed), "id string, n_words long, n_features long, weight long, score long")
    scored = saved(scored.withColumn("id", F.col("id").cast(kind)), "scores")

    long_enough = F.col("n_words") >= LEAST_WORDS
    n, top = scored.where(long_enough).agg(F.count(F.lit(1)), F.max("score")).first()
    by_id = F.coalesce(F.col("id").cast("long"), F.lit((1 << 63) - 1)).bitwiseXOR(F.lit(-(1 << 63)))
    placed = radix_places(scored.where(long_enough), [F.lit(top or 0) - F.col("score"), by_id])
    columns = [F.col("id").alias(id), "n_features", "weight", "score"]
    drawn = placed.select(*columns, F.when(F.col("place") < percent * n // 100, F.col("place") + 1).alias("rank"))
    return drawn.unionByName(scored.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark texts, best first."""
    return resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
