"""Remove passages of several lines that repeat across a corpus.

Every two consecutive lines with a word, with the blank ones between them, form a
pair, which is looked up in the whole corpus. A passage that an earlier text has
shows as a run of pairs that occur earlier; it begins and ends where the run does,
and goes as a whole. A single line that repeats between others stays, and so does a
run of few words, such as closing braces: that is how texts are written, not a passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.text import bind, words
from meridian.sinks import saved
from meridian.sources import read_table


LEAST_WORDS = 10


def line_pairs(lines: Column) -> Column:
    """Array of (at, end): the numbers of every two consecutive lines with a word.
    ``lines`` should be bound (see ``bind``)."""
    worded = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(lines, i).rlike(r"\S"))
    return bind(
        worded,
        lambda w: F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), lambda at, k: F.struct(at.alias("at"), F.get(w, k + 1).alias("end"))
        ),
    )


def without_passages(lines: Column, repeated: Column, least: int) -> Column:
    """``lines`` without the runs among the line numbers ``repeated`` that hold at least
    ``least`` words. ``repeated`` is sorted."""
    edges = lambda step: F.filter(repeated, lambda i, k: ~F.get(repeated, k + step).eqNullSafe(i + step))
    runs = F.arrays_zip(edges(-1).alias("start"), edges(1).alias("end"))
    n_words = lambda run: F.size(words(F.array_join(F.slice(lines, run["start"] + 1, run["end"] - run["start"] + 1), "\n")))
    gone = F.flatten(F.transform(F.filter(runs, lambda run: n_words(run) >= least), lambda run: F.sequence(run["start"], run["end"])))
    return F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i))


def drop_repeated_chunks(docs: DataFrame, id: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the repeated passages of ``least`` words or more cut out of ``text``.

    A line repeats if it and a neighbour, blank lines aside, stand together in a text
    with a smaller id or earlier in the same text. Lines that repeat one after the
    other are a passage. So the first copy of every line stays. Texts are compared whole, not by hash. Null texts stay null; a text that
    was all repeats becomes empty; rows without an id stay as they are. Rows that
    share an id and a text count as one. Other columns pass through.
    """
    split = lambda text: F.split(F.coalesce(text, F.lit("")), "\n")
    joined = lambda lines, pair: F.array_join(F.slice(lines, pair["at"] + 1, pair["end"] - pair["at"] + 1), "\n")
    own = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text")).where(F.col("id").isNotNull())
    # Hashes alone tell which pairs can repeat; only their texts are moved. What is
    # listed per document grows with the corpus, so it's merged and never broadcast.
    hashed = own.select("id", "version", F.inline(bind(split(F.col("text")), lambda lines: F.transform(
        line_pairs(lines), lambda p: F.struct(p["at"].alias("at"), p["end"].alias("end"), F.xxhash64(joined(lines, p)).alias("hash"))
    ))))
    hashed = saved(hashed, "line-pairs")
    twice = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    suspects = hashed.join(twice, "hash", "left_semi").groupBy("id", "version").agg(F.collect_set(F.struct("at", "end")).alias("pairs"))
    found = saved(
        own.join(saved(suspects, "suspects").hint("merge"), ["id", "version"])
        .select("id", "version", F.inline(bind(split(F.col("text")), lambda lines: F.transform(
            F.col("pairs"), lambda p: F.struct(p["at"].alias("at"), p["end"].alias("end"), joined(lines, p).alias("text"))
        )))),
        "repeated-pairs",
    )
    place = F.struct("id", "version", "at")
    first = found.groupBy("text").agg(F.min(place).alias("first"))
    gone = (
        found.join(first, "text").where(place != F.col("first"))
        .groupBy(F.col("id").alias("gone_id"), F.col("version").alias("gone_version"))
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.sequence("at", "end"))))).alias("gone"))
    )
    gone = saved(gone, "dropped-lines")
    packed = docs.select(F.struct("*").alias("row"), F.col(id).alias("id"), F.xxhash64(text).alias("version"))
    stays = bind(split(F.col("row")[text]), lambda lines: F.array_join(without_passages(lines, F.col("gone"), least), "\n"))
    left = F.when(F.col("gone").isNull(), F.col("row")[text]).otherwise(stays)
    same = (F.col("id") == F.col("gone_id")) & (F.col("version") == F.col("gone_version"))
    return packed.join(gone.hint("merge"), same, "left").select(
        *[(left.alias(c) if c == text else F.col("row")[c].alias(c)) for c in docs.columns]
    )


def deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return drop_repeated_chunks(read_table(spark, tables, "documents"))
