"""Prepare a text corpus for training: judge, deduplicate, decontaminate and mix.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables folder) and
returns the documents it leaves; ``run`` writes every step's result and reads it
again for the next, so a lost executor costs one step at most. All steps accept an
empty table, nulls in every column but ``doc_id``, and further columns of any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.contamination import drop_contaminated
from meridian.llm.lines import drop_repeated_chunks
from meridian.llm.mixing import mix_sources
from meridian.llm.neardup import keep_one_of_each
from meridian.llm.quality import keep_good
from meridian.sinks import saved
from meridian.sources import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject, null texts and texts without a
    word among them. Repeated rows are judged alike."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of several lines that an earlier document has. No document goes,
    and null and empty texts stay as they are. A document of which most lines were
    cut keeps the rest."""
    return drop_repeated_chunks(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id,
    with all rows of that id. Null texts and texts without a word are no copies."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item of five words or more. Null texts
    hold none."""
    return drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents of the mix, with ``taken``: how many words to take of each,
    repeats counted. Those of which nothing is taken go, and so do null texts and
    texts without a word. A column ``taken`` that the documents have is replaced."""
    mix = mix_sources(docs).where("taken > 0").select("doc_id", "taken").hint("merge").alias("m")
    return docs.drop("taken").alias("d").join(mix, F.col("d.doc_id") == F.col("m.doc_id")).select("d.*", "m.taken")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
