"""Find benchmark items inside training documents.

An item counts as leaked when a document holds at least 80% of its shingles (runs
of five words, lower case, without punctuation; an item of fewer words is one
shingle). Items are short and documents long, so their overall likeness says nothing. Instead each item is filed under
its smallest shingle hashes, more of them the larger the item: one more than a
leaked copy could miss. A document that holds the item is then sure to hold one
of them. The pairs found are checked on all shingles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.text import bind, plain_words, windows
from meridian.sinks import saved
from meridian.sources import read_table

SHINGLE = 5
CONTAINED = 0.8


def shingles(words: Column, sizes: Iterable[int]) -> Column:
    """The distinct hashes of all runs of so many words; ``words`` should be bound."""
    return F.array_distinct(F.concat(*[windows(words, size) for size in sizes]))


def item_shingles(words: Column, size: int) -> Column:
    """The shingles of an item: runs of ``size`` words, or all of its words if fewer."""
    found = shingles(words, [size])
    for fewer in range(1, size):
        found = F.when(F.size(words) == fewer, windows(words, fewer)).otherwise(found)
    return found


def find_contained(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
    text: str = "text", contained: float = CONTAINED, size: int = SHINGLE,
) -> DataFrame:
    """(doc_id, item_id, n_shared, n_item, containment): every document and item
    of which the document holds at least ``contained`` of the shingles.

    An item of fewer than ``size`` words is found where a document holds all of them
    in a row. Texts without a word, null texts and rows without an id are never found.
    Repeated rows give one result.
    """
    taken_apart = lambda w: F.struct(F.least(F.size(w), F.lit(size)).alias("width"), F.sort_array(item_shingles(w, size)).alias("grams"))
    sized = items.select(F.col(item_id).alias("item_id"), F.inline(F.array(bind(plain_words(F.col(text)), taken_apart))))
    sized = saved(sized.where((F.size("grams") > 0) & F.col("item_id").isNotNull()).distinct(), "benchmark-shingles")
    # Documents are cut only into runs as long as some item needs: ``size`` widths at most.
    widths = sorted(row["width"] for row in sized.select("width").distinct().collect()) or [size]
    held = bind(plain_words(F.col("text")), lambda w: shingles(w, widths))
    least = F.ceil(F.size("grams") * F.lit(contained) - 1e-9).cast("int")
    filed = saved(
        sized.select("item_id", least.alias("least"), F.explode(F.slice("grams", F.lit(1), F.size("grams") - least + 1)).alias("gram")),
        "benchmark-index",
    )
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(F.col("doc_id").isNotNull())
    looked_up = own.select("doc_id", held.alias("grams")).select(
        "doc_id", F.size("grams").alias("n"), F.explode("grams").alias("gram")
    )
    hits = looked_up.join(filed, "gram").where("n >= least")
    pairs = saved(hits.groupBy("doc_id").agg(F.collect_set("item_id").alias("items")), "contained-candidates")
    both = (
        own.join(pairs, "doc_id").select("doc_id", "items", held.alias("held"))
        .select("doc_id", "held", F.explode("items").alias("item_id"))
        .join(sized, "item_id")
        .select("doc_id", "item_id", F.size(F.array_intersect("held", "grams")).alias("n_shared"), F.size("grams").alias("n_item"))
    )
    share = F.col("n_shared") / F.col("n_item")
    return both.withColumn("containment", share).where(F.col("containment") >= contained).distinct().select(
        F.col("doc_id").alias(doc_id), F.col("item_id").alias(item_id), "n_shared", "n_item", "containment"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", least_words: int = SHINGLE
) -> DataFrame:
    """``docs`` without those that hold a benchmark item of ``least_words`` words or
    more. Shorter items are everyday phrases, which clean documents hold too."""
    items = items.where(F.size(plain_words(F.col(text))) >= least_words)
    found = saved(find_contained(docs, items, doc_id=id, text=text).select(F.col(id).alias("leaked")).distinct(), "contaminated")
    return docs.join(found, docs[id] == found["leaked"], "left_anti")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_contained(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
