"""The corpus pipeline and each of its stages, on small made-up texts with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

from .test_corpus import passage

SCHEMA = "doc_id long, text string, source string, n_chars long, taken long, extra string, leaked string, quality string, mixed_id long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents 0 to 9 are clean; 10 and 11 are near copies of 0, 12 repeats lines of 1,
    13 holds the benchmark item, 14 is made of signs, 15 and 16 have no words."""
    rng = random.Random(6)
    prose = lambda n: "\n".join(passage(rng, 15) for _ in range(n))
    texts = [prose(10) for _ in range(10)]
    item = passage(rng, 25)
    texts += [texts[0] + " more", "The " + texts[0], prose(6) + "\n" + "\n".join(texts[1].split("\n")[3:7]) + "\n" + prose(6)]
    texts += [prose(4) + "\n" + item + "\n" + prose(4), "### $$$ %%% " * 40, "", None]
    rows = [(i, t, [None, "a", "b"][i % 3], len(t or ""), 7, "x", None, "y", i) for i, t in enumerate(texts)]
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None), (3, "the")], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def kept(df) -> dict:
    return {r.doc_id: r.text for r in df.collect()}


def test_every_stage_does_its_work(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = kept(docs)
    stages = {name: stage(spark, docs, tables) for name, stage in pipeline.STAGES}
    for name, left in stages.items():
        assert sorted(left.columns) == sorted(docs.columns), name
    left = {name: kept(df) for name, df in stages.items()}
    assert set(before) - set(left["quality rules"]) == {14, 15, 16}
    assert set(before) - set(left["near duplicates"]) == {10, 11}
    assert set(before) - set(left["benchmark decontamination"]) == {13}
    assert set(left["line dedup"]) == set(before)
    assert not set(before[1].split("\n")) & set(left["line dedup"][12].split("\n"))
    assert all(left["line dedup"][i] == before[i] for i in range(10))
    assert all(left["source mix"][i] == before[i] for i in left["source mix"]) and left["source mix"]


def test_stages_follow_each_other(spark, tables):
    """Line dedup comes before near duplicates, so of the copies 10 and 11 the one
    changed line is left."""
    texts = kept(pipeline.run(spark, tables))
    assert texts and set(texts) <= set(range(13))
    lines = [line for text in texts.values() for line in text.split("\n") if line.strip()]
    assert len(lines) == len(set(lines))


def test_stages_accept_empty_tables_and_nulls(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    blank = docs.select("doc_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema if f.name != "doc_id"])
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0, name
        assert stage(spark, blank, tables).count() == (0 if name in ("quality rules", "source mix") else 17), name
