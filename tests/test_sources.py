"""Readers: CSV, JSON lines, multi-line JSON documents and file trees,
checked by exact round trips of rows the tests write."""

from __future__ import annotations

import json
import os

from pyspark.sql import types as T

from meridian.operators import relational as R
from meridian.sources import cached, read_csv, read_documents, read_files, read_json, sql


def test_csv_round_trip_with_spaced_header(spark, scratch):
    path = os.path.join(scratch, "cities.csv")
    with open(path, "w") as out:
        out.write("City,State Code,2014 Population estimate,2015 median sales price\n")
        out.write("Alpha,WA,123456,310.5\nBeta,wa,,99.0\n")
    df = read_csv(spark, path)
    assert df.columns == ["City", "State Code", "2014 Population estimate", "2015 median sales price"]
    renamed = R.normalize_names(df)
    assert renamed.columns[2] == "2014_Population_estimate"
    rows = R.drop_incomplete(renamed).collect()
    assert [tuple(r) for r in rows] == [("Alpha", "WA", 123456, 310.5)]


def test_json_lines_with_schema(spark, scratch):
    path = os.path.join(scratch, "r.json")
    with open(path, "w") as out:
        out.write(json.dumps({"device_id": 1, "temp": 31}) + "\n" + json.dumps({"device_id": 2}) + "\n")
    df = read_json(spark, path, "device_id long, temp long")
    assert sorted(tuple(r) for r in df.collect()) == [(1, 31), (2, None)]


def test_documents_need_multiline_and_a_schema(spark, scratch):
    root = os.path.join(scratch, "specs", "p", "clusters")
    os.makedirs(root)
    doc = {"cluster_name": "small", "spark_conf": {"spark.a.b": "1"}, "custom_tags": {}, "num_workers": 2}
    with open(os.path.join(root, "small.json"), "w") as out:
        json.dump(doc, out, indent=4)
    schema = T.StructType([
        T.StructField("cluster_name", T.StringType()),
        T.StructField("spark_conf", T.MapType(T.StringType(), T.StringType())),
        T.StructField("custom_tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("num_workers", T.LongType()),
    ])
    row = read_documents(spark, os.path.join(scratch, "specs"), schema).collect()[0]
    assert row.cluster_name == "small" and row.spark_conf == {"spark.a.b": "1"} and row.custom_tags == {}


def test_file_tree_listing_skips_hidden_and_empty(spark, scratch):
    root = os.path.join(scratch, "tree")
    os.makedirs(os.path.join(root, "p", "notebooks", "a b"))
    files = {"p/notebooks/a b/x.py": "print(1)", "p/notebooks/_h.py": "x", "p/notebooks/empty.sql": "", "p/y.jar": "bin"}
    for rel, text in files.items():
        with open(os.path.join(root, rel), "w") as out:
            out.write(text)
    got = {os.path.relpath(r.path.replace("file:", ""), root): r.content for r in read_files(spark, root).collect()}
    assert got == {"p/notebooks/a b/x.py": "print(1)", "p/y.jar": "bin"}


def test_cached_view_and_sql(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    with cached(df) as frame:
        assert sql(spark, "SELECT * FROM t WHERE x > 1", t=frame).count() == 1
        assert frame.is_cached
    assert not df.is_cached
