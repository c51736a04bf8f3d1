"""Unit tests of the operators on small frames built here, odd rows included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.functions import band, classify_suffix, file_name, folder, project, rebase, scale, suffix
from meridian.operators import distributions as D
from meridian.operators import reconcile as C
from meridian.operators import relational as R
from meridian.operators import state as S
from meridian.sources import bind_schema


def test_normalize_names_spaces_only_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`2014 Population estimate` int, `City` int")
    assert R.normalize_names(df).columns == ["2014_Population_estimate", "City"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int")
    with pytest.raises(ValueError):
        R.normalize_names(clash)


def test_project_quotes_odd_names(spark):
    df = spark.createDataFrame([(1, "x")], "`2014 Population estimate` int, `State Code` string")
    assert R.project(df, ["State Code"]).collect()[0][0] == "x"


def test_drop_incomplete_drops_null_and_nan_keeps_empty_string(spark):
    df = spark.createDataFrame(
        [(1, "a", 1.0), (2, None, 1.0), (3, "c", float("nan")), (4, "", 2.0), (None, "e", 3.0)],
        "id int, s string, v double",
    )
    assert sorted(r.id for r in R.drop_incomplete(df).collect()) == [1, 4]
    assert R.drop_incomplete(df).count() == df.dropna(how="any").count()


def test_thresholds_are_strict_or_inclusive(spark):
    df = spark.createDataFrame([(25,), (30,), (31,), (None,)], "temp long")
    assert R.where_above(df, "temp", 30).count() == 1
    assert R.where_above(df, "temp", 30, inclusive=True).count() == 2
    two = spark.createDataFrame([(31, 70), (31, 71), (30, 80), (None, 90)], "temp long, humidity long")
    assert R.where_all_above(two, {"temp": 30, "humidity": 70}).count() == 1


def test_sort_nulls_first_ascending_last_descending(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "v long")
    assert [r.v for r in R.sort(df, "v").collect()] == [None, 1, 2]
    assert [r.v for r in R.sort(df, "v", descending=True).collect()] == [2, 1, None]


def test_top_k_with_fewer_rows_and_ties(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 5.0), ("c", 1.0)], "k string, v double")
    got = R.top_k(df, "v", 2, [F.col("k")]).collect()
    assert [r.k for r in got] == ["a", "b"]
    assert R.top_k(df, "v", 10).count() == 3


def test_group_means_averages_numeric_key_too(spark):
    df = spark.createDataFrame([("x", 1, 10), ("x", 3, 20)], "c string, k long, v long")
    row = R.group_means(df, ["c"]).collect()[0]
    assert row["avg(k)"] == 2.0 and row["avg(v)"] == 15.0


def test_group_distinct_counts_repeated_device_once(spark):
    df = spark.createDataFrame([("A", 1), ("A", 1), ("A", 2), ("B", None)], "c string, d long")
    got = {r.c: r.n_distinct for r in R.group_distinct(df, ["c"], "d").collect()}
    assert got == {"A": 2, "B": 0}


def test_row_counts_one_row(spark):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    got = {r.table: r.n for r in R.row_counts(raw=a, clean=a.where("x > 1")).collect()}
    assert got == {"raw": 2, "clean": 1}


def test_bind_schema_checks_names_and_casts(spark):
    want = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    ok = spark.createDataFrame([(1, "x", 9)], "a int, b string, extra int")
    assert bind_schema(ok, want).schema == want
    with pytest.raises(ValueError):
        bind_schema(spark.createDataFrame([("x",)], "b string"), want)
    with pytest.raises(ValueError):
        bind_schema(spark.createDataFrame([(1.5, "x")], "a double, b string"), want)


def test_scale_and_band(spark):
    df = spark.createDataFrame([(1234, 300.0), (0, 299.9), (None, None)], "p int, v double")
    rows = df.select(scale("p", 1000).alias("s"), band("v", 300, ">=300K", "< 300K").alias("b")).collect()
    assert rows[0].s == pytest.approx(1.234) and rows[0].b == ">=300K"
    assert rows[1].b == "< 300K" and rows[2].b is None and rows[2].s is None


def test_path_functions(spark):
    df = spark.createDataFrame(
        [("./p/notebooks/a b/x.py",), ("./p/x.SQL",), ("./p/n/draft./y",), ("./p/n/.hidden",), ("./p/a/./b.jar",)], "path string"
    )
    rows = df.select(
        project("path").alias("project"), folder("path").alias("folder"), file_name("path").alias("name"),
        suffix("path").alias("suffix"), classify_suffix("path").alias("lang"), rebase("path", "").alias("target"),
    ).collect()
    assert rows[0].asDict() == {
        "project": "p", "folder": "notebooks/a b", "name": "x.py", "suffix": "py", "lang": "PYTHON", "target": "/p/notebooks/a b/x.py"
    }
    assert rows[1].folder == "" and rows[1].suffix == "SQL" and rows[1].lang is None
    assert rows[2].suffix is None and rows[2].folder == "n/draft."
    assert rows[3].suffix == "hidden"
    assert rows[4].target == "/p/a/./b.jar" and rows[4].lang is None


def test_histogram_edges_one_row_equal_values_and_top_edge(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("b", 5.0), ("b", None), ("b", float("nan"))], "g string, v double")
    h = {(r.g, r.bin): r for r in D.histogram(df, "v", 20, ["g"]).collect()}
    assert set(h) == {("a", 0), ("a", 19), ("b", 10)}
    assert h[("a", 19)].bin_high == pytest.approx(10.0)
    same = spark.createDataFrame([("a", 3.0), ("a", 3.0)], "g string, v double")
    assert [(r.bin, r.n) for r in D.histogram(same, "v", 20, ["g"]).collect()] == [(0, 2)]
    empty = same.where("v > 100")
    assert D.histogram(empty, "v", 20, ["g"]).count() == 0


def test_box_stats_outlier_and_single_row(spark):
    rows = [("a", float(v)) for v in [1, 2, 3, 4, 100]] + [("b", 7.0)]
    got = {r.g: r for r in D.box_stats(spark.createDataFrame(rows, "g string, v double"), "v", ["g"]).collect()}
    a = got["a"]
    assert (a.q1, a.median, a.q3) == (2.0, 3.0, 4.0)
    assert a.whisker_low == 1.0 and a.whisker_high == 4.0 and a.n_outliers == 1 and a.max == 100.0
    b = got["b"]
    assert b.n == 1 and b.min == b.q1 == b.median == b.q3 == b.max == b.whisker_low == b.whisker_high == 7.0
    assert b.n_outliers == 0


def test_box_stats_null_group_is_its_own_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("x", 2.0)], "g string, v double")
    got = {r.g: r.n for r in D.box_stats(df, "v", ["g"]).collect()}
    assert got == {None: 2, "x": 1}


def test_quantiles_monotone_and_interpolated(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [4, 1, 3, 2]], "g string, v double")
    curve = sorted((r.p, r.value) for r in D.quantiles(df, "v", by=["g"]).collect())
    assert curve[0] == (0.0, 1.0) and curve[-1] == (1.0, 4.0)
    assert dict(curve)[0.5] == 2.5
    values = [v for _p, v in curve]
    assert values == sorted(values) and len(curve) == 21


def test_qq_empty_band_gives_nulls(spark):
    df = spark.createDataFrame([(100.0,), (200.0,)], "v double")
    rows = D.qq(df, "v", F.col("v") >= 300).collect()
    assert len(rows) == 21 and all(r.value_a is None for r in rows) and rows[-1].value_b == 200.0


def test_shares_sum_to_one_and_zero_total_is_null(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), (None, 4)], "g string, v long")
    got = {r.g: r.share for r in D.shares(df, ["g"], "v").collect()}
    assert math.isclose(sum(got.values()), 1.0) and got[None] == 0.5
    zero = spark.createDataFrame([("a", 0), ("b", 0)], "g string, v long")
    assert all(r.share is None for r in D.shares(zero, ["g"], "v").collect())


def test_log_grid_closed_viewport_excludes_zero(spark):
    df = spark.createDataFrame([(0, 100.0), (100000, 50.0), (10000000, 1000.0), (99999, 60.0)], "x long, y double")
    cells = {(r.x_bin, r.y_bin): r.n for r in D.log_grid(df, "x", "y", (1e5, 1e7), (50.0, 1000.0)).collect()}
    assert cells == {(0, 0): 1, (19, 19): 1}


def test_approx_distinct_ignores_repeats(spark):
    df = spark.createDataFrame([("a", i % 50) for i in range(1000)], "g string, d long")
    assert D.approx_distinct(df, ["g"], "d").collect()[0][1] == pytest.approx(50, rel=0.05)


def test_resolve_unknown_passes_through_null_stays_null(spark):
    specs = spark.createDataFrame([("j1", "c1"), ("j2", "nope"), ("j3", None), ("j4", "dup")], "name string, ref string")
    dim = spark.createDataFrame([("id1", "c1"), ("id2", "dup"), ("id3", "dup")], "cid string, cname string")
    got = {r.name: (r.n_matches, r.resolved_id) for r in C.resolve(specs, dim, "ref", "cname", "cid").collect()}
    assert got == {"j1": (1, "id1"), "j2": (0, "nope"), "j3": (0, None), "j4": (2, None)}
    assert [r.name for r in C.unmatched(specs, dim, "ref", "cname").collect()] == ["j2"]


def test_upsert_desired_null_wins_and_nothing_is_deleted(spark):
    actual = spark.createDataFrame([("id-1", "a", "OLD", 1), ("id-2", "b", "OLD", 1), ("id-3", "b", "OLD", 1), ("id-4", None, "x", 1)],
                                   "id string, name string, tier string, workers long")
    desired = spark.createDataFrame([("a", None, 3), ("b", "gold", 2), ("new", "x", 5)], "name string, tier string, workers long")
    out = C.upsert(actual, desired, "name", "id", ["tier", "workers"])
    rows = sorted((r.id or "", r.name or "", r.tier, r.workers, r.origin) for r in out.collect())
    assert rows == [
        ("", "new", "x", 5, "spec"),
        ("id-1", "a", None, 3, "spec"),
        ("id-2", "b", "gold", 2, "spec"),
        ("id-3", "b", "gold", 2, "spec"),
        ("id-4", "", "x", 1, "listing"),
    ]
    again = C.upsert(out.drop("origin"), desired, "name", "id", ["tier", "workers"])
    assert sorted((r.id or "", r.name or "", r.tier, r.workers) for r in again.collect()) == [x[:4] for x in rows]


def test_plan_changes_labels(spark):
    desired = spark.createDataFrame([("a",), ("b",), ("c",)], "name string")
    actual = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "b")], "id string, name string")
    got = {r.name: (r.action, r.existing_id) for r in C.plan_changes(desired, actual, "name", "id").collect()}
    assert got == {"a": ("update", "1"), "b": ("ambiguous", None), "c": ("create", None)}


def test_latest_per_key_late_rows_and_merge_idempotent(spark):
    rows = [(1, 100, 5), (1, 300, 7), (1, 200, 9), (2, 50, None), (2, 50, 0)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    latest = S.latest_per_key(df, "k", "t", ["v"], last="last", count="n")
    got = {r.k: (r.last, r.v, r.n) for r in latest.collect()}
    assert got == {1: (300, 7, 3), 2: (50, 0, 2)}
    once = S.merge_latest(latest, latest, "k", "last", ["v"], "n")
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in latest.collect())
    newer = spark.createDataFrame([(1, 250, 1, 4), (2, 60, 2, 1), (3, 1, 1, 1)], "k long, last long, v long, n long")
    merged = {r.k: (r.last, r.v, r.n) for r in S.merge_latest(latest, newer, "k", "last", ["v"], "n", accumulate=True).collect()}
    assert merged == {1: (300, 7, 7), 2: (60, 2, 3), 3: (1, 1, 1)}


def test_dedup_null_equals_null(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a long, b long")
    assert S.dedup(df).count() == 2


def test_merge_latest_counts_late_rows_and_keeps_the_row_at_an_equal_time(spark):
    schema = "k long, last long, v long, n long"
    stored = spark.createDataFrame([(1, 300, 7, 3), (2, 50, 0, 2)], schema)
    again = spark.createDataFrame([(1, 300, 9, 5)], schema)  # same newest time, two more late rows
    merged = S.merge_latest(stored, again, "k", "last", ["v"], "n")
    assert sorted(tuple(r) for r in merged.collect()) == [(1, 300, 7, 5), (2, 50, 0, 2)]
