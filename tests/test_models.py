"""Models with a category and models that leave a group out, against normal equations
on small made-up tables; and the CSV reader on text that needs quotes."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.operators import regression as M
from meridian.plans import pricing
from meridian.sources import read_csv

ROWS = [
    ("a", 1.0, 5.0, 10.0), ("a", 2.0, 3.0, 14.0), ("a", 4.0, 4.0, 11.0), ("b", 10.0, 1.0, 50.0), ("b", 12.0, 2.0, 40.0),
    (None, 3.0, 9.0, 7.0), (None, 5.0, 7.0, 1.0), ("c", 6.0, 6.0, 100.0), ("b", 12.0, 2.0, 40.0),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "g string, x double, z double, y double")


def test_category_model_equals_least_squares_with_indicators(rows):
    groups = ["a", "b", "c", None]
    design = np.array([[x, z, *(g == h for h in groups)] for g, x, z, _ in ROWS], float)
    y = np.array([r[3] for r in ROWS])
    expected = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    model = M.fit_with_category(rows, ["x", "z"], "y", "g")
    found = M.predict_with_category(model, rows, ["x", "z"], "g").orderBy("y", "x").collect()
    assert np.allclose([r.prediction for r in found], expected[np.lexsort(([r[1] for r in ROWS], y))])
    assert all(abs(r.error) < 1e-9 for r in M.predict_with_category(model, rows, ["x", "z"], "g").groupBy("g").agg(F.sum(F.col("y") - F.col("prediction")).alias("error")).collect())


def test_feature_without_spread_inside_the_groups_changes_nothing(spark):
    rows = spark.createDataFrame([("a", 1, 2.0), ("a", 1, 4.0), ("b", 2, 9.0)], "g string, x int, y double")
    found = M.predict_with_category(M.fit_with_category(rows, ["x"], "y", "g"), rows, ["x"], "g").collect()
    assert sorted((r.g, r.prediction) for r in found) == [("a", 3.0), ("a", 3.0), ("b", 9.0)]


def test_held_out_fits_equal_fits_without_the_group(rows):
    known = rows.where("g IS NOT NULL")
    found = {(r.g, r.reg_param): r for r in M.held_out_fits(known, "x", "y", "g", [0.0, 100.0]).collect()}
    for g in "abc":
        train = known.where(F.col("g") != g)
        for fit in M.fit_lines(train, "x", "y", [0.0, 100.0]):
            r = found[g, fit.reg_param]
            own = [(x, y) for h, x, _, y in ROWS if h == g]
            error = np.sqrt(np.mean([(y - fit.intercept - fit.slope * x) ** 2 for x, y in own]))
            assert (r.n_train, r.n_test) == (fit.n, len(own))
            assert np.allclose([r.intercept, r.slope, r.rmse], [fit.intercept, fit.slope, error])


def test_held_out_fits_without_two_values_to_train_on(spark):
    rows = spark.createDataFrame([("a", 5, 1.0), ("a", 7, 2.0), ("b", 9, 3.0), ("b", 9, 4.0)], "g string, x int, y double")
    found = {r.g: r for r in M.held_out_fits(rows, "x", "y", "g", [0.0]).collect()}
    assert (found["a"].intercept, found["a"].slope, found["a"].rmse) == (None, None, None)
    assert abs(found["b"].slope - 0.5) < 1e-12
    only = M.held_out_fits(rows.where("g = 'a'"), "x", "y", "g", [0.0]).first()
    assert (only.n_train, only.n_test, only.slope) == (0, 2, None)


def test_own_labels_never_change_the_own_line(spark, rows):
    known = rows.where("g IS NOT NULL")
    other = known.withColumn("y", F.when(F.col("g") == "b", F.col("y") * 1e6 + 1).otherwise(F.col("y")))
    line = lambda df: M.held_out_fits(df, "x", "y", "g", [0.0, 100.0]).where("g = 'b'").select("intercept", "slope").collect()
    assert line(known) == line(other)


TEXTS = ["", " ", " lead", "trail ", 'say "so"', '"', "a,b", "two\nlines", "cr\rlf\r\n", "back\\slash", '\\"', "é字", "null", None, "end\\"]


def test_csv_text_comes_back_unchanged(spark, scratch):
    path = os.path.join(scratch, "texts")
    schema = "`row no` int, `the text` string, last string"
    spark.createDataFrame([(i, t, t) for i, t in enumerate(TEXTS)], schema).write.options(
        header=True, escape='"', emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
    found = read_csv(spark, path, "last string, `row no` long", line_break="\n").collect()
    assert {r["row no"]: r["last"] for r in found} == dict(enumerate(TEXTS))
    with pytest.raises(ValueError, match="other"):
        read_csv(spark, path, "other string")


def test_city_file_without_clean_rows_fails_clearly(spark, scratch):
    path = os.path.join(scratch, "cities.csv")
    with open(path, "w") as file:
        file.write("2014 rank,City,State,State Code,2014 Population estimate,2015 median sales price\n1,Anytown,Ohio,OH,,12.5\n2,Elsewhere,Ohio,OH,many,3\n")
    with pytest.raises(ValueError, match="no clean city rows"):
        pricing.run_city_file_model(spark, path, os.path.join(scratch, "out"))
