"""Regression: the one-pass closed form equals MLlib's estimator, and the
fits have the properties least squares and the L2 penalty imply."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from meridian.functions import element
from meridian.operators import regression as M
from meridian.plans import pricing


def test_closed_form_matches_mllib(spark, sf01):
    rows = pricing.training_rows(spark, sf01)
    fits = {f.reg_param: f for f in M.fit_lines(rows, "population", "label", [0.0, 7.5, 100.0])}
    for reg, fit in fits.items():
        model = M.fit_linear(rows, ["population"], "label", reg)
        assert model.intercept == pytest.approx(fit.intercept, rel=1e-9)
        assert model.coefficients[0] == pytest.approx(fit.slope, rel=1e-9)
    swept = {r: (i, c[0]) for r, i, c in M.sweep(rows, ["population"], "label", [0.0, 100.0])}
    assert swept[100.0][1] == pytest.approx(fits[100.0].slope, rel=1e-9)


def test_fit_properties(spark, sf01):
    rows = pricing.training_rows(spark, sf01)
    ols, ridge = M.fit_lines(rows, "population", "label", [0.0, 100.0])
    resid = M.residuals(ols, rows, "population", "label").agg(F.sum("residual")).first()[0]
    assert abs(resid) < 1e-6 * ols.n
    assert abs(ridge.slope) < abs(ols.slope) and (ridge.slope > 0) == (ols.slope > 0)
    errors = {r.reg_param: r.rmse for r in M.rmse([ols, ridge], rows, "population", "label").collect()}
    assert errors[0.0] <= errors[100.0]


def test_perfect_line_shuffled_rows_and_constant_label(spark):
    pts = [(float(x), 2.0 + 3.0 * x) for x in range(1, 50)]
    random.Random(7).shuffle(pts)
    df = spark.createDataFrame(pts, "x double, y double")
    (fit,) = M.fit_lines(df, "x", "y", [0.0])
    assert fit.slope == pytest.approx(3.0) and fit.intercept == pytest.approx(2.0)
    flat = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    ols, ridge = M.fit_lines(flat, "x", "y", [0.0, 100.0])
    assert ols.slope == 0.0 and ridge.slope == 0.0 and ridge.intercept == 5.0
    with pytest.raises(ValueError):
        M.fit_lines(flat.where("x > 10"), "x", "y", [0.0])


def test_pipeline_and_vector_slot(spark):
    df = spark.createDataFrame([(1, 2.0), (3, 4.0)], "population int, label double")
    model, out = M.prepare(df, [VectorAssembler(inputCols=["population"], outputCol="features")])
    assert [r.v for r in out.select(element("features", 0).alias("v")).collect()] == [1.0, 3.0]
    assert len(model.stages) == 1


def test_curves_and_comparison_share_rows(spark, sf01):
    rows = pricing.training_rows(spark, sf01)
    fits = M.fit_lines(rows, "population", "label", [0.0, 100.0])
    both = M.compare(fits, rows, "population", ["a", "b"])
    assert both.count() == rows.count()
    curve = M.curves(fits, rows, "population", "label", (1e5, 1e7), ["a", "b"]).collect()
    kept = rows.where(F.col("population").between(1e5, 1e7)).count()
    assert sum(r.n for r in curve) == kept
