"""Linear regression of one label on one feature, as MLlib's
``LinearRegression`` defines it, plus scoring and model comparison.

``line_stats`` reads the data once and yields the sufficient statistics
(n, means, population variance and covariance, label deviation), and every
penalty's line follows from them in closed form. With the estimator's
defaults (intercept, standardization of feature and label, pure L2) the
one-feature solution is::

    slope     = s / (1 + L / stddev_pop(y))     s = covar_pop(x, y) / var_pop(x)
    intercept = mean(y) - slope * mean(x)

so a sweep over any number of penalties costs one pass, where refitting the
estimator costs one pass per penalty. ``fit_linear`` runs MLlib itself for
several features or to cross-check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions import element
from meridian.sinks import saved


@dataclass(frozen=True)
class LineFit:
    """A fitted line ``intercept + slope * x`` for one penalty."""

    reg_param: float
    intercept: float | None
    slope: float | None
    n: int

    def predict(self, x: Column) -> Column:
        return F.lit(self.intercept) + F.lit(self.slope) * x.cast("double")


def line_stats(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row of sufficient statistics of y on x, from one partial aggregate."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xd).alias("mean_x"),
        F.avg(yd).alias("mean_y"),
        F.regr_slope(yd, xd).alias("ols_slope"),
        F.stddev_pop(yd).alias("sd_y"),
    )


def penalized_slope(ols_slope: Column, sd_y: Column, reg: Column) -> Column:
    """The slope after an L2 penalty on the standardized problem; a constant
    label gives slope 0."""
    return (
        F.when(reg == 0, ols_slope)
        .when(sd_y == 0, F.lit(0.0))
        .otherwise(ols_slope / (F.lit(1.0) + reg / sd_y))
    )


def fit_lines_df(df: DataFrame, x: str, y: str, regs: Sequence[float]) -> DataFrame:
    """(reg_param, intercept, slope, n) per penalty, lazily, from one pass."""
    stats = line_stats(df, x, y)
    reg = F.col("reg_param")
    slope = penalized_slope(F.col("ols_slope"), F.col("sd_y"), reg)
    return stats.select("*", F.explode(F.array(*[F.lit(float(r)) for r in regs])).alias("reg_param")).select(
        "reg_param",
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        slope.alias("slope"),
        "n",
    )


def fit_lines(df: DataFrame, x: str, y: str, regs: Sequence[float]) -> list[LineFit]:
    """Fit one line per penalty; only the coefficients reach the driver.
    Raises on empty input."""
    rows = fit_lines_df(df, x, y, regs).collect()
    if not rows or rows[0]["n"] == 0:
        raise ValueError("cannot fit a line to zero rows")
    return [LineFit(r["reg_param"], r["intercept"], r["slope"], int(r["n"])) for r in rows]


def predict(fit: LineFit, df: DataFrame, x: str, name: str = "prediction") -> DataFrame:
    """Append the model's prediction to every row."""
    return df.withColumn(name, fit.predict(F.col(x)))


def rmse(fits: Sequence[LineFit], df: DataFrame, x: str, y: str) -> DataFrame:
    """In-sample root mean squared error per model (divisor n), all models
    scored in one pass: (reg_param, rmse)."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    errs = df.agg(*[F.sqrt(F.avg(F.pow(yd - f.predict(xd), 2))).alias(f"_e{i}") for i, f in enumerate(fits)])
    pairs = F.array(*[F.struct(F.lit(f.reg_param).alias("reg_param"), F.col(f"_e{i}").alias("rmse")) for i, f in enumerate(fits)])
    return errs.select(F.inline(pairs))


def residuals(fit: LineFit, df: DataFrame, x: str, y: str) -> DataFrame:
    """Fitted value and residual (label minus fitted) per row."""
    fitted = fit.predict(F.col(x))
    return df.select(fitted.alias("fitted"), (F.col(y).cast("double") - fitted).alias("residual"))


def compare(fits: Sequence[LineFit], df: DataFrame, x: str, names: Sequence[str]) -> DataFrame:
    """Every row with each model's prediction beside it, all computed on the
    same row (no join, no collect)."""
    return df.select("*", *[f.predict(F.col(x)).alias(n) for f, n in zip(fits, names)])


def fit_with_category(df: DataFrame, features: Sequence[str], label: str, category: str) -> DataFrame:
    """Least squares of ``label`` on several features and a category: one row per value
    of ``category`` with its ``intercept`` and the vector ``coefficients``, which all
    values share.

    Within a category value the intercept absorbs the means, so the coefficients follow
    from the variances and covariances within the values, added up. That is one pass
    over the data, and no column per value of the category. Only the sums of each two
    features reach the driver. Features that the others determine share their effect.
    A null category is a value of its own.
    """
    x, y = [F.col(f).cast("double") for f in features], F.col(label).cast("double")
    k = range(len(x))
    groups = saved(df.groupBy(category).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(y).alias("_label"),
        F.array(*[F.avg(c) for c in x]).alias("_means"),
        F.array(*[F.covar_pop(x[i], x[j]) for i in k for j in k]).alias("_xx"),
        F.array(*[F.covar_pop(c, y) for c in x]).alias("_xy"),
    ), "category-sums")
    total = lambda c, size: [F.sum(F.col("_n") * F.get(c, F.lit(i))) for i in range(size)]
    sums = [float(v or 0) for v in groups.agg(*total("_xx", len(x) ** 2), *total("_xy", len(x))).first()]
    xx, xy = np.array(sums[: len(x) ** 2]).reshape(len(x), len(x)), np.array(sums[len(x) ** 2 :])
    unit = np.sqrt(np.where(np.diag(xx) > 0, np.diag(xx), 1.0))
    slopes = np.linalg.lstsq(xx / np.outer(unit, unit), xy / unit, rcond=1e-10)[0] / unit
    explained = sum((F.lit(float(s)) * F.get("_means", F.lit(i)) for i, s in enumerate(slopes)), F.lit(0.0))
    return groups.select(
        category,
        (F.col("_label") - explained).alias("intercept"),
        array_to_vector(F.array(*[F.lit(float(s)) for s in slopes])).alias("coefficients"),
    )


def predict_with_category(model: DataFrame, df: DataFrame, features: Sequence[str], category: str, name: str = "prediction") -> DataFrame:
    """Append the prediction of a model from ``fit_with_category`` to every row."""
    slopes = [element("coefficients", i).alias(f"_slope{i}") for i in range(len(features))]
    model = model.select(F.col(category).alias("_value"), F.col("intercept").alias("_intercept"), *slopes)
    fitted = sum((F.col(f"_slope{i}") * F.col(f).cast("double") for i, f in enumerate(features)), F.col("_intercept"))
    return df.join(model, F.col(category).eqNullSafe(F.col("_value"))).select(*df.columns, fitted.alias(name))


def held_out_fits(df: DataFrame, x: str, y: str, group: str, regs: Sequence[float]) -> DataFrame:
    """For each group and penalty, the line fitted to all other groups and its error on
    the group: (group, reg_param, n_train, n_test, intercept, slope, rmse).

    The data are read once, for sums per group. Sums over the other groups are those of
    the groups before and after it, so a group's labels never touch its own line. Errors
    follow from the group's own sums. Intercept, slope and error are null when the other
    groups hold fewer than two different values of ``x``.
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    sums = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(xd).alias("mx"), F.avg(yd).alias("my"),
        F.var_pop(xd).alias("vx"), F.var_pop(yd).alias("vy"), F.covar_pop(xd, yd).alias("cxy"),
        F.min(xd).alias("low_x"), F.max(xd).alias("high_x"), F.min(yd).alias("low_y"), F.max(yd).alias("high_y"),
    )
    # One row per group meets in one task, never the data.
    every, in_order = Window.partitionBy(), Window.orderBy(F.col(group).asc_nulls_first())
    before, after = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(1, Window.unboundedFollowing)
    others = lambda value: F.coalesce(F.sum(value).over(before), F.lit(0)) + F.coalesce(F.sum(value).over(after), F.lit(0))
    n, mx, my = F.col("n_test"), F.col("_dx"), F.col("my")
    # Distances from one middle of x keep the sums of squares small.
    sums = sums.withColumn("_middle", F.avg("mx").over(every)).withColumn("_dx", F.col("mx") - F.col("_middle"))
    sums = sums.select(
        "*", others(n).alias("n_train"), others(n * mx).alias("_x"), others(n * my).alias("_y"),
        others(n * (F.col("vx") + mx * mx)).alias("_xx"), others(n * (F.col("vy") + my * my)).alias("_yy"),
        others(n * (F.col("cxy") + mx * my)).alias("_xy"),
        *[(F.least(F.min(f"low_{v}").over(before), F.min(f"low_{v}").over(after))
           < F.greatest(F.max(f"high_{v}").over(before), F.max(f"high_{v}").over(after))).alias(f"_{v}_varies") for v in "xy"],
    )
    train, reg = F.nullif("n_train", F.lit(0)), F.col("reg_param")
    spread = lambda both, a, b: F.col(both) - F.col(a) * F.col(b) / train
    sd_y = F.when(F.col("_y_varies"), F.sqrt(F.greatest(spread("_yy", "_y", "_y"), F.lit(0.0)) / train)).otherwise(0.0)
    ols = F.when(F.col("_y_varies"), F.try_divide(spread("_xy", "_x", "_y"), spread("_xx", "_x", "_x"))).otherwise(0.0)
    fits = sums.select("*", F.explode(F.array(*[F.lit(float(r)) for r in regs])).alias("reg_param"))
    slope = F.when(F.col("_x_varies"), penalized_slope(ols, sd_y, reg))
    fits = fits.withColumn("slope", slope).withColumn("intercept", F.col("_y") / train - F.col("slope") * (F.col("_x") / train + F.col("_middle")))
    b, off = F.col("slope"), F.col("my") - F.col("intercept") - F.col("slope") * F.col("mx")
    error = F.greatest(F.col("vy") - 2 * b * F.col("cxy") + b * b * F.col("vx"), F.lit(0.0)) + off * off
    return fits.select(group, "reg_param", "n_train", "n_test", "intercept", "slope", F.when(b.isNotNull(), F.sqrt(error)).alias("rmse"))


def curves(
    fits: Sequence[LineFit], df: DataFrame, x: str, y: str, x_range: tuple[float, float], names: Sequence[str], bins: int = 20
) -> DataFrame:
    """Each model's line over a log-x scatter, reduced to one point per
    non-empty log bin of x: n, mean_x, mean_label and mean predictions."""
    from meridian.operators.distributions import log_bin

    inside = df.where(F.col(x).between(x_range[0], x_range[1]))
    return inside.groupBy(log_bin(F.col(x), *x_range, bins).alias("x_bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(x).cast("double")).alias("mean_x"),
        F.avg(F.col(y).cast("double")).alias("mean_label"),
        *[F.avg(f.predict(F.col(x))).alias(n) for f, n in zip(fits, names)],
    )


def assemble(df: DataFrame, features: Sequence[str], output: str = "features") -> DataFrame:
    """Pack numeric columns into an ML vector column (raises on null input)."""
    return VectorAssembler(inputCols=list(features), outputCol=output).transform(df)


def prepare(df: DataFrame, stages: Sequence) -> tuple[PipelineModel, DataFrame]:
    """Fit an ordered list of stages and apply the fitted pipeline."""
    model = Pipeline(stages=list(stages)).fit(df)
    return model, model.transform(df)


def fit_linear(df: DataFrame, features: Sequence[str], label: str, reg: float = 0.0) -> LinearRegressionModel:
    """MLlib least squares with intercept and an L2 penalty ``reg`` (0 for
    ordinary least squares), estimator defaults otherwise."""
    data = assemble(df, features).select("features", F.col(label).cast("double").alias("label"))
    return LinearRegression(regParam=reg, elasticNetParam=0.0, solver="normal").fit(data)


def sweep(df: DataFrame, features: Sequence[str], label: str, regs: Sequence[float]) -> list[tuple[float, float, list[float]]]:
    """Refit MLlib's estimator once per penalty with one call; returns
    (reg_param, intercept, coefficients) per penalty."""
    data = assemble(df, features).select("features", F.col(label).cast("double").alias("label"))
    est = LinearRegression(elasticNetParam=0.0, solver="normal")
    maps = [{est.regParam: float(r)} for r in regs]
    models = est.fit(data, maps)
    return [(float(r), m.intercept, list(m.coefficients)) for r, m in zip(regs, models)]
