"""Housing regression: price (thousands of dollars) on population over the
clean cities, unpenalized and with an L2 penalty of 100, scored in-sample.

Both models come from one pass of sufficient statistics (see
``meridian.operators.regression``); scoring is a second pass that computes
every model's prediction on the same row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import distributions as D
from meridian.operators import regression as M
from meridian.operators import relational as R
from meridian.plans.housing import CLEAN_CITIES_CTE, clean_cities, count_cities, normalized_city_columns
from meridian.session import run_dir
from meridian.sources import read_csv

PENALTIES = (0.0, 100.0)
RIDGE_PENALTY = 100.0
POPULATION_VIEW = (1e5, 1e7)  # the scatter's closed viewport, people
PRICE_VIEW = (50.0, 1000.0)  # thousands of dollars
GRID_BINS = 20


def training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """(population, label) of every clean city; cleaning precedes projection."""
    return clean_cities(spark, tables).select("population", F.col("price").alias("label"))


def population_features(spark: SparkSession, tables: str) -> DataFrame:
    """Training table with a one-slot feature array (population as double)."""
    return training_rows(spark, tables).select(
        "population", "label", F.array(F.col("population").cast("double")).alias("features")
    )


POPULATION_FEATURES_SQL = f"""
WITH {CLEAN_CITIES_CTE}
SELECT population, price AS label, [population::DOUBLE] AS features FROM clean"""


def loglog_density(spark: SparkSession, tables: str) -> DataFrame:
    """Counts per cell of a 20x20 log-log grid over the chart's viewport."""
    rows = training_rows(spark, tables)
    return D.log_grid(rows, "population", "label", POPULATION_VIEW, PRICE_VIEW, GRID_BINS)


LOGLOG_DENSITY_SQL = f"""
WITH {CLEAN_CITIES_CTE}
SELECT least(floor((log10(population) - log10(100000)) / (log10(10000000) - log10(100000)) * 20), 19)::INTEGER AS x_bin,
       least(floor((log10(price) - log10(50)) / (log10(1000) - log10(50)) * 20), 19)::INTEGER AS y_bin,
       count(*)::BIGINT AS n
FROM clean
WHERE population BETWEEN 100000 AND 10000000 AND price BETWEEN 50 AND 1000
GROUP BY ALL"""


def _fits_sql(penalties: str) -> str:
    return f"""
WITH {CLEAN_CITIES_CTE},
st AS (SELECT count(*)::BIGINT AS n, avg(population::DOUBLE) AS mx, avg(price) AS my,
              regr_slope(price, population::DOUBLE) AS s, stddev_pop(price) AS sy FROM clean),
fit AS (
  SELECT L AS reg_param, n, mx, my,
         CASE WHEN L = 0 THEN s WHEN sy = 0 THEN 0.0 ELSE s / (1 + L / sy) END AS slope
  FROM st, (SELECT unnest({penalties}::DOUBLE[]) AS L))"""


FITS_SQL = _fits_sql("[0.0, 100.0]")


def price_ols_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares line of price on population with intercept."""
    return M.fit_lines_df(training_rows(spark, tables), "population", "label", [0.0]).select("intercept", "slope", "n")


PRICE_OLS_FIT_SQL = FITS_SQL + """
SELECT my - slope * mx AS intercept, slope, n FROM fit WHERE reg_param = 0"""


def price_ridge_fit(spark: SparkSession, tables: str) -> DataFrame:
    """The line with an L2 penalty of 100 on the standardized problem."""
    return M.fit_lines_df(training_rows(spark, tables), "population", "label", [RIDGE_PENALTY])


PRICE_RIDGE_FIT_SQL = FITS_SQL + """
SELECT reg_param, my - slope * mx AS intercept, slope, n FROM fit WHERE reg_param = 100"""


def ridge_penalty_sweep(spark: SparkSession, tables: str, penalties=PENALTIES) -> DataFrame:
    """Intercept and slope per penalty, all from one pass over the data."""
    return M.fit_lines_df(training_rows(spark, tables), "population", "label", penalties).select(
        "reg_param", "intercept", "slope"
    )


RIDGE_PENALTY_SWEEP_SQL = FITS_SQL + """
SELECT reg_param, my - slope * mx AS intercept, slope FROM fit"""


def fitted_models(spark: SparkSession, tables: str) -> tuple[DataFrame, list[M.LineFit]]:
    rows = training_rows(spark, tables)
    return rows, M.fit_lines(rows, "population", "label", PENALTIES)


def price_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Every clean city scored by the unpenalized model."""
    rows, (ols, _ridge) = fitted_models(spark, tables)
    return M.predict(ols, rows, "population")


PRICE_PREDICTIONS_SQL = FITS_SQL + """
SELECT population, price AS label, (my - slope * mx) + slope * population AS prediction
FROM clean, fit WHERE reg_param = 0"""


def model_rmse(spark: SparkSession, tables: str) -> DataFrame:
    """In-sample RMSE of both models, scored together in one pass."""
    rows, fits = fitted_models(spark, tables)
    return M.rmse(fits, rows, "population", "label")


MODEL_RMSE_SQL = FITS_SQL + """
SELECT reg_param, sqrt(avg(power(price - ((my - slope * mx) + slope * population), 2))) AS rmse
FROM clean, fit GROUP BY reg_param"""


def residuals_vs_fitted(spark: SparkSession, tables: str) -> DataFrame:
    """Fitted value and residual of the unpenalized model per clean city."""
    rows, (ols, _ridge) = fitted_models(spark, tables)
    return M.residuals(ols, rows, "population", "label")


RESIDUALS_VS_FITTED_SQL = FITS_SQL + """
SELECT (my - slope * mx) + slope * population AS fitted,
       price - ((my - slope * mx) + slope * population) AS residual
FROM clean, fit WHERE reg_param = 0"""


def model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Population, price and both predictions side by side on each row."""
    rows, fits = fitted_models(spark, tables)
    return M.compare(fits, rows, "population", ["prediction_a", "prediction_b"])


MODEL_COMPARISON_SQL = FITS_SQL + """,
a AS (SELECT my - slope * mx AS ia, slope AS sa FROM fit WHERE reg_param = 0),
b AS (SELECT my - slope * mx AS ib, slope AS sb FROM fit WHERE reg_param = 100)
SELECT population, price AS label, ia + sa * population AS prediction_a, ib + sb * population AS prediction_b
FROM clean, a, b"""


def fitted_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Both models' mean predictions per log bin of population."""
    rows, fits = fitted_models(spark, tables)
    return M.curves(fits, rows, "population", "label", POPULATION_VIEW, ["mean_prediction_a", "mean_prediction_b"], GRID_BINS)


FITTED_CURVES_SQL = FITS_SQL + """,
a AS (SELECT my - slope * mx AS ia, slope AS sa FROM fit WHERE reg_param = 0),
b AS (SELECT my - slope * mx AS ib, slope AS sb FROM fit WHERE reg_param = 100)
SELECT least(floor((log10(population) - log10(100000)) / (log10(10000000) - log10(100000)) * 20), 19)::INTEGER AS x_bin,
       count(*)::BIGINT AS n, avg(population::DOUBLE) AS mean_x, avg(price) AS mean_label,
       avg(ia + sa * population) AS mean_prediction_a, avg(ib + sb * population) AS mean_prediction_b
FROM clean, a, b WHERE population BETWEEN 100000 AND 10000000 GROUP BY ALL"""


def run_housing_regression(cities: DataFrame, out_dir: str | None = None) -> tuple[DataFrame, dict]:
    """The regression notebook as a job, over city rows from any source under the
    short column names.

    Counts raw and clean rows (failing clearly when nothing is clean), fits
    both penalties from one pass, writes every scored row with both
    predictions side by side to ``out_dir/scored``, and returns the report
    (reg_param, intercept, slope, rmse, n) with the counts.
    """
    spark = cities.sparkSession
    out_dir = out_dir or run_dir(spark, "housing_regression")
    counts = count_cities(cities).first().asDict()
    if counts["rows_clean"] == 0:
        raise ValueError("no clean city rows to fit: every row has a missing value")
    rows = R.drop_incomplete(cities).select("population", F.col("price").alias("label"))
    fits = M.fit_lines(rows, "population", "label", PENALTIES)
    scored = M.compare(fits, rows, "population", ["prediction_a", "prediction_b"])
    scored.write.mode("overwrite").parquet(os.path.join(out_dir, "scored"))
    errors = M.rmse(fits, rows, "population", "label")
    report = spark.createDataFrame(
        [(f.reg_param, f.intercept, f.slope, f.n) for f in fits],
        "reg_param double, intercept double, slope double, n bigint",
    )
    return report.join(errors, "reg_param").select("reg_param", "intercept", "slope", "rmse", "n"), counts


def housing_regression_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the regression job; one report row per penalty."""
    report, _counts = run_housing_regression(normalized_city_columns(spark, tables))
    return report


HOUSING_REGRESSION_JOB_SQL = FITS_SQL + """
SELECT reg_param, my - slope * mx AS intercept, slope,
       sqrt(avg(power(price - ((my - slope * mx) + slope * population), 2))) AS rmse, any_value(n) AS n
FROM clean, fit GROUP BY reg_param, mx, my, slope"""


def price_model_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Both models fitted without one state and scored on it, for every state. On its
    own training rows the unpenalized model can never lose; here it can."""
    cities = clean_cities(spark, tables)
    return M.held_out_fits(cities, "population", "price", "state_code", PENALTIES)


PRICE_MODEL_HOLDOUT_SQL = f"""
WITH {CLEAN_CITIES_CTE},
s AS (SELECT DISTINCT state_code AS held FROM clean),
st AS (SELECT held, count(population)::BIGINT AS n_train, avg(population::DOUBLE) AS mx, avg(price) AS my,
              count(DISTINCT population) AS nx, count(DISTINCT price) AS ny,
              regr_slope(price, population::DOUBLE) AS s, stddev_pop(price) AS sy
       FROM s LEFT JOIN clean ON state_code <> held GROUP BY held),
fit AS (
  SELECT held, n_train, mx, my, L AS reg_param,
         CASE WHEN nx < 2 THEN NULL WHEN ny < 2 THEN 0.0 WHEN L = 0 THEN s ELSE s / (1 + L / sy) END AS slope
  FROM st, (SELECT unnest([0.0, 100.0]::DOUBLE[]) AS L))
SELECT held AS state_code, reg_param, any_value(n_train) AS n_train, count(*)::BIGINT AS n_test,
       any_value(my - slope * mx) AS intercept, any_value(slope) AS slope,
       sqrt(avg(power(price - ((my - slope * mx) + slope * population), 2))) AS rmse
FROM fit JOIN clean ON state_code = held GROUP BY held, reg_param"""


# The city price file's header and types.
CITY_FILE_SCHEMA = (
    "`2014 rank` int, City string, State string, `State Code` string, `2014 Population estimate` int, `2015 median sales price` double"
)
CITY_FILE_COLUMNS = {
    "2014_rank": "rank", "City": "city", "State": "state", "State_Code": "state_code",
    "2014_Population_estimate": "population", "2015_median_sales_price": "price",
}


def run_city_file_model(spark: SparkSession, path: str, out_dir: str | None = None) -> tuple[DataFrame, dict]:
    """From a city price file to scored cities: a model of price on population and
    state, fitted to all clean rows.

    Reads the CSV file by its header, counts raw and clean rows (failing clearly when
    nothing is clean), and writes the scored rows to ``out_dir/scored``. Returns them
    as written, with the counts. Within each state the errors add up to zero.
    """
    out_dir = out_dir or run_dir(spark, "city_file_model")
    cities = R.rename(R.normalize_names(read_csv(spark, path, CITY_FILE_SCHEMA, line_break="\n")), CITY_FILE_COLUMNS)
    counts = count_cities(cities).first().asDict()
    if counts["rows_clean"] == 0:
        raise ValueError(f"no clean city rows in {path}: every row has a missing value")
    clean = R.drop_incomplete(cities).select("state_code", "population", "price")
    model = M.fit_with_category(clean, ["population"], "price", "state_code")
    scored = os.path.join(out_dir, "scored")
    M.predict_with_category(model, clean, ["population"], "state_code").write.mode("overwrite").parquet(scored)
    return spark.read.parquet(scored), counts
