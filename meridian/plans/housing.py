"""Housing price charts: clean the city price table and serve the tables
behind its map, top-k list, box plot, histogram, quantile and Q-Q charts.

A city row is clean when none of its six columns is null or NaN; cleaning
happens before any projection, so a gap in an unused column still drops the
row. Values are never trimmed or re-cased: ``WA``, ``wa`` and ``WA `` are
three different states.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions import band, scale
from meridian.operators import distributions as D
from meridian.operators import relational as R
from meridian.operators.ranges import range_stats
from meridian.session import run_dir
from meridian.sinks import saved, write_all
from meridian.sources import CITY_COLUMNS, cached, read_table

PRICE_CUT = 300.0  # thousands of dollars
UPPER_BAND, LOWER_BAND = ">=300K", "< 300K"
HIST_BINS = 20

# The clean city view, as SQL over the raw table.
CLEAN_CITIES_CTE = """
clean AS (
  SELECT rank_2014 AS rank, city, state, state_code,
         population_2014 AS population, median_price_2015 AS price
  FROM city_prices
  WHERE rank_2014 IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
    AND state_code IS NOT NULL AND population_2014 IS NOT NULL
    AND median_price_2015 IS NOT NULL AND NOT isnan(median_price_2015)
)"""

PROBS_SQL = "[" + ", ".join(f"{p:.2f}" for p in D.DEFAULT_PROBS) + "]::DOUBLE[]"


def raw_cities(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "city_prices")


def clean_cities(spark: SparkSession, tables: str) -> DataFrame:
    """Clean rows under the short column names (rank, city, state,
    state_code, population, price); repeats stay."""
    return R.rename(R.drop_incomplete(raw_cities(spark, tables)), CITY_COLUMNS)


def normalized_city_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The raw table under the short names, nothing dropped or changed."""
    return R.rename(raw_cities(spark, tables), CITY_COLUMNS)


NORMALIZED_CITY_COLUMNS_SQL = """
SELECT rank_2014 AS rank, city, state, state_code, population_2014 AS population,
       median_price_2015 AS price
FROM city_prices"""


def count_cities(cities: DataFrame) -> DataFrame:
    return cities.agg(
        F.count(F.lit(1)).alias("rows_raw"),
        F.count(F.when(R.complete(cities), F.lit(1))).alias("rows_clean"),
    )


def city_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows before and after dropping incomplete rows, in one scan."""
    return count_cities(raw_cities(spark, tables))


CITY_ROW_COUNTS_SQL = f"""
WITH {CLEAN_CITIES_CTE}
SELECT (SELECT count(*) FROM city_prices)::BIGINT AS rows_raw,
       (SELECT count(*) FROM clean)::BIGINT AS rows_clean"""


# --- the eight chart queries, each over a clean city frame -------------------


def state_prices(clean: DataFrame) -> DataFrame:
    return clean.select("state_code", "price")


def state_mean_prices(clean: DataFrame) -> DataFrame:
    return D.region_values(clean, "state_code", "price", "avg", name="mean_price")


def priciest_cities(clean: DataFrame, k: int = 10) -> DataFrame:
    rows = clean.select("city", scale("population", 1000).alias("population_thousands"), "price")
    return R.top_k(rows, "price", k, [F.col("city").asc(), F.col("population_thousands").asc()])


def city_populations_in(clean: DataFrame, state_code: str = "WA") -> DataFrame:
    return R.where_equals(clean, "state_code", state_code).select("city", "population")


def state_price_boxes(clean: DataFrame) -> DataFrame:
    return D.box_stats(clean, "price", ["state_code"])


def state_price_histogram(clean: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    return D.histogram(clean, "price", bins, ["state_code"])


def state_price_quantiles(clean: DataFrame, cut: float = PRICE_CUT) -> DataFrame:
    return D.quantiles(R.where_above(clean, "price", cut, inclusive=True), "price", D.DEFAULT_PROBS, ["state_code"])


def any_cities_priced_at_least(clean: DataFrame, cut: float = PRICE_CUT, n: int = 20) -> DataFrame:
    return R.first_n(R.where_above(clean, "price", cut, inclusive=True).select("city", "state_code", "price"), n)


def price_bands(clean: DataFrame, cut: float = PRICE_CUT) -> DataFrame:
    rows = clean.select("state_code", band("price", cut, UPPER_BAND, LOWER_BAND).alias("category"), "price")
    return R.sort(rows, "price", descending=True, spread=True)


def band_qq(clean: DataFrame, cut: float = PRICE_CUT) -> DataFrame:
    return D.qq(clean, "price", F.col("price") >= F.lit(cut))


def state_population_shares(clean: DataFrame) -> DataFrame:
    return D.shares(clean, ["state_code"], "population")


# --- registered queries ------------------------------------------------------


def city_state_prices(spark: SparkSession, tables: str) -> DataFrame:
    """State code and price of every clean city (rows behind the state map)."""
    return state_prices(clean_cities(spark, tables))


CITY_STATE_PRICES_SQL = f"WITH {CLEAN_CITIES_CTE} SELECT state_code, price FROM clean"


def state_price_map(spark: SparkSession, tables: str) -> DataFrame:
    """Mean price of the clean cities of each exact state code."""
    return state_mean_prices(clean_cities(spark, tables))


STATE_PRICE_MAP_SQL = f"""
WITH {CLEAN_CITIES_CTE}
SELECT state_code, count(*)::BIGINT AS n, avg(price) AS mean_price FROM clean GROUP BY state_code"""


def top_priced_cities(spark: SparkSession, tables: str) -> DataFrame:
    """The ten priciest clean cities, population in thousands; ties at the
    tenth price are broken by city name."""
    return priciest_cities(clean_cities(spark, tables))


TOP_PRICED_CITIES_SQL = f"""
WITH {CLEAN_CITIES_CTE}
SELECT city, population / 1000.0 AS population_thousands, price FROM clean
ORDER BY price DESC, city ASC, population_thousands ASC LIMIT 10"""


def washington_city_populations(spark: SparkSession, tables: str) -> DataFrame:
    """City and population of clean cities whose state code is exactly WA."""
    return city_populations_in(clean_cities(spark, tables), "WA")


WASHINGTON_CITY_POPULATIONS_SQL = f"""
WITH {CLEAN_CITIES_CTE}
SELECT city, population FROM clean WHERE state_code = 'WA'"""


def price_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Box plot table of clean prices per state."""
    return state_price_boxes(clean_cities(spark, tables))


def box_stats_sql(source: str, group: str, value: str) -> str:
    """Reference SQL for a box plot table of ``value`` per ``group`` over the
    relation ``source``."""
    return f"""
s AS (
  SELECT {group}, count(*)::BIGINT AS n, avg({value}) AS mean, min({value})::DOUBLE AS min,
         quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
         quantile_cont({value}, 0.75) AS q3, max({value})::DOUBLE AS max
  FROM {source} GROUP BY {group}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s)
SELECT f.{group}, any_value(n) AS n, any_value(mean) AS mean, any_value(min) AS min,
       any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3, any_value(max) AS max,
       min(CASE WHEN v.{value} >= lo THEN v.{value} END)::DOUBLE AS whisker_low,
       max(CASE WHEN v.{value} <= hi THEN v.{value} END)::DOUBLE AS whisker_high,
       count(CASE WHEN v.{value} < lo OR v.{value} > hi THEN 1 END)::BIGINT AS n_outliers
FROM f JOIN {source} v ON f.{group} IS NOT DISTINCT FROM v.{group}
GROUP BY f.{group}"""


PRICE_BOX_STATS_SQL = f"WITH {CLEAN_CITIES_CTE}, {box_stats_sql('clean', 'state_code', 'price')}"


def price_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Twenty-bin histogram of clean prices per state, edges shared by all."""
    return state_price_histogram(clean_cities(spark, tables))


def histogram_sql(source: str, group: str, value: str, bins: int = HIST_BINS) -> str:
    """Reference SQL for a shared-edge histogram of ``value`` per ``group``."""
    return f"""
r AS (SELECT min({value})::DOUBLE AS lo, max({value})::DOUBLE AS hi FROM {source}),
b AS (
  SELECT {group}, lo, hi,
         CASE WHEN hi = lo THEN 0
              ELSE least(floor(({value} - lo) / (hi - lo) * {bins}), {bins - 1}) END::INTEGER AS bin
  FROM {source}, r)
SELECT {group}, bin, lo + bin * ((hi - lo) / {bins}) AS bin_low,
       lo + (bin + 1) * ((hi - lo) / {bins}) AS bin_high, count(*)::BIGINT AS n
FROM b GROUP BY {group}, bin, lo, hi"""


PRICE_HISTOGRAM_SQL = f"WITH {CLEAN_CITIES_CTE}, {histogram_sql('clean', 'state_code', 'price')}"


def price_quantiles_300(spark: SparkSession, tables: str) -> DataFrame:
    """Quantile curve per state of clean prices of 300 thousand or more."""
    return state_price_quantiles(clean_cities(spark, tables))


PRICE_QUANTILES_300_SQL = f"""
WITH {CLEAN_CITIES_CTE},
q AS (SELECT state_code, quantile_cont(price, {PROBS_SQL}) AS qs FROM clean WHERE price >= 300 GROUP BY state_code)
SELECT state_code, ({PROBS_SQL})[i] AS p, qs[i] AS value FROM q, range(1, 22) t(i)"""


def cities_priced_300_any20(spark: SparkSession, tables: str) -> DataFrame:
    """Any twenty clean cities priced at 300 thousand or more. No order is
    asked for, so the limit stops reading once it has twenty rows."""
    return any_cities_priced_at_least(clean_cities(spark, tables))


def price_band_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Each clean city's state, price band and price, priciest first."""
    return price_bands(clean_cities(spark, tables))


PRICE_BAND_ROWS_SQL = f"""
WITH {CLEAN_CITIES_CTE}
SELECT state_code, CASE WHEN price >= 300 THEN '>=300K' WHEN price < 300 THEN '< 300K' END AS category, price
FROM clean ORDER BY price DESC"""


def price_band_qq(spark: SparkSession, tables: str) -> DataFrame:
    """Q-Q pairs of the prices at or above 300 thousand against those below."""
    return band_qq(clean_cities(spark, tables))


PRICE_BAND_QQ_SQL = f"""
WITH {CLEAN_CITIES_CTE},
q AS (SELECT quantile_cont(price, {PROBS_SQL}) FILTER (WHERE price >= 300) AS qa,
             quantile_cont(price, {PROBS_SQL}) FILTER (WHERE price < 300) AS qb FROM clean)
SELECT ({PROBS_SQL})[i] AS p, qa[i] AS value_a, qb[i] AS value_b FROM q, range(1, 22) t(i)"""


def state_population_share(spark: SparkSession, tables: str) -> DataFrame:
    """Each state's share of the total clean-city population."""
    return state_population_shares(clean_cities(spark, tables))


STATE_POPULATION_SHARE_SQL = f"""
WITH {CLEAN_CITIES_CTE},
g AS (SELECT state_code, sum(population)::BIGINT AS total FROM clean GROUP BY state_code)
SELECT state_code, total,
       CASE WHEN sum(total) OVER () = 0 THEN NULL ELSE total / sum(total) OVER () END AS share
FROM g"""


# --- the chart job -----------------------------------------------------------

CHARTS = {
    "city_state_prices": state_prices,
    "top_priced_cities": priciest_cities,
    "washington_city_populations": city_populations_in,
    "price_box_stats": state_price_boxes,
    "price_histogram": state_price_histogram,
    "price_quantiles_300": state_price_quantiles,
    "cities_priced_300_any20": any_cities_priced_at_least,
    "price_band_rows": price_bands,
}


def run_housing_charts(
    cities: DataFrame, out_dir: str | None = None, view: str = "cities"
) -> tuple[DataFrame, dict[str, DataFrame], dict[str, int]]:
    """The chart notebook as a job, over city rows from any source under the
    short column names (city, state, state_code, population, price, rank).

    Counts raw and clean rows, registers the clean rows as the temp view
    ``view``, and writes each chart table over that view to
    ``out_dir/<chart>`` (Parquet; a new folder per run unless one is named). The clean rows are
    cached while the eight charts read them and released afterwards.
    Returns the view, the chart frames and the counts.
    """
    spark = cities.sparkSession
    out_dir = out_dir or run_dir(spark, "housing_charts")
    counts = count_cities(cities).first().asDict()
    R.drop_incomplete(cities).createOrReplaceTempView(view)
    with cached(spark.table(view)) as rows:
        charts = {name: build(rows) for name, build in CHARTS.items()}
        write_all({os.path.join(out_dir, name): frame for name, frame in charts.items()})
    return spark.table(view), charts, counts


def housing_chart_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the chart job; the result is its registered view of clean cities."""
    view, _charts, _counts = run_housing_charts(normalized_city_columns(spark, tables))
    return view


HOUSING_CHART_JOB_SQL = f"WITH {CLEAN_CITIES_CTE} SELECT * FROM clean"


def approx_price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-based price quantile curve per state (rank error under 0.01%
    of the state's rows), cheap at any scale."""
    return D.approx_quantiles(clean_cities(spark, tables), "price", D.DEFAULT_PROBS, ["state_code"])


def comparable_prices(cities: DataFrame) -> DataFrame:
    """What homes probably cost in each city without a known price: number, mean, least
    and greatest price of the clean cities of the same state that have at least half and
    at most twice its population. ``cities`` has the columns of the city price file.
    """
    price, size = F.col("median_price_2015"), F.col("population_2014").cast("long")
    unknown = cities.where(price.isNull() | F.isnan(price)).select("rank_2014", "city", "state_code", "population_2014")
    # Half an odd population is rounded up: populations are whole.
    ranges = unknown.where(size >= 0).select("state_code", F.shiftright(size + 1, 1).alias("low"), (size * 2).alias("high"))
    known = R.drop_incomplete(cities).where(size >= 0)
    stats = range_stats(known, ranges, "state_code", "population_2014", "median_price_2015")
    stats = saved(stats.withColumnRenamed("state_code", "_state"), "comparable-cities")
    judged = unknown.join(stats, (F.col("state_code") == F.col("_state")) & (size * 2 == F.col("high")), "left")
    return judged.select(
        "rank_2014", "city", "state_code", "population_2014", F.coalesce("n", F.lit(0).cast("long")).alias("n_comparable"),
        F.col("mean").alias("avg_price"), F.col("least").alias("low_price"), F.col("greatest").alias("high_price"),
    )


def comparable_city_prices(spark: SparkSession, tables: str) -> DataFrame:
    """The probable price of every city whose price is missing, by comparable cities."""
    return comparable_prices(raw_cities(spark, tables))


COMPARABLE_CITY_PRICES_SQL = f"""
WITH {CLEAN_CITIES_CTE},
u AS (SELECT row_number() OVER () AS id, * FROM city_prices WHERE median_price_2015 IS NULL OR isnan(median_price_2015))
SELECT any_value(u.rank_2014), any_value(u.city), any_value(u.state_code), any_value(u.population_2014),
       count(price)::BIGINT AS n_comparable, avg(price) AS avg_price, min(price) AS low_price, max(price) AS high_price
FROM u LEFT JOIN clean c ON c.state_code = u.state_code
  AND 2 * c.population::BIGINT >= u.population_2014 AND c.population <= 2 * u.population_2014::BIGINT
GROUP BY u.id"""
