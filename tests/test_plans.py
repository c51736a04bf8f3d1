"""Physical plan checks: no Python evaluation, pushed filters, pruned
columns, top-k without a full sort, partial aggregation."""

from __future__ import annotations

import pytest

from meridian.plans import housing, telemetry


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_reach_the_scan_and_columns_are_pruned(spark, sf01):
    plan = _plan(telemetry.warm_reading_tuples(spark, sf01))
    assert "PushedFilters: [IsNotNull(temp), GreaterThan(temp,25)]" in plan
    assert "ReadSchema: struct<device_id:bigint,device_name:string,cca3:string,temp:bigint>" in plan
    wa = _plan(housing.washington_city_populations(spark, sf01))
    assert "EqualTo(state_code,WA)" in wa


def test_top_k_has_no_full_sort(spark, sf01):
    for df in (housing.top_priced_cities(spark, sf01), telemetry.top_countries_hot(spark, sf01)):
        plan = _plan(df)
        assert "TakeOrderedAndProject" in plan


def test_aggregates_are_partial_before_the_shuffle(spark, sf01):
    plan = _plan(telemetry.country_means(spark, sf01))
    assert "partial_avg" in plan


def test_exact_quantiles_never_buffer_a_group(spark, sf01):
    for df in (telemetry.country_temp_box_stats(spark, sf01), housing.price_band_qq(spark, sf01)):
        plan = _plan(df)
        assert "partial_sum" in plan and "percentile" not in plan


def test_any_twenty_is_a_plain_limit(spark, sf01):
    plan = _plan(housing.cities_priced_300_any20(spark, sf01))
    assert "Sort" not in plan and "Limit" in plan
