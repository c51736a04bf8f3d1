"""Row order of the sorted and ranked queries (multiset comparisons cannot
see it)."""

from __future__ import annotations

from meridian.plans import housing, telemetry


def _ascending_nulls_first(values):
    nulls = [v is None for v in values]
    assert nulls == sorted(nulls, reverse=True)
    rest = [v for v in values if v is not None]
    assert rest == sorted(rest)


def test_charged_devices_by_co2_ascending_nulls_first(spark, sf01):
    _ascending_nulls_first([r.c02_level for r in telemetry.charged_devices_by_co2(spark, sf01).collect()])


def test_high_co2_readings_descending(spark, sf01):
    values = [r.c02_level for r in telemetry.high_co2_readings(spark, sf01).collect()]
    assert values == sorted(values, reverse=True) and min(values) > 1400


def test_price_band_rows_descending(spark, sf01):
    rows = housing.price_band_rows(spark, sf01).collect()
    prices = [r.price for r in rows]
    assert prices == sorted(prices, reverse=True)
    assert all(r.category == (">=300K" if r.price >= 300 else "< 300K") for r in rows)


def test_top_lists_descending_and_bounded(spark, sf01):
    top = [r.price for r in housing.top_priced_cities(spark, sf01).collect()]
    assert len(top) == 10 and top == sorted(top, reverse=True)
    hot = [r.number for r in telemetry.top_countries_hot(spark, sf01).collect()]
    assert len(hot) <= 20 and hot == sorted(hot, reverse=True)
    low = [r.n_devices for r in telemetry.low_battery_devices_by_country(spark, sf01).collect()]
    assert len(low) <= 100 and low == sorted(low, reverse=True)


def test_any_twenty_are_qualifying_rows(spark, sf01):
    got = housing.cities_priced_300_any20(spark, sf01).collect()
    clean = {tuple(r) for r in housing.clean_cities(spark, sf01).where("price >= 300").select("city", "state_code", "price").collect()}
    assert len(got) == 20 and all(tuple(r) in clean for r in got)


def test_preview_rows_are_input_rows(spark, sf01):
    got = telemetry.reading_preview(spark, sf01).collect()
    assert len(got) == 10
    all_rows = {tuple(r) for r in telemetry.readings(spark, sf01).collect()}
    assert all(tuple(r) in all_rows for r in got)


def test_approximations_within_bounds(spark, sf01):
    exact = {r.cca3: r.n_devices for r in telemetry.country_reading_map(spark, sf01).collect()}
    for r in telemetry.approx_distinct_devices_by_country(spark, sf01).collect():
        assert abs(r.approx_devices - exact[r.cca3]) <= 0.05 * exact[r.cca3]
    temps = {}
    for r in telemetry.readings(spark, sf01).where("temp IS NOT NULL").select("cca3", "temp").collect():
        temps.setdefault(r.cca3, []).append(r.temp)
    for r in telemetry.approx_country_temp_median(spark, sf01).collect():
        vals = sorted(temps[r.cca3])
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.median_temp]
        assert any(abs(k - 0.5 * n) <= 0.01 * n + 1 for k in ranks)
    prices = {}
    for r in housing.clean_cities(spark, sf01).select("state_code", "price").collect():
        prices.setdefault(r.state_code, []).append(r.price)
    for r in housing.approx_price_quantiles(spark, sf01).collect():
        vals = sorted(prices[r.state_code])
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert any(abs(k - r.p * n) <= 0.01 * n + 1 for k in ranks), (r.state_code, r.p)
