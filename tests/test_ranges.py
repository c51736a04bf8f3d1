"""Range statistics, comparable cities and map tiles against brute force."""

from __future__ import annotations

import random

import pytest

from meridian.operators.ranges import range_stats
from meridian.plans import housing, telemetry
from meridian.sources import READING_SCHEMA

TOP = 2**33 - 1


def test_range_stats_equal_brute_force(spark):
    deal = random.Random(5)
    rows = [(deal.choice("ab"), deal.choice([deal.randrange(40), deal.randrange(TOP + 1), 0, TOP]), float(deal.randrange(100))) for _ in range(400)]
    ends = [sorted(deal.choice([deal.randrange(45), deal.randrange(TOP + 1), 0, TOP]) for _ in range(2)) for _ in range(200)]
    asked = {(deal.choice("abc"), low, high) for low, high in ends} | {("a", 0, TOP), ("a", 7, 7)}
    found = range_stats(
        spark.createDataFrame(rows, "k string, at long, v double"), spark.createDataFrame(sorted(asked) * 2, "k string, low long, high long"), "k", "at", "v"
    )
    want = {}
    for key, low, high in asked:
        held = [v for k, at, v in rows if k == key and low <= at <= high]
        if held:
            want[key, low, high] = (len(held), pytest.approx(sum(held) / len(held)), min(held), max(held))
    got = found.collect()
    assert len(got) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


def test_comparable_cities_at_the_bounds(spark):
    most = 2**31 - 1
    known = [(50, 100.0), (51, 200.0), (51, 200.0), (202, 300.0), (203, 900.0), (most, 5.0), (0, 7.0)]
    unknown = [(101, None), (101, None), (most, float("nan")), (0, None), (1, None), (None, None)]
    rows = [(1, "c", "S", "WA", size, price) for size, price in known + unknown]
    rows += [(1, "c", "S", "wa", 101, None), (1, "c", "S", None, 101, None), (1, "c", None, "WA", 101, 1.0), (1, "c", "S", "WA", -4, None)]
    cities = spark.createDataFrame(rows, "rank_2014 int, city string, state string, state_code string, population_2014 int, median_price_2015 double")
    found = sorted((tuple(r)[2:] for r in housing.comparable_prices(cities).collect()), key=str)
    none = (0, None, None, None)
    want = [("WA", 101, 3, 700 / 3, 200.0, 300.0)] * 2 + [("WA", most, 1, 5.0, 5.0, 5.0), ("WA", 0, 1, 7.0, 7.0, 7.0)]
    want += [("WA", 1, *none), ("WA", None, *none), ("wa", 101, *none), (None, 101, *none), ("WA", -4, *none)]
    assert found == sorted(want, key=str)


def test_map_tiles_at_the_edges(spark):
    nan = float("nan")
    places = [(1, 90.0, -180.0, 10), (1, -90.0, 180.0, None), (2, -90.0, 180.0, 20), (2, -90.0, 180.0, 30), (3, 0.0, 0.0, None)]
    outside = [(4, 90.1, 0.0, 1), (4, 0.0, -180.1, 1), (4, nan, 0.0, 1), (4, 0.0, nan, 1), (4, None, 0.0, 1)]
    fields = [f.name for f in READING_SCHEMA.fields]
    rows = [tuple({"device_id": d, "latitude": a, "longitude": o, "temp": t, "timestamp": 0}.get(f) for f in fields) for d, a, o, t in places + outside]
    tiles = {tuple(r)[:3]: tuple(r)[3:] for r in telemetry.map_tiles(spark.createDataFrame(rows, READING_SCHEMA)).collect()}
    assert tiles[0, 0, 0] == (5, 3, 20.0, None)
    assert {k: v for k, v in tiles.items() if k[0] == 8} == {
        (8, 0, 0): (1, 1, 10.0, None), (8, 255, 255): (3, 2, 25.0, None), (8, 128, 128): (1, 1, None, None),
    }
    assert all(sum(v[0] for k, v in tiles.items() if k[0] == zoom) == 5 for zoom in range(9))
