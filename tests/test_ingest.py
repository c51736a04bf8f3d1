"""Reading-line validation and redelivered-file detection on lines built here.

The JSON lines below are made up for the tests, shaped like device readings.
"""

from __future__ import annotations

import datetime as dt
import json
import os

GOOD = {
    "device_id": 7, "device_name": "probe-7ü", "ip": "10.0.0.1", "cca2": "XA", "cca3": "XAA", "cn": "Land",
    "latitude": 1.5, "longitude": -2, "scale": "Celsius", "temp": 31, "humidity": 71, "battery_level": 0,
    "c02_level": 1500, "lcd": "red", "timestamp": 1772467378369,
}


def _line(**changes) -> str:
    doc = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            doc.pop(k)
        else:
            doc[k] = v
    return json.dumps(doc, ensure_ascii=False)


CASES = [
    ("ok", _line(), True),
    ("reordered", json.dumps(dict(reversed(list(GOOD.items())))), True),
    ("extra_field", _line(fw="1.2"), True),
    ("padded", "  " + _line() + " \t", True),
    ("null_text", _line(ip=None, cn=...), True),
    ("null_position", _line(latitude=None, longitude=...), True),
    ("quoted_temp", _line(temp="31"), False),
    ("fraction", _line(humidity=71.5), False),
    ("null_temp", _line(temp=None), False),
    ("missing_id", _line(device_id=...), False),
    ("string_position", _line(latitude="1.5"), False),
    ("number_name", _line(device_name=5), False),
    ("truncated", _line()[:40], False),
    ("blank", "   ", False),
    ("empty", "", False),
    ("array", "[" + _line() + "]", False),
    ("two_objects", _line() + _line(), False),
    ("trailing", _line() + " x", False),
    ("huge_int", _line(timestamp=10**30), False),
]


def _lines(spark):
    at = dt.datetime(2026, 3, 1, 12, 0)
    rows = [("f.json", i + 1, at, text) for i, (_n, text, _ok) in enumerate(CASES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, arrived_at timestamp, line string")


def test_only_a_single_object_parses(spark):
    from meridian.functions.json import parse_object

    deep = "[" * 12 + "]" * 12
    cases = [
        ("{}", True),
        ('{"a":[1,{"b":[[],[{}]]}]}', True),
        ('{"a":1}{}', False),
        ('{"a":1}}', False),
        ('{"a":[1,2]} ', True),
        (' {"a":"}{][" } ', True),
        ('{"a":1} ]', False),
        ('{"a":{}}[]', False),
        ('{"d":' + deep + "}", True),
        ('{"d":' + deep + "}{}", False),
        ('{"s":"\\\\"}', True),
        ('{"s":"a\\"b{"}', True),
        ('\t{"a":1}\r\n', True),
        ('{"a":1} 5', False),
        ('{"a":1}, {"b":2}', False),
        ('{"a":1}, "b":{}', False),
        ('{"a":1}]{}', False),
        ('{"a":1}}{}', False),
        ("[{}]", False),
        ("", False),
        (None, False),
    ]
    df = spark.createDataFrame([(text,) for text, _ok in cases], "t string")
    got = [r[0] for r in df.select(parse_object("t").isNotNull()).collect()]
    assert got == [ok for _text, ok in cases]
