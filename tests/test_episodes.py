"""CO2 episodes of one busy device whose moments are dealt over many tasks."""

from __future__ import annotations

import os
import random
from itertools import groupby

from pyspark.sql import functions as F

from meridian.plans import telemetry
from meridian.sources import READING_SCHEMA


def test_episodes_go_on_from_one_task_to_the_next(spark, scratch):
    rng = random.Random(6)
    levels = [rng.choice([1300, 1400, 1500, 1500, 1500, 1550]) for _ in range(400)]
    rows = spark.createDataFrame([(1, t, level) for t, level in enumerate(levels)], "device_id long, timestamp long, c02_level long")
    known = set(rows.columns)
    rows.select([F.col(f.name) if f.name in known else F.lit(None).cast(f.dataType).alias(f.name) for f in READING_SCHEMA]).write.parquet(
        os.path.join(scratch, "device_readings.parquet")
    )
    want = []
    for high, run in groupby(enumerate(levels), lambda moment: moment[1] > 1400):
        run = list(run)
        if high:
            want.append((1, run[0][0], run[-1][0], len(run), max(level for _, level in run)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plan = telemetry.co2_episodes(spark, scratch)
        assert sorted(map(tuple, plan.collect())) == want
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
