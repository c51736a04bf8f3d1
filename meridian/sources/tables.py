"""Named Parquet tables and the record types the jobs bind to."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The fixed 15-field device reading, in its declared order.
READING_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("cca2", T.StringType()),
        T.StructField("cca3", T.StringType()),
        T.StructField("cn", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("scale", T.StringType()),
        T.StructField("temp", T.LongType()),
        T.StructField("humidity", T.LongType()),
        T.StructField("battery_level", T.LongType()),
        T.StructField("c02_level", T.LongType()),
        T.StructField("lcd", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)
READING_FIELDS = [f.name for f in READING_SCHEMA.fields]

# Short chart names of the city price file's columns, in file order.
CITY_COLUMNS = {
    "rank_2014": "rank",
    "city": "city",
    "state": "state",
    "state_code": "state_code",
    "population_2014": "population",
    "median_price_2015": "price",
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))
