"""Device telemetry reports over the typed reading table.

Readings are bound by name to the fixed 15-field reading type. Country
aggregates group by ``cca3`` exactly as stored, with null as a group of its
own. Repeated rows are separate readings everywhere except in
``distinct_readings``. One country holds a large share of all readings and
one gateway device a noticeable one; every aggregate here is partial-then-
final, so those keys are reduced inside each task before any shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.operators import distributions as D
from meridian.operators import relational as R
from meridian.operators import state as S
from meridian.plans.housing import box_stats_sql, histogram_sql
from meridian.session import input_tag, run_dir, work_dir
from meridian.sinks import saved, write_all
from meridian.sources import READING_SCHEMA, bind_schema, read_table

HOT_TEMP, HOT_HUMIDITY = 30, 70
WARM_TEMP = 25
CHARGED_BATTERY = 6
HIGH_CO2 = 1400
HOUR_MS = 3_600_000
STATE_VALUES = ["temp", "humidity", "battery_level", "c02_level"]

HOT_SQL = "SELECT * FROM device_readings WHERE temp > 30 AND humidity > 70"


def readings(spark: SparkSession, tables: str) -> DataFrame:
    """The reading table bound to the declared 15-field type."""
    return bind_schema(read_table(spark, tables, "device_readings"), READING_SCHEMA)


def hot_rows(df: DataFrame) -> DataFrame:
    """Readings hotter than 30 degrees and more humid than 70 percent
    (strict; a null in either excludes the row)."""
    return R.where_all_above(df, {"temp": HOT_TEMP, "humidity": HOT_HUMIDITY})


def reading_count(spark: SparkSession, tables: str) -> DataFrame:
    """Every reading received, repeats included."""
    return readings(spark, tables).agg(F.count(F.lit(1)).alias("n_readings"))


READING_COUNT_SQL = "SELECT count(*)::BIGINT AS n_readings FROM device_readings"


def reading_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Ten whole readings for a person to look at; the limit stops the scan
    as soon as it has them."""
    return R.first_n(readings(spark, tables), 10)


def hot_humid_readings(spark: SparkSession, tables: str) -> DataFrame:
    """All hot-and-humid readings with every field."""
    return hot_rows(readings(spark, tables))


HOT_HUMID_READINGS_SQL = HOT_SQL


def warm_tuples(rows: DataFrame) -> DataFrame:
    warm = R.where_above(rows, "temp", WARM_TEMP)
    return R.to_tuple(warm, ["temp", "device_name", "device_id", "cca3"], ["temp", "device_name", "device_id", "cca3"])


def warm_reading_tuples(spark: SparkSession, tables: str) -> DataFrame:
    """(temp, device_name, device_id, cca3) of readings above 25 degrees."""
    return warm_tuples(readings(spark, tables))


WARM_READING_TUPLES_SQL = "SELECT temp, device_name, device_id, cca3 FROM device_readings WHERE temp > 25"


def charged_by_co2(rows: DataFrame) -> DataFrame:
    charged = R.where_above(rows, "battery_level", CHARGED_BATTERY)
    return R.sort(R.project(charged, ["battery_level", "c02_level", "device_name"]), "c02_level", spread=True)


def charged_devices_by_co2(spark: SparkSession, tables: str) -> DataFrame:
    """Battery, CO2 and name of readings with battery above 6, CO2 ascending
    (null first)."""
    return charged_by_co2(readings(spark, tables))


CHARGED_DEVICES_BY_CO2_SQL = """
SELECT battery_level, c02_level, device_name FROM device_readings WHERE battery_level > 6
ORDER BY c02_level ASC NULLS FIRST"""


def means_by_country(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cca3").agg(F.avg("temp").alias("avg_temp"), F.avg("humidity").alias("avg_humidity"))


def country_means(spark: SparkSession, tables: str) -> DataFrame:
    """Mean temperature and humidity per country over all readings."""
    return means_by_country(readings(spark, tables))


COUNTRY_MEANS_SQL = "SELECT cca3, avg(temp) AS avg_temp, avg(humidity) AS avg_humidity FROM device_readings GROUP BY cca3"


def top_countries_hot(spark: SparkSession, tables: str) -> DataFrame:
    """Twenty countries with most hot-and-humid readings (ties broken by
    country code), with their mean humidity and temperature."""
    hot = hot_rows(readings(spark, tables))
    agg = [F.count("device_id").alias("number"), F.avg("humidity").alias("avg_humidity"), F.avg("temp").alias("avg_temp")]
    return R.top_groups(hot, ["cca3"], agg, "number", 20, [F.col("cca3").asc_nulls_first()])


TOP_COUNTRIES_HOT_SQL = f"""
SELECT cca3, count(device_id)::BIGINT AS number, avg(humidity) AS avg_humidity, avg(temp) AS avg_temp
FROM ({HOT_SQL}) GROUP BY cca3 ORDER BY number DESC, cca3 ASC NULLS FIRST LIMIT 20"""


def high_co2(df: DataFrame) -> DataFrame:
    return R.where_above(hot_rows(df), "c02_level", HIGH_CO2)


def high_co2_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Country and CO2 of hot-and-humid readings above 1400 ppm, highest first."""
    return R.sort(high_co2(readings(spark, tables)).select("cca3", "c02_level"), "c02_level", descending=True, spread=True)


HIGH_CO2_READINGS_SQL = f"SELECT cca3, c02_level FROM ({HOT_SQL}) WHERE c02_level > 1400 ORDER BY c02_level DESC"


def high_co2_country_share(spark: SparkSession, tables: str) -> DataFrame:
    """Each country's share of the hot, humid, high-CO2 readings."""
    return D.shares(high_co2(readings(spark, tables)), ["cca3"])


HIGH_CO2_COUNTRY_SHARE_SQL = f"""
WITH g AS (SELECT cca3, count(*)::BIGINT AS total FROM ({HOT_SQL}) WHERE c02_level > 1400 GROUP BY cca3)
SELECT cca3, total, total / sum(total) OVER () AS share FROM g"""


def low_battery_devices_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Up to 100 countries by distinct devices that sent a hot, humid reading
    with an empty battery (ties broken by country code)."""
    empty = R.where_equals(hot_rows(readings(spark, tables)), "battery_level", 0)
    return R.top_k(R.group_distinct(empty, ["cca3"], "device_id", "n_devices"), "n_devices", 100, [F.col("cca3").asc_nulls_first()])


LOW_BATTERY_DEVICES_BY_COUNTRY_SQL = f"""
SELECT cca3, count(DISTINCT device_id)::BIGINT AS n_devices FROM ({HOT_SQL}) WHERE battery_level = 0
GROUP BY cca3 ORDER BY n_devices DESC, cca3 ASC NULLS FIRST LIMIT 100"""


def country_reading_map(spark: SparkSession, tables: str) -> DataFrame:
    """Readings and distinct devices per country, for a map."""
    rows = readings(spark, tables)
    return rows.groupBy("cca3").agg(F.count(F.lit(1)).alias("n_readings"), F.count_distinct("device_id").alias("n_devices"))


COUNTRY_READING_MAP_SQL = """
SELECT cca3, count(*)::BIGINT AS n_readings, count(DISTINCT device_id)::BIGINT AS n_devices
FROM device_readings GROUP BY cca3"""


def distinct_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings with exact repeats (all 15 fields, null equal to null) removed."""
    return S.dedup(readings(spark, tables))


DISTINCT_READINGS_SQL = "SELECT DISTINCT * FROM device_readings"


def latest_states(df: DataFrame) -> DataFrame:
    """Newest reading per device: last_timestamp, its measured values and the
    device's reading count."""
    return S.latest_per_key(df, "device_id", "timestamp", STATE_VALUES, last="last_timestamp", count="n_readings")


def device_latest_state(spark: SparkSession, tables: str, state_path: str | None = None) -> DataFrame:
    """Current state of every device, merged into the device state table.

    The table (``state_path``, by default under the work folder) keeps one row
    per device; a stored row is replaced only by a newer timestamp, so merging
    the same readings again changes nothing. Each merge writes a new
    snapshot folder and never rewrites the one it reads.
    """
    state_path = state_path or work_dir(spark, "device_state", input_tag(tables))
    incoming = latest_states(readings(spark, tables))
    return merge_device_state(spark, state_path, incoming)


def merge_device_state(spark: SparkSession, state_path: str, incoming: DataFrame, accumulate: bool = False) -> DataFrame:
    """Merge per-device states into the snapshot table at ``state_path``."""
    from meridian.streaming.tables import SnapshotTable

    columns = ["device_id", "last_timestamp", *STATE_VALUES, "n_readings"]
    table = SnapshotTable(spark, state_path)
    stored = table.read()
    if stored is None:
        return table.write(incoming.select(*columns))
    merged = S.merge_latest(stored, incoming, "device_id", "last_timestamp", STATE_VALUES, "n_readings", accumulate).select(*columns)
    merged = saved(merged, "device-state")  # compared below, then written
    # A merge keeps every stored device and yields one row per device, so it
    # changed nothing exactly when no merged row is missing from the stored
    # table; then no new version is written.
    if merged.exceptAll(stored.select(*columns)).isEmpty():
        return stored.select(*columns)
    return table.write(merged)


DEVICE_LATEST_STATE_SQL = """
SELECT device_id, timestamp AS last_timestamp, temp, humidity, battery_level, c02_level, n_readings FROM (
  SELECT *, count(*) OVER (PARTITION BY device_id) AS n_readings,
         row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, temp DESC NULLS LAST,
                            humidity DESC NULLS LAST, battery_level DESC NULLS LAST, c02_level DESC NULLS LAST) AS rn
  FROM device_readings) WHERE rn = 1"""


def battery_replacement_devices(spark: SparkSession, tables: str) -> DataFrame:
    """Devices with an empty battery in a reading at their latest timestamp.

    One aggregate: the max of (timestamp, battery is zero) is, at the latest
    timestamp, true exactly when some reading there shows an empty battery.
    """
    rows = readings(spark, tables)
    newest = F.max(F.struct(F.col("timestamp").alias("t"), F.coalesce(F.col("battery_level") == 0, F.lit(False)).alias("empty")))
    per_device = rows.groupBy("device_id").agg(newest.alias("s"))
    return per_device.where(F.col("s.empty")).select("device_id", F.col("s.t").alias("last_timestamp"))


BATTERY_REPLACEMENT_DEVICES_SQL = """
WITH last AS (SELECT device_id, max(timestamp) AS t FROM device_readings GROUP BY device_id)
SELECT l.device_id, any_value(l.t) AS last_timestamp FROM last l JOIN device_readings r
  ON r.device_id = l.device_id AND r.timestamp = l.t AND r.battery_level = 0
GROUP BY l.device_id"""


def hour_start(ms: str = "timestamp"):
    """The UTC hour holding an epoch-millisecond instant, as a timestamp."""
    c = F.col(ms)
    return F.timestamp_millis(c - F.pmod(c, F.lit(HOUR_MS)))


def hourly_stats(df: DataFrame) -> DataFrame:
    return df.groupBy(hour_start().alias("window_start"), "cca3").agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg("temp").alias("avg_temp"), F.max("c02_level").alias("max_c02")
    )


def hourly_country_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Readings, mean temperature and peak CO2 per country and UTC hour of the
    reading's own timestamp."""
    return hourly_stats(readings(spark, tables))


HOURLY_COUNTRY_STATS_SQL = """
SELECT make_timestamp((timestamp - timestamp % 3600000) * 1000) AS window_start, cca3,
       count(*)::BIGINT AS n_readings, avg(temp) AS avg_temp, max(c02_level) AS max_c02
FROM device_readings GROUP BY ALL"""


def country_temp_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Box plot table of temperatures per country."""
    return D.box_stats(readings(spark, tables), "temp", ["cca3"])


COUNTRY_TEMP_BOX_STATS_SQL = "WITH t AS (SELECT * FROM device_readings WHERE temp IS NOT NULL), " + box_stats_sql("t", "cca3", "temp")


def co2_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Twenty-bin CO2 histogram per country, edges shared by all countries."""
    return D.histogram(readings(spark, tables), "c02_level", 20, ["cca3"])


CO2_HISTOGRAM_SQL = "WITH c AS (SELECT * FROM device_readings WHERE c02_level IS NOT NULL), " + histogram_sql("c", "cca3", "c02_level")


def approx_distinct_devices_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate of distinct devices per country (1% standard error)."""
    return D.approx_distinct(readings(spark, tables), ["cca3"], "device_id", "approx_devices", rsd=0.01)


def approx_country_temp_median(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-based median temperature per country (rank error under 0.01%)."""
    return D.approx_median(readings(spark, tables), "temp", ["cca3"], "median_temp")


def run_telemetry_report(rows: DataFrame, out_dir: str | None = None, view: str = "hot_readings") -> tuple[DataFrame, dict]:
    """The telemetry notebook as a job, over readings from any source with the
    declared fields.

    Counts readings and takes a ten-row preview, writes the hot-and-humid
    readings once and registers them as the temp view ``view``, and writes the
    filtered and per-country result sets to ``out_dir/<name>`` (a new folder per
    run unless one is named).
    Returns the view and the small results (count and preview).
    """
    spark, rows = rows.sparkSession, bind_schema(rows, READING_SCHEMA)
    out_dir = out_dir or run_dir(spark, "telemetry_report")
    small = {"reading_count": rows.count(), "preview": R.preview(rows, 10)}
    saved(hot_rows(rows), "hot-readings").createOrReplaceTempView(view)
    hot = spark.table(view)
    results = {
        "warm_reading_tuples": warm_tuples(rows),
        "charged_devices_by_co2": charged_by_co2(rows),
        "country_means": means_by_country(rows),
        "top_countries_hot": R.top_groups(
            hot, ["cca3"],
            [F.count("device_id").alias("number"), F.avg("humidity").alias("avg_humidity"), F.avg("temp").alias("avg_temp")],
            "number", 20, [F.col("cca3").asc_nulls_first()],
        ),
        "high_co2_readings": R.sort(R.where_above(hot, "c02_level", HIGH_CO2).select("cca3", "c02_level"), "c02_level", descending=True, spread=True),
        "low_battery_devices_by_country": R.top_k(
            R.group_distinct(R.where_equals(hot, "battery_level", 0), ["cca3"], "device_id", "n_devices"),
            "n_devices", 100, [F.col("cca3").asc_nulls_first()],
        ),
    }
    write_all({os.path.join(out_dir, name): frame for name, frame in results.items()})
    return hot, small


def telemetry_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the telemetry report; the result is its registered hot view."""
    view, _small = run_telemetry_report(read_table(spark, tables, "device_readings"))
    return view


TELEMETRY_REPORT_JOB_SQL = HOT_SQL


SILENT_AFTER_MS = 24 * HOUR_MS


def silent_devices(spark: SparkSession, tables: str, silent_after_ms: int = SILENT_AFTER_MS) -> DataFrame:
    """Devices that have gone quiet: their newest reading is at least
    ``silent_after_ms`` (default 24 hours) older than the newest reading of
    any device. One row per such device with the country of that last
    reading, its time and the silence in minutes. The newest overall time is
    one small global aggregate; per-device times are partial aggregates."""
    rows = readings(spark, tables)
    newest = rows.agg(F.max("timestamp")).first()[0]
    if newest is None:
        return spark.createDataFrame([], "device_id bigint, cca3 string, last_timestamp bigint, silent_minutes double")
    last = S.latest_per_key(rows, "device_id", "timestamp", ["cca3"], last="last_timestamp", count=None)
    quiet = last.where(F.lit(newest) - F.col("last_timestamp") >= F.lit(silent_after_ms))
    return quiet.select(
        "device_id", "cca3", "last_timestamp",
        ((F.lit(newest) - F.col("last_timestamp")) / F.lit(60000.0)).alias("silent_minutes"),
    )


SILENT_DEVICES_SQL = """
WITH l AS (SELECT device_id, max(timestamp) AS t FROM device_readings GROUP BY device_id),
c AS (SELECT r.device_id, max(r.cca3) AS cca3 FROM device_readings r JOIN l ON r.device_id = l.device_id AND r.timestamp = l.t
      GROUP BY r.device_id),
g AS (SELECT max(timestamp) AS newest FROM device_readings)
SELECT l.device_id, c.cca3, l.t AS last_timestamp, (g.newest - l.t) / 60000.0 AS silent_minutes
FROM l JOIN c USING (device_id), g WHERE g.newest - l.t >= 86400000"""


HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def late_readings_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Per country and day of reading (UTC), how many readings arrived hours or days
    after they were taken, and the longest delay: how long a stream over the
    readings would have to keep its state."""
    delay = F.floor((F.unix_micros("arrived_at") - F.col("timestamp") * 1000) / F.lit(1000)).cast("long")
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / F.lit(DAY_MS)).cast("int"))
    late = read_table(spark, tables, "reading_arrivals").select("cca3", day.alias("day"), delay.alias("delay"))
    return late.groupBy("cca3", "day").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if((F.col("delay") >= HOUR_MS) & (F.col("delay") < DAY_MS)).alias("n_hours_late"),
        F.count_if(F.col("delay") >= DAY_MS).alias("n_days_late"),
        F.max("delay").alias("max_delay_ms"),
    )


LATE_READINGS_BY_COUNTRY_SQL = """
WITH d AS (SELECT cca3, CAST(make_timestamp(timestamp * 1000) AS DATE) AS day,
                  epoch_us(arrived_at) - timestamp * 1000 AS us FROM reading_arrivals)
SELECT cca3, day, count(*), count(*) FILTER (us >= 3600000000 AND us < 86400000000),
       count(*) FILTER (us >= 86400000000), CAST(floor(max(us) / 1000) AS BIGINT)
FROM d GROUP BY cca3, day"""


def co2_episodes(spark: SparkSession, tables: str, above: int = 1400) -> DataFrame:
    """Stretches of high CO2 per device: moments above ``above`` ppm with no lower
    moment between them. Several readings of one moment count as their highest."""
    moments = (
        readings(spark, tables).where(F.col("c02_level").isNotNull())
        .groupBy("device_id", "timestamp").agg(F.max("c02_level").alias("level"))
    )
    # High moments that follow each other have seen the same number of lower ones. A busy
    # device is spread over ranges of time; one row per device and range carries the count on.
    dealt = saved(moments.repartitionByRange("device_id", "timestamp").withColumn("range", F.spark_partition_id()), "moment-ranges")
    lower = F.count(F.when(F.col("level") <= above, 1))
    ranges = dealt.groupBy("device_id", "range").agg(lower.alias("lower"))
    upto = F.sum("lower").over(Window.partitionBy("device_id").orderBy("range"))
    ranges = ranges.select("device_id", "range", (upto - F.col("lower")).alias("earlier"))
    so_far = Window.partitionBy("device_id", "range").orderBy("timestamp")
    marked = dealt.withColumn("here", lower.over(so_far)).join(ranges, ["device_id", "range"]).withColumn("breaks", F.col("here") + F.col("earlier"))
    return marked.where(F.col("level") > above).groupBy("device_id", "breaks").agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"),
        F.count(F.lit(1)).alias("n_moments"), F.max("level").alias("peak_c02"),
    ).drop("breaks")


CO2_EPISODES_SQL = """
WITH m AS (SELECT device_id, timestamp AS t, max(c02_level) AS level FROM device_readings
           WHERE c02_level IS NOT NULL GROUP BY device_id, timestamp),
b AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY t)
              - row_number() OVER (PARTITION BY device_id, level > 1400 ORDER BY t) AS run FROM m)
SELECT device_id, min(t), max(t), count(*), max(level) FROM b WHERE level > 1400 GROUP BY device_id, run"""


def device_temp_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Thermometers against their peers: for each device, the mean of its temperatures and
    of what the other devices of its country showed in the same hour, per reading.

    Peers are the sums of the country and hour less the device's own, so no two readings
    are paired. Readings are added up per device first; a busy country and hour is then as
    many rows as it has devices.
    """
    rows = readings(spark, tables).where("temp IS NOT NULL AND cca3 IS NOT NULL")
    hour = F.floor(F.col("timestamp") / HOUR_MS).alias("hour")
    own = saved(rows.groupBy("cca3", hour, "device_id").agg(F.count(F.lit(1)).alias("n"), F.sum("temp").alias("total")), "device-hours")
    every = own.groupBy("cca3", "hour").agg(F.sum("n").alias("all_n"), F.sum("total").alias("all_total"))
    compared = own.join(every, ["cca3", "hour"]).where("all_n > n")
    peers = (F.col("all_total") - F.col("total")) / (F.col("all_n") - F.col("n"))
    return compared.groupBy("device_id").agg(
        F.sum("n").alias("n_compared"), (F.sum("total") / F.sum("n")).alias("avg_temp"), (F.sum(F.col("n") * peers) / F.sum("n")).alias("avg_peer_temp")
    )


DEVICE_TEMP_CALIBRATION_SQL = """
WITH r AS (SELECT device_id, cca3, timestamp // 3600000 AS hour, temp FROM device_readings WHERE temp IS NOT NULL AND cca3 IS NOT NULL),
o AS (SELECT cca3, hour, device_id, count(*) AS n, sum(temp) AS total FROM r GROUP BY ALL),
p AS (SELECT a.device_id, a.cca3, a.hour, sum(b.total) / sum(b.n) AS peer
      FROM o a JOIN o b ON a.cca3 = b.cca3 AND a.hour = b.hour AND a.device_id <> b.device_id GROUP BY ALL)
SELECT device_id, count(*)::BIGINT AS n_compared, avg(temp) AS avg_temp, avg(peer) AS avg_peer_temp
FROM r JOIN p USING (device_id, cca3, hour) GROUP BY device_id"""


DEEPEST_ZOOM = 8


def map_tiles(rows: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """Readings on a world map: (zoom, x, y, n_readings, n_devices, avg_temp, max_c02) for
    each cell with readings, at zooms 0 to ``deepest``. Zoom z has 2^z columns from west to
    east and 2^z rows from north to south. Readings without a position on the map are left out.

    A cell's column and row, halved, are those of the cell around it one zoom up. So readings
    are added up once per device and smallest cell, and all zooms come from those sums. They
    are dealt by device, which lets every task count its devices by itself.
    """
    side = 1 << deepest
    # NaN is greater than every number here, so it is out of range too.
    placed = rows.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    cell = lambda share: F.least(F.floor(share * side), F.lit(side - 1)).cast("int")
    smallest = placed.groupBy(
        "device_id", cell((F.col("longitude") + 180) / 360).alias("x"), cell((90 - F.col("latitude")) / 180).alias("y")
    ).agg(F.count(F.lit(1)).alias("n"), F.count("temp").alias("n_temp"), F.sum(F.col("temp").cast("double")).alias("temp"), F.max("c02_level").alias("c02"))
    sums = [F.sum("n").alias("n"), F.sum("n_temp").alias("n_temp"), F.sum("temp").alias("temp"), F.max("c02").alias("c02")]
    up = lambda c: F.call_function("shiftright", F.col(c), deepest - F.col("zoom")).alias(c)
    zoomed = smallest.repartition("device_id").withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    devices = zoomed.select("device_id", "zoom", up("x"), up("y"), "n", "n_temp", "temp", "c02").groupBy("device_id", "zoom", "x", "y").agg(*sums)
    return devices.groupBy("zoom", "x", "y").agg(F.count(F.lit(1)).alias("n_devices"), *sums).select(
        "zoom", "x", "y", F.col("n").alias("n_readings"), "n_devices",
        F.when(F.col("n_temp") > 0, F.col("temp") / F.col("n_temp")).alias("avg_temp"), F.col("c02").alias("max_c02"),
    )


def telemetry_map_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """The telemetry map, from the whole world down to small areas."""
    return map_tiles(readings(spark, tables))


TELEMETRY_MAP_TILES_SQL = """
SELECT zoom::INTEGER, least(floor((longitude + 180) / 360 * 2 ** zoom), 2 ** zoom - 1)::INTEGER AS x,
       least(floor((90 - latitude) / 180 * 2 ** zoom), 2 ** zoom - 1)::INTEGER AS y, count(*)::BIGINT AS n_readings,
       count(DISTINCT device_id)::BIGINT AS n_devices, avg(temp) AS avg_temp, max(c02_level)::BIGINT AS max_c02
FROM device_readings, range(9) z(zoom) WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL"""
