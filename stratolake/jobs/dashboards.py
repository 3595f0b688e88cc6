"""Dashboard and validation queries over the hourly and daily tables.

Each query has its result stated as SQL over the input tables (constants
ending in ``_SQL``); the tests run that SQL in DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratolake.functions.timefmt import as_date, midnight_days_before
from stratolake.operators.quality import enforce
from stratolake.operators.rollup import day_means, hourly_means_by_day, latest_dates
from stratolake.operators.tables import calendar, latest_daily, present, with_date_key
from stratolake.schemas import MEASURES
from stratolake.session import prepare
from stratolake.sources.tables import read_table


def _hourly(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "weather_hourly")


def _daily(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "weather_daily")


# The date dimension stated in SQL: default range, Sunday = 0, names padded to nine.
DIM_DATE_SQL = """
SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       rpad(dayname(d), 9, ' ') AS day_name, rpad(monthname(d), 9, ' ') AS month_name,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT CAST(generate_series AS DATE) AS d
      FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY))
"""


def hourly_trends(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """Hourly readings whose calendar date lies in [from_date, to_date]; open ends when None."""
    hourly = _hourly(spark, root).where(F.col("timestamp").isNotNull())
    if from_date is not None:
        hourly = hourly.where(F.col("timestamp") >= midnight_days_before(from_date, 0))
    if to_date is not None:
        hourly = hourly.where(F.col("timestamp") < midnight_days_before(as_date(to_date) + dt.timedelta(days=1), 0))
    return hourly.select("location_id", "timestamp", "temperature", "humidity")


HOURLY_TRENDS_SQL = """
SELECT location_id, "timestamp", temperature, humidity FROM weather_hourly WHERE "timestamp" IS NOT NULL
"""


def join_daily_dim(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary rows with the calendar attributes of their date."""
    daily = _daily(spark, root).withColumnRenamed("date", "date_key")
    return daily.join(calendar(spark), "date_key").select(
        "location_id", "date_key", *MEASURES, "year", "month", "day", "day_of_week", "day_name",
        "month_name", "is_weekend")


JOIN_DAILY_DIM_SQL = f"""
SELECT w.location_id, d.date_key, w.avg_temperature, w.min_temperature, w.max_temperature, w.avg_humidity,
       d.year, d.month, d.day, d.day_of_week, d.day_name, d.month_name, d.is_weekend
FROM weather_daily w JOIN ({DIM_DATE_SQL}) d ON w.date = d.date_key
"""


def hourly_with_calendar(spark: SparkSession, root: str) -> DataFrame:
    hourly = with_date_key(_hourly(spark, root).where(F.col("timestamp").isNotNull()))
    return hourly.join(calendar(spark), "date_key")


def join_hourly_dim(spark: SparkSession, root: str) -> DataFrame:
    """Hourly readings with the calendar attributes of their date key (many to one)."""
    return hourly_with_calendar(spark, root).select(
        "location_id", "timestamp", "date_key", "temperature", "humidity", "year", "month",
        "day_of_week", "day_name", "is_weekend")


JOIN_HOURLY_DIM_SQL = f"""
SELECT h.location_id, h."timestamp", d.date_key, h.temperature, h.humidity, d.year, d.month,
       d.day_of_week, d.day_name, d.is_weekend
FROM weather_hourly h JOIN ({DIM_DATE_SQL}) d ON CAST(h."timestamp" AS DATE) = d.date_key
"""


def daily_temperature_trends(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per location and day from as_of minus 7 days onward: mean, least and greatest
    temperature of the daily table, oldest first."""
    start = as_date(as_of) - dt.timedelta(days=7)
    daily = _daily(spark, root).where(F.col("date") >= F.lit(start))
    joined = daily.join(calendar(spark), daily["date"] == F.col("date_key"))
    out = joined.groupBy("location_id", "date").agg(
        F.avg("avg_temperature").alias("avg_temperature"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"))
    return out.orderBy(F.asc_nulls_last("date"), "location_id")


DAILY_TEMPERATURE_TRENDS_SQL = f"""
SELECT w.location_id, w.date, avg(w.avg_temperature) AS avg_temperature,
       min(w.min_temperature) AS min_temperature, max(w.max_temperature) AS max_temperature
FROM weather_daily w JOIN ({DIM_DATE_SQL}) d ON w.date = d.date_key
WHERE w.date >= CAST(current_date AS DATE) - INTERVAL 7 DAY
GROUP BY w.location_id, w.date
"""


def hourly_patterns(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per location and hour of day: mean temperature and humidity over readings
    from midnight of as_of minus one day onward (future hours included)."""
    hourly = _hourly(spark, root).where(F.col("timestamp") >= midnight_days_before(as_of, 1))
    out = hourly.groupBy("location_id", F.hour("timestamp").cast("int").alias("hour")).agg(
        F.avg(present(F.col("temperature"))).alias("avg_temp"),
        F.avg(present(F.col("humidity"))).alias("avg_humidity"))
    return out.orderBy("hour", "location_id")


HOURLY_PATTERNS_SQL = """
SELECT location_id, CAST(hour("timestamp") AS INTEGER) AS hour,
       avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS avg_temp,
       avg(CASE WHEN NOT isnan(humidity) THEN humidity END) AS avg_humidity
FROM weather_hourly
WHERE "timestamp" >= CAST(CAST(current_date AS DATE) - INTERVAL 1 DAY AS TIMESTAMP)
GROUP BY 1, 2
"""


def temperature_humidity_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each exact (temperature, humidity) pair occurs per location, most frequent first."""
    hourly = _hourly(spark, root)
    out = hourly.groupBy("location_id", present(F.col("temperature")).alias("temperature"),
                         present(F.col("humidity")).alias("humidity")).agg(
        F.count(F.lit(1)).alias("frequency"))
    return out.orderBy(F.desc("frequency"), "location_id", "temperature", "humidity")


TEMPERATURE_HUMIDITY_FREQUENCY_SQL = """
SELECT location_id, CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature,
       CASE WHEN NOT isnan(humidity) THEN humidity END AS humidity, count(*) AS frequency
FROM weather_hourly GROUP BY 1, 2, 3
"""


def latest_daily_averages(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Per location, daily means of the hourly table for its seven latest dates, newest first.

    Rows without a timestamp form one group with a null date, which sorts first.
    The per-location window runs over one row per date, so its size is bounded
    by the calendar, not by the number of readings.
    """
    return latest_dates(day_means(_hourly(spark, root)), days)


LATEST_DAILY_AVERAGES_SQL = """
SELECT location_id, date, avg_temp, avg_humidity FROM (
  SELECT location_id, date, avg_temp, avg_humidity,
         row_number() OVER (PARTITION BY location_id ORDER BY date DESC NULLS FIRST) AS rk
  FROM (SELECT location_id, CAST("timestamp" AS DATE) AS date,
               avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS avg_temp,
               avg(CASE WHEN NOT isnan(humidity) THEN humidity END) AS avg_humidity
        FROM weather_hourly GROUP BY 1, 2))
WHERE rk <= 7
"""

# weather_daily with one row per key: the latest updated_at wins.
LATEST_DAILY_SUBQUERY = """
(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, date
        ORDER BY updated_at DESC, updated_run DESC, avg_temperature DESC, min_temperature DESC,
                 max_temperature DESC, avg_humidity DESC) AS _rn FROM weather_daily) WHERE _rn = 1)
"""


def weather_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the mean over locations of the daily means; each location weighs equally."""
    daily = latest_daily(_daily(spark, root))
    out = daily.groupBy("date").agg(
        F.avg("avg_temperature").alias("avg_temperature"),
        F.avg("avg_humidity").alias("avg_humidity"),
        F.count(F.lit(1)).alias("locations"))
    return out.orderBy(F.asc_nulls_last("date"))


WEATHER_OVERVIEW_SQL = f"""
SELECT date, avg(avg_temperature) AS avg_temperature, avg(avg_humidity) AS avg_humidity,
       count(*) AS locations
FROM {LATEST_DAILY_SUBQUERY} GROUP BY date
"""


def top_k_dates(spark: SparkSession, root: str, k: int = 7) -> DataFrame:
    """Per location, the daily rows of its k latest dates; rank 1 is the latest."""
    daily = latest_daily(_daily(spark, root))
    w = Window.partitionBy("location_id").orderBy(F.desc("date"))
    ranked = daily.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("location_id", "date", "rank", *MEASURES)


TOP_K_DATES_SQL = f"""
SELECT location_id, date, CAST(rk AS INTEGER) AS rank, avg_temperature, min_temperature,
       max_temperature, avg_humidity
FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY date DESC) AS rk
      FROM {LATEST_DAILY_SUBQUERY}) WHERE rk <= 7
"""


def check_freshness(spark: SparkSession, root: str, as_of=None, enforce_checks: bool = False) -> DataFrame:
    """Per location (active, or with readings): latest date and yesterday's reading
    count; fails when yesterday has none, even if later dates exist. With
    ``enforce_checks`` a failing location raises."""
    yesterday = as_date(as_of) - dt.timedelta(days=1)
    day = F.to_date("timestamp")
    per_loc = _hourly(spark, root).groupBy("location_id").agg(
        F.max(day).alias("latest_date"),
        F.count_if(day == F.lit(yesterday)).alias("yesterday_rows"))
    active = read_table(spark, root, "locations").where(F.col("active")).select("location_id").distinct()
    out = per_loc.join(active, "location_id", "full_outer")
    rows = F.coalesce(F.col("yesterday_rows"), F.lit(0)).cast("long")
    report = out.select("location_id", "latest_date", rows.alias("yesterday_rows"),
                        F.when(rows > 0, "pass").otherwise("fail").alias("status"))
    return enforce(report) if enforce_checks else report


CHECK_FRESHNESS_SQL = """
SELECT coalesce(h.location_id, l.location_id) AS location_id, h.latest_date,
       CAST(coalesce(h.yesterday_rows, 0) AS BIGINT) AS yesterday_rows,
       CASE WHEN coalesce(h.yesterday_rows, 0) > 0 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT location_id, max(CAST("timestamp" AS DATE)) AS latest_date,
             count(*) FILTER (WHERE CAST("timestamp" AS DATE) = CAST(current_date AS DATE) - INTERVAL 1 DAY)
               AS yesterday_rows
      FROM weather_hourly GROUP BY location_id) h
FULL OUTER JOIN (SELECT DISTINCT location_id FROM locations WHERE active) l ON h.location_id = l.location_id
"""


def check_table_growth(spark: SparkSession, root: str) -> DataFrame:
    """Completed load runs and how many hours first appeared with them; 0 means stalled."""
    hourly = _hourly(spark, root).where(F.col("timestamp").isNotNull())
    first_runs = hourly.groupBy("location_id", "timestamp").agg(F.min("loaded_run").alias("run_date"))
    new_keys = first_runs.groupBy("location_id", "run_date").agg(F.count(F.lit(1)).alias("new_keys"))
    ledger = read_table(spark, root, "run_ledger")
    loads = (ledger.where((F.col("stage") == "load") & (F.col("status") == "success"))
             .select("location_id", "run_date").distinct())
    out = loads.join(new_keys, ["location_id", "run_date"], "left")
    n = F.coalesce(F.col("new_keys"), F.lit(0)).cast("long")
    return out.select("location_id", "run_date", n.alias("new_keys"),
                      F.when(n == 0, "stalled").otherwise("growing").alias("status"))


CHECK_TABLE_GROWTH_SQL = """
SELECT l.location_id, l.run_date, CAST(coalesce(k.new_keys, 0) AS BIGINT) AS new_keys,
       CASE WHEN coalesce(k.new_keys, 0) = 0 THEN 'stalled' ELSE 'growing' END AS status
FROM (SELECT DISTINCT location_id, run_date FROM run_ledger WHERE stage = 'load' AND status = 'success') l
LEFT JOIN (SELECT location_id, run_date, count(*) AS new_keys
           FROM (SELECT location_id, "timestamp", min(loaded_run) AS run_date
                 FROM weather_hourly WHERE "timestamp" IS NOT NULL GROUP BY 1, 2)
           GROUP BY 1, 2) k
  ON l.location_id = k.location_id AND l.run_date = k.run_date
"""

# Two means agree when they differ by at most this much.
RECONCILE_TOLERANCE = 1e-6


def reconcile_daily(spark: SparkSession, root: str, tolerance: float = RECONCILE_TOLERANCE) -> DataFrame:
    """The daily table against the hourly table re-aggregated per day; report only."""
    hourly = hourly_means_by_day(_hourly(spark, root)).select(
        "location_id", "date", F.col("avg_temperature").alias("h_temp"),
        F.col("avg_humidity").alias("h_hum"), F.lit(True).alias("_h"))
    daily = latest_daily(_daily(spark, root)).select(
        "location_id", "date", F.col("avg_temperature").alias("d_temp"),
        F.col("avg_humidity").alias("d_hum"), F.lit(True).alias("_d"))
    both = daily.join(hourly, ["location_id", "date"], "full_outer")
    t_diff = F.col("d_temp") - F.col("h_temp")
    h_diff = F.col("d_hum") - F.col("h_hum")

    def within(d):
        return F.coalesce(F.abs(d) <= tolerance, F.lit(False))

    status = (F.when(F.col("_h").isNull(), "daily_only")
               .when(F.col("_d").isNull(), "hourly_only")
               .when(within(t_diff) & within(h_diff), "match")
               .otherwise("differs"))
    return both.select("location_id", "date", F.col("d_temp").alias("daily_avg_temperature"),
                       F.col("h_temp").alias("hourly_avg_temperature"),
                       t_diff.alias("temperature_diff"), h_diff.alias("humidity_diff"), status.alias("status"))


RECONCILE_DAILY_SQL = f"""
SELECT coalesce(d.location_id, h.location_id) AS location_id, coalesce(d.date, h.date) AS date,
       d.avg_temperature AS daily_avg_temperature, h.t AS hourly_avg_temperature,
       d.avg_temperature - h.t AS temperature_diff, d.avg_humidity - h.u AS humidity_diff,
       CASE WHEN h.location_id IS NULL THEN 'daily_only'
            WHEN d.location_id IS NULL THEN 'hourly_only'
            WHEN coalesce(abs(d.avg_temperature - h.t) <= 1e-6, false)
             AND coalesce(abs(d.avg_humidity - h.u) <= 1e-6, false) THEN 'match'
            ELSE 'differs' END AS status
FROM {LATEST_DAILY_SUBQUERY} d
FULL OUTER JOIN (SELECT location_id, CAST("timestamp" AS DATE) AS date,
                        avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS t,
                        avg(CASE WHEN NOT isnan(humidity) THEN humidity END) AS u
                 FROM weather_hourly WHERE "timestamp" IS NOT NULL GROUP BY 1, 2) h
  ON d.location_id = h.location_id AND d.date = h.date
"""


def hourly_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per location and calendar day from its first to its last reading, the distinct hours
    stored and the hours missing out of 24; only days with a gap, also those without any reading."""
    hourly = _hourly(spark, root).where(F.col("timestamp").isNotNull())
    per_day = hourly.groupBy("location_id", F.to_date("timestamp").alias("date")).agg(
        F.count_distinct(F.hour("timestamp")).alias("hours_present"))
    days = per_day.groupBy("location_id").agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    present = F.coalesce("hours_present", F.lit(0))
    return days.join(per_day, ["location_id", "date"], "left").where(present < 24).select(
        "location_id", "date", present.alias("hours_present"), (24 - present).alias("hours_missing"))


HOURLY_COVERAGE_GAPS_SQL = """
WITH per_day AS (
  SELECT location_id, CAST("timestamp" AS DATE) AS date, count(DISTINCT hour("timestamp")) AS hours
  FROM weather_hourly WHERE "timestamp" IS NOT NULL GROUP BY 1, 2),
days AS (
  SELECT location_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM per_day GROUP BY location_id)
SELECT location_id, date, coalesce(hours, 0) AS hours_present, 24 - coalesce(hours, 0) AS hours_missing
FROM days LEFT JOIN per_day USING (location_id, date) WHERE coalesce(hours, 0) < 24
"""


# Display labels of the dashboard model.
LABELS = {"timestamp": "Date/Time", "temperature": "Temperature (°C)", "humidity": "Humidity (%)"}


def semantic_view(spark: SparkSession, root: str, view_name: str = "weather_hourly_labelled") -> DataFrame:
    """The hourly readings with their display labels, registered as a temporary view
    for dashboard SQL; returns the view."""
    labelled = _hourly(spark, root).select("location_id", "timestamp", "temperature", "humidity") \
        .withColumnsRenamed(LABELS)
    labelled.createOrReplaceTempView(view_name)
    return spark.table(view_name)


SEMANTIC_VIEW_SQL = """
SELECT location_id, "timestamp" AS "Date/Time", temperature AS "Temperature (°C)", humidity AS "Humidity (%)"
FROM weather_hourly
"""
