"""What the forecasts add up to: gapless hourly series, unusual days, and frost and heat spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratolake.jobs.lake import DAILY_SUMMARY_LOAD_SQL, SILVER_BUILD_SQL, accepted_readings, gold_rows
from stratolake.operators import series
from stratolake.plans.tables import daily_batch


def continuous_hourly_series(spark: SparkSession, root: str, max_gap: int = 48) -> DataFrame:
    """Every hour of each location from its first to its last, from the newest forecasts, short gaps filled."""
    return series.every_hour(series.newest_readings(accepted_readings(spark, root)), max_gap)


CONTINUOUS_HOURLY_SERIES_SQL = f"""
WITH best AS (
  SELECT location_id, "timestamp", temperature, humidity, run_date FROM ({SILVER_BUILD_SQL})
  WHERE temperature BETWEEN -50 AND 60 AND date_trunc('hour', "timestamp") = "timestamp"
  QUALIFY row_number() OVER (PARTITION BY location_id, "timestamp" ORDER BY run_date DESC, pos) = 1),
hours AS (
  SELECT location_id, unnest(generate_series(min("timestamp"), max("timestamp"), INTERVAL 1 HOUR)) AS "timestamp"
  FROM best GROUP BY location_id),
held AS (
  SELECT h.location_id, h."timestamp", b.temperature, b.humidity, b.run_date, b."timestamp" AS own
  FROM hours h LEFT JOIN best b USING (location_id, "timestamp")),
near AS (
  SELECT *, last_value(own IGNORE NULLS) OVER back AS b, last_value(temperature IGNORE NULLS) OVER back AS bt,
         last_value(humidity IGNORE NULLS) OVER back AS bh, first_value(own IGNORE NULLS) OVER ahead AS a,
         first_value(temperature IGNORE NULLS) OVER ahead AS nt, first_value(humidity IGNORE NULLS) OVER ahead AS nh,
         date_diff('hour', last_value(own IGNORE NULLS) OVER (PARTITION BY location_id ORDER BY "timestamp"),
                   first_value(own IGNORE NULLS) OVER (PARTITION BY location_id ORDER BY "timestamp"
                                                       ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) - 1 AS gap
  FROM held
  WINDOW back AS (PARTITION BY location_id, hour("timestamp") ORDER BY "timestamp"),
         ahead AS (PARTITION BY location_id, hour("timestamp") ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
lines AS (
  SELECT *, own IS NULL AND gap <= 48 AND a IS NOT NULL AND b IS NOT NULL AS fills,
         epoch("timestamp" - b) / epoch(a - b) AS share FROM near)
SELECT location_id, "timestamp", CASE WHEN fills THEN bt + (nt - bt) * share ELSE temperature END AS temperature,
       CASE WHEN fills THEN bh + (nh - bh) * share ELSE humidity END AS humidity,
       CASE WHEN own IS NOT NULL THEN 'forecast' WHEN fills THEN 'filled' ELSE 'missing' END AS state, run_date AS source_run
FROM lines
"""


def temperature_anomalies(spark: SparkSession, root: str, window: int = 7, min_days: int = 5) -> DataFrame:
    """Days against what is usual at their location at that time of year."""
    return series.anomalies(daily_batch(gold_rows(spark, root)), window, min_days)


_PLAUSIBLE_DAYS = f"""SELECT * FROM ({DAILY_SUMMARY_LOAD_SQL})
  WHERE min_temperature BETWEEN -50 AND 60 AND max_temperature BETWEEN -50 AND 60"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH days AS ({_PLAUSIBLE_DAYS}),
years AS (SELECT unnest(generate_series(min(year(date)) - 1, max(year(date)) + 1)) AS y FROM days),
around AS (
  SELECT location_id, date, avg_temperature, CAST(date + to_years(CAST(y - year(date) AS INTEGER)) AS DATE) AS at
  FROM days, years WHERE y <> year(date))
SELECT a.location_id, a.date, a.avg_temperature, avg(d.avg_temperature) AS usual_temperature,
       a.avg_temperature - avg(d.avg_temperature) AS anomaly, count(*) AS days
FROM around a JOIN days d ON d.location_id = a.location_id AND d.date BETWEEN a.at - 7 AND a.at + 7
GROUP BY 1, 2, 3 HAVING count(*) >= 5
"""


def temperature_spells(spark: SparkSession, root: str, frost_below: float = 0.0, heat_above: float = 30.0,
                       min_days: int = 3) -> DataFrame:
    """Days in a row with freezing or hot temperatures, with their length and extreme."""
    return series.spells(daily_batch(gold_rows(spark, root)), frost_below, heat_above, min_days)


TEMPERATURE_SPELLS_SQL = f"""
WITH days AS ({_PLAUSIBLE_DAYS}),
marked AS (
  SELECT location_id, 'frost' AS kind, date, min_temperature AS value FROM days WHERE min_temperature < 0
  UNION ALL SELECT location_id, 'heat', date, max_temperature FROM days WHERE max_temperature > 30),
begun AS (
  SELECT *, coalesce(date - lag(date) OVER (PARTITION BY location_id, kind ORDER BY date) > 1, true) AS begins FROM marked),
numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY location_id, kind ORDER BY date) AS spell FROM begun)
SELECT location_id, kind, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
       CASE WHEN kind = 'frost' THEN min(value) ELSE max(value) END AS extreme
FROM numbered GROUP BY location_id, kind, spell HAVING count(*) >= 3
"""
