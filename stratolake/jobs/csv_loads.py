"""Jobs that load batches of silver CSV objects into the stored keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratolake.jobs.lake import SILVER_BUILD_SQL
from stratolake.operators.rollup import daily_summary
from stratolake.plans.history import import_history, read_csv_imports, with_source
from stratolake.plans.lake import Lake
from stratolake.plans.tables import (
    DAILY_KEY, HOURLY_KEY, append_hourly, daily_batch, hourly_batch, read_daily, read_hourly, upsert_daily,
)
from stratolake.schemas import MEASURES
from stratolake.session import fresh_dir, prepare
from stratolake.sources.silver_csv import clean_lines, scan_silver_files
from stratolake.sources.tables import read_table


def silver_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed lines of the newest copy of every silver CSV object, with an ok flag per line."""
    prepare(spark)
    return scan_silver_files(read_table(spark, root, "silver_files"))


# Newest object per run, its lines split, numbered and typed.
SILVER_CSV_SCAN_SQL = r"""
WITH obj AS (
  SELECT location_id, run_date, arg_max(body, (written_at, file_id)) AS body FROM silver_files GROUP BY 1, 2),
raw AS (
  SELECT location_id, run_date, unnest(arr) AS line, generate_subscripts(arr, 1) AS i
  FROM (SELECT location_id, run_date, string_split(replace(body, chr(13), ''), chr(10)) AS arr FROM obj)),
data AS (
  SELECT location_id, run_date, i, string_split(replace(line, '"', ''), ',') AS f FROM raw
  WHERE trim(line) <> '' AND lower(replace(trim(line), '"', '')) <> 'timestamp,temperature,humidity'),
typed AS (
  SELECT location_id, run_date,
         row_number() OVER (PARTITION BY location_id, run_date ORDER BY i) AS line_no,
         CASE WHEN regexp_full_match(trim(f[1]), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}(:[0-9]{2})?)')
              THEN TRY_CAST(trim(f[1]) AS TIMESTAMP) END AS ts,
         trim(f[2]) AS t, trim(f[3]) AS h
  FROM data),
checked AS (
  SELECT *, ts IS NOT NULL
            AND (t IS NULL OR t = '' OR TRY_CAST(t AS DOUBLE) IS NOT NULL)
            AND (h IS NULL OR h = '' OR TRY_CAST(h AS DOUBLE) IS NOT NULL) AS ok
  FROM typed)
SELECT location_id, run_date, CAST(line_no AS INTEGER) AS line_no, ok,
       CASE WHEN ok THEN ts END AS "timestamp",
       CASE WHEN ok AND t <> '' THEN TRY_CAST(t AS DOUBLE) END AS temperature,
       CASE WHEN ok AND h <> '' THEN TRY_CAST(h AS DOUBLE) END AS humidity
FROM checked
"""


def hourly_insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Add the hours of a silver CSV batch that the stored hourly table lacks.

    Objects with a bad line are skipped whole; within the batch the first line in
    run_date, line_no order wins. Stored rows are never rewritten: the new rows
    are written in one job.
    """
    prepare(spark)
    lake = Lake(fresh_dir(spark, "hourly_insert_if_absent"))
    stored = read_table(spark, root, "weather_hourly")
    lines = clean_lines(read_table(spark, root, "silver_files"))
    append_hourly(spark, hourly_batch(lines, order=("run_date", "line_no")), lake.hourly_table, stored)
    return read_hourly(spark, lake.hourly_table, stored).select(*HOURLY_KEY, "temperature", "humidity")


HOURLY_INSERT_IF_ABSENT_SQL = f"""
WITH lines AS ({SILVER_CSV_SCAN_SQL}),
good AS (SELECT * FROM lines l WHERE "timestamp" IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM lines b WHERE NOT b.ok AND b.location_id = l.location_id AND b.run_date = l.run_date)),
firsts AS (SELECT location_id, "timestamp", arg_min_null(temperature, (run_date, line_no)) AS temperature,
                  arg_min_null(humidity, (run_date, line_no)) AS humidity FROM good GROUP BY 1, 2)
SELECT location_id, "timestamp", temperature, humidity FROM weather_hourly
UNION ALL
SELECT f.location_id, f."timestamp", f.temperature, f.humidity FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM weather_hourly w
                  WHERE w.location_id = f.location_id AND w."timestamp" = f."timestamp")
"""


def daily_summary_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Summarise a silver CSV batch per run and day and upsert it into the stored daily table.

    Only the months holding touched days are written.
    """
    prepare(spark)
    lake = Lake(fresh_dir(spark, "daily_summary_upsert"))
    stored = read_table(spark, root, "weather_daily")
    lines = clean_lines(read_table(spark, root, "silver_files"))
    upsert_daily(spark, daily_batch(daily_summary(lines)), lake.daily_table, stored)
    return read_daily(spark, lake.daily_table, stored).select(*DAILY_KEY, *MEASURES)


DAILY_SUMMARY_UPSERT_SQL = f"""
WITH lines AS ({SILVER_CSV_SCAN_SQL}),
good AS (SELECT * FROM lines l WHERE "timestamp" IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM lines b WHERE NOT b.ok AND b.location_id = l.location_id AND b.run_date = l.run_date)),
gold AS (SELECT location_id, run_date, CAST("timestamp" AS DATE) AS date, avg(temperature) AS a,
                min(temperature) AS mn, max(temperature) AS mx, avg(humidity) AS h FROM good GROUP BY 1, 2, 3),
latest AS (SELECT location_id, date, arg_max_null(a, run_date) AS a, arg_max_null(mn, run_date) AS mn,
                  arg_max_null(mx, run_date) AS mx, arg_max_null(h, run_date) AS h FROM gold GROUP BY 1, 2)
SELECT location_id, date, avg_temperature, min_temperature, max_temperature, avg_humidity FROM weather_daily w
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.location_id = w.location_id AND l.date = w.date)
UNION ALL
SELECT location_id, date, a, mn, mx, h FROM latest
"""


def import_silver_history(spark: SparkSession, root: str) -> DataFrame:
    """Take older CSV objects into a new lake beside the documents; the hourly table with the source of each row."""
    prepare(spark)
    lake = Lake(fresh_dir(spark, "import_silver_history"))
    import_history(spark, read_table(spark, root, "forecast_docs"), read_table(spark, root, "silver_files"), lake)
    return with_source(read_hourly(spark, lake.hourly_table), read_csv_imports(spark, lake))


IMPORT_SILVER_HISTORY_SQL = f"""
WITH documents AS ({SILVER_BUILD_SQL}),
lines AS ({SILVER_CSV_SCAN_SQL}),
good AS (
  SELECT location_id, run_date FROM lines GROUP BY 1, 2
  HAVING bool_and(ok AND "timestamp" IS NOT NULL AND coalesce(NOT isnan(temperature) AND humidity BETWEEN 0 AND 100, false))),
both_sources AS (
  SELECT location_id, run_date, pos, "timestamp", temperature, humidity, 'document' AS source FROM documents
  UNION ALL
  SELECT location_id, run_date, line_no, "timestamp", temperature, humidity, 'csv' FROM lines JOIN good USING (location_id, run_date)
  WHERE (location_id, run_date) NOT IN (SELECT DISTINCT location_id, run_date FROM documents))
SELECT location_id, "timestamp", temperature, humidity, run_date AS source_run, source FROM both_sources
QUALIFY row_number() OVER (PARTITION BY location_id, "timestamp" ORDER BY run_date, pos) = 1
"""
