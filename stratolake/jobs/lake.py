"""Jobs over landed forecast documents: bronze, silver, gold and the keyed loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratolake.functions.objectkeys import run_date_from_key
from stratolake.jobs.checks import QUALITY_SUITE_SQL
from stratolake.jobs.dashboards import LATEST_DAILY_AVERAGES_SQL
from stratolake.operators import gate as gate_ops
from stratolake.operators.keyed import first_per_key
from stratolake.operators.payload import scanned, with_shape, flatten
from stratolake.plans import ingest
from stratolake.plans.lake import Lake, read_quarantine
from stratolake.plans.tables import (
    HOURLY_KEY, DAILY_KEY, append_hourly, daily_batch, hourly_batch, latest_day_means, load_report, read_daily, read_hourly,
    upsert_daily,
)
from stratolake.schemas import MEASURES
from stratolake.session import fresh_dir, prepare
from stratolake.sources.bronze import landed, latest_by_date, latest_per_run, read_bronze
from stratolake.sources.tables import on_all_cores, read_table

RUN = ["location_id", "run_date"]


def _docs(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "forecast_docs")


def bronze_runs(spark: SparkSession, root: str) -> DataFrame:
    """Landed document of every run, computed from the landing records."""
    return latest_per_run(_docs(spark, root))


def accepted_readings(spark: SparkSession, root: str) -> DataFrame:
    """Silver readings of every accepted run, computed without writing."""
    return gate_ops.readings(gate_ops.gate(bronze_runs(spark, root)))


def landed_summaries(docs: DataFrame) -> DataFrame:
    """Daily summaries of every accepted run of landing records.

    Each document is summarised before a run's landed one is picked, so that
    shuffle moves a few small structs and no bodies. If the landed document
    was rejected, the run has no rows, whatever its earlier ones held.
    """
    docs = landed(docs).select(*RUN, "fetched_at", "doc_id", "payload")
    docs = gate_ops.summarised(gate_ops.gate(on_all_cores(docs)))
    runs = docs.groupBy(*RUN).agg(F.max_by("days", F.struct("fetched_at", "doc_id")).alias("days"))
    return runs.select(*RUN, F.inline("days"))


def gold_rows(spark: SparkSession, root: str) -> DataFrame:
    """Daily summaries of every accepted run, computed without writing."""
    return landed_summaries(_docs(spark, root))


def bronze_land(spark: SparkSession, root: str) -> DataFrame:
    """Land every run's latest fetch in a new bronze layer and read it back."""
    lake = Lake(fresh_dir(spark, "bronze_land"))
    return ingest.land(spark, _docs(spark, root), lake)


def bronze_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Bronze runs read with the declared schema: parsed flag and the three arrays."""
    return scanned(bronze_runs(spark, root))


def check_payload_shape(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze run with the first shape rule it fails (ok when none)."""
    return with_shape(bronze_runs(spark, root)).select(*RUN, "ok", "problem")


def silver_null_gate(spark: SparkSession, root: str) -> DataFrame:
    """Well-shaped runs with their count of positions missing a value."""
    g = gate_ops.gate(bronze_runs(spark, root)).where("ok")
    return g.select(*RUN, "null_rows", (F.col("null_rows") == 0).alias("passed"))


def silver_humidity_gate(spark: SparkSession, root: str) -> DataFrame:
    """Well-shaped runs with their count of humidities outside [0, 100]."""
    g = gate_ops.gate(bronze_runs(spark, root)).where("ok")
    return g.select(*RUN, "out_of_range", (F.col("out_of_range") == 0).alias("passed"))


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Gate and flatten every landed run into a new silver layer and read it back."""
    lake = Lake(fresh_dir(spark, "silver_build"))
    return ingest.build_silver(spark, latest_by_date(_docs(spark, root)), lake, by_date=True)


def silver_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected runs with the first gate rule they fail, written apart from silver."""
    lake = Lake(fresh_dir(spark, "silver_quarantine"))
    ingest.build_silver(spark, latest_by_date(_docs(spark, root)), lake, by_date=True)
    return read_quarantine(spark, lake).select(*RUN, "doc_id", "reason")


def silver_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Parsed documents exploded to one row per array position, without any gate."""
    return flatten(scanned(bronze_runs(spark, root)))


def silver_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One silver row per location, run date and hour: the earliest position wins."""
    first = first_per_key(accepted_readings(spark, root), [*RUN, "timestamp"], ["pos"],
                          ["pos", "temperature", "humidity"])
    return first.select(*RUN, "timestamp", "pos", "temperature", "humidity")


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Summarise every accepted run by day, write gold and upsert the daily table."""
    lake = Lake(fresh_dir(spark, "gold_build"))
    gold = ingest.build_gold(spark, accepted_readings(spark, root), lake)
    upsert_daily(spark, daily_batch(gold), lake.daily_table)
    return gold


def hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every accepted run into an empty keyed hourly table; first value wins."""
    lake = Lake(fresh_dir(spark, "hourly_load"))
    append_hourly(spark, hourly_batch(accepted_readings(spark, root)), lake.hourly_table)
    return read_hourly(spark, lake.hourly_table).select(*HOURLY_KEY, "temperature", "humidity")


def hourly_load_checks(spark: SparkSession, root: str) -> DataFrame:
    """The quality report on the rows that a load adds, counted while they are written instead of in a second scan."""
    lake, watch = Lake(fresh_dir(spark, "hourly_load_checks")), Observation("hourly load")
    load = append_hourly(spark, hourly_batch(accepted_readings(spark, root)), lake.hourly_table, watch=watch)
    return load_report(spark, load, watch)


def recent_daily_means(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Daily means of each registered location's latest dates, after a load; older days are read only where dates lack."""
    lake = Lake(fresh_dir(spark, "recent_daily_means"))
    append_hourly(spark, hourly_batch(accepted_readings(spark, root)), lake.hourly_table)
    return latest_day_means(spark, lake.hourly_table, read_table(spark, root, "locations"), days)


def daily_summary_load(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every run's gold rows into an empty keyed daily table; newest run wins."""
    lake = Lake(fresh_dir(spark, "daily_summary_load"))
    upsert_daily(spark, daily_batch(gold_rows(spark, root)), lake.daily_table)
    return read_daily(spark, lake.daily_table).select(*DAILY_KEY, *MEASURES)


def daily_ingest(spark: SparkSession, root: str, enforce_checks: bool = False) -> DataFrame:
    """The whole ingest over every landed run; returns the hourly table's quality report.

    With ``enforce_checks`` the first failing check raises, as a scheduled run does.
    """
    lake = Lake(fresh_dir(spark, "daily_ingest"))
    return ingest.daily_ingest(spark, _docs(spark, root), lake, raise_on_failure=enforce_checks)


def object_key_run_date(spark: SparkSession, root: str) -> DataFrame:
    """Run date read back from each document's object name, checked against run_date."""
    docs = _docs(spark, root).select("doc_id", "object_key", "run_date").distinct()
    key_date = run_date_from_key(F.col("object_key"))
    return docs.select("doc_id", key_date.alias("key_run_date"),
                       F.coalesce(key_date == F.col("run_date"), F.lit(False)).alias("matches"))


def latest_forecast_daily_range(spark: SparkSession, root: str) -> DataFrame:
    """Temperature range and mean humidity of the newest run covering each day, with the location name."""
    daily = daily_batch(gold_rows(spark, root))
    locations = read_table(spark, root, "locations").select("location_id", "name")
    return daily.join(locations, "location_id").select(
        "location_id", "date", "name",
        (F.col("max_temperature") - F.col("min_temperature")).alias("temperature_range"),
        "avg_humidity", F.col("updated_run").alias("source_run"))


def forecast_revision_drift(spark: SparkSession, root: str) -> DataFrame:
    """How a day's forecast mean temperature moved between the first and the newest run covering it."""
    gold = gold_rows(spark, root)
    per_day = gold.groupBy("location_id", "date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"),
        F.min_by("avg_temperature", "run_date").alias("first_avg_temperature"),
        F.max_by("avg_temperature", "run_date").alias("last_avg_temperature"))
    return per_day.withColumn("drift", F.col("last_avg_temperature") - F.col("first_avg_temperature"))


def backfill_from_bronze(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """Rebuild silver for run dates in [from_date, to_date] from stored bronze, never refetching.

    Bronze is landed first (as the daily ingest does); the backfill then reads
    only the bronze partitions in range and overwrites only those silver partitions.
    """
    lake = Lake(fresh_dir(spark, "backfill"))
    ingest.land(spark, _docs(spark, root), lake)
    return backfill(spark, lake, from_date, to_date)


def backfill(spark: SparkSession, lake: Lake, from_date=None, to_date=None) -> DataFrame:
    """Re-gate the stored bronze runs of [from_date, to_date] into silver; the scan
    prunes bronze to the run_date partitions in range."""
    bronze = read_bronze(spark, lake.bronze)
    in_range = F.lit(True)
    if from_date is not None:
        in_range = in_range & (F.col("run_date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        in_range = in_range & (F.col("run_date") <= F.lit(to_date).cast("date"))
    silver = ingest.build_silver(spark, bronze.where(in_range), lake, by_date=True)
    return silver.where(in_range)


def quarantine_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rejected runs per run date and gate rule, to see whether a source is degrading."""
    rejected = gate_ops.quarantined(gate_ops.gate(bronze_runs(spark, root)))
    return rejected.groupBy("run_date", "reason").agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("location_id").alias("locations"))


# ---------------------------------------------------------------------------
# The lake's rules stated in SQL over forecast_docs. A bare NaN token reads as
# null here: every rule treats NaN and null alike (both are numbers for the
# shape rules, both missing for the gate).

# The landed document of every run.
_LANDED_RUNS_SQL = """
runs AS (
  SELECT location_id, run_date, arg_max(doc_id, (fetched_at, doc_id)) AS doc_id,
         max(fetched_at) AS fetched_at, arg_max(payload, (fetched_at, doc_id)) AS payload
  FROM forecast_docs WHERE payload IS NOT NULL AND length(payload) > 0 GROUP BY 1, 2)"""

# Every arrival: each landed row, a repeated doc_id counting once.
ARRIVALS_CTE = """
runs AS (
  SELECT DISTINCT location_id, run_date, doc_id, fetched_at, payload
  FROM forecast_docs WHERE payload IS NOT NULL AND length(payload) > 0)"""

RULES_CTES = """,
docs AS (
  SELECT location_id, run_date, doc_id, fetched_at, payload,
         regexp_replace(payload, '\\bNaN\\b', 'null', 'g') AS text FROM runs),
typed AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object
  FROM (SELECT *, CASE WHEN json_valid(text) THEN text END AS j FROM docs)),
shaped AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN json_type(j, '$.hourly') IS DISTINCT FROM 'OBJECT' THEN 'no_hourly'
         WHEN json_type(j, '$.hourly.time') IS DISTINCT FROM 'ARRAY'
           OR json_type(j, '$.hourly.temperature_2m') IS DISTINCT FROM 'ARRAY'
           OR json_type(j, '$.hourly.relativehumidity_2m') IS DISTINCT FROM 'ARRAY' THEN 'missing_array'
         WHEN json_array_length(j, '$.hourly.time') = 0 OR json_array_length(j, '$.hourly.temperature_2m') = 0
           OR json_array_length(j, '$.hourly.relativehumidity_2m') = 0 THEN 'empty'
         WHEN json_array_length(j, '$.hourly.time') <> json_array_length(j, '$.hourly.temperature_2m')
           OR json_array_length(j, '$.hourly.time') <> json_array_length(j, '$.hourly.relativehumidity_2m')
           THEN 'ragged'
         WHEN list_bool_or(list_transform(json_extract(j, '$.hourly.temperature_2m[*]'),
                 lambda e: json_type(e) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')))
           OR list_bool_or(list_transform(json_extract(j, '$.hourly.relativehumidity_2m[*]'),
                 lambda e: json_type(e) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'))) THEN 'bad_value'
         WHEN list_bool_or(list_transform(json_extract(j, '$.hourly.time[*]'),
                 lambda e: json_type(e) <> 'VARCHAR'
                   OR NOT regexp_full_match(e ->> '$',
                        '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}| [0-9]{2}:[0-9]{2}:[0-9]{2})')
                   OR TRY_CAST(e ->> '$' AS TIMESTAMP) IS NULL)) THEN 'bad_time'
    END AS problem
  FROM typed),
arrays AS (
  SELECT location_id, run_date, doc_id, fetched_at, problem,
         CASE WHEN problem IS NULL THEN json_extract_string(j, '$.hourly.time[*]') END AS times,
         CASE WHEN problem IS NULL THEN list_transform(json_extract(j, '$.hourly.temperature_2m[*]'),
              lambda e: TRY_CAST(e AS DOUBLE)) END AS temps,
         CASE WHEN problem IS NULL THEN list_transform(json_extract(j, '$.hourly.relativehumidity_2m[*]'),
              lambda e: TRY_CAST(e AS DOUBLE)) END AS hums
  FROM shaped),
gated AS (
  SELECT *,
    CASE WHEN problem IS NULL THEN len(list_filter(list_zip(temps, hums), lambda z: z[1] IS NULL OR z[2] IS NULL)) END
      AS null_rows,
    CASE WHEN problem IS NULL THEN len(list_filter(hums, lambda h: h IS NULL OR h < 0 OR h > 100)) END AS out_of_range
  FROM arrays),
judged AS (
  SELECT *, CASE WHEN problem IS NOT NULL THEN 'shape' WHEN null_rows > 0 THEN 'null'
                 WHEN out_of_range > 0 THEN 'humidity' END AS reason FROM gated),
readings AS (
  SELECT location_id, run_date, doc_id, fetched_at, CAST(generate_subscripts(times, 1) - 1 AS INTEGER) AS pos,
         CAST(unnest(times) AS TIMESTAMP) AS "timestamp", unnest(temps) AS temperature, unnest(hums) AS humidity
  FROM judged WHERE reason IS NULL),
gold AS (
  SELECT location_id, run_date, CAST("timestamp" AS DATE) AS date, avg(temperature) AS avg_temperature,
         min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(humidity) AS avg_humidity
  FROM readings GROUP BY 1, 2, 3),
latest AS (
  SELECT location_id, date, arg_max(avg_temperature, run_date) AS avg_temperature,
         arg_max(min_temperature, run_date) AS min_temperature, arg_max(max_temperature, run_date) AS max_temperature,
         arg_max(avg_humidity, run_date) AS avg_humidity, max(run_date) AS source_run
  FROM gold GROUP BY 1, 2)
"""

_RUNS_SQL = _LANDED_RUNS_SQL + RULES_CTES

CHECK_PAYLOAD_SHAPE_SQL = f"WITH {_RUNS_SQL} SELECT location_id, run_date, problem IS NULL AS ok, problem FROM shaped"

SILVER_NULL_GATE_SQL = f"""WITH {_RUNS_SQL}
SELECT location_id, run_date, CAST(null_rows AS BIGINT) AS null_rows, null_rows = 0 AS passed
FROM gated WHERE problem IS NULL"""

SILVER_HUMIDITY_GATE_SQL = f"""WITH {_RUNS_SQL}
SELECT location_id, run_date, CAST(out_of_range AS BIGINT) AS out_of_range, out_of_range = 0 AS passed
FROM gated WHERE problem IS NULL"""

SILVER_QUARANTINE_SQL = f"""WITH {_RUNS_SQL}
SELECT location_id, run_date, doc_id, reason FROM judged WHERE reason IS NOT NULL"""

SILVER_BUILD_SQL = f"""WITH {_RUNS_SQL}
SELECT location_id, run_date, pos, "timestamp", temperature, humidity FROM readings"""

BACKFILL_FROM_BRONZE_SQL = SILVER_BUILD_SQL

SILVER_DEDUP_SQL = f"""WITH {_RUNS_SQL}
SELECT location_id, run_date, "timestamp", min(pos) AS pos, arg_min(temperature, pos) AS temperature,
       arg_min(humidity, pos) AS humidity FROM readings GROUP BY 1, 2, 3"""

GOLD_BUILD_SQL = f"WITH {_RUNS_SQL} SELECT * FROM gold"

HOURLY_LOAD_SQL = f"""WITH {_RUNS_SQL}
SELECT location_id, "timestamp", arg_min(temperature, (run_date, pos)) AS temperature,
       arg_min(humidity, (run_date, pos)) AS humidity FROM readings GROUP BY 1, 2"""

# The statements on the hourly table, with the rows just loaded in its place.
HOURLY_LOAD_CHECKS_SQL = QUALITY_SUITE_SQL.replace("FROM weather_hourly", f"FROM ({HOURLY_LOAD_SQL})")
RECENT_DAILY_MEANS_SQL = LATEST_DAILY_AVERAGES_SQL.replace(
    "FROM weather_hourly", f"FROM ({HOURLY_LOAD_SQL}) WHERE location_id IN (SELECT location_id FROM locations)")

DAILY_SUMMARY_LOAD_SQL = f"""WITH {_RUNS_SQL}
SELECT location_id, date, avg_temperature, min_temperature, max_temperature, avg_humidity FROM latest"""

LATEST_FORECAST_DAILY_RANGE_SQL = f"""WITH {_RUNS_SQL}
SELECT l.location_id, l.date, c.name, l.max_temperature - l.min_temperature AS temperature_range,
       l.avg_humidity, l.source_run
FROM latest l JOIN locations c ON l.location_id = c.location_id"""

FORECAST_REVISION_DRIFT_SQL = f"""WITH {_RUNS_SQL}
SELECT location_id, date, count(*) AS runs, min(run_date) AS first_run, max(run_date) AS last_run,
       arg_min(avg_temperature, run_date) AS first_avg_temperature,
       arg_max(avg_temperature, run_date) AS last_avg_temperature,
       arg_max(avg_temperature, run_date) - arg_min(avg_temperature, run_date) AS drift
FROM gold GROUP BY 1, 2"""

BRONZE_LAND_SQL = """
SELECT location_id, run_date, arg_max(doc_id, (fetched_at, doc_id)) AS doc_id, max(fetched_at) AS fetched_at,
       'location=' || location_id || '/weather_' || strftime(run_date, '%Y-%m-%d') || '.json' AS object_key,
       arg_max(payload, (fetched_at, doc_id)) AS payload
FROM forecast_docs WHERE payload IS NOT NULL AND length(payload) > 0 GROUP BY 1, 2"""

OBJECT_KEY_RUN_DATE_SQL = r"""
SELECT doc_id, key_run_date, coalesce(key_run_date = run_date, false) AS matches FROM (
  SELECT DISTINCT doc_id, run_date,
         TRY_CAST(NULLIF(regexp_extract(object_key, '(^|/)weather_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 2), '')
                  AS DATE) AS key_run_date
  FROM forecast_docs)"""


def _daily_ingest_sql() -> str:
    from stratolake.jobs.checks import QUALITY_SUITE_SQL
    hourly = ('h AS (SELECT location_id, "timestamp", arg_min(temperature, (run_date, pos)) AS temperature, '
              'arg_min(humidity, (run_date, pos)) AS humidity FROM readings GROUP BY 1, 2)')
    suite = QUALITY_SUITE_SQL.replace("WITH c AS", "c AS").replace("FROM weather_hourly", "FROM h")
    return f"WITH {_RUNS_SQL}, {hourly}, {suite}"


# The quality report of the hourly table the ingest loads.
DAILY_INGEST_SQL = _daily_ingest_sql()



QUARANTINE_TREND_SQL = f"""WITH {_RUNS_SQL}
SELECT run_date, reason, count(*) AS runs, count(DISTINCT location_id) AS locations
FROM judged WHERE reason IS NOT NULL GROUP BY 1, 2"""


def unprocessed_runs_sql(stage: str) -> str:
    """The rule chain over landed runs with no successful ``stage`` entry in the ledger."""
    runs = _LANDED_RUNS_SQL.replace(
        "FROM forecast_docs WHERE payload IS NOT NULL AND length(payload) > 0 GROUP BY 1, 2)",
        "FROM forecast_docs f WHERE payload IS NOT NULL AND length(payload) > 0 AND NOT EXISTS ("
        f"SELECT 1 FROM run_ledger l WHERE l.stage = '{stage}' AND l.status = 'success' "
        "AND l.location_id = f.location_id AND l.run_date = f.run_date) GROUP BY 1, 2)")
    return runs + RULES_CTES

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')"

BRONZE_JSON_SCAN_SQL = f"""WITH {_RUNS_SQL},
scan AS (
  SELECT location_id, run_date, j,
         is_object AND NOT coalesce(
           (json_type(j, '$.hourly.temperature_2m') = 'ARRAY' AND list_bool_or(list_transform(
              json_extract(j, '$.hourly.temperature_2m[*]'), lambda e: json_type(e) NOT IN {_NUMBER_TYPES})))
           OR (json_type(j, '$.hourly.relativehumidity_2m') = 'ARRAY' AND list_bool_or(list_transform(
              json_extract(j, '$.hourly.relativehumidity_2m[*]'), lambda e: json_type(e) NOT IN {_NUMBER_TYPES}))),
           false) AS parsed
  FROM typed)
SELECT location_id, run_date, parsed,
       CASE WHEN parsed AND json_type(j, '$.hourly.time') = 'ARRAY'
            THEN json_extract_string(j, '$.hourly.time[*]') END AS times,
       CASE WHEN parsed AND json_type(j, '$.hourly.temperature_2m') = 'ARRAY'
            THEN list_transform(json_extract(j, '$.hourly.temperature_2m[*]'), lambda e: TRY_CAST(e AS DOUBLE))
            END AS temperatures,
       CASE WHEN parsed AND json_type(j, '$.hourly.relativehumidity_2m') = 'ARRAY'
            THEN list_transform(json_extract(j, '$.hourly.relativehumidity_2m[*]'), lambda e: TRY_CAST(e AS DOUBLE))
            END AS humidities
FROM scan"""

SILVER_FLATTEN_SQL = f"""WITH scanned AS ({BRONZE_JSON_SCAN_SQL}),
ok AS (SELECT * FROM scanned WHERE parsed AND times IS NOT NULL AND temperatures IS NOT NULL
         AND humidities IS NOT NULL AND len(times) = len(temperatures) AND len(times) = len(humidities)),
flat AS (SELECT location_id, run_date, CAST(generate_subscripts(times, 1) - 1 AS INTEGER) AS pos,
                unnest(times) AS t, unnest(temperatures) AS temperature, unnest(humidities) AS humidity FROM ok)
SELECT location_id, run_date, pos,
       CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}| [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})')
            THEN TRY_CAST(t AS TIMESTAMP) END AS "timestamp", temperature, humidity
FROM flat"""
