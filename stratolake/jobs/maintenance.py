"""Table maintenance and incremental loads on top of the stored tables, which are read where they are."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.jobs.dashboards import LATEST_DAILY_SUBQUERY
from stratolake.jobs.lake import unprocessed_runs_sql
from stratolake.operators import gate as gate_ops
from stratolake.operators.ledger import record_runs, runs_with
from stratolake.operators.quality import report_from_counts
from stratolake.operators.rollup import daily_summary
from stratolake.plans.compaction import compact_lake as compact
from stratolake.plans.day_checks import checked_days
from stratolake.plans.ingest import daily_ingest
from stratolake.plans.lake import Lake
from stratolake.plans.refresh import read_ledger, report_failures
from stratolake.plans.tables import (
    HOURLY_KEY, HOURLY_STORED, append_hourly, daily_batch, hourly_batch, purge_hourly, read_daily, read_daily_changes, read_hourly,
    upsert_daily,
)
from stratolake.schemas import MEASURES
from stratolake.session import fresh_dir, prepare, shared_dir
from stratolake.sources import versions
from stratolake.sources.bronze import latest_per_run
from stratolake.sources.stored import keys_of, values_of
from stratolake.sources.tables import read_table

RUN = ["location_id", "run_date"]

# The documented purge rule: looser than the range checks on purpose.
PURGE_TEMPERATURE_ABOVE = 200.0
PURGE_HUMIDITY_BELOW = -1.0


def purge_predicate():
    """No timestamp, temperature above 200 (NaN counts as above) or humidity below -1."""
    return (F.col("timestamp").isNull() | (F.col("temperature") > PURGE_TEMPERATURE_ABOVE)
            | (F.col("humidity") < PURGE_HUMIDITY_BELOW))


def purge_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """The hourly table without impossible rows; only the days that held one are written anew."""
    prepare(spark)
    lake = Lake(fresh_dir(spark, "purge_bad_rows"))
    return purge_hourly(spark, lake.hourly_table, purge_predicate(), read_table(spark, root, "weather_hourly"))


PURGE_BAD_ROWS_SQL = """
SELECT * FROM weather_hourly
WHERE NOT coalesce("timestamp" IS NULL OR temperature > 200 OR humidity < -1, false)
"""


def planted_row(hourly: DataFrame, location_id=None, temperature: float = 999.0,
                humidity: float = -5.0) -> DataFrame:
    """The row planted to test the checks: no timestamp and impossible values.

    Without a location_id, the table's smallest location is used.
    """
    loc = F.lit(location_id).cast("long") if location_id is not None else F.min("location_id")
    return hourly.agg(loc.alias("location_id")).select(
        "location_id", F.lit(None).cast("timestamp_ntz").alias("timestamp"),
        F.lit(temperature).cast("double").alias("temperature"), F.lit(humidity).cast("double").alias("humidity"),
        F.lit(None).cast("date").alias("loaded_run"), F.lit(None).cast("timestamp").alias("loaded_at"))


def append_rows(spark: SparkSession, root: str, location_id=None) -> DataFrame:
    """The hourly table with the planted row appended, with no key or range check.

    Only the new row is written; the stored rows stay where they are.
    """
    prepare(spark)
    lake = Lake(fresh_dir(spark, "append_rows"))
    hourly = read_table(spark, root, "weather_hourly")
    row = planted_row(hourly, location_id).withColumn("date_key", F.to_date("timestamp"))
    versions.commit(row, lake.hourly_table, "date_key")
    return hourly.unionByName(read_hourly(spark, lake.hourly_table))


APPEND_ROWS_SQL = """
SELECT * FROM weather_hourly
UNION ALL
SELECT min(location_id), CAST(NULL AS TIMESTAMP), 999.0, -5.0, CAST(NULL AS DATE), CAST(NULL AS TIMESTAMPTZ)
FROM weather_hourly
"""


def _unprocessed_runs(spark: SparkSession, root: str, stage: str, lake: Lake) -> DataFrame:
    """Landed runs with no successful ``stage`` entry in the ledger; only those are parsed."""
    shared_dir(spark)
    done = runs_with(read_ledger(spark, lake, read_table(spark, root, "run_ledger")), stage).checkpoint(eager=True)
    return latest_per_run(read_table(spark, root, "forecast_docs").join(keys_of(done), RUN, "left_anti"))


def load_new_hours(spark: SparkSession, root: str, lake: Lake) -> DataFrame:
    """Add the readings of runs not yet loaded to the hourly table and record those runs; returns the rows added."""
    gated = (gate_ops.gate(_unprocessed_runs(spark, root, "load", lake)).drop("payload")
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        load = append_hourly(spark, hourly_batch(gate_ops.readings(gated)), lake.hourly_table, read_table(spark, root, "weather_hourly"))
        added = versions.added(spark, lake.hourly_table, load, HOURLY_STORED)
        rows_out = added.groupBy(F.col("location_id"), F.col("loaded_run").alias("run_date")).agg(
            F.count(F.lit(1)).alias("rows_out"))
        versions.commit(record_runs(gated.where("accepted").select(*RUN), "load", rows_out), lake.ledger)
    finally:
        gated.unpersist()
    return added


def incremental_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """The hourly table with the readings of runs not yet loaded.

    Stored hours never change; new hours take the first reading in run_date, pos
    order. Only new rows are written, and a ledger entry for each newly loaded run.
    """
    prepare(spark)
    lake = Lake(fresh_dir(spark, "incremental_hourly_load"))
    load_new_hours(spark, root, lake)
    stored = read_hourly(spark, lake.hourly_table, read_table(spark, root, "weather_hourly"))
    return stored.select(*HOURLY_KEY, "temperature", "humidity", "loaded_run")


def hourly_quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of the hourly table per day after loading the runs not yet loaded, and the rows that load added.

    The stored table is counted once; after the load only the days it touched are counted again.
    The table checks are reported from these counts.
    """
    prepare(spark)
    lake = Lake(fresh_dir(spark, "hourly_quality_by_day"))
    stored = read_table(spark, root, "weather_hourly")
    checked_days(spark, lake, stored)
    added = load_new_hours(spark, root, lake).groupBy(F.to_date("timestamp").alias("date")).agg(F.count("*").alias("added"))
    counts = checked_days(spark, lake, stored)
    report_failures(report_from_counts(counts))
    return counts.join(added, "date", "left").select(
        "date", F.col("row_count").alias("readings"), F.col("no_nulls").alias("null_rows"),
        F.col("temperature_range").alias("temperature_violations"), F.col("humidity_range").alias("humidity_violations"),
        F.coalesce("added", F.lit(0)).alias("added"))


def load_new_days(spark: SparkSession, root: str, lake: Lake) -> None:
    """Upsert the gold rows of runs not yet processed into the daily table, store what changed, and record those runs."""
    runs = gate_ops.gate(_unprocessed_runs(spark, root, "gold", lake))
    gold = daily_summary(gate_ops.readings(runs)).checkpoint(eager=True)
    upsert_daily(spark, daily_batch(gold), lake.daily_table, read_table(spark, root, "weather_daily"), feed=True)
    rows_out = gold.groupBy(*RUN).agg(F.count(F.lit(1)).alias("rows_out"))
    versions.commit(record_runs(gold.select(*RUN), "gold", rows_out), lake.ledger)


def incremental_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """The daily table with the gold rows of runs not yet processed; touched days take the
    newest new run's summary. Only touched months are written. Records the runs."""
    prepare(spark)
    lake = Lake(fresh_dir(spark, "incremental_daily_load"))
    load_new_days(spark, root, lake)
    stored = read_daily(spark, lake.daily_table, read_table(spark, root, "weather_daily"))
    return stored.select("location_id", "date", *MEASURES, "updated_run")


def daily_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """What loading the runs not yet processed changed in the daily table: new days, and days with other measures."""
    prepare(spark)
    lake = Lake(fresh_dir(spark, "daily_change_feed"))
    load_new_days(spark, root, lake)
    return read_daily_changes(spark, lake.daily_table).drop("version")


def compact_lake(spark: SparkSession, root: str, loads: int = 3) -> DataFrame:
    """Load all landed runs in several loads, oldest first, and merge the files they left behind.

    Returns rows and files before and after, for each layer or table and month.
    """
    prepare(spark)
    lake = Lake(fresh_dir(spark, "compact_lake"))
    docs = read_table(spark, root, "forecast_docs")
    dates = sorted(values_of(docs, "run_date"))
    size = max(1, -(-len(dates) // loads))
    for first in range(0, len(dates), size):
        daily_ingest(spark, docs, lake, run_dates=dates[first:first + size], raise_on_failure=False)
    return compact(spark, lake)


INCREMENTAL_HOURLY_LOAD_SQL = f"""WITH {unprocessed_runs_sql('load')},
firsts AS (SELECT location_id, "timestamp", arg_min(temperature, (run_date, pos)) AS temperature,
                  arg_min(humidity, (run_date, pos)) AS humidity, min(run_date) AS loaded_run
           FROM readings GROUP BY 1, 2)
SELECT location_id, "timestamp", temperature, humidity, loaded_run FROM weather_hourly
UNION ALL
SELECT f.location_id, f."timestamp", f.temperature, f.humidity, f.loaded_run FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM weather_hourly w WHERE w.location_id = f.location_id
                  AND w."timestamp" = f."timestamp")"""

INCREMENTAL_DAILY_LOAD_SQL = f"""WITH {unprocessed_runs_sql('gold')}
SELECT location_id, date, avg_temperature, min_temperature, max_temperature, avg_humidity, updated_run
FROM weather_daily w
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.location_id = w.location_id AND l.date = w.date)
UNION ALL
SELECT location_id, date, avg_temperature, min_temperature, max_temperature, avg_humidity, source_run FROM latest"""


_DAY_COUNTS = """count(*) AS readings,
       count(*) FILTER ("timestamp" IS NULL OR temperature IS NULL OR humidity IS NULL) AS null_rows,
       count(*) FILTER (temperature < -50 OR temperature > 60) AS temperature_violations,
       count(*) FILTER (humidity < 0 OR humidity > 100) AS humidity_violations"""

HOURLY_QUALITY_BY_DAY_SQL = f"""
WITH loaded AS ({INCREMENTAL_HOURLY_LOAD_SQL}),
counts AS (SELECT CAST("timestamp" AS DATE) AS date, {_DAY_COUNTS} FROM loaded GROUP BY 1),
before AS (SELECT CAST("timestamp" AS DATE) AS date, count(*) AS n FROM weather_hourly GROUP BY 1)
SELECT c.*, c.readings - coalesce(b.n, 0) AS added FROM counts c LEFT JOIN before b ON c.date IS NOT DISTINCT FROM b.date
"""

_DIFFERS = " OR ".join(
    f"NOT coalesce(o.{m} = n.{m} OR (NOT isnan(o.{m}) AND NOT isnan(n.{m}) AND abs(o.{m} - n.{m}) <= 1e-6), o.{m} IS NULL AND n.{m} IS NULL)"
    for m in MEASURES)

DAILY_CHANGE_FEED_SQL = f"""WITH {unprocessed_runs_sql('gold')},
stored AS (SELECT * FROM {LATEST_DAILY_SUBQUERY})
SELECT n.location_id, n.date, CASE WHEN o.date IS NULL THEN 'insert' ELSE 'update' END AS change, n.source_run,
       {', '.join(f'o.{m} AS old_{m}' for m in MEASURES)}, {', '.join(f'n.{m} AS new_{m}' for m in MEASURES)}
FROM latest n LEFT JOIN stored o ON o.location_id = n.location_id AND o.date = n.date
WHERE o.date IS NULL OR {_DIFFERS}"""
