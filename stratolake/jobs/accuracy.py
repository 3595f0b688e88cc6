"""How well forecasts came true."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratolake.jobs.lake import SILVER_BUILD_SQL, bronze_runs
from stratolake.operators import gate as gate_ops
from stratolake.operators.series import COLDEST, HOTTEST
from stratolake.session import shared_dir
from stratolake.sources.stored import keys_of


def issue_date():
    """The day of a document's earliest hour. A late fetch holds later hours than its run date says."""
    return F.to_date(F.array_min("_p_times"))


def led_readings(gated: DataFrame) -> DataFrame:
    """Plausible readings of accepted runs with ``lead_days``, the days since the document's first."""
    readings = gate_ops.readings(gated, keep=("location_id", "run_date", "issued"))
    return (readings.where(F.col("temperature").between(COLDEST, HOTTEST))
            .withColumn("lead_days", F.datediff(F.to_date("timestamp"), "issued")))


def errors_by_lead(readings: DataFrame) -> DataFrame:
    """Per location and days of lead time: how far readings were off from the hour's newest same-day forecast.

    Everything is shuffled once, by location and hour, so a location with many rows is spread by its hours.
    """
    value = F.struct("run_date", (-F.col("pos")).alias("first"), "temperature", "humidity")
    hour = Window.partitionBy("location_id", "timestamp")
    seen = readings.withColumn("actual", F.max(F.when(F.col("lead_days") == 0, value)).over(hour))
    compared = seen.where((F.col("lead_days") >= 1) & F.col("actual").isNotNull())
    once = compared.groupBy("location_id", "timestamp", "run_date").agg(
        F.min_by(F.struct("lead_days", "temperature", "humidity", "actual"), "pos").alias("r"))
    off = F.col("r.temperature") - F.col("r.actual.temperature")
    return once.groupBy("location_id", F.col("r.lead_days").alias("lead_days")).agg(
        F.count("*").alias("readings"), F.avg(off).alias("temperature_bias"), F.avg(F.abs(off)).alias("temperature_mae"),
        F.avg(F.abs(F.col("r.humidity") - F.col("r.actual.humidity"))).alias("humidity_mae"))


def forecast_error_by_lead(spark: SparkSession, root: str) -> DataFrame:
    """Per location and days of lead time: how far forecasts were off from the hour's newest same-day forecast."""
    return errors_by_lead(led_readings(gate_ops.gate(bronze_runs(spark, root)).withColumn("issued", issue_date())))


FORECAST_ERROR_BY_LEAD_SQL = f"""
WITH led AS (
  SELECT *, date_diff('day', CAST(min("timestamp") OVER (PARTITION BY location_id, run_date) AS DATE),
                      CAST("timestamp" AS DATE)) AS lead_days
  FROM ({SILVER_BUILD_SQL})),
firsts AS (
  SELECT * FROM led WHERE temperature BETWEEN -50 AND 60
  QUALIFY row_number() OVER (PARTITION BY location_id, run_date, "timestamp" ORDER BY pos) = 1),
actual AS (
  SELECT * FROM firsts WHERE lead_days = 0
  QUALIFY row_number() OVER (PARTITION BY location_id, "timestamp" ORDER BY run_date DESC) = 1)
SELECT f.location_id, CAST(f.lead_days AS INTEGER) AS lead_days, count(*) AS readings,
       avg(f.temperature - a.temperature) AS temperature_bias, avg(abs(f.temperature - a.temperature)) AS temperature_mae,
       avg(abs(f.humidity - a.humidity)) AS humidity_mae
FROM firsts f JOIN actual a USING (location_id, "timestamp") WHERE f.lead_days >= 1 GROUP BY 1, 2
"""


def corrected(gated: DataFrame) -> DataFrame:
    """Each location's newest accepted run, less the error that its earlier runs showed at the same lead time.

    Needs gated runs with the day ``issued``. Hours of the first day, and lead times
    that no earlier run lets compare, stay as forecast.
    """
    shared_dir(gated.sparkSession)
    # Parsed once for both sides; without the bodies a document is a few kilobytes.
    held = gated.where("accepted").select("location_id", "run_date", "issued", "accepted", "_p_times", "_p_temps", "_p_hums").checkpoint()
    newest = keys_of(held.groupBy("location_id").agg(F.max("run_date").alias("run_date")).checkpoint())
    bias = errors_by_lead(led_readings(held.join(newest, ["location_id", "run_date"], "left_anti")))
    bias = bias.select("location_id", "lead_days", "temperature_bias", F.col("readings").alias("comparisons"))
    latest = led_readings(held.join(newest, ["location_id", "run_date"], "left_semi"))
    first = latest.groupBy("location_id", "timestamp").agg(F.min_by(F.struct("lead_days", "temperature"), "pos").alias("r"))
    rows = first.select("location_id", "timestamp", "r.lead_days", F.col("r.temperature").alias("forecast_temperature"))
    return rows.join(bias, ["location_id", "lead_days"], "left").select(
        "location_id", "timestamp", "lead_days", "forecast_temperature",
        (F.col("forecast_temperature") - F.coalesce("temperature_bias", F.lit(0.0))).alias("corrected_temperature"),
        F.coalesce("comparisons", F.lit(0)).cast("long").alias("comparisons"))


def corrected_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The newest forecast of every location, corrected by what earlier ones got wrong at the same lead time."""
    return corrected(gate_ops.gate(bronze_runs(spark, root)).withColumn("issued", issue_date()))


CORRECTED_FORECAST_SQL = f"""
WITH accepted AS (SELECT *, run_date = max(run_date) OVER (PARTITION BY location_id) AS newest FROM ({SILVER_BUILD_SQL})),
bias AS ({FORECAST_ERROR_BY_LEAD_SQL.replace(SILVER_BUILD_SQL, "SELECT * FROM accepted WHERE NOT newest")}),
led AS (
  SELECT *, CAST(date_diff('day', CAST(min("timestamp") OVER (PARTITION BY location_id) AS DATE),
                           CAST("timestamp" AS DATE)) AS INTEGER) AS lead_days
  FROM accepted WHERE newest),
firsts AS (
  SELECT * FROM led WHERE temperature BETWEEN -50 AND 60
  QUALIFY row_number() OVER (PARTITION BY location_id, "timestamp" ORDER BY pos) = 1)
SELECT location_id, "timestamp", lead_days, temperature AS forecast_temperature,
       temperature - coalesce(temperature_bias, 0) AS corrected_temperature, coalesce(readings, 0) AS comparisons
FROM firsts LEFT JOIN bias USING (location_id, lead_days)
"""
