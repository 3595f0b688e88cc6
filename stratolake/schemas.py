"""Declared schemas of the input tables, the lake layers and the warehouse.

Forecast hours are zoneless (``TIMESTAMP_NTZ``): the forecast API answers in
GMT and the hours are stored without a zone, so calendar days are GMT days.
Audit times (``fetched_at``, ``loaded_at`` ...) are UTC instants.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LOCATIONS = _schema(
    ("location_id", LongType()), ("name", StringType()), ("latitude", DoubleType()),
    ("longitude", DoubleType()), ("elevation_m", DoubleType()), ("timezone", StringType()),
    ("country_code", StringType()), ("active", BooleanType()), ("added_at", TimestampType()),
)

FORECAST_DOCS = _schema(
    ("doc_id", LongType()), ("location_id", LongType()), ("run_date", DateType()),
    ("object_key", StringType()), ("fetched_at", TimestampType()), ("http_status", IntegerType()),
    ("payload", StringType()),
)

SILVER_FILES = _schema(
    ("file_id", LongType()), ("location_id", LongType()), ("run_date", DateType()),
    ("object_key", StringType()), ("written_at", TimestampType()), ("body", StringType()),
)

WEATHER_HOURLY = _schema(
    ("location_id", LongType()), ("timestamp", TimestampNTZType()), ("temperature", DoubleType()),
    ("humidity", DoubleType()), ("loaded_run", DateType()), ("loaded_at", TimestampType()),
)

WEATHER_DAILY = _schema(
    ("location_id", LongType()), ("date", DateType()), ("avg_temperature", DoubleType()),
    ("min_temperature", DoubleType()), ("max_temperature", DoubleType()), ("avg_humidity", DoubleType()),
    ("updated_run", DateType()), ("updated_at", TimestampType()),
)

RUN_LEDGER = _schema(
    ("ledger_id", LongType()), ("location_id", LongType()), ("run_date", DateType()),
    ("stage", StringType()), ("status", StringType()), ("rows_out", LongType()),
    ("started_at", TimestampType()), ("finished_at", TimestampType()), ("message", StringType()),
)

INPUT_TABLES = {
    "locations": LOCATIONS,
    "forecast_docs": FORECAST_DOCS,
    "silver_files": SILVER_FILES,
    "weather_hourly": WEATHER_HOURLY,
    "weather_daily": WEATHER_DAILY,
    "run_ledger": RUN_LEDGER,
}

# The part of a forecast response the pipeline reads: three parallel hourly arrays.
HOURLY_ARRAYS = _schema(
    ("time", ArrayType(StringType())),
    ("temperature_2m", ArrayType(DoubleType())),
    ("relativehumidity_2m", ArrayType(DoubleType())),
)

# Silver: one row per array position of an accepted document.
SILVER = _schema(
    ("location_id", LongType()), ("run_date", DateType()), ("pos", IntegerType()),
    ("timestamp", TimestampNTZType()), ("temperature", DoubleType()), ("humidity", DoubleType()),
)

# Gold: one row per run and calendar day.
GOLD = _schema(
    ("location_id", LongType()), ("run_date", DateType()), ("date", DateType()),
    ("avg_temperature", DoubleType()), ("min_temperature", DoubleType()),
    ("max_temperature", DoubleType()), ("avg_humidity", DoubleType()),
)

# Silver CSV objects carry exactly these three columns, in this order.
SILVER_CSV = _schema(("timestamp", StringType()), ("temperature", StringType()), ("humidity", StringType()))

DIM_DATE = _schema(
    ("date_key", DateType()), ("year", IntegerType()), ("month", IntegerType()), ("day", IntegerType()),
    ("day_of_week", IntegerType()), ("day_name", StringType()), ("month_name", StringType()),
    ("is_weekend", BooleanType()),
)

FACT_HOURLY = _schema(
    ("location_id", LongType()), ("timestamp", TimestampNTZType()), ("date_key", DateType()),
    ("temperature", DoubleType()), ("humidity", DoubleType()),
)

FACT_DAILY = _schema(
    ("location_id", LongType()), ("date_key", DateType()), ("avg_temperature", DoubleType()),
    ("min_temperature", DoubleType()), ("max_temperature", DoubleType()), ("avg_humidity", DoubleType()),
)

QUALITY_REPORT = _schema(
    ("rule_order", IntegerType()), ("rule", StringType()), ("violations", LongType()), ("status", StringType()),
)

MEASURES = ["avg_temperature", "min_temperature", "max_temperature", "avg_humidity"]
