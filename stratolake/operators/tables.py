"""Operators over the keyed hourly and daily tables as they are stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.functions.calendar import dim_date
from stratolake.operators.keyed import last_per_key
from stratolake.schemas import MEASURES

HOURLY_COLUMNS = ["location_id", "timestamp", "temperature", "humidity", "loaded_run", "loaded_at"]


def present(x: Column) -> Column:
    """The value with NaN read as missing."""
    return F.when(~F.isnan(x), x)


def latest_daily(daily: DataFrame) -> DataFrame:
    """One row per (location_id, date): a repeated key takes the row with the
    latest updated_at (updated_run, then the measures break exact ties)."""
    return last_per_key(daily, ["location_id", "date"], ["updated_at", "updated_run", *MEASURES],
                        [*MEASURES, "updated_run", "updated_at"])


def calendar(spark, start=None, end=None) -> DataFrame:
    """The date dimension; its size is the number of days in the range, so it is
    always safe to broadcast."""
    if start is None and end is None:
        return F.broadcast(dim_date(spark))
    return F.broadcast(dim_date(spark, start, end))


def with_date_key(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("date_key", F.to_date("timestamp"))
