"""Daily summaries of hourly readings.

Spark splits every aggregate here into a map-side partial and a final
aggregate, so a location with a third of the rows is pre-combined before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def present(x: Column) -> Column:
    """The value, with NaN read as missing."""
    return F.when(~F.isnan(x), x)


def daily_summary(readings: DataFrame, keys: tuple[str, ...] = ("location_id", "run_date")) -> DataFrame:
    """Per run and calendar day: mean, min and max temperature and mean humidity, unrounded.

    Each run is summarised alone; a time repeated inside a document counts twice.
    """
    return (readings
            .groupBy(*keys, F.to_date("timestamp").alias("date"))
            .agg(F.avg("temperature").alias("avg_temperature"),
                 F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"),
                 F.avg("humidity").alias("avg_humidity")))


def hourly_means_by_day(hourly: DataFrame) -> DataFrame:
    """Per location and calendar day of the timestamp: mean temperature and humidity,
    NaN and null ignored, repeats counted."""
    return (hourly.where(F.col("timestamp").isNotNull())
            .groupBy("location_id", F.to_date("timestamp").alias("date"))
            .agg(F.avg(present(F.col("temperature"))).alias("avg_temperature"),
                 F.avg(present(F.col("humidity"))).alias("avg_humidity")))


def day_means(hourly: DataFrame) -> DataFrame:
    """Per location and date, the means as dashboards name them. Rows without a timestamp form a group with a null date."""
    return hourly.groupBy("location_id", F.to_date("timestamp").alias("date")).agg(
        F.avg(present(F.col("temperature"))).alias("avg_temp"),
        F.avg(present(F.col("humidity"))).alias("avg_humidity"))


def latest_dates(per_day: DataFrame, days: int) -> DataFrame:
    """The rows of each location's latest dates, newest first; a null date counts as the latest."""
    newest = Window.partitionBy("location_id").orderBy(F.desc_nulls_first("date"))
    top = per_day.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= days).drop("_rank")
    return top.orderBy(F.desc_nulls_first("date"), "location_id")
