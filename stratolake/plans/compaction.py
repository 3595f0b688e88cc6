"""Merge the small files that repeated loads and stream batches leave behind, and report what the lake holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.plans.lake import GOLD_FILE, GOLD_OPTIONS, Lake
from stratolake.plans.tables import DAILY_STORED, HOURLY_STORED
from stratolake.schemas import SILVER
from stratolake.session import shared_dir
from stratolake.sources import versions
from stratolake.sources.bronze import BRONZE, JSON_OPTIONS
from stratolake.streaming.forecast_stream import compact_stream


def _stored(lake: Lake) -> dict[str, tuple]:
    """Per layer or table: folder, partition column, schema, format, format options and the column of its days."""
    return {
        "bronze": (lake.bronze, "run_date", BRONZE, "json", JSON_OPTIONS, "run_date"),
        "silver": (lake.silver, "run_date", SILVER, "parquet", {}, "run_date"),
        "gold": (lake.gold, "run_date", GOLD_FILE, "csv", GOLD_OPTIONS, "run_date"),
        "hourly": (lake.hourly_table, "date_key", HOURLY_STORED, "parquet", {}, "date_key"),
        "daily": (lake.daily_table, "month", DAILY_STORED, "parquet", {}, "date"),
    }


def lake_contents(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows and data files of each layer and table by month (its first day)."""
    parts = []
    for layer, (path, _, schema, fmt, options, day) in _stored(lake).items():
        rows = versions.read(spark, path, schema, fmt, **options)
        if rows is not None:
            by_file = rows.groupBy(F.trunc(day, "month").alias("month"), F.input_file_name().alias("file")).agg(F.count("*").alias("rows"))
            parts.append(by_file.groupBy("month").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"))
                         .select(F.lit(layer).alias("layer"), "month", "rows", "files"))
    if not parts:
        return spark.createDataFrame([], "layer string, month date, rows long, files long")
    return reduce(DataFrame.unionByName, parts)


def compact_lake(spark: SparkSession, lake: Lake) -> DataFrame:
    """Merge files of every layer, table and stream table; no row changes.

    Only partitions that several writes left files in are stored anew. Readers find the
    old files or the new ones, and a crash changes nothing. Returns the rows of each
    layer and month with the number of its files before and after.
    """
    shared_dir(spark)
    before = lake_contents(spark, lake).withColumnRenamed("files", "files_before").checkpoint(eager=True)
    for path, part, schema, fmt, options, _ in _stored(lake).values():
        versions.compact(spark, path, part, schema, fmt, **options)
    compact_stream(spark, lake)
    after = lake_contents(spark, lake).select("layer", "month", F.col("files").alias("files_after"))
    return before.join(after, ["layer", "month"]).select("layer", "month", "rows", "files_before", "files_after")
