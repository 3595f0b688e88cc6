"""Keyed tables of the lake on plain Parquet.

* ``weather_hourly`` is keyed by (location_id, timestamp) and keeps the
  first value written: loads are insert-if-absent appends, partitioned by the
  hour's calendar day, so a load only reads the stored keys of the days it
  touches (the partition filter on ``date_key`` prunes the scan).
* ``weather_daily`` is keyed by (location_id, date) and keeps the last value
  written: loads are upserts that rewrite only the months they touch.

Every load, upsert and purge takes effect as a whole (``sources.versions``): after
a crash at any point readers find the old rows or the new ones.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from stratolake.operators.keyed import new_rows, upsert
from stratolake.operators.quality import observed, report_from_observation
from stratolake.operators.rollup import day_means, latest_dates
from stratolake.operators.tables import latest_daily
from stratolake.schemas import MEASURES, WEATHER_DAILY, WEATHER_HOURLY
from stratolake.session import shared_dir
from stratolake.sources import versions
from stratolake.sources.stored import SHARE, among, gathered, values_of

HOURLY_KEY = ["location_id", "timestamp"]
DAILY_KEY = ["location_id", "date"]

HOURLY_STORED = StructType(WEATHER_HOURLY.fields + [StructField("date_key", DateType())])
DAILY_STORED = StructType(WEATHER_DAILY.fields + [StructField("month", IntegerType())])


def _keyed(spark: SparkSession, path: str, schema: StructType, part: str, base: DataFrame | None) -> DataFrame:
    """The rows stored at ``path``, and those of ``base`` that lie in partitions never replaced there."""
    stored = versions.read(spark, path, schema)
    if base is None:
        return spark.createDataFrame([], schema) if stored is None else stored
    base = base.where(versions.not_ended(versions.current(spark, path), part))
    return base if stored is None else base.unionByName(stored)


def stored_hourly(spark: SparkSession, path: str, base: DataFrame | None = None) -> DataFrame:
    """Like ``read_hourly``, with the partition column ``date_key``."""
    return _keyed(spark, path, HOURLY_STORED, "date_key", None if base is None else base.withColumn("date_key", F.to_date("timestamp")))


def read_hourly(spark: SparkSession, path: str, base: DataFrame | None = None) -> DataFrame:
    """The table at ``path``; ``base`` holds earlier rows that are stored elsewhere and stay there."""
    return stored_hourly(spark, path, base).select(*WEATHER_HOURLY.fieldNames())


def stored_daily(spark: SparkSession, path: str, base: DataFrame | None = None) -> DataFrame:
    """Like ``read_daily``, with the partition column ``month``."""
    return _keyed(spark, path, DAILY_STORED, "month", None if base is None else base.withColumn("month", month_of(F.col("date"))))


def read_daily(spark: SparkSession, path: str, base: DataFrame | None = None) -> DataFrame:
    """The table at ``path``; ``base`` holds the months that were never written there."""
    return stored_daily(spark, path, base).select(*WEATHER_DAILY.fieldNames())


def _packed_order(run_date, pos):
    """(run_date, pos) packed into one exact long: days since epoch in the high
    32 bits, the position in the low 32. Ordering by it is ordering by the pair,
    and primitive buffers keep the aggregation hash-based."""
    return F.unix_date(run_date).cast("long") * F.lit(1 << 32) + pos.cast("long")


def hourly_batch(readings: DataFrame, loaded_at: dt.datetime | None = None,
                 order: tuple[str, str] = ("run_date", "pos"), days: int | None = None) -> DataFrame:
    """The first reading of every (location_id, timestamp), in run_date then pos order.

    This equals loading the runs one at a time, oldest first, into an empty table.
    Given the number of ``days`` that readings fall on, hours move to their day's tasks,
    which ``append_hourly`` can write as they are (``by_day``).
    """
    key = HOURLY_KEY
    if days is not None:
        readings = gathered(readings.withColumn("date_key", F.to_date("timestamp")), "date_key", days)
        key = ["date_key", SHARE, *HOURLY_KEY]
    k = _packed_order(F.col(order[0]), F.col(order[1]))
    first = (readings.where(F.col("timestamp").isNotNull())
             .groupBy(*key)
             .agg(F.min(k).alias("_k"), F.min_by("temperature", k).alias("temperature"),
                  F.min_by("humidity", k).alias("humidity")))
    loaded_run = F.date_from_unix_date(F.shiftright("_k", 32).cast("int"))
    return first.select(*HOURLY_KEY, "temperature", "humidity", loaded_run.alias("loaded_run"),
                        _instant(loaded_at).alias("loaded_at"))


def append_hourly(spark: SparkSession, batch: DataFrame, path: str, base: DataFrame | None = None,
                  watch: Observation | None = None, by_day: bool = False) -> versions.Version:
    """Insert-if-absent: append batch rows whose key is not stored yet, neither in ``base``.

    ``versions.added`` reads the rows of the version returned. ``watch`` counts the rows
    added and their violations of the quality rules while they are written. ``by_day``
    says that the rows of a day already lie in few tasks.
    """
    batch = batch.withColumn("date_key", F.to_date("timestamp"))
    version = versions.current(spark, path)
    if version.batches or base is not None:
        shared_dir(spark)
        batch = batch.checkpoint(eager=True)
        stored = stored_hourly(spark, path, base).where(among("date_key", values_of(batch, "date_key")))
        batch = new_rows(stored, batch, ["date_key", *HOURLY_KEY])
    batch = batch.select(*HOURLY_STORED.fieldNames())
    if watch is not None:
        batch = observed(batch, watch)
    if not (by_day and base is None and not version.batches):
        batch = batch.hint("rebalance", "date_key")
    return versions.commit(batch, path, "date_key", read_at=version)


def load_report(spark: SparkSession, load: versions.Version, watch: Observation) -> DataFrame:
    """The quality report on the rows that ``append_hourly`` added, without reading them again."""
    return report_from_observation(spark, watch if versions.own_batches(load) else None)


def latest_day_means(spark: SparkSession, path: str, locations: DataFrame, days: int = 7) -> DataFrame:
    """Daily means of the ``days`` latest dates that each of ``locations`` has in the hourly table, newest first.

    Day partitions are read newest first, each time as many as all before, until no
    location lacks dates. Later reads are for those that do, so one that stopped long
    ago costs a scan of older days, and one without readings a scan of all.
    """
    shared_dir(spark)
    version = versions.current(spark, path)
    names = {name for held in versions.partitions(spark, path, version).values() for name in held}
    dates = sorted((versions.partition_value(name) for name in names), key=lambda d: d or "~", reverse=True)
    wanted = locations.select("location_id").distinct().checkpoint()
    stored, lacking, found, read = _keyed(spark, path, HOURLY_STORED, "date_key", None), wanted, None, 0
    while read < len(dates):
        upto = max(days, 2 * read)
        part = stored.where(among("date_key", dates[read:upto], "date")).join(lacking, "location_id", "left_semi")
        means = day_means(part).checkpoint()
        found, read = means if found is None else found.unionByName(means), upto
        complete = found.groupBy("location_id").count().where(F.col("count") >= days)
        lacking = wanted.join(complete, "location_id", "left_anti").checkpoint()
        if lacking.isEmpty():
            break
    return latest_dates(day_means(stored.limit(0)) if found is None else found, days)


def daily_batch(gold: DataFrame, updated_at: dt.datetime | None = None) -> DataFrame:
    """The summary of every (location_id, date) from the greatest run_date.

    This equals upserting the runs one at a time, oldest first. Gold holds one
    row per run and date, so each measure's ``max_by`` picks the same row.
    """
    last = gold.groupBy(*DAILY_KEY).agg(
        *[F.max_by(m, "run_date").alias(m) for m in MEASURES], F.max("run_date").alias("updated_run"))
    return last.select(*DAILY_KEY, *MEASURES, "updated_run", _instant(updated_at).alias("updated_at"))


def upsert_daily(spark: SparkSession, batch: DataFrame, path: str, base: DataFrame | None = None, feed: bool = False) -> None:
    """Upsert: replace every stored row of the batch keys; write only touched months, also those of ``base``.

    With ``feed``, what the load changed is stored with it (see ``read_daily_changes``).
    """
    shared_dir(spark)
    batch = batch.withColumn("month", month_of(F.col("date"))).checkpoint(eager=True)
    months = values_of(batch, "month")
    version = versions.current(spark, path)
    stored = stored_daily(spark, path, base).where(among("month", months))
    merged = upsert(stored, batch, ["month", *DAILY_KEY]).select(*DAILY_STORED.fieldNames()).hint("rebalance", "month")
    versions.commit(merged, path, "month", months, read_at=version, feed=daily_changes(stored, batch) if feed else None)


DAILY_CHANGES = StructType([
    *[WEATHER_DAILY[c] for c in DAILY_KEY], StructField("change", StringType()), StructField("source_run", DateType()),
    *[StructField(f"{side}_{m}", DoubleType()) for side in ("old", "new") for m in MEASURES]])

# Measures closer than this are the same: means differ in their last bits with the order of summation.
SAME_MEASURE = 1e-6


def daily_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """What upserting ``batch`` changes: days that are new, and days whose measures differ from the stored ones.

    Of a key stored more than once the row updated last counts. Null and NaN equal only themselves.
    """
    old = latest_daily(stored.join(batch.select(*DAILY_KEY), DAILY_KEY, "left_semi")).select(
        *DAILY_KEY, F.lit(True).alias("known"), *[F.col(m).alias(f"old_{m}") for m in MEASURES])
    new = batch.select(*DAILY_KEY, F.col("updated_run").alias("source_run"), *[F.col(m).alias(f"new_{m}") for m in MEASURES])
    both = new.join(old, DAILY_KEY, "left")

    def differs(m: str) -> Column:
        before, after = F.col(f"old_{m}"), F.col(f"new_{m}")
        close = F.coalesce(~F.isnan(before) & ~F.isnan(after) & (F.abs(before - after) <= SAME_MEASURE), F.lit(False))
        return ~(before.eqNullSafe(after) | close)

    changed = reduce(or_, [differs(m) for m in MEASURES])
    change = F.when(F.col("known").isNull(), "insert").when(changed, "update")
    return both.withColumn("change", change).where("change IS NOT NULL").select(*DAILY_CHANGES.fieldNames())


def read_daily_changes(spark: SparkSession, path: str, after: int = 0) -> DataFrame:
    """The changes that loads after version ``after`` of the table stored, with the ``version`` each belongs to."""
    return versions.changes(spark, path, DAILY_CHANGES, after)


def month_of(d: Column) -> Column:
    return (F.year(d) * 100 + F.month(d)).cast("int")


def _instant(value: dt.datetime | None):
    return F.current_timestamp() if value is None else F.lit(value).cast("timestamp")


def replace_keys(spark: SparkSession, rows: DataFrame, lost: DataFrame, key: list[str], path: str, schema: StructType,
                 part: str) -> None:
    """Write ``rows`` in place of the stored rows whose key is in ``lost``; only partitions with such rows are touched."""
    touched = values_of(lost, part)
    version = versions.current(spark, path)
    stored = versions.read(spark, path, schema).where(among(part, touched))
    kept = stored.join(lost.select(part, *key), [part, *key], "left_anti").select(*schema.fieldNames())
    rows = kept.unionByName(rows.select(*schema.fieldNames())).hint("rebalance", part)
    versions.commit(rows, path, part, touched, read_at=version)


def purge_hourly(spark: SparkSession, path: str, predicate: Column, base: DataFrame | None = None) -> DataFrame:
    """Delete rows matching ``predicate`` (a NULL predicate keeps the row); returns the table afterwards.

    Only days that hold a deleted row are written anew. Those of ``base`` then lie in
    the table at ``path``, and its others stay where they are.
    """
    version = versions.current(spark, path)
    stored = stored_hourly(spark, path, base)
    doomed = F.coalesce(predicate, F.lit(False))
    days = values_of(stored.where(doomed), "date_key")
    if days:
        kept = stored.where(among("date_key", days)).where(~doomed).select(*HOURLY_STORED.fieldNames())
        versions.commit(kept.hint("rebalance", "date_key"), path, "date_key", days, read_at=version)
    return read_hourly(spark, path, base)
