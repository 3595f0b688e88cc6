"""Series over time of each location: every hour, unusual days, and spells of frost or heat.

All work on one value for each location and hour or day, so what one location
brings to a task grows with the time it covers, not with how often it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Temperatures outside this range are measurement faults, not weather.
COLDEST, HOTTEST = -50.0, 60.0

# Hours made from one row at once, so that a gap of centuries fits in memory.
STRETCH_HOURS = 8760


def newest_readings(readings: DataFrame) -> DataFrame:
    """One reading for each location and full hour: the newest run's, and of a repeated time the first.

    Needs the columns of silver. Faulty temperatures and times within an hour don't count.
    """
    full_hour = F.date_trunc("hour", "timestamp").cast("timestamp_ntz") == F.col("timestamp")
    held = readings.where(full_hour & F.col("temperature").between(COLDEST, HOTTEST))
    # One number for run date and position lets Spark pick by hashing, without sorting all readings.
    order = F.unix_date("run_date").cast("long") * F.lit(1 << 32) - F.col("pos")
    return (held.groupBy("location_id", "timestamp")
            .agg(F.max_by("temperature", order).alias("temperature"), F.max_by("humidity", order).alias("humidity"),
                 F.max("run_date").alias("source_run")))


def every_hour(readings: DataFrame, max_gap: int = 48) -> DataFrame:
    """All hours of each location from its first to its last reading, with a ``state``.

    Needs one reading for each location and hour (``newest_readings``). In a gap
    of at most ``max_gap`` hours, an hour lies on a straight line between the nearest
    readings before and after it at the same hour of day, and is ``filled``. Where one
    of them is lacking, and in longer gaps, it is ``missing`` and has no values.
    """
    along = Window.partitionBy("location_id").orderBy("timestamp")
    until = F.coalesce(F.timestamp_diff("HOUR", F.col("timestamp"), F.lead("timestamp").over(along)), F.lit(1))
    stretches = readings.withColumn("_hours", until).withColumn(
        "_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_hours") - 1, F.lit(STRETCH_HOURS).cast("long"))))
    last = F.least(F.col("_from") + STRETCH_HOURS, F.col("_hours")) - 1
    hours = stretches.withColumn("_after", F.explode(F.sequence("_from", last)))
    hour = F.timestamp_add("HOUR", F.col("_after").cast("int"), F.col("timestamp")).cast("timestamp_ntz")
    own = F.when(F.col("_after") == 0, F.struct("timestamp", "temperature", "humidity", "source_run"))
    hours = hours.select("location_id", hour.alias("timestamp"), (F.col("_hours") - 1).alias("_gap"), own.alias("_own"))

    # Rows of a location lie in one task already, so these windows only sort them anew.
    daily = Window.partitionBy("location_id", F.hour("timestamp"))
    before = F.last("_own", ignorenulls=True).over(daily.orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0))
    after = F.last("_own", ignorenulls=True).over(daily.orderBy(F.desc("timestamp")).rowsBetween(Window.unboundedPreceding, 0))
    hours = hours.withColumn("_before", before).withColumn("_next", after)
    filled = (F.col("_gap") <= max_gap) & F.col("_before").isNotNull() & F.col("_next").isNotNull()
    state = F.when(F.col("_own").isNotNull(), "forecast").when(filled, "filled").otherwise("missing")

    def days(start: str, end: str) -> Column:
        return F.datediff(F.to_date(end), F.to_date(start))

    def value(name: str) -> Column:
        start, end = F.col(f"_before.{name}"), F.col(f"_next.{name}")
        share = days("_before.timestamp", "timestamp") / days("_before.timestamp", "_next.timestamp")
        return F.when(F.col("_own").isNotNull(), F.col(f"_own.{name}")).when(filled, start + (end - start) * share).alias(name)

    return hours.select("location_id", "timestamp", value("temperature"), value("humidity"), state.alias("state"), "_own.source_run")


def plausible_days(daily: DataFrame) -> DataFrame:
    """Daily summaries whose lowest and highest temperature are no measurement faults."""
    return daily.where(F.col("min_temperature").between(COLDEST, HOTTEST) & F.col("max_temperature").between(COLDEST, HOTTEST))


def anomalies(daily: DataFrame, window: int = 7, min_days: int = 5) -> DataFrame:
    """Each day's mean temperature against the mean of the days around the same date of other years.

    Needs one row for each location and date. ``window`` days before and after each
    anniversary count, 182 at most, as anniversaries would share days beyond that. Dates with
    fewer than ``min_days`` such days give no row. 29 February has its anniversary
    on the 28th in years without one.
    """
    if not 0 <= window <= 182:
        raise ValueError(f"window must be 0 to 182 days, not {window}")
    days = plausible_days(daily).select("location_id", "date", "avg_temperature")
    # A window may reach over New Year into a year that has no days of its own.
    year = F.year("date")
    near = F.array_distinct(F.flatten(F.transform("_years", lambda y: F.array(y - 1, y, y + 1))))
    anniversaries = (days.withColumn("_years", F.collect_set(year).over(Window.partitionBy("location_id")))
                     .withColumn("_year", F.explode(near)).where(F.col("_year") != year)
                     .select("location_id", F.add_months("date", 12 * (F.col("_year") - year)).alias("at"),
                             F.struct("date", "avg_temperature").alias("asks"), F.lit(None).cast("double").alias("value")))
    values = days.select("location_id", F.col("date").alias("at"), F.lit(None).cast(anniversaries.schema["asks"].dataType).alias("asks"),
                         F.col("avg_temperature").alias("value"))
    # Anniversaries and days in one order: a sliding frame sums up the days around each without pairing them.
    around = Window.partitionBy("location_id").orderBy(F.unix_date("at")).rangeBetween(-window, window)
    sums = (anniversaries.unionByName(values)
            .select("location_id", "asks", F.sum("value").over(around).alias("total"), F.count("value").over(around).alias("n"))
            .where("asks IS NOT NULL AND n > 0"))
    usual = sums.groupBy("location_id", "asks").agg((F.sum("total") / F.sum("n")).alias("usual_temperature"), F.sum("n").alias("days"))
    return usual.where(F.col("days") >= min_days).select(
        "location_id", "asks.date", "asks.avg_temperature", "usual_temperature",
        (F.col("asks.avg_temperature") - F.col("usual_temperature")).alias("anomaly"), "days")


def spells(daily: DataFrame, frost_below: float = 0.0, heat_above: float = 30.0, min_days: int = 3) -> DataFrame:
    """Unbroken runs of at least ``min_days`` frost or heat days of each location, with their extreme temperature.

    Needs one row for each location and date. A day may be both; a faulty or absent one breaks a spell.
    """
    frost = F.when(F.col("min_temperature") < frost_below, F.struct(F.lit("frost").alias("kind"), F.col("min_temperature").alias("value")))
    heat = F.when(F.col("max_temperature") > heat_above, F.struct(F.lit("heat").alias("kind"), F.col("max_temperature").alias("value")))
    marked = plausible_days(daily).select("location_id", "date", F.inline(F.array_compact(F.array(frost, heat))))
    along = Window.partitionBy("location_id", "kind").orderBy("date")
    # Within a run of dates, date and row number grow alike.
    runs = marked.withColumn("_run", F.unix_date("date") - F.row_number().over(along))
    extreme = F.when(F.col("kind") == "frost", F.min("value")).otherwise(F.max("value"))
    return (runs.groupBy("location_id", "kind", "_run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days"), extreme.alias("extreme"))
            .where(F.col("days") >= min_days).drop("_run"))
