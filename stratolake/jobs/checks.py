"""Filters, quality checks and key checks of the hourly and daily tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.functions.timefmt import midnight_days_before
from stratolake.jobs.dashboards import DIM_DATE_SQL, LATEST_DAILY_SUBQUERY, hourly_with_calendar
from stratolake.operators import quality
from stratolake.operators.tables import calendar, latest_daily, present, with_date_key
from stratolake.session import prepare
from stratolake.sources.tables import read_table


def _hourly(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "weather_hourly")


def _enforced(report: DataFrame, enforce_checks: bool) -> DataFrame:
    """The report, after raising on a failing row when the check is enforced."""
    return quality.enforce(report) if enforce_checks else report


def filter_null_rows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows with a null timestamp, temperature or humidity (NaN is not null)."""
    return _hourly(spark, root).where(quality.any_null("timestamp", "temperature", "humidity"))


FILTER_NULL_ROWS_SQL = """
SELECT * FROM weather_hourly WHERE "timestamp" IS NULL OR temperature IS NULL OR humidity IS NULL
"""


def filter_out_of_range(spark: SparkSession, root: str, column: str = "temperature",
                        lo: float = -50.0, hi: float = 60.0) -> DataFrame:
    """Hourly rows whose value lies strictly outside [lo, hi]; NaN counts as above hi."""
    if column not in ("temperature", "humidity"):
        raise ValueError(f"column must be temperature or humidity, not {column!r}")
    return _hourly(spark, root).where(quality.outside(column, lo, hi))


FILTER_OUT_OF_RANGE_SQL = """
SELECT * FROM weather_hourly WHERE temperature < -50 OR temperature > 60
"""


def filter_recent(spark: SparkSession, root: str, as_of=None, days: int = 7) -> DataFrame:
    """Hourly rows from 00:00 of as_of minus ``days`` onward; no upper bound."""
    return _hourly(spark, root).where(F.col("timestamp") >= midnight_days_before(as_of, days))


FILTER_RECENT_SQL = """
SELECT * FROM weather_hourly
WHERE "timestamp" >= CAST(CAST(current_date AS DATE) - INTERVAL 7 DAY AS TIMESTAMP)
"""


def row_count(spark: SparkSession, root: str, predicate: Column | None = None) -> DataFrame:
    """All rows and the rows matching a predicate (default temperature above 60), in one pass."""
    if predicate is None:
        predicate = F.col("temperature") > 60
    return _hourly(spark, root).agg(F.count(F.lit(1)).alias("total_rows"),
                                    F.count_if(predicate).alias("matching_rows"))


ROW_COUNT_SQL = """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE temperature > 60) AS matching_rows FROM weather_hourly
"""


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any ten stored rows for a quick look."""
    return _hourly(spark, root).limit(n)


def scatter_points(spark: SparkSession, root: str) -> DataFrame:
    """Temperature and humidity pairs per location where both are present and not NaN."""
    hourly = _hourly(spark, root)
    return hourly.where(present(F.col("temperature")).isNotNull() & present(F.col("humidity")).isNotNull()) \
        .select("location_id", "temperature", "humidity")


SCATTER_POINTS_SQL = """
SELECT location_id, temperature, humidity FROM weather_hourly
WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND NOT isnan(temperature) AND NOT isnan(humidity)
"""


def check_not_empty(spark: SparkSession, root: str, enforce_checks: bool = False) -> DataFrame:
    """Row count of the hourly table; fail when it is empty (raises with ``enforce_checks``)."""
    return _enforced(quality.not_empty(_hourly(spark, root)), enforce_checks)


CHECK_NOT_EMPTY_SQL = """
SELECT count(*) AS row_count, CASE WHEN count(*) = 0 THEN 'fail' ELSE 'pass' END AS status FROM weather_hourly
"""


def check_no_nulls(spark: SparkSession, root: str, enforce_checks: bool = False) -> DataFrame:
    """Rows with a null timestamp, temperature or humidity; fail above 0 (raises with ``enforce_checks``)."""
    return _enforced(quality.single_check(_hourly(spark, root), "no_nulls"), enforce_checks)


def check_temperature_range(spark: SparkSession, root: str, enforce_checks: bool = False) -> DataFrame:
    """Rows with temperature outside [-50, 60]; fail above 0 (raises with ``enforce_checks``)."""
    return _enforced(quality.single_check(_hourly(spark, root), "temperature_range"), enforce_checks)


def check_humidity_range(spark: SparkSession, root: str, enforce_checks: bool = False) -> DataFrame:
    """Rows with humidity outside [0, 100]; fail above 0 (raises with ``enforce_checks``)."""
    return _enforced(quality.single_check(_hourly(spark, root), "humidity_range"), enforce_checks)


def _single_sql(cond: str) -> str:
    return (f"SELECT count(*) FILTER (WHERE {cond}) AS violations, "
            f"CASE WHEN count(*) FILTER (WHERE {cond}) > 0 THEN 'fail' ELSE 'pass' END AS status "
            f"FROM weather_hourly")


_NULLS = '"timestamp" IS NULL OR temperature IS NULL OR humidity IS NULL'
_TEMP = "temperature < -50 OR temperature > 60"
_HUM = "humidity < 0 OR humidity > 100"
CHECK_NO_NULLS_SQL = _single_sql(_NULLS)
CHECK_TEMPERATURE_RANGE_SQL = _single_sql(_TEMP)
CHECK_HUMIDITY_RANGE_SQL = _single_sql(_HUM)


def quality_suite(spark: SparkSession, root: str, enforce_checks: bool = False) -> DataFrame:
    """The four checks in order, one report row each; later rules skip after the first failure.

    With ``enforce_checks`` the first failing rule raises.
    """
    report = quality.quality_report(_hourly(spark, root))
    return quality.enforce(report) if enforce_checks else report


QUALITY_SUITE_SQL = f"""
WITH c AS (SELECT CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS v1,
                  count(*) FILTER (WHERE {_NULLS}) AS v2,
                  count(*) FILTER (WHERE {_TEMP}) AS v3,
                  count(*) FILTER (WHERE {_HUM}) AS v4 FROM weather_hourly)
SELECT 1 AS rule_order, 'not_empty' AS rule, v1 AS violations,
       CASE WHEN v1 > 0 THEN 'fail' ELSE 'pass' END AS status FROM c
UNION ALL SELECT 2, 'no_nulls', v2,
       CASE WHEN v1 > 0 THEN 'skip' WHEN v2 > 0 THEN 'fail' ELSE 'pass' END FROM c
UNION ALL SELECT 3, 'temperature_range', v3,
       CASE WHEN v1 + v2 > 0 THEN 'skip' WHEN v3 > 0 THEN 'fail' ELSE 'pass' END FROM c
UNION ALL SELECT 4, 'humidity_range', v4,
       CASE WHEN v1 + v2 + v3 > 0 THEN 'skip' WHEN v4 > 0 THEN 'fail' ELSE 'pass' END FROM c
"""


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Hourly keys stored more than once, and per location the rows without a timestamp."""
    counts = _hourly(spark, root).groupBy("location_id", "timestamp").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where((F.col("rows") > 1) | F.col("timestamp").isNull())


CHECK_PRIMARY_KEY_SQL = """
SELECT location_id, "timestamp", count(*) AS rows FROM weather_hourly GROUP BY 1, 2
HAVING count(*) > 1 OR "timestamp" IS NULL
"""


def check_daily_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Daily keys stored more than once, and whether all their rows are identical."""
    daily = read_table(spark, root, "weather_daily")
    others = [c for c in daily.columns if c not in ("location_id", "date")]
    row = F.struct(*others)
    counts = daily.groupBy("location_id", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return counts.where(F.col("rows") > 1).select(
        "location_id", "date", "rows", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


CHECK_DAILY_PRIMARY_KEY_SQL = """
SELECT location_id, date, count(*) AS rows,
       count(DISTINCT (avg_temperature, min_temperature, max_temperature, avg_humidity, updated_run, updated_at)) = 1
         AS identical
FROM weather_daily GROUP BY 1, 2 HAVING count(*) > 1
"""


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows whose date key is missing from the calendar (orphans)."""
    hourly = with_date_key(_hourly(spark, root).where(F.col("timestamp").isNotNull()))
    orphans = hourly.join(calendar(spark).select("date_key"), "date_key", "left_anti")
    return orphans.select("location_id", "timestamp", "date_key")


CHECK_FOREIGN_KEY_SQL = f"""
SELECT location_id, "timestamp", CAST("timestamp" AS DATE) AS date_key FROM weather_hourly
WHERE "timestamp" IS NOT NULL AND CAST("timestamp" AS DATE) NOT IN (SELECT date_key FROM ({DIM_DATE_SQL}))
"""


def derive_date_key(spark: SparkSession, root: str) -> DataFrame:
    """Hourly readings with their calendar date as date_key (no zone shift)."""
    return with_date_key(_hourly(spark, root)).select(
        "location_id", "timestamp", "temperature", "humidity", "date_key")


DERIVE_DATE_KEY_SQL = """
SELECT location_id, "timestamp", temperature, humidity, CAST("timestamp" AS DATE) AS date_key FROM weather_hourly
"""


def temperature_humidity_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per location, the sample Pearson correlation of temperature and humidity.

    Null when fewer than two readings or a value has zero variance; kept in [-1, 1].
    """
    hourly = _hourly(spark, root)
    pairs = hourly.where(present(F.col("temperature")).isNotNull() & present(F.col("humidity")).isNotNull())
    out = pairs.groupBy("location_id").agg(F.count(F.lit(1)).alias("n"),
                                           F.corr("temperature", "humidity").alias("_r"))
    r = F.when(~F.isnan("_r"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_r"))))
    return out.select("location_id", "n", r.alias("corr"))


TEMPERATURE_HUMIDITY_CORRELATION_SQL = """
SELECT location_id, count(*) AS n,
       CASE WHEN count(*) < 2 OR var_samp(temperature) = 0 OR var_samp(humidity) = 0 THEN NULL
            ELSE greatest(-1.0, least(1.0, corr(temperature, humidity))) END AS corr
FROM weather_hourly
WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND NOT isnan(temperature) AND NOT isnan(humidity)
GROUP BY location_id
"""


def weekend_weekday_means(spark: SparkSession, root: str) -> DataFrame:
    """Weekend against weekday mean temperature and humidity per location."""
    rows = hourly_with_calendar(spark, root)
    return rows.groupBy("location_id", "is_weekend").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(present(F.col("temperature"))).alias("avg_temperature"),
        F.avg(present(F.col("humidity"))).alias("avg_humidity"))


WEEKEND_WEEKDAY_MEANS_SQL = f"""
SELECT h.location_id, d.is_weekend, count(*) AS readings,
       avg(CASE WHEN NOT isnan(h.temperature) THEN h.temperature END) AS avg_temperature,
       avg(CASE WHEN NOT isnan(h.humidity) THEN h.humidity END) AS avg_humidity
FROM weather_hourly h JOIN ({DIM_DATE_SQL}) d ON CAST(h."timestamp" AS DATE) = d.date_key
GROUP BY 1, 2
"""


def monthly_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary rolled up to calendar months per location through the date dimension."""
    daily = latest_daily(read_table(spark, root, "weather_daily")).withColumnRenamed("date", "date_key")
    joined = daily.join(calendar(spark), "date_key")
    return joined.groupBy("location_id", "year", "month", "month_name").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("avg_temperature").alias("avg_temperature"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.avg("avg_humidity").alias("avg_humidity"))


MONTHLY_WEATHER_SUMMARY_SQL = f"""
SELECT w.location_id, d.year, d.month, d.month_name, count(*) AS days,
       avg(w.avg_temperature) AS avg_temperature, min(w.min_temperature) AS min_temperature,
       max(w.max_temperature) AS max_temperature, avg(w.avg_humidity) AS avg_humidity
FROM {LATEST_DAILY_SUBQUERY} w JOIN ({DIM_DATE_SQL}) d ON w.date = d.date_key
GROUP BY 1, 2, 3, 4
"""

