"""Run bookkeeping: the run ledger, pending runs and the request list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratolake.operators.keyed import last_per_key
from stratolake.operators.ledger import loaded_runs, run_summary
from stratolake.operators.payload import answered_places
from stratolake.session import prepare
from stratolake.sources.bronze import landed, latest_fetch
from stratolake.sources.forecast_api import request_list
from stratolake.sources.tables import on_all_cores, read_table

HOUR = dt.timedelta(hours=1)


def run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per run: attempts, last stage and status reached, whether it loaded, and failures."""
    prepare(spark)
    return run_summary(read_table(spark, root, "run_ledger"))


RUN_OUTCOMES_SQL = """
SELECT location_id, run_date, count(*) FILTER (WHERE stage = 'extract') AS attempts,
       arg_max(stage, (started_at, ledger_id)) AS last_stage,
       arg_max(status, (started_at, ledger_id)) AS last_status,
       coalesce(bool_or(stage = 'load' AND status = 'success'), false) AS loaded,
       count(*) FILTER (WHERE status = 'failed') AS failures
FROM run_ledger GROUP BY 1, 2
"""


def pending_runs(spark: SparkSession, root: str) -> DataFrame:
    """Landed runs the ledger does not show as loaded, with their landed document."""
    prepare(spark)
    ledger = read_table(spark, root, "run_ledger")
    docs = read_table(spark, root, "forecast_docs").select("doc_id", "location_id", "run_date", "fetched_at", "payload")
    pending = latest_fetch(docs.join(loaded_runs(ledger), ["location_id", "run_date"], "left_anti"))
    attempts = (ledger.where(F.col("stage") == "extract").groupBy("location_id", "run_date")
                .agg(F.count(F.lit(1)).alias("attempts")))
    out = pending.join(attempts, ["location_id", "run_date"], "left")
    return out.select("location_id", "run_date", "doc_id", "fetched_at",
                      F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"))


PENDING_RUNS_SQL = """
WITH runs AS (
  SELECT location_id, run_date, arg_max(doc_id, (fetched_at, doc_id)) AS doc_id, max(fetched_at) AS fetched_at
  FROM forecast_docs WHERE payload IS NOT NULL AND length(payload) > 0 GROUP BY 1, 2),
loaded AS (SELECT DISTINCT location_id, run_date FROM run_ledger WHERE stage = 'load' AND status = 'success'),
att AS (SELECT location_id, run_date, count(*) AS attempts FROM run_ledger WHERE stage = 'extract' GROUP BY 1, 2)
SELECT r.location_id, r.run_date, r.doc_id, r.fetched_at, CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts
FROM runs r LEFT JOIN att a ON r.location_id = a.location_id AND r.run_date = a.run_date
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.location_id = r.location_id AND l.run_date = r.run_date)
"""


def forecast_requests(spark: SparkSession, root: str) -> DataFrame:
    """One request per active location, flagged valid when its coordinate is usable."""
    prepare(spark)
    return request_list(read_table(spark, root, "locations"))


FORECAST_REQUESTS_SQL = """
SELECT location_id, latitude, longitude, 'temperature_2m,relativehumidity_2m' AS variables,
       coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS valid
FROM locations WHERE active
"""


# A fetch more than this many days after its run date is late.
LATE_AFTER_DAYS = 1


def fetch_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per landed document: days between its run date and the UTC day it was fetched,
    and whether it is late. A late fetch of an old run date overwrites newer daily
    summaries, so these are worth seeing before a load."""
    prepare(spark)
    docs = read_table(spark, root, "forecast_docs")
    landed_docs = docs.where(F.col("payload").isNotNull() & (F.length("payload") > 0)) \
        .select("doc_id", "location_id", "run_date", "fetched_at").distinct()
    lag = F.datediff(F.to_date("fetched_at"), F.col("run_date"))
    return landed_docs.select("doc_id", "location_id", "run_date", "fetched_at", lag.alias("lag_days"),
                              (lag > LATE_AFTER_DAYS).alias("late"))


FETCH_LAG_SQL = """
SELECT doc_id, location_id, run_date, fetched_at,
       CAST(datediff('day', run_date, CAST(timezone('UTC', fetched_at) AS DATE)) AS INTEGER) AS lag_days,
       datediff('day', run_date, CAST(timezone('UTC', fetched_at) AS DATE)) > 1 AS late
FROM (SELECT DISTINCT doc_id, location_id, run_date, fetched_at FROM forecast_docs
      WHERE payload IS NOT NULL AND length(payload) > 0)
"""


def _entry_order():
    return F.struct("started_at", "ledger_id")


def stuck_runs(spark: SparkSession, root: str, as_of: dt.datetime | None = None, max_age: dt.timedelta = HOUR,
               stage_age: dict[str, dt.timedelta] | None = None) -> DataFrame:
    """Ledger entries still running after ``max_age`` (or their stage's own), for a scheduler to retry.

    ``restarted`` entries have a later attempt of the same run and stage.
    """
    prepare(spark)
    limit = F.lit(max_age)
    for stage, age in (stage_age or {}).items():
        limit = F.when(F.col("stage") == stage, F.lit(age)).otherwise(limit)
    now = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    attempts = Window.partitionBy("location_id", "run_date", "stage")
    entries = read_table(spark, root, "run_ledger").withColumn("restarted", F.max(_entry_order()).over(attempts) > _entry_order())
    stuck = entries.where((F.col("status") == "running") & (F.col("started_at") < now - limit))
    return stuck.select("ledger_id", "location_id", "run_date", "stage", "started_at", "restarted")


STUCK_RUNS_SQL = """
SELECT ledger_id, location_id, run_date, stage, started_at,
       (started_at, ledger_id) < max((started_at, ledger_id)) OVER (PARTITION BY location_id, run_date, stage) AS restarted
FROM run_ledger QUALIFY status = 'running' AND started_at < now() - INTERVAL 1 HOUR
"""


def stage_health_trend(spark: SparkSession, root: str, max_time: dt.timedelta = HOUR) -> DataFrame:
    """Per month and stage: entries, failures, retries, the mean time of successes and slow entries."""
    prepare(spark)
    attempts = Window.partitionBy("location_id", "run_date", "stage")
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6
    entries = (read_table(spark, root, "run_ledger").withColumn("_s", seconds)
               .withColumn("_retry", F.min(_entry_order()).over(attempts) < _entry_order()))
    return entries.groupBy(F.trunc("started_at", "month").alias("month"), "stage").agg(
        F.count("*").alias("entries"), F.count_if(F.col("status") == "failed").alias("failures"),
        F.count_if("_retry").alias("retries"), F.avg(F.when(F.col("status") == "success", F.col("_s"))).alias("mean_seconds"),
        F.count_if(F.col("_s") > max_time.total_seconds()).alias("slow"))


STAGE_HEALTH_TREND_SQL = """
SELECT CAST(date_trunc('month', started_at) AS DATE) AS month, stage, count(*) AS entries,
       count(*) FILTER (WHERE status = 'failed') AS failures, count(*) FILTER (WHERE retry) AS retries,
       avg(s) FILTER (WHERE status = 'success') AS mean_seconds, count(*) FILTER (WHERE s > 3600) AS slow
FROM (SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS s,
             (started_at, ledger_id) > min((started_at, ledger_id)) OVER (PARTITION BY location_id, run_date, stage) AS retry
      FROM run_ledger)
GROUP BY 1, 2
"""

# Unicode's white space.
WHITE = r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def possible(latitude: str, longitude: str) -> Column:
    """Whether two columns form a coordinate on earth, in degrees."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def location_registry_issues(spark: SparkSession, root: str) -> DataFrame:
    """Locations with swapped or impossible coordinates, coordinates shared by several ids, or untrimmed names."""
    prepare(spark)
    places = read_table(spark, root, "locations").select("location_id", "name", "latitude", "longitude")
    stored = possible("latitude", "longitude")
    place = F.when(~stored & possible("longitude", "latitude"), "swapped").when(~stored, "impossible")
    name = F.when(F.col("name").rlike(rf"^{WHITE}|{WHITE}\z"), "untrimmed_name")
    own = places.select("location_id", F.explode(F.array_compact(F.array(place, name))).alias("issue"),
                        F.lit(None).cast("long").alias("same_as"))
    known = places.where(~F.isnan("latitude") & ~F.isnan("longitude"))
    shared = (known.groupBy("latitude", "longitude").agg(F.min("location_id").alias("same_as"), F.max("location_id").alias("_last"))
              .where("same_as < _last"))
    same = known.join(shared, ["latitude", "longitude"]).select("location_id", F.lit("shared_coordinate").alias("issue"), "same_as")
    return own.unionByName(same).distinct()


LOCATION_REGISTRY_ISSUES_SQL = rf"""
WITH places AS (
    SELECT *, coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS stored,
           coalesce(longitude BETWEEN -90 AND 90 AND latitude BETWEEN -180 AND 180, false) AS exchanged FROM locations)
SELECT location_id, CASE WHEN exchanged THEN 'swapped' ELSE 'impossible' END AS issue, NULL AS same_as FROM places WHERE NOT stored
UNION SELECT location_id, 'untrimmed_name', NULL FROM places WHERE regexp_matches(name, '^{WHITE}|{WHITE}\z')
UNION SELECT a.location_id, 'shared_coordinate', min(least(a.location_id, b.location_id)) FROM places a JOIN places b
  ON a.latitude = b.latitude AND a.longitude = b.longitude AND a.location_id <> b.location_id
  WHERE NOT isnan(a.latitude) AND NOT isnan(a.longitude) GROUP BY 1
"""

EARTH_RADIUS_KM = 6371.0


def great_circle_km(latitude: str, longitude: str, to_latitude: str, to_longitude: str) -> Column:
    """Distance between two coordinates in degrees, by the haversine formula."""
    a, b, to_a, to_b = (F.radians(c) for c in (latitude, longitude, to_latitude, to_longitude))
    half = F.pow(F.sin((to_a - a) / 2), F.lit(2)) + F.cos(a) * F.cos(to_a) * F.pow(F.sin((to_b - b) / 2), F.lit(2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def forecast_location_check(spark: SparkSession, root: str, max_km: float = 50.0) -> DataFrame:
    """Per location: whether its landed forecasts answer for a place near its registered coordinate.

    Each document's place is read before a run's landed one is picked, so no bodies are shuffled.
    """
    prepare(spark)
    docs = landed(read_table(spark, root, "forecast_docs"))
    run = ["location_id", "run_date"]
    answers = answered_places(on_all_cores(docs.select(*run, "fetched_at", "doc_id", "payload")), [*run, "fetched_at", "doc_id"])
    last = answers.groupBy(*run).agg(F.max_by(F.struct("latitude", "longitude"), F.struct("fetched_at", "doc_id")).alias("p"))
    last = last.select(*run, "p.*").where(possible("latitude", "longitude"))
    places = last_per_key(read_table(spark, root, "locations"), ["location_id"], ["added_at"], ["latitude", "longitude"])
    places = places.select("location_id", F.col("latitude").alias("own_latitude"), F.col("longitude").alias("own_longitude"),
                           possible("latitude", "longitude").alias("usable"))
    km = F.when(F.col("usable"), great_circle_km("own_latitude", "own_longitude", "latitude", "longitude"))
    checked = last.join(places, "location_id", "left").withColumn("km", km)
    per_place = checked.groupBy("location_id").agg(
        F.count("*").alias("documents"), F.count_if(F.col("km") > max_km).alias("misplaced"), F.max("km").alias("farthest_km"),
        F.max_by("latitude", "run_date").alias("answered_latitude"), F.max_by("longitude", "run_date").alias("answered_longitude"),
        F.first("usable").alias("usable"))
    status = (F.when(F.col("usable").isNull(), "unregistered").when(~F.col("usable"), "unusable")
              .when(F.col("misplaced") > 0, "misplaced").otherwise("ok"))
    return per_place.withColumn("status", status).drop("usable")


FORECAST_LOCATION_CHECK_SQL = """
WITH runs AS (
  SELECT location_id, run_date, regexp_replace(arg_max(payload, (fetched_at, doc_id)), '\\bNaN\\b', 'null', 'g') AS text
  FROM forecast_docs WHERE length(payload) > 0 GROUP BY 1, 2),
parsed AS (SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text END AS j FROM runs),
answers AS (
  SELECT location_id, run_date, CAST(j -> '$.latitude' AS DOUBLE) AS latitude, CAST(j -> '$.longitude' AS DOUBLE) AS longitude
  FROM parsed WHERE json_type(j, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                AND json_type(j, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')),
places AS (
  SELECT location_id, arg_max(latitude, added_at) AS y, arg_max(longitude, added_at) AS x FROM locations GROUP BY 1),
paired AS (
  SELECT a.*, p.location_id IS NOT NULL AS known, coalesce(y BETWEEN -90 AND 90 AND x BETWEEN -180 AND 180, false) AS usable,
         pow(sin(radians(latitude - y) / 2), 2) + cos(radians(y)) * cos(radians(latitude)) * pow(sin(radians(longitude - x) / 2), 2) AS half
  FROM answers a LEFT JOIN places p USING (location_id) WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
placed AS (SELECT *, CASE WHEN usable THEN 2 * 6371 * atan2(sqrt(half), sqrt(greatest(0, 1 - half))) END AS km FROM paired)
SELECT location_id, count(*) AS documents, count(*) FILTER (WHERE km > 50) AS misplaced, max(km) AS farthest_km,
       arg_max(latitude, run_date) AS answered_latitude, arg_max(longitude, run_date) AS answered_longitude,
       CASE WHEN NOT any_value(known) THEN 'unregistered' WHEN NOT any_value(usable) THEN 'unusable'
            WHEN count(*) FILTER (WHERE km > 50) > 0 THEN 'misplaced' ELSE 'ok' END AS status
FROM placed GROUP BY location_id
"""
