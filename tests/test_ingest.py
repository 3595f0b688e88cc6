"""The daily ingest: loading twice equals once, and loading in batches of run
dates (oldest first) equals loading everything at once."""

import datetime as dt
import glob
import json

from stratolake.jobs.lake import landed_summaries
from stratolake.jobs.maintenance import purge_predicate
from stratolake.plans.lake import read_gold, read_quarantine, read_silver
from stratolake.plans.tables import purge_hourly, read_daily, read_hourly

D = dt.date
T = dt.datetime
SCHEMA = ("doc_id long, location_id long, run_date date, object_key string, fetched_at timestamp, "
          "http_status int, payload string")


def _doc(day: int, temps, hums):
    start = T(2024, 1, day)
    times = [(start + dt.timedelta(hours=12 * i)).strftime("%Y-%m-%dT%H:%M") for i in range(len(temps))]
    return json.dumps({"hourly": {"time": times, "temperature_2m": temps, "relativehumidity_2m": hums}})


# Made-up landing records: three runs of one location (the second fetched twice,
# the later fetch winning), a second location, and a rejected document.
DOCS = [
    (1, 1, D(2024, 1, 6), "k", T(2024, 1, 6, 1), 200, _doc(6, [1.0, 2.0, 3.0, 4.0], [10, 20, 30, 40])),
    (2, 1, D(2024, 1, 7), "k", T(2024, 1, 7, 1), 200, _doc(7, [9.0, 9.0, 9.0, 9.0], [90, 90, 90, 90])),
    (3, 1, D(2024, 1, 7), "k", T(2024, 1, 7, 9), 200, _doc(7, [5.0, 6.0, 7.0, 8.0], [50, 60, 70, 80])),
    (4, 1, D(2024, 1, 8), "k", T(2024, 1, 8, 1), 200, _doc(8, [11.0, 12.0], [11, 12])),
    (5, 2, D(2024, 1, 7), "k", T(2024, 1, 7, 2), 200, _doc(7, [20.0, 21.0], [20, 101])),
    (6, 2, D(2024, 1, 8), "k", T(2024, 1, 8, 2), 200, _doc(8, [30.0, 31.0], [30, 31])),
]


def _tables(spark, lake):
    hourly = sorted(tuple(r) for r in read_hourly(spark, lake.hourly_table)
                    .select("location_id", "timestamp", "temperature", "humidity", "loaded_run").collect())
    daily = sorted(tuple(r) for r in read_daily(spark, lake.daily_table)
                   .select("location_id", "date", "avg_temperature", "min_temperature", "max_temperature",
                           "avg_humidity", "updated_run").collect())
    return hourly, daily


def _layers(spark, lake):
    runs = [(r.location_id, r.run_date) for r in read_silver(spark, lake).select("location_id", "run_date").distinct().collect()]
    gold = [(r.location_id, r.run_date) for r in read_gold(spark, lake).select("location_id", "run_date").distinct().collect()]
    return set(runs), set(gold), {(r.location_id, r.run_date) for r in read_quarantine(spark, lake).collect()}


def test_purge_of_a_table_made_elsewhere_leaves_no_bad_row(spark, scratch):
    rows = [(1, T(2024, 1, 6), 1.0, 1.0), (1, T(2024, 1, 6, 1), 999.0, 1.0), (1, T(2024, 1, 7), 999.0, 1.0), (1, None, 999.0, -5.0)]
    table = spark.createDataFrame(rows, "location_id long, timestamp timestamp_ntz, temperature double, humidity double")
    table = table.selectExpr("*", "DATE'2024-01-06' AS loaded_run", "now() AS loaded_at", "to_date(timestamp) AS date_key")
    table.write.partitionBy("date_key").parquet(f"{scratch}/hourly")
    purge_hourly(spark, f"{scratch}/hourly", purge_predicate())
    assert [tuple(r)[:3] for r in read_hourly(spark, f"{scratch}/hourly").collect()] == [rows[0][:3]]


def test_summaries_come_from_the_landed_document_only(spark):
    # Made up: the rerun of one run is rejected, a record is delivered twice, and one hour comes twice.
    rejected = (7, 1, D(2024, 1, 6), "k", T(2024, 1, 6, 9), 200, _doc(6, [1.0], [None]))
    twice = (8, 3, D(2024, 1, 9), "k", T(2024, 1, 9), 200, json.dumps({"hourly": {
        "time": ["2024-01-10T00:00", "2024-01-09T01:00", "2024-01-10T00:00"],
        "temperature_2m": [1, 5, 2.0], "relativehumidity_2m": [10, 0, 20]}}))
    docs = spark.createDataFrame([*DOCS, DOCS[2], rejected, twice, (9, 3, D(2024, 1, 10), "k", T(2024, 1, 9), 200, None)], SCHEMA)
    got = {(r["location_id"], r["run_date"], r["date"]): tuple(r)[3:] for r in landed_summaries(docs).collect()}
    assert got == {
        (1, D(2024, 1, 7), D(2024, 1, 7)): (5.5, 5.0, 6.0, 55.0), (1, D(2024, 1, 7), D(2024, 1, 8)): (7.5, 7.0, 8.0, 75.0),
        (1, D(2024, 1, 8), D(2024, 1, 8)): (11.5, 11.0, 12.0, 11.5), (2, D(2024, 1, 8), D(2024, 1, 8)): (30.5, 30.0, 31.0, 30.5),
        (3, D(2024, 1, 9), D(2024, 1, 9)): (5.0, 5.0, 5.0, 0.0), (3, D(2024, 1, 9), D(2024, 1, 10)): (1.5, 1.0, 2.0, 15.0)}
    assert landed_summaries(docs.limit(0)).count() == 0


def test_no_document_is_shuffled_where_the_scan_has_tasks_enough(spark, scratch):
    spark.createDataFrame(DOCS * 8, SCHEMA).repartition(8).write.parquet(scratch + "/docs")
    plan = landed_summaries(spark.read.parquet(scratch + "/docs"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "partial_max_by(days" in plan


def test_each_day_of_a_document_is_cut_out_once(spark):
    plan = landed_summaries(spark.createDataFrame(DOCS, SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert "slice(_hours" in plan and "filter(_hours" not in plan
