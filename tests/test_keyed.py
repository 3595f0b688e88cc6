"""First-wins hourly and last-wins daily loads on two overlapping runs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from stratolake.operators import gate as gate_ops
from stratolake.operators.rollup import daily_summary
from stratolake.plans.tables import append_hourly, daily_batch, hourly_batch, read_daily, read_hourly, upsert_daily

D = dt.date
T = dt.datetime


def _runs(spark):
    # Two made-up forecast documents whose hours overlap on 2024-01-07.
    first = {"hourly": {"time": ["2024-01-06T00:00", "2024-01-06T01:00", "2024-01-07T00:00", "2024-01-07T01:00"],
                        "temperature_2m": [25.0, 27.0, 24.0, 26.0], "relativehumidity_2m": [80, 70, 90, 80]}}
    second = {"hourly": {"time": ["2024-01-07T00:00", "2024-01-07T01:00", "2024-01-08T00:00", "2024-01-08T01:00"],
                         "temperature_2m": [28.0, 30.0, 25.0, 31.0], "relativehumidity_2m": [60, 50, 80, 40]}}
    rows = [(0, D(2024, 1, 6), 1, json.dumps(first)), (0, D(2024, 1, 7), 2, json.dumps(second))]
    return spark.createDataFrame(rows, "location_id long, run_date date, doc_id long, payload string")


def test_first_wins_and_last_wins(spark):
    readings = gate_ops.readings(gate_ops.gate(_runs(spark)))
    hourly = {(r.timestamp, r.temperature, r.humidity) for r in hourly_batch(readings).collect()}
    assert hourly == {(T(2024, 1, 6, 0), 25.0, 80.0), (T(2024, 1, 6, 1), 27.0, 70.0),
                      (T(2024, 1, 7, 0), 24.0, 90.0), (T(2024, 1, 7, 1), 26.0, 80.0),
                      (T(2024, 1, 8, 0), 25.0, 80.0), (T(2024, 1, 8, 1), 31.0, 40.0)}
    gold = daily_summary(readings)
    daily = {(r.date, r.avg_temperature, r.min_temperature, r.max_temperature, r.avg_humidity, r.updated_run)
             for r in daily_batch(gold).collect()}
    assert daily == {(D(2024, 1, 6), 26.0, 25.0, 27.0, 75.0, D(2024, 1, 6)),
                     (D(2024, 1, 7), 29.0, 28.0, 30.0, 55.0, D(2024, 1, 7)),
                     (D(2024, 1, 8), 28.0, 25.0, 31.0, 60.0, D(2024, 1, 7))}


def test_run_by_run_replay_equals_batch_and_reload_is_noop(spark, scratch):
    readings = gate_ops.readings(gate_ops.gate(_runs(spark)))
    batch_path, replay_path = f"{scratch}/batch", f"{scratch}/replay"
    append_hourly(spark, hourly_batch(readings), batch_path)
    for run in (D(2024, 1, 6), D(2024, 1, 7)):
        one = readings.where(F.col("run_date") == run)
        append_hourly(spark, hourly_batch(one), replay_path)
    append_hourly(spark, hourly_batch(readings), replay_path)
    cols = ["location_id", "timestamp", "temperature", "humidity", "loaded_run"]
    assert sorted(read_hourly(spark, batch_path).select(cols).collect()) == \
        sorted(read_hourly(spark, replay_path).select(cols).collect())

    gold = daily_summary(readings)
    upsert_daily(spark, daily_batch(gold), f"{scratch}/daily_batch")
    for run in (D(2024, 1, 6), D(2024, 1, 7)):
        upsert_daily(spark, daily_batch(gold.where(F.col("run_date") == run)), f"{scratch}/daily_replay")
    upsert_daily(spark, daily_batch(gold), f"{scratch}/daily_replay")
    dcols = ["location_id", "date", "avg_temperature", "updated_run"]
    assert sorted(read_daily(spark, f"{scratch}/daily_batch").select(dcols).collect()) == \
        sorted(read_daily(spark, f"{scratch}/daily_replay").select(dcols).collect())


def test_upsert_leaves_other_keys_alone(spark, scratch):
    path = f"{scratch}/daily"
    schema = "location_id long, run_date date, date date, avg_temperature double, min_temperature double, " \
             "max_temperature double, avg_humidity double"
    a = spark.createDataFrame([(1, D(2024, 1, 1), D(2024, 1, 1), 1.0, 1.0, 1.0, 1.0),
                               (2, D(2024, 1, 1), D(2024, 3, 1), 2.0, 2.0, 2.0, 2.0)], schema)
    upsert_daily(spark, daily_batch(a), path)
    b = spark.createDataFrame([(1, D(2024, 1, 2), D(2024, 1, 1), 9.0, 9.0, 9.0, 9.0)], schema)
    upsert_daily(spark, daily_batch(b), path)
    got = sorted((r.location_id, r.date, r.avg_temperature) for r in read_daily(spark, path).collect())
    assert got == [(1, D(2024, 1, 1), 9.0), (2, D(2024, 3, 1), 2.0)]


def test_silver_csv_round_trip(spark, scratch):
    from stratolake.plans.lake import read_silver_csv, write_silver_csv

    readings = gate_ops.readings(gate_ops.gate(_runs(spark)))
    write_silver_csv(readings, f"{scratch}/silver_csv")
    back = sorted(tuple(r) for r in read_silver_csv(spark, f"{scratch}/silver_csv").collect())
    want = sorted(tuple(r) for r in readings.select("location_id", "timestamp", "temperature", "humidity",
                                                   "run_date").collect())
    assert back == want
