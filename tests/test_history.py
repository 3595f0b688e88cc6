"""Older CSV objects beside documents. All documents, objects and readings are made up."""

import datetime as dt
import json

from stratolake.plans import history
from stratolake.plans.history import import_history, read_csv_imports, with_source
from stratolake.plans.lake import Lake, read_gold, read_silver
from stratolake.plans.tables import read_daily, read_hourly
from stratolake.schemas import FORECAST_DOCS, SILVER_FILES

AT = dt.datetime(2024, 5, 1)


def doc(n, day, humidity):
    hourly = {"time": [f"2024-05-0{day}T00:00"], "temperature_2m": [float(n)], "relativehumidity_2m": [humidity]}
    return (n, 1, dt.date(2024, 5, day), "", AT, 200, json.dumps({"hourly": hourly}))


def csv(n, day, *lines):
    return (n, 1, dt.date(2024, 5, day), "", AT, "timestamp,temperature,humidity\n" + "\n".join(lines))


def test_runs_come_from_one_source_and_again_changes_nothing(spark, scratch):
    docs = spark.createDataFrame([doc(1, 1, 50), doc(2, 2, 150)], FORECAST_DOCS)
    files = spark.createDataFrame([
        csv(10, 1, "2024-05-01 00:00:00,70,50", "2024-05-01 01:00:00,70,50"),  # has a document
        csv(11, 2, "2024-05-02 00:00:00,999,50"),  # its document was rejected
        csv(12, 3, "2024-05-03 00:00:00,5,50", "2024-05-03 01:00:00,5,"), csv(13, 4), csv(14, 5, "soon,5,50"),
        csv(15, 6, "2024-05-06 00:00:00,5,101"), csv(16, 7, "2024-05-01 00:00:00,8,9", "2024-05-07 00:00:00,8,9")], SILVER_FILES)
    lake = Lake(scratch)

    def state():
        rows = with_source(read_hourly(spark, lake.hourly_table), read_csv_imports(spark, lake))
        return [sorted(map(str, part.collect())) for part in (
            rows, read_silver(spark, lake), read_gold(spark, lake), read_daily(spark, lake.daily_table).drop("updated_at"),
            read_csv_imports(spark, lake))]

    import_history(spark, docs, files, lake)
    once = state()
    rows = with_source(read_hourly(spark, lake.hourly_table), read_csv_imports(spark, lake)).orderBy("timestamp").collect()
    assert [(r.timestamp.day, r.temperature, r.source_run.day, r.source) for r in rows] == [
        (1, 1.0, 1, "document"), (2, 999.0, 2, "csv"), (7, 8.0, 7, "csv")]
    reasons = {r.file_id: r.reason for r in read_csv_imports(spark, lake).collect()}
    assert reasons == {11: None, 12: "null", 13: "empty", 14: "bad_line", 15: "humidity", 16: None}
    import_history(spark, docs, files, lake)
    assert state() == once


def test_stored_readings_move_once_after_an_import(spark, scratch, monkeypatch):
    batches = []
    monkeypatch.setattr(history, "append_hourly", lambda spark, batch, *_, **__: batches.append(batch))
    files = spark.createDataFrame([csv(10, 3, "2024-05-03 00:00:00,5,50")], SILVER_FILES)
    import_history(spark, spark.createDataFrame([doc(1, 1, 50)], FORECAST_DOCS), files, Lake(scratch))
    plan = batches[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and batches[0].count() == 2
