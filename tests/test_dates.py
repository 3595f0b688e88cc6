"""Questions that depend on today's date, asked as of a day inside made-up readings; expected rows are written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratolake.jobs import checks, dashboards, lake
from stratolake.schemas import LOCATIONS, WEATHER_DAILY, WEATHER_HOURLY

D, T = dt.date, dt.datetime
LOADED = (D(2024, 5, 1), T(2024, 5, 1))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("dated"))
    hourly = [(1, T(2024, 5, 1, 23), 10.0, 50.0), (1, T(2024, 5, 9, 0), 12.0, 60.0), (1, T(2024, 5, 10, 0), 14.0, float("nan")),
              (1, T(2024, 5, 9, 23), 8.0, 40.0), (2, T(2024, 5, 8, 23), 20.0, 70.0), (2, T(2024, 5, 12, 0), 22.0, 80.0), (2, None, 1.0, 1.0)]
    daily = [(1, D(2024, 5, 2), 9.0, 8.0, 10.0, 1.0), (1, D(2024, 5, 3), 10.0, 9.0, 12.0, 1.0), (1, D(2024, 5, 3), 12.0, 7.0, 11.0, 1.0),
             (2, D(2024, 5, 3), 5.0, 4.0, 6.0, 1.0), (2, D(2024, 5, 11), 6.0, 5.0, 7.0, 1.0), (2, None, 1.0, 1.0, 1.0, 1.0)]
    places = [(i, f"place {i}", 0.0, 0.0, 0.0, "GMT", "AA", active, T(2024, 1, 1)) for i, active in ((1, True), (3, True), (4, False))]
    for name, rows, schema in (("weather_hourly", [(*r, *LOADED) for r in hourly], WEATHER_HOURLY),
                               ("weather_daily", [(*r, *LOADED) for r in daily], WEATHER_DAILY), ("locations", places, LOCATIONS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_daily_temperature_trends(spark, root):
    assert rows(dashboards.daily_temperature_trends(spark, root, "2024-05-10")) == [
        (1, D(2024, 5, 3), 11.0, 7.0, 12.0), (2, D(2024, 5, 3), 5.0, 4.0, 6.0), (2, D(2024, 5, 11), 6.0, 5.0, 7.0)]


def test_hourly_patterns(spark, root):
    assert rows(dashboards.hourly_patterns(spark, root, D(2024, 5, 10))) == [
        (1, 0, 13.0, 60.0), (2, 0, 22.0, 80.0), (1, 23, 8.0, 40.0)]


def test_filter_recent(spark, root):
    found = checks.filter_recent(spark, root, "2024-05-10", days=1)
    assert sorted((r["location_id"], r["timestamp"]) for r in found.collect()) == [
        (1, T(2024, 5, 9, 0)), (1, T(2024, 5, 9, 23)), (1, T(2024, 5, 10, 0)), (2, T(2024, 5, 12, 0))]


def test_check_freshness(spark, root):
    assert sorted(rows(dashboards.check_freshness(spark, root, "2024-05-10"))) == [
        (1, D(2024, 5, 10), 2, "pass"), (2, D(2024, 5, 12), 0, "fail"), (3, None, 0, "fail")]


@pytest.mark.parametrize("first,last,days", [("2024-05-09", "2024-05-09", [9, 9]), (None, "2024-05-08", [1, 8]),
                                             (D(2024, 5, 10), None, [10, 12]), ("2024-06-01", None, [])])
def test_hourly_trends(spark, root, first, last, days):
    assert sorted(r["timestamp"].day for r in dashboards.hourly_trends(spark, root, first, last).collect()) == days


def test_order_of_reports(spark, root):
    assert [r["date"] for r in dashboards.weather_overview(spark, root).collect()] == [D(2024, 5, 2), D(2024, 5, 3), D(2024, 5, 11), None]
    counts = [r["frequency"] for r in dashboards.temperature_humidity_frequency(spark, root).collect()]
    assert counts == sorted(counts, reverse=True)
    newest = [(r["location_id"], r["date"]) for r in dashboards.latest_daily_averages(spark, root, days=2).collect()]
    assert newest == [(2, None), (2, D(2024, 5, 12)), (1, D(2024, 5, 10)), (1, D(2024, 5, 9))]


def test_backfill_takes_a_range(spark, data_root):
    docs = f"{data_root}/sf0.001"
    every = {r["run_date"] for r in lake.silver_build(spark, docs).select("run_date").distinct().collect()}
    first, last = sorted(every)[3], sorted(every)[5]
    ranged = lake.backfill_from_bronze(spark, docs, first, last)
    wanted = lake.silver_build(spark, docs).where(F.col("run_date").between(first, last))
    assert sorted(map(str, ranged.collect())) == sorted(map(str, wanted.select(*ranged.columns).collect())) != []
