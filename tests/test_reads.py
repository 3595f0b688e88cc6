"""Reads that open only the days they need, and counts taken while rows are written. All readings are made up."""

import datetime as dt
from pathlib import Path

from pyspark.sql import Observation

from stratolake.operators.quality import quality_report
from stratolake.operators.rollup import day_means, latest_dates
from stratolake.plans.tables import append_hourly, latest_day_means, load_report, read_hourly
from stratolake.schemas import WEATHER_HOURLY

START = dt.datetime(2024, 5, 1)


def made_up_hours(spark, hours):
    """(location_id, day, hour, temperature, humidity) as rows of the hourly table."""
    return spark.createDataFrame([(loc, START + dt.timedelta(days=day, hours=hour), t, h, START.date(), START)
                                  for loc, day, hour, t, h in hours], WEATHER_HOURLY)


def test_latest_days_equal_a_full_scan(spark, scratch):
    # 1 has every day, 2 stopped early, 3 has gaps, 4 has two days in all, 5 none.
    hours = ([(1, d, h, d + h / 10, 40.0) for d in range(40) for h in (0, 5)] + [(2, d, 1, float(d), None) for d in range(9)]
             + [(3, d, 2, float("nan"), 1.0) for d in range(0, 40, 6)] + [(4, d, 3, 1.0, 2.0) for d in (0, 20)])
    path = f"{scratch}/hourly"
    append_hourly(spark, made_up_hours(spark, hours[:50]), path)
    append_hourly(spark, made_up_hours(spark, hours), path)
    locations = spark.range(1, 6).withColumnRenamed("id", "location_id")
    got = latest_day_means(spark, path, locations, 3).collect()
    assert [str(r) for r in got] == [str(r) for r in latest_dates(day_means(read_hourly(spark, path)), 3).collect()]
    assert {r["location_id"] for r in got} == {1, 2, 3, 4} and len(got) == 11
    assert latest_day_means(spark, f"{scratch}/none", locations).count() == 0


def test_latest_days_leave_older_ones_unread(spark, scratch):
    path = f"{scratch}/hourly"
    append_hourly(spark, made_up_hours(spark, [(1, d, 0, 1.0, 1.0) for d in range(20)]), path)
    # An unreadable file among the older days would stop any scan of them.
    with open(next(Path(path).glob("_data/*/date_key=2024-05-02/*.parquet")), "wb") as file:
        file.write(b"made up: no parquet")
    got = latest_day_means(spark, path, spark.createDataFrame([(1,)], "location_id long"), 7).collect()
    assert [r["date"].day for r in got] == [20, 19, 18, 17, 16, 15, 14]


def test_load_reports_only_its_own_rows(spark, scratch):
    path = f"{scratch}/hourly"
    append_hourly(spark, made_up_hours(spark, [(1, 0, 0, 99.0, 1.0)]), path)
    batch = made_up_hours(spark, [(1, 0, 0, 99.0, 1.0), (1, 0, 1, -51.0, None), (1, 1, 0, 3.0, 101.0), (1, 1, 1, None, 5.0)])
    watch = Observation("load")
    load = append_hourly(spark, batch, path, watch=watch)
    assert load_report(spark, load, watch).collect() == quality_report(batch.where("temperature IS NULL OR temperature < 99")).collect()
    watch = Observation("nothing new")
    load = append_hourly(spark, batch, path, watch=watch)
    assert [r["status"] for r in load_report(spark, load, watch).collect()] == ["fail", "skip", "skip", "skip"]
