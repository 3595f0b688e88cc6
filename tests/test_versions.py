"""Writes that take effect as a whole, cut short at any point, on made-up rows."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stratolake.plans.tables import (
    append_hourly, daily_batch, purge_hourly, read_daily, read_daily_changes, read_hourly, stored_hourly, upsert_daily,
)
from stratolake.sources import versions

D, T = dt.date, dt.datetime
GOLD = ("location_id long, run_date date, date date, avg_temperature double, min_temperature double, "
        "max_temperature double, avg_humidity double")
HOURLY = "location_id long, timestamp timestamp_ntz, temperature double, humidity double, loaded_run date, loaded_at timestamp"


class Crash(Exception):
    pass


def _crash(*_, **__):
    raise Crash


def _gold(spark, *rows):
    return spark.createDataFrame([(loc, run, day, v, v, v, 50.0) for loc, run, day, v in rows], GOLD)


def _days(spark, path):
    return sorted((r.location_id, r.date, r.avg_temperature) for r in read_daily(spark, path).collect())


@pytest.fixture(params=["data", "version"])
def crashing(request, monkeypatch):
    """A crash while the files are written, or after them and before the version that lists them."""
    def arm():
        if request.param == "version":
            monkeypatch.setattr(versions, "_publish", _crash)
        else:
            monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.save", _crash)
    yield arm
    monkeypatch.undo()


def test_upsert_and_purge_cut_short_leave_the_old_rows(spark, scratch, crashing, monkeypatch):
    daily, hourly = f"{scratch}/daily", f"{scratch}/hourly"
    upsert_daily(spark, daily_batch(_gold(spark, (1, D(2024, 1, 1), D(2024, 1, 1), 1.0), (2, D(2024, 1, 1), D(2024, 2, 1), 2.0))), daily)
    append_hourly(spark, spark.createDataFrame([(1, T(2024, 1, 1), 999.0, 1.0, None, None), (1, T(2024, 1, 2), 2.0, 1.0, None, None)], HOURLY), hourly)
    rerun = daily_batch(_gold(spark, (1, D(2024, 1, 2), D(2024, 1, 1), 5.0)))
    crashing()
    with pytest.raises(Crash):
        upsert_daily(spark, rerun, daily)
    with pytest.raises(Crash):
        purge_hourly(spark, hourly, F.col("temperature") > 200)
    assert _days(spark, daily) == [(1, D(2024, 1, 1), 1.0), (2, D(2024, 2, 1), 2.0)]
    assert read_hourly(spark, hourly).count() == 2
    monkeypatch.undo()
    upsert_daily(spark, rerun, daily)
    assert _days(spark, daily) == [(1, D(2024, 1, 1), 5.0), (2, D(2024, 2, 1), 2.0)]
    assert [r.temperature for r in purge_hourly(spark, hourly, F.col("temperature") > 200).collect()] == [2.0]


def test_a_version_file_cut_short_does_not_count(spark, scratch):
    path = f"{scratch}/t"
    rows = spark.createDataFrame([(1, "a")], "x int, p string")
    versions.commit(rows, path, "p")
    Path(path, "_versions", "000000002.json").write_text('{"batches": {"batch=')
    assert versions.read(spark, path, rows.schema).count() == 1
    assert versions.commit(rows, path, "p").number == 3
    assert versions.read(spark, path, rows.schema).count() == 2
    assert versions.read(spark, path, rows.schema, number=2).count() == 1


def test_the_second_of_two_writers_changes_nothing(spark, scratch):
    path = f"{scratch}/t"
    rows = spark.createDataFrame([(1, "a"), (2, None)], "x int, p string")
    seen = versions.current(spark, path)
    versions.commit(rows, path, "p", read_at=seen)
    with pytest.raises(versions.ConcurrentWrite):
        versions.commit(rows, path, "p", read_at=seen)
    assert versions.read(spark, path, rows.schema).count() == 2
    versions.commit(rows.limit(0), path, "p", [None])
    assert [r.x for r in versions.read(spark, path, rows.schema).collect()] == [1]


def test_rows_stored_elsewhere_end_with_their_partition(spark, scratch):
    base = spark.createDataFrame([(1, T(2024, 1, 1), 999.0, 1.0, None, None), (1, T(2024, 1, 2), 2.0, 1.0, None, None),
                                  (1, None, 3.0, 1.0, None, None)], HOURLY)
    path = f"{scratch}/hourly"
    purge_hourly(spark, path, F.col("temperature") > 200, base)
    assert sorted(r.temperature for r in read_hourly(spark, path, base).collect()) == [2.0, 3.0]
    append_hourly(spark, base.withColumn("temperature", F.lit(7.0)).where("timestamp IS NOT NULL"), path, base)
    versions.compact(spark, path, "date_key", stored_hourly(spark, path).schema)
    assert sorted(r.temperature for r in read_hourly(spark, path, base).collect()) == [2.0, 3.0, 7.0]


def test_changes_are_stored_with_their_load(spark, scratch):
    path, nan = f"{scratch}/daily", float("nan")
    day = [D(2024, 1, d) for d in range(1, 6)]
    first = _gold(spark, (1, day[0], day[0], 1.0), (1, day[0], day[1], 2.0), (1, day[0], day[2], nan), (1, day[0], day[3], None))
    upsert_daily(spark, daily_batch(first), path, feed=True)
    second = _gold(spark, (1, day[1], day[0], 1.0 + 1e-9), (1, day[1], day[1], 2.5), (1, day[1], day[2], nan), (1, day[1], day[3], nan),
                   (1, day[1], day[4], 4.0))
    upsert_daily(spark, daily_batch(second), path, feed=True)
    upsert_daily(spark, daily_batch(second), path, feed=True)
    feed = read_daily_changes(spark, path)
    assert sorted((r.date, r.change) for r in feed.where("version = 1").collect()) == [(d, "insert") for d in day[:4]]
    got = sorted((r.date, r.change, r.source_run, r.old_avg_temperature, str(r.new_avg_temperature)) for r in feed.where("version = 2").collect())
    assert got == [(day[1], "update", day[1], 2.0, "2.5"), (day[3], "update", day[1], None, "nan"), (day[4], "insert", day[1], None, "4.0")]
    assert feed.where("version > 2").count() == 0
