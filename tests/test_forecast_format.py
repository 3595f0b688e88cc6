"""Forecasts read through Spark's data source interface, with a made-up service."""

import datetime as dt
import json

import pytest

from stratolake.operators.gate import gate, readings
from stratolake.schemas import FORECAST_DOCS
from stratolake.sources.forecast_format import ForecastSource

PLACES = [[1, 10.0, 20.0], [2, -5.5, 180], [3, 90, -180.0]]


def made_up_service(latitude, longitude, variables):
    if latitude < 0:
        return 500, None
    return 200, json.dumps({"hourly": {"time": ["2024-05-01T00:00"], "temperature_2m": [latitude / 10], "relativehumidity_2m": [50.0]}})


class MadeUpSource(ForecastSource):
    @classmethod
    def name(cls):
        return "made_up_forecast"

    def transport(self):
        return made_up_service


@pytest.fixture(scope="module")
def options(spark):
    spark.dataSource.register(MadeUpSource)
    return {"requests": json.dumps(PLACES), "run_date": "2024-05-01", "tasks": "2"}


def test_read(spark, options):
    docs = spark.read.format("made_up_forecast").options(**options).load()
    assert docs.schema == FORECAST_DOCS and docs.rdd.getNumPartitions() == 2
    got = {r["location_id"]: (r["run_date"], r["object_key"], r["http_status"]) for r in docs.collect()}
    day = dt.date(2024, 5, 1)
    assert got == {i: (day, f"location={i}/weather_2024-05-01.json", 500 if i == 2 else 200) for i in (1, 2, 3)}
    found = readings(gate(docs.where("http_status = 200"))).collect()
    assert sorted((r["location_id"], r["temperature"]) for r in found) == [(1, 1.0), (3, 9.0)]


def test_stream_goes_on_where_it_stopped(spark, options, scratch):
    def run(last):
        days = spark.readStream.format("made_up_forecast").options(**options, last_date=last).load()
        (days.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/progress").option("path", f"{scratch}/docs")
         .trigger(availableNow=True).start().awaitTermination(120))
        return sorted((r["run_date"].day, r["location_id"]) for r in spark.read.parquet(f"{scratch}/docs").collect())

    assert run("2024-05-02") == [(d, i) for d in (1, 2) for i in (1, 2, 3)]
    assert run("2024-05-04") == [(d, i) for d in (1, 2, 3, 4) for i in (1, 2, 3)]


def test_coordinates_are_checked(spark, options):
    with pytest.raises(Exception, match="no place on earth"):
        spark.read.format("made_up_forecast").options(**{**options, "requests": "[[1, 120.0, 45.0]]"}).load().count()
