"""Forecasts as a Spark data source: ``spark.read.format("hourly_forecast")`` returns landing records.

Register it once per session::

    spark.dataSource.register(ForecastSource)
    requests = json.dumps([[1, 52.5, 13.4], [2, 48.1, 11.6]])
    spark.read.format("hourly_forecast").options(base_url=url, requests=requests, run_date="2024-05-01").load()

Options: ``requests`` (location_id, latitude and longitude of each location, as JSON),
``base_url``, ``run_date`` (today in UTC if absent), ``timeout`` in seconds, and
``tasks``, the number of tasks that send requests at the same time (8). As a stream
the source returns one run for each day from ``run_date`` to ``last_date``, or to today
for as long as the stream runs.

The requests travel with the query plan, so this suits the locations of one job. A
registry of any size is fetched by ``forecast_api.fetch_forecasts``. Every read
sends the requests again: store what it returns before using it twice.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from stratolake.functions.timefmt import as_date, today_utc
from stratolake.schemas import FORECAST_DOCS
from stratolake.sources.forecast_api import HOURLY_VARIABLES, HttpTransport

DAY = dt.timedelta(days=1)


@dataclass
class Requests(InputPartition):
    """The requests of one task: locations with their coordinates, for one run date."""

    run_date: dt.date
    locations: list


class _Fetch:
    """Deals requests out to tasks and turns responses into landing records."""

    def __init__(self, options: dict, transport):
        self.locations = json.loads(options["requests"])
        bad = [r for r in self.locations if not (-90 <= r[1] <= 90 and -180 <= r[2] <= 180)]
        if bad:
            raise ValueError(f"no place on earth: {bad[:5]}")
        self.tasks = int(options.get("tasks", 8))
        self.first = as_date(options.get("run_date"))
        self.last = options.get("last_date")
        self.transport = transport

    def of_day(self, run_date: dt.date) -> list[Requests]:
        dealt = [self.locations[i::self.tasks] for i in range(self.tasks)]
        return [Requests(run_date, own) for own in dealt if own]

    def read(self, partition: Requests) -> Iterator[tuple]:
        for location, latitude, longitude in partition.locations:
            status, body = self.transport(float(latitude), float(longitude), HOURLY_VARIABLES)
            day = partition.run_date
            # One record for each location and run, also when a lost task is repeated.
            doc_id = day.toordinal() << 40 | int(location)
            yield (doc_id, int(location), day, f"location={location}/weather_{day}.json", dt.datetime.now(dt.timezone.utc), int(status), body)


class ForecastReader(_Fetch, DataSourceReader):
    def partitions(self) -> list[Requests]:
        return self.of_day(self.first)


class ForecastStream(_Fetch, DataSourceStreamReader):
    """Offsets name the first day not fetched yet."""

    def initialOffset(self) -> dict:
        return {"next": self.first.isoformat()}

    def latestOffset(self) -> dict:
        last = today_utc() if self.last is None else as_date(self.last)
        return {"next": max(self.first, last + DAY).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[Requests]:
        day, stop = as_date(start["next"]), as_date(end["next"])
        return [part for n in range((stop - day).days) for part in self.of_day(day + n * DAY)]


class ForecastSource(DataSource):
    """A subclass may return another ``transport``, for a service with keys or other parameters."""

    @classmethod
    def name(cls) -> str:
        return "hourly_forecast"

    def schema(self) -> StructType:
        return FORECAST_DOCS

    def transport(self):
        return HttpTransport(self.options["base_url"], float(self.options.get("timeout", 30)))

    def reader(self, schema: StructType) -> ForecastReader:
        return ForecastReader(self.options, self.transport())

    def streamReader(self, schema: StructType) -> ForecastStream:
        return ForecastStream(self.options, self.transport())
