"""Request hourly forecasts for many locations, spread over executors.

The request list is a DataFrame; ``fetch_forecasts`` repartitions it and each
task sends its share of requests through a transport, returning one landing
record per location (doc_id, location_id, run_date, object_key, fetched_at,
http_status, payload). The transport is injectable: ``HttpTransport`` speaks
HTTP with a timeout and a status check; tests pass a function.

Task retries and repeated actions repeat the requests and may receive a
different forecast, so a fetch should be written to bronze once and every
later step should read bronze (see ``stratolake.plans.ingest``).
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.objectkeys import bronze_object_key
from stratolake.schemas import FORECAST_DOCS

# The hourly variables the lake reads from a forecast response.
HOURLY_VARIABLES = "temperature_2m,relativehumidity_2m"


def request_list(locations: DataFrame) -> DataFrame:
    """One request per active location; ``valid`` when the coordinate is usable.

    Locations sharing a coordinate are still requested separately.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))
    return locations.where(F.col("active")).select(
        "location_id", "latitude", "longitude", F.lit(HOURLY_VARIABLES).alias("variables"),
        valid.alias("valid"))


class HttpTransport:
    """GET ``base_url?latitude=..&longitude=..&hourly=..``; returns (status, body)."""

    def __init__(self, base_url: str, timeout: float = 30.0):
        self.base_url = base_url
        self.timeout = timeout

    def __call__(self, latitude: float, longitude: float, variables: str) -> tuple[int, str | None]:
        query = urllib.parse.urlencode({"latitude": latitude, "longitude": longitude, "hourly": variables})
        try:
            with urllib.request.urlopen(f"{self.base_url}?{query}", timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace") if err.fp else None
        except (urllib.error.URLError, TimeoutError) as err:
            return 599, json.dumps({"error": True, "reason": str(err)})


def fetch_forecasts(requests: DataFrame, run_date: dt.date,
                    transport: Callable[[float, float, str], tuple[int, str | None]],
                    parallelism: int | None = None) -> DataFrame:
    """Send every valid request and return landing records for ``run_date``.

    ``parallelism`` bounds the number of concurrent tasks, and so the load on
    the forecast service.
    """
    valid = requests.where(F.col("valid")).select("location_id", "latitude", "longitude", "variables")
    if parallelism:
        valid = valid.repartition(parallelism, "location_id")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, times = [], [], []
            for lat, lon, variables in zip(batch["latitude"], batch["longitude"], batch["variables"]):
                status, body = transport(float(lat), float(lon), str(variables))
                statuses.append(int(status))
                bodies.append(body)
                times.append(pd.Timestamp.now(tz="UTC"))
            yield pd.DataFrame({"location_id": batch["location_id"].astype("int64"),
                                "fetched_at": times, "http_status": statuses, "payload": bodies})

    fetched = valid.mapInPandas(
        fetch, "location_id long, fetched_at timestamp, http_status int, payload string")
    run = F.lit(run_date).cast("date")
    doc_id = F.xxhash64("location_id", run, "fetched_at")
    return fetched.select(doc_id.alias("doc_id"), "location_id", run.alias("run_date"),
                          bronze_object_key(F.col("location_id"), run).alias("object_key"),
                          "fetched_at", "http_status", "payload").select(*FORECAST_DOCS.fieldNames())
