"""The distributed fetch with an injected transport (no network)."""

import datetime as dt
import json

from stratolake.sources.forecast_api import fetch_forecasts, request_list

T = dt.datetime
SCHEMA = ("location_id long, name string, latitude double, longitude double, elevation_m double, "
          "timezone string, country_code string, active boolean, added_at timestamp")
# Made-up registry: a usable location, a pair sharing a coordinate, a swapped pair beyond ±90,
# a missing longitude and an inactive location.
LOCATIONS = [
    (1, "a", 10.0, 20.0, 1.0, "GMT", "AA", True, T(2024, 1, 1)),
    (2, "b", 10.0, 20.0, 1.0, "GMT", "AA", True, T(2024, 1, 1)),
    (3, "c", 120.0, 45.0, 1.0, "GMT", "AA", True, T(2024, 1, 1)),
    (4, "d", 10.0, None, 1.0, "GMT", "AA", True, T(2024, 1, 1)),
    (5, "e", 10.0, 20.0, 1.0, "GMT", "AA", False, T(2024, 1, 1)),
    (6, "f", -90.0, 180.0, 1.0, "GMT", "AA", True, T(2024, 1, 1)),
]


def made_up_transport(latitude, longitude, variables):
    if latitude < 0:
        return 500, json.dumps({"error": True, "reason": "made-up failure"})
    return 200, json.dumps({"hourly": {"time": ["2024-01-01T00:00"], "temperature_2m": [latitude],
                                       "relativehumidity_2m": [longitude], "asked": variables}})


def test_requests_and_landing_records(spark):
    requests = request_list(spark.createDataFrame(LOCATIONS, SCHEMA))
    flags = {r.location_id: r.valid for r in requests.collect()}
    assert flags == {1: True, 2: True, 3: False, 4: False, 6: True}
    docs = fetch_forecasts(requests, dt.date(2024, 1, 1), made_up_transport, parallelism=3).collect()
    got = {r.location_id: (r.http_status, r.object_key) for r in docs}
    assert got == {1: (200, "location=1/weather_2024-01-01.json"), 2: (200, "location=2/weather_2024-01-01.json"),
                   6: (500, "location=6/weather_2024-01-01.json")}
    body = json.loads([r.payload for r in docs if r.location_id == 1][0])
    assert body["hourly"]["asked"] == "temperature_2m,relativehumidity_2m"
    assert len({r.doc_id for r in docs}) == 3
