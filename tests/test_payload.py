"""Parsing, shape checks and the silver gate on hand-made documents."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stratolake.operators import gate as gate_ops
from stratolake.operators.payload import flatten, scanned, with_shape
from tests import brute

# A small well-formed document with two runs' worth of hours (made up for the tests).
BASE = {"latitude": 1.0, "hourly": {
    "time": ["2024-01-06T00:00", "2024-01-06T01:00", "2024-01-07T00:00", "2024-01-07T01:00"],
    "temperature_2m": [25.0, 27.0, 24.0, 26.0], "relativehumidity_2m": [80, 70, 90, 80]}}


def doc(**changes):
    body = json.loads(json.dumps(BASE))
    for field, value in changes.items():
        body["hourly"][field] = value
    return json.dumps(body)


# Each case changes the base document; the comment-free names say what is wrong with it.
CASES = [
    ("clean", doc(), None, None),
    ("null_temperature", doc(temperature_2m=[25.0, None, 24.0, 26.0]), None, "null"),
    ("nan_temperature", doc().replace("27.0", "NaN"), None, "null"),
    ("null_humidity", doc(relativehumidity_2m=[80, None, 90, 80]), None, "null"),
    ("humidity_101", doc(relativehumidity_2m=[80, 101, 90, 80]), None, "humidity"),
    ("humidity_minus_1", doc(relativehumidity_2m=[80, -1, 90, 80]), None, "humidity"),
    ("humidity_bounds", doc(relativehumidity_2m=[0, 100, 90, 80]), None, None),
    ("temperature_999", doc(temperature_2m=[999.0, 27.0, 24.0, 26.0]), None, None),
    ("short_array", doc(temperature_2m=[25.0, 27.0, 24.0]), "ragged", "shape"),
    ("error_body", json.dumps({"error": True, "reason": "x"}), "no_hourly", "shape"),
    ("cut_off", doc()[:-20], "not_json", "shape"),
    ("not_an_object", "[1, 2]", "not_json", "shape"),
    ("bad_time", doc(time=["x", "2024-01-06T01:00", "2024-01-07T00:00", "2024-01-07T01:00"]), "bad_time", "shape"),
    ("impossible_date", doc(time=["2024-02-30T00:00", "2024-01-06T01:00", "2024-01-07T00:00",
                                  "2024-01-07T01:00"]), "bad_time", "shape"),
    ("space_time", doc(time=["2024-01-06 00:00:00", "2024-01-06 01:00:00", "2024-01-07 00:00:00",
                             "2024-01-07 01:00:00"]), None, None),
    ("text_temperature", doc(temperature_2m=[25.0, "hot", 24.0, 26.0]), "bad_value", "shape"),
    ("missing_array", json.dumps({"hourly": {"time": ["2024-01-06T00:00"], "temperature_2m": [1.0]}}),
     "missing_array", "shape"),
    ("empty_arrays", doc(time=[], temperature_2m=[], relativehumidity_2m=[]), "empty", "shape"),
    ("leading_newline", "\n" + doc() + "\n", None, None),
    ("trailing_text", doc() + " x", "not_json", "shape"),
    ("two_objects", doc() + doc(), "not_json", "shape"),
    ("two_objects_with_comma", doc() + "," + doc(), "not_json", "shape"),
    ("closing_bracket", doc() + "]", "not_json", "shape"),
    ("bracket_and_text", doc() + "] junk", "not_json", "shape"),
    ("bracket_and_list", doc() + "] [", "not_json", "shape"),
    ("list_closed_early", doc() + ", 1] [1", "not_json", "shape"),
    ("single_quotes", doc().replace('"', "'"), "not_json", "shape"),
    ("text_nan", doc(temperature_2m=[25.0, "NaN", 24.0, 26.0]), "bad_value", "shape"),
    ("text_infinity", doc(temperature_2m=[25.0, "Infinity", 24.0, 26.0]), "bad_value", "shape"),
    ("text_number", doc(relativehumidity_2m=[80, "70", 90, 80]), "bad_value", "shape"),
    ("hourly_is_text", json.dumps({"hourly": json.dumps(BASE["hourly"])}), "no_hourly", "shape"),
    ("time_is_text", doc(time=json.dumps(BASE["hourly"]["time"])), "missing_array", "shape"),
    ("time_with_newline", doc(time=["2024-01-06T00:00\n", *BASE["hourly"]["time"][1:]]), "bad_time", "shape"),
    ("whole_numbers", doc(temperature_2m=[25, 27, 24, 26]), None, None),
    ("repeated_field", doc()[:-1] + ', "latitude": 2.0}', None, None),
    ("extra_fields", doc(precipitation=[0, 0, 0, 0]), None, None),
]


@pytest.fixture(scope="module")
def runs(spark):
    rows = [(i + 1, dt.date(2024, 1, 6), 100 + i, payload) for i, (_, payload, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "location_id long, run_date date, doc_id long, payload string")


def test_shape_rules(runs):
    got = {r.location_id: r.problem for r in with_shape(runs).select("location_id", "problem").collect()}
    for i, (name, payload, problem, _) in enumerate(CASES):
        assert got[i + 1] == problem, name
        assert brute.shape_problem(payload)[0] == problem, name


def test_only_unusual_documents_are_parsed_as_variants(runs):
    plain = {CASES[r.location_id - 1][0] for r in with_shape(runs).where("_p_plain").select("location_id").collect()}
    assert plain == {"clean", "humidity_101", "humidity_minus_1", "humidity_bounds", "temperature_999", "leading_newline",
                     "whole_numbers", "repeated_field", "extra_fields"}


def test_a_long_document_is_plain(spark):
    # Made up for the test: a year of hours.
    times = [(dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)).isoformat(timespec="minutes") for h in range(8760)]
    body = doc(time=times, temperature_2m=[1.5] * 8760, relativehumidity_2m=[50] * 8760)
    odd = doc(time=[",".join(times[:2]), None], temperature_2m=[1.5] * 2, relativehumidity_2m=[50] * 2)
    rows = spark.createDataFrame([(1, body), (2, odd)], "location_id long, payload string")
    got = {r.location_id: (r._p_plain, r.problem) for r in with_shape(rows).select("location_id", "_p_plain", "problem").collect()}
    assert got == {1: (True, None), 2: (False, "bad_time")}


def test_gate_reasons(runs):
    got = {r.location_id: r.reason for r in gate_ops.gate(runs).select("location_id", "reason").collect()}
    for i, (name, payload, _, reason) in enumerate(CASES):
        assert got[i + 1] == reason, name
        assert brute.gate(payload)[0] == reason, name


def test_readings_of_accepted_runs_only(runs):
    rows = gate_ops.readings(gate_ops.gate(runs)).collect()
    accepted = {i + 1 for i, c in enumerate(CASES) if c[3] is None}
    assert {r.location_id for r in rows} == accepted
    assert len(rows) == 4 * len(accepted)
    clean = sorted((r.pos, r.timestamp, r.temperature, r.humidity) for r in rows if r.location_id == 1)
    assert clean[0] == (0, dt.datetime(2024, 1, 6, 0, 0), 25.0, 80.0)
    assert clean[3] == (3, dt.datetime(2024, 1, 7, 1, 0), 26.0, 80.0)


def test_scan_nan_becomes_null_and_text_fails(runs):
    got = {r.location_id: r for r in scanned(runs).collect()}
    assert got[3].parsed and got[3].temperatures == [25.0, None, 24.0, 26.0]
    text = [i + 1 for i, c in enumerate(CASES) if c[0] == "text_temperature"][0]
    assert got[text].parsed is False and got[text].temperatures is None
    error = [i + 1 for i, c in enumerate(CASES) if c[0] == "error_body"][0]
    assert got[error].parsed is True and got[error].times is None


def test_flatten_keeps_bad_values_without_gate(runs):
    rows = flatten(scanned(runs)).where(F.col("location_id") == 2).orderBy("pos").collect()
    assert [r.temperature for r in rows] == [25.0, None, 24.0, 26.0]
    bad_time = [i + 1 for i, c in enumerate(CASES) if c[0] == "bad_time"][0]
    rows = flatten(scanned(runs)).where(F.col("location_id") == bad_time).orderBy("pos").collect()
    assert rows[0].timestamp is None and rows[1].timestamp == dt.datetime(2024, 1, 6, 1, 0)
