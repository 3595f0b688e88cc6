"""Lake jobs against the plain-Python statement of the rules, over the odd tables."""

import math

import pytest

from stratolake.jobs import lake
from tests import brute
from tests.oracle import data_dir


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.read.parquet(f"{data_dir('odd')}/forecast_docs.parquet").collect()
    return [r.asDict() for r in rows]


@pytest.fixture(scope="module")
def expected_silver(docs):
    return brute.silver(docs)


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_shape_problems(spark, docs):
    want = {k: brute.shape_problem(d["payload"])[0] for k, d in brute.latest_runs(docs).items()}
    got = {(r.location_id, r.run_date): r.problem
           for r in lake.check_payload_shape(spark, data_dir("odd")).collect()}
    assert got == want


def test_quarantine_reasons(spark, docs):
    want = {k: brute.gate(d["payload"])[0] for k, d in brute.latest_runs(docs).items()}
    want = {k: v for k, v in want.items() if v}
    got = {(r.location_id, r.run_date): r.reason
           for r in lake.silver_quarantine(spark, data_dir("odd")).collect()}
    assert got == want


def test_silver_build_round_trip(spark, expected_silver):
    got = sorted(tuple(r) for r in lake.silver_build(spark, data_dir("odd")).collect())
    assert got == sorted(expected_silver)


def test_hourly_load_first_wins(spark, expected_silver):
    want = brute.hourly_first_wins(expected_silver)
    got = {(r.location_id, r.timestamp): (r.temperature, r.humidity)
           for r in lake.hourly_load(spark, data_dir("odd")).collect()}
    assert got == want


def test_gold_and_daily_last_wins(spark, expected_silver):
    gold = brute.gold(expected_silver)
    got_gold = {(r.location_id, r.run_date, r.date): tuple(r)[3:]
                for r in lake.gold_build(spark, data_dir("odd")).collect()}
    assert got_gold.keys() == gold.keys()
    assert all(all(_close(a, b) for a, b in zip(got_gold[k], gold[k])) for k in gold)
    daily = brute.daily_last_wins(gold)
    got = {(r.location_id, r.date): tuple(r)[2:] for r in lake.daily_summary_load(spark, data_dir("odd")).collect()}
    assert got.keys() == daily.keys()
    assert all(all(_close(a, b) for a, b in zip(got[k], daily[k])) for k in daily)


def test_bronze_land_keeps_latest_fetch_byte_for_byte(spark, docs):
    want = {k: (d["doc_id"], d["payload"]) for k, d in brute.latest_runs(docs).items()}
    rows = lake.bronze_land(spark, data_dir("odd")).collect()
    got = {(r.location_id, r.run_date): (r.doc_id, r.payload) for r in rows}
    assert got == want
    assert all(r.object_key == f"location={r.location_id}/weather_{r.run_date.isoformat()}.json" for r in rows)


def test_silver_dedup_keeps_smallest_pos(spark, expected_silver):
    want = {}
    for loc, run, pos, ts, t, h in sorted(expected_silver, key=lambda r: r[2]):
        want.setdefault((loc, run, ts), (pos, t, h))
    got = {(r.location_id, r.run_date, r.timestamp): (r.pos, r.temperature, r.humidity)
           for r in lake.silver_dedup(spark, data_dir("odd")).collect()}
    assert got == want


def test_forecast_revision_drift(spark, expected_silver):
    gold = brute.gold(expected_silver)
    by_day = {}
    for (loc, run, day), m in gold.items():
        by_day.setdefault((loc, day), []).append((run, m[0]))
    got = {(r.location_id, r.date): r for r in lake.forecast_revision_drift(spark, data_dir("odd")).collect()}
    assert got.keys() == by_day.keys()
    for k, runs in by_day.items():
        runs.sort()
        r = got[k]
        assert r.runs == len(runs) and r.first_run == runs[0][0] and r.last_run == runs[-1][0]
        assert _close(r.drift, runs[-1][1] - runs[0][1])


def test_quarantine_trend_counts_rejections(spark, docs):
    want = {}
    for (loc, run), d in brute.latest_runs(docs).items():
        reason = brute.gate(d["payload"])[0]
        if reason:
            want.setdefault((run, reason), set()).add(loc)
    got = {(r.run_date, r.reason): (r.runs, r.locations)
           for r in lake.quarantine_trend(spark, data_dir("odd")).collect()}
    assert got == {k: (len(v), len(v)) for k, v in want.items()}
