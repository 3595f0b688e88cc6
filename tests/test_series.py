"""Hourly series, anomalies and spells on a few made-up readings, with results worked out by hand."""

import datetime as dt

import pytest

from stratolake.operators import series
from stratolake.schemas import MEASURES, SILVER

NOON = dt.datetime(2024, 2, 28, 12)


def hour(n):
    return NOON + dt.timedelta(hours=n)


@pytest.fixture(scope="module")
def readings(spark):
    old, new = dt.date(2024, 2, 27), dt.date(2024, 2, 28)
    rows = [(1, old, 0, hour(0), 5.0, 10.0), (1, new, 1, hour(0), 0.0, 40.0), (1, new, 2, hour(0), 9.0, 9.0),  # newest run, first place
            (1, new, 3, hour(1), 10.0, 50.0), (1, new, 4, hour(2), 999.0, 50.0), (1, new, 5, hour(3) + dt.timedelta(minutes=30), 1.0, 1.0),
            (1, new, 6, hour(48), 4.0, 60.0), (1, new, 7, hour(49), 10.0, 50.0), (2, new, 0, hour(7), 1.0, 2.0)]
    return series.newest_readings(spark.createDataFrame(rows, SILVER))


def test_short_gaps_follow_the_hour_of_day(readings):
    got = {(r.location_id, r.timestamp): r for r in series.every_hour(readings).collect()}
    assert len(got) == 51 and got[2, hour(7)].state == "forecast"
    assert got[1, hour(0)][2:] == (0.0, 40.0, "forecast", dt.date(2024, 2, 28))
    assert got[1, hour(24)][2:] == (2.0, 50.0, "filled", None)
    assert got[1, hour(25)][2:] == (10.0, 50.0, "filled", None)
    assert all(got[1, hour(n)][2:] == (None, None, "missing", None) for n in range(2, 48) if n not in (24, 25))


def test_long_gaps_stay_open(readings, monkeypatch):
    monkeypatch.setattr(series, "STRETCH_HOURS", 10)
    got = series.every_hour(readings, max_gap=45).where("location_id = 1").collect()
    assert len({r.timestamp for r in got}) == len(got) == 50
    assert sorted(r.state for r in got) == ["forecast"] * 4 + ["missing"] * 46


def made_up_days(spark, rows):
    """(location_id, date, lowest, mean, highest) as daily summaries."""
    return spark.createDataFrame([(loc, day, mean, low, high, 50.0) for loc, day, low, mean, high in rows],
                                 "location_id long, date date, " + ", ".join(f"{m} double" for m in MEASURES))


def test_anomalies_look_at_other_years_only(spark):
    days = [(1, dt.date(2024, 2, 29), 1.0, 10.0, 12.0), (1, dt.date(2024, 3, 1), 1.0, 99.0, 12.0), (1, dt.date(2023, 2, 28), 1.0, 4.0, 9.0),
            (1, dt.date(2025, 3, 7), 1.0, 8.0, 9.0), (1, dt.date(2025, 3, 8), 1.0, 50.0, 9.0), (1, dt.date(2025, 2, 21), 1.0, 77.0, 999.0),
            (2, dt.date(2024, 1, 2), 1.0, 3.0, 4.0), (2, dt.date(2024, 12, 30), 1.0, 5.0, 6.0)]  # across New Year
    got = {(r[0], r[1]): r[2:] for r in series.anomalies(made_up_days(spark, days), min_days=1).collect()}
    assert got[1, dt.date(2024, 2, 29)] == (10.0, 6.0, 4.0, 2)
    assert got[2, dt.date(2024, 1, 2)] == (3.0, 5.0, -2.0, 1) and got[2, dt.date(2024, 12, 30)] == (5.0, 3.0, 2.0, 1)
    assert series.anomalies(made_up_days(spark, days)).count() == 0
    with pytest.raises(ValueError):
        series.anomalies(made_up_days(spark, days), window=183)


def test_spells_run_over_new_year_and_break_at_faults(spark):
    start = dt.date(2023, 12, 30)
    lows = [-1.0, -3.0, -2.0, 0.0, -1.0, -1.0, -60.0, -1.0]
    days = [(1, start + dt.timedelta(n), low, 1.0, 31.0 if n < 3 else 30.0) for n, low in enumerate(lows)]
    got = sorted(map(tuple, series.spells(made_up_days(spark, days)).collect()))
    end = dt.date(2024, 1, 1)
    assert got == [(1, "frost", start, end, 3, -3.0), (1, "heat", start, end, 3, 31.0)]
