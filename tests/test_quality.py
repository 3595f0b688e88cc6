"""The table checks, the suite's stop-at-first-failure order and the purge rule."""

import datetime as dt

import pytest

from stratolake.jobs.maintenance import purge_predicate
from stratolake.operators.keyed import delete_where
from stratolake.operators.quality import QualityCheckFailed, enforce, quality_report

T = dt.datetime
SCHEMA = "location_id long, timestamp timestamp_ntz, temperature double, humidity double"
# Hand-made readings: bounds, just-outside values, nulls and the planted bad row.
ROWS = [
    (0, T(2024, 1, 1, 1), 25.0, 80.0), (0, T(2024, 1, 1, 2), -50.0, 0.0), (0, T(2024, 1, 1, 3), 60.0, 100.0),
    (0, T(2024, 1, 1, 4), 60.1, 50.0), (0, T(2024, 1, 1, 5), -50.1, 50.0), (0, T(2024, 1, 1, 6), 25.0, 100.1),
    (0, T(2024, 1, 1, 7), 25.0, -0.5), (0, T(2024, 1, 1, 8), None, 50.0), (0, T(2024, 1, 1, 9), 25.0, None),
    (0, None, 999.0, -5.0),
]


def test_rule_counts_and_order(spark):
    report = quality_report(spark.createDataFrame(ROWS, SCHEMA)).orderBy("rule_order").collect()
    assert [(r.rule, r.violations, r.status) for r in report] == [
        ("not_empty", 0, "pass"), ("no_nulls", 3, "fail"),
        ("temperature_range", 3, "skip"), ("humidity_range", 3, "skip")]
    with pytest.raises(QualityCheckFailed, match="no_nulls"):
        enforce(quality_report(spark.createDataFrame(ROWS, SCHEMA)))


def test_empty_table_fails_not_empty(spark):
    report = quality_report(spark.createDataFrame([], SCHEMA)).orderBy("rule_order").collect()
    assert [(r.rule, r.status) for r in report] == [
        ("not_empty", "fail"), ("no_nulls", "skip"), ("temperature_range", "skip"), ("humidity_range", "skip")]


def test_nan_counts_above_the_upper_bound(spark):
    rows = [(0, T(2024, 1, 1), float("nan"), 50.0)]
    report = {r.rule: r.violations for r in quality_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert report["temperature_range"] == 1 and report["no_nulls"] == 0


def test_purge_keeps_rows_where_the_rule_is_null(spark):
    kept = delete_where(spark.createDataFrame(ROWS, SCHEMA), purge_predicate()).collect()
    assert len(kept) == 9


def test_enforced_checks_raise(spark, data_root):
    from stratolake.jobs import checks, dashboards
    root = f"{data_root}/odd"
    with pytest.raises(QualityCheckFailed):
        checks.check_no_nulls(spark, root, enforce_checks=True)
    with pytest.raises(QualityCheckFailed):
        dashboards.check_freshness(spark, root, as_of="2030-01-01", enforce_checks=True)
    assert checks.check_not_empty(spark, root, enforce_checks=True).first()["status"] == "pass"
