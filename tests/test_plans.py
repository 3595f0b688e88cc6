"""Physical plans: filters reach the scan, the calendar is broadcast, the suite
scans once, and no Python runs on executors outside the fetch."""

import datetime as dt
import re

import pytest

from stratolake.jobs import checks, dashboards, lake
from stratolake.jobs.accuracy import corrected, issue_date
from stratolake.operators import gate as gate_ops
from stratolake.operators.keyed import first_per_key
from stratolake.operators.series import newest_readings
from stratolake.schemas import FORECAST_DOCS, SILVER
from stratolake.session import prepare
from stratolake.sources.bronze import latest_by_date, latest_per_run
from tests.oracle import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_reaches_the_scan(spark):
    plan = _plan(checks.filter_recent(spark, data_dir("sf0.001"), as_of="2025-01-10"))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_projection_prunes_columns(spark):
    plan = _plan(checks.scatter_points(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<location_id:bigint,temperature:double,humidity:double>" in plan


def test_calendar_is_broadcast(spark):
    plan = _plan(dashboards.join_daily_dim(spark, data_dir("sf0.001")))
    assert "BroadcastExchange" in plan and "SortMergeJoin" not in plan


def test_quality_suite_scans_once(spark):
    plan = _plan(checks.quality_suite(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 1


def test_lake_parsing_stays_in_the_jvm(spark):
    plan = _plan(lake.silver_dedup(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_row_picks_are_combined_before_the_shuffle(spark):
    """A location holding a third of the rows must be reduced map-side: every
    pick-one-row-per-key aggregation has a partial step below its exchange."""
    from stratolake.plans.tables import daily_batch, hourly_batch
    from stratolake.sources.bronze import latest_per_run
    from stratolake.sources.tables import read_table

    root = data_dir("sf0.001")
    bronze = _plan(latest_per_run(read_table(spark, root, "forecast_docs")))
    assert "partial_max_by" in bronze
    hourly = _plan(hourly_batch(lake.accepted_readings(spark, root)))
    assert "partial_min_by" in hourly and "HashAggregate(keys=[location_id" in hourly
    daily = _plan(daily_batch(lake.gold_rows(spark, root)))
    assert "partial_max_by" in daily


def test_csv_object_check_adds_no_shuffle(spark):
    from stratolake.sources.silver_csv import clean_lines, scan_silver_files
    from stratolake.sources.tables import read_table

    files = read_table(spark, data_dir("sf0.001"), "silver_files")
    assert _plan(clean_lines(files)).count("Exchange") == _plan(scan_silver_files(files)).count("Exchange")


def _docs(spark):
    body = '{"hourly": {"time": ["2024-05-01T00:00"], "temperature_2m": [1.0], "relativehumidity_2m": [50]}}'  # made up
    rows = [(n, n % 3, dt.date(2024, 5, 1 + n), "", dt.datetime(2024, 5, 1), 200, body) for n in range(9)]
    return spark.createDataFrame(rows, FORECAST_DOCS)


def test_readings_of_a_run_stay_together_after_the_pick(spark):
    readings = gate_ops.readings(gate_ops.gate(latest_per_run(_docs(spark))))
    firsts = first_per_key(readings, ["location_id", "run_date", "timestamp"], ["pos"])
    assert _plan(firsts).count("Exchange hashpartitioning") == 1
    assert firsts.count() == 9


def test_the_newest_runs_are_told_apart_without_moving_documents(spark):
    gated = gate_ops.gate(latest_per_run(_docs(spark))).withColumn("issued", issue_date())
    rows = corrected(gated)
    assert not re.search(r"Exchange hashpartitioning\(location_id#\d+L, run_date#", _plan(rows))
    assert rows.count() == 3


def test_newest_readings_are_picked_by_hashing(spark):
    plan = _plan(newest_readings(spark.createDataFrame([], SILVER)))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("job", [lake.silver_build, lake.silver_quarantine])
def test_silver_is_built_where_the_documents_of_a_date_lie(spark, monkeypatch, job):
    calls = []
    build = lake.ingest.build_silver
    monkeypatch.setattr(lake.ingest, "build_silver", lambda spark, bronze, to, by_date=False: (
        calls.append((_plan(bronze), by_date)), build(spark, bronze, to, by_date))[1])
    job(spark, data_dir("sf0.001"))
    (plan, by_date), = calls
    assert by_date and re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == ["run_date"]


def test_large_shuffles_are_split_further_than_the_session_asks(spark):
    prepare(spark)
    # Made-up bodies that do not compress, about 64 KB each.
    docs = spark.range(60).selectExpr(
        "id % 3 AS location_id", "date_add(DATE'2025-01-01', int(id)) AS run_date", "id AS doc_id", "timestamp'2025-01-01' AS fetched_at",
        "array_join(transform(sequence(1, 1000), i -> sha2(concat(id, '-', i), 256)), '') AS payload")
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advisory)
    spark.conf.set(advisory, "100k")
    try:
        tasks = latest_by_date(docs).rdd.getNumPartitions()
    finally:
        spark.conf.set(advisory, before)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
