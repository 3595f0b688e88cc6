"""Data-quality checks of the hourly table.

All rule counts come from one aggregation, so the whole suite scans the table
once; the report is then reshaped to one row per rule. Bounds are inclusive.
A NULL breaks no range rule (only ``no_nulls`` counts it), while NaN sorts
above every number in Spark and so counts as above the upper bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Range rules of the hourly table, both bounds allowed.
TEMPERATURE_RANGE = (-50.0, 60.0)
HUMIDITY_RANGE = (0.0, 100.0)

# The suite's rules, in the order they are enforced.
RULES = ["not_empty", "no_nulls", "temperature_range", "humidity_range"]


class QualityCheckFailed(RuntimeError):
    """Raised by ``enforce`` for the first failing rule of a report."""


def any_null(*cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def outside(c: str, lo: float, hi: float) -> Column:
    """Strictly outside [lo, hi]; NaN counts as above hi, NULL is never outside."""
    return (F.col(c) < lo) | (F.col(c) > hi)


# Rows, and rows that violate a rule; counts of parts of a table add up to those of the whole.
COUNTS = ["row_count", "no_nulls", "temperature_range", "humidity_range"]


def _counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("row_count"),
            F.count_if(any_null("timestamp", "temperature", "humidity")).alias("no_nulls"),
            F.count_if(outside("temperature", *TEMPERATURE_RANGE)).alias("temperature_range"),
            F.count_if(outside("humidity", *HUMIDITY_RANGE)).alias("humidity_range")]


def observed(hourly: DataFrame, watch: Observation) -> DataFrame:
    """The same rows; ``watch`` counts them and their violations while they are written."""
    return hourly.observe(watch, *_counts())


def report_from_observation(spark: SparkSession, watch: Observation | None) -> DataFrame:
    """The report on the rows of a finished write; None stands for one without rows, of which Spark may observe nothing."""
    counts = [tuple(0 if watch is None else watch.get[c] for c in COUNTS)]
    return _report(_with_not_empty(spark.createDataFrame(counts, ", ".join(f"{c} long" for c in COUNTS))))


def _with_not_empty(counts: DataFrame) -> DataFrame:
    return counts.withColumn("not_empty", F.when(F.col("row_count") == 0, 1).otherwise(0).cast("long"))


def rule_counts(hourly: DataFrame) -> DataFrame:
    """One row: total rows and the violations of every rule, in one pass."""
    return _with_not_empty(hourly.agg(*_counts()))


def day_counts(hourly: DataFrame) -> DataFrame:
    """The counts of each calendar date of the timestamp; rows without one have a null date."""
    return hourly.groupBy(F.to_date("timestamp").alias("date")).agg(*_counts())


def _status(counts: list[Column]) -> list[Column]:
    """pass before the first rule with violations, fail for it, skip after it."""
    out = []
    earlier_failed = F.lit(False)
    for c in counts:
        out.append(F.when(earlier_failed, "skip").when(c > 0, "fail").otherwise("pass"))
        earlier_failed = earlier_failed | (c > 0)
    return out


def quality_report(hourly: DataFrame) -> DataFrame:
    """Four rows, rule_order 1 to 4: rule, violations and status."""
    return _report(rule_counts(hourly))


def report_from_counts(counts: DataFrame) -> DataFrame:
    """The same report from counts per day, without reading the table."""
    return _report(_with_not_empty(counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])))


def _report(counts: DataFrame) -> DataFrame:
    statuses = _status([F.col(r) for r in RULES])
    rows = F.array(*[
        F.struct(F.lit(i + 1).cast("int").alias("rule_order"), F.lit(r).alias("rule"),
                 F.col(r).cast("long").alias("violations"), statuses[i].alias("status"))
        for i, r in enumerate(RULES)])
    return counts.select(F.inline(rows))


def single_check(hourly: DataFrame, rule: str) -> DataFrame:
    """One rule as one row: violations and status."""
    counts = rule_counts(hourly)
    return counts.select(F.col(rule).cast("long").alias("violations"),
                         F.when(F.col(rule) > 0, "fail").otherwise("pass").alias("status"))


def not_empty(hourly: DataFrame) -> DataFrame:
    """row_count of the table and status fail when it is 0."""
    return hourly.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.when(F.col("row_count") == 0, "fail").otherwise("pass").alias("status"))


def enforce(report: DataFrame) -> DataFrame:
    """Raise on the first failing rule of a report; return the report otherwise.

    Works for any report with a ``status`` column (and optional ``rule``);
    only the failing rows reach the driver.
    """
    failing = report.where(F.col("status") == "fail")
    order = [c for c in ("rule_order", "location_id") if c in report.columns]
    first = failing.orderBy(*order).limit(1).collect() if order else failing.limit(1).collect()
    if first:
        raise QualityCheckFailed(f"quality check failed: {first[0].asDict()}")
    return report
