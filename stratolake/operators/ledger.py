"""The run ledger: stage outcomes of processed runs.

A run is (location_id, run_date). A failed stage ends an attempt; a run may
have several attempts, some still running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = ["location_id", "run_date"]


def runs_with(ledger: DataFrame, stage: str, status: str = "success") -> DataFrame:
    """Distinct runs with an entry of the given stage and status."""
    return (ledger.where((F.col("stage") == stage) & (F.col("status") == status))
            .select(*RUN).distinct())


def loaded_runs(ledger: DataFrame) -> DataFrame:
    return runs_with(ledger, "load")


def run_summary(ledger: DataFrame) -> DataFrame:
    """Per run: extract attempts, the latest entry's stage and status (ties to the
    larger ledger_id), whether a load succeeded, and the failed entries."""
    last = F.max_by(F.struct("stage", "status"), F.struct("started_at", "ledger_id"))
    out = ledger.groupBy(*RUN).agg(
        F.count_if(F.col("stage") == "extract").alias("attempts"),
        last.alias("_last"),
        F.coalesce(F.bool_or((F.col("stage") == "load") & (F.col("status") == "success")),
                   F.lit(False)).alias("loaded"),
        F.count_if(F.col("status") == "failed").alias("failures"))
    return out.select(*RUN, "attempts", F.col("_last.stage").alias("last_stage"),
                      F.col("_last.status").alias("last_status"), "loaded", "failures")


def record_runs(runs: DataFrame, stage: str, rows_out: DataFrame | None = None, status: str = "success",
                message: str | None = None) -> DataFrame:
    """Ledger entries recording how ``runs`` ended ``stage`` now; ``message`` names a column of theirs."""
    text = F.lit(None).cast("string") if message is None else F.col(message)
    entries = runs.select(*RUN, text.alias("message")).distinct()
    if rows_out is not None:
        entries = entries.join(rows_out, RUN, "left")
    else:
        entries = entries.withColumn("rows_out", F.lit(None).cast("long"))
    now = F.current_timestamp()
    key = F.xxhash64(F.col("location_id"), F.col("run_date"), F.lit(stage), now)
    return entries.select(key.alias("ledger_id"), *RUN, F.lit(stage).alias("stage"),
                          F.lit(status).alias("status"), F.col("rows_out").cast("long"),
                          now.alias("started_at"), now.alias("finished_at"),
                          "message")
