"""Import of older silver CSV objects beside landed documents, so that history without documents is kept.

A run comes from its document if that passes the gate, otherwise from its CSV object if
every line of it holds up to the same rules. No run mixes the two. Importing the
same inputs again leaves the layers and tables as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stratolake.operators import gate as gate_ops
from stratolake.plans.ingest import build_gold, of_runs
from stratolake.plans.lake import RUN, Lake, read_layer, read_silver, replace_runs, write_quarantine, write_silver
from stratolake.plans.tables import append_hourly, daily_batch, hourly_batch, upsert_daily
from stratolake.schemas import SILVER
from stratolake.session import shared_dir
from stratolake.sources import versions
from stratolake.sources.bronze import latest_by_date
from stratolake.sources.silver_csv import newest_objects, scan_objects

# ``reason`` is null for objects that were taken over.
CSV_IMPORTS = StructType([SILVER["location_id"], StructField("file_id", LongType()), StructField("reason", StringType()), SILVER["run_date"]])


def judged_objects(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """(location_id, run_date, file_id, reason) of CSV objects: the first rule an object breaks, null if none."""
    missing = F.col("ok") & (F.col("timestamp").isNull() | F.col("temperature").isNull() | F.col("humidity").isNull()
                             | F.isnan("temperature") | F.isnan("humidity"))
    counts = lines.groupBy(*RUN).agg(F.count_if(~F.col("ok")).alias("bad"), F.count_if(missing).alias("missing"),
                                     F.count_if(~F.col("humidity").between(0, 100)).alias("outside"))
    reason = (F.when(F.col("bad").isNull(), "empty").when(F.col("bad") > 0, "bad_line")
              .when(F.col("missing") > 0, "null").when(F.col("outside") > 0, "humidity"))
    return objects.select(*RUN, "file_id").join(counts, RUN, "left").select(*RUN, "file_id", reason.alias("reason"))


def import_history(spark: SparkSession, docs: DataFrame, files: DataFrame, lake: Lake) -> None:
    """Write all runs of documents and CSV objects to silver and gold, and load both tables from them.

    Rejected documents go to quarantine. CSV objects without an accepted document are listed in
    ``lake.csv_imports``, those refused with the reason.
    """
    shared_dir(spark)
    body = F.when(~F.col("accepted"), F.col("payload"))
    gated = gate_ops.gate(latest_by_date(docs)).withColumn("payload", body).checkpoint()
    # A run that has an accepted document needs nothing of its CSV object.
    objects = newest_objects(files).join(gated.where("accepted").select(*RUN), RUN, "left_anti").checkpoint()
    lines = scan_objects(objects)
    judged = judged_objects(objects, lines).checkpoint()
    taken = lines.join(judged.where("reason IS NULL").select(*RUN), RUN, "left_semi").withColumnRenamed("line_no", "pos")
    # Documents lie in their date's tasks since the pick; lines are brought there.
    readings = gate_ops.readings(gated).unionByName(taken.select(*SILVER.fieldNames()).hint("rebalance", "run_date"))

    documents = gated.select(*RUN)
    runs = documents.unionByName(judged.select(*RUN)).distinct().checkpoint()
    write_quarantine(gated.where("NOT accepted"), lake, documents)
    replace_runs(spark, judged, lake.csv_imports, "parquet", CSV_IMPORTS, runs)
    alone = write_silver(readings, lake, runs, by_date=True)
    silver = (versions.added(spark, lake.silver, versions.current(spark, lake.silver), SILVER) if alone
              else of_runs(read_silver(spark, lake), runs))
    gold = build_gold(spark, silver, lake, runs)
    upsert_daily(spark, daily_batch(gold), lake.daily_table)
    days = gold.select("date").distinct().count()
    append_hourly(spark, hourly_batch(silver, days=days), lake.hourly_table, by_day=True)


def read_csv_imports(spark: SparkSession, lake: Lake) -> DataFrame:
    """CSV objects taken over (``reason`` is null) or refused by imports."""
    found = read_layer(spark, lake.csv_imports, "parquet", CSV_IMPORTS)
    return spark.createDataFrame([], CSV_IMPORTS) if found is None else found


def with_source(hourly: DataFrame, imports: DataFrame) -> DataFrame:
    """Hourly rows with ``source_run`` and ``source``: whether that run came from a document or a CSV object."""
    taken = imports.where("reason IS NULL").select("location_id", F.col("run_date").alias("loaded_run"), F.lit("csv").alias("source"))
    return hourly.join(taken, ["location_id", "loaded_run"], "left").select(
        "location_id", "timestamp", "temperature", "humidity", F.col("loaded_run").alias("source_run"),
        F.coalesce("source", F.lit("document")).alias("source"))
