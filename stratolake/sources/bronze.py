"""The bronze layer: landed forecast responses, one document per run.

A run is one (location_id, run_date). A run can be fetched several times
(reruns, late fetches, the same record delivered twice); the landed document
of a run is its latest fetch, ties going to the larger doc_id. The response
body is kept byte for byte in a ``payload`` string, valid JSON or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from stratolake.functions.objectkeys import bronze_object_key
from stratolake.sources import versions
from stratolake.sources.stored import SHARE, gathered

RUN_KEY = ["location_id", "run_date"]

BRONZE = StructType([
    StructField("location_id", LongType()),
    StructField("doc_id", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("object_key", StringType()),
    StructField("payload", StringType()),
    StructField("run_date", DateType()),
])

# Microsecond precision survives the JSON round trip only with an explicit format.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Bodies are repetitive text: compressed, they take about an eighth of the room.
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "compression": "gzip"}


def landed(docs: DataFrame) -> DataFrame:
    """Fetches that landed a body: a null or empty payload never landed."""
    return docs.where(F.col("payload").isNotNull() & (F.length("payload") > 0))


def latest_per_run(docs: DataFrame) -> DataFrame:
    """The landed document of every run: its latest fetch, ties to the larger doc_id.

    Runs are picked with one aggregation. ``max_by`` is combined map-side, so a
    location fetched many times per run date never gathers in one task; repeated
    copies of a record are equal and cannot change the winner.
    """
    return _latest(landed(docs), RUN_KEY)


def latest_by_date(docs: DataFrame) -> DataFrame:
    """Like ``latest_per_run``, with the runs of a date in few tasks, as the bronze layer stores them.

    So bodies move once, for the pick and for the write. Dates are shared out between
    several tasks when there are fewer of them than tasks.
    """
    dates = docs.select("run_date").distinct().count()
    return _latest(gathered(landed(docs), "run_date", dates), ["run_date", SHARE, "location_id"])


def _latest(docs: DataFrame, key: list[str]) -> DataFrame:
    order = F.struct("fetched_at", "doc_id")
    winner = F.max_by(F.struct("doc_id", "fetched_at", "payload"), order).alias("w")
    runs = docs.groupBy(*key).agg(winner)
    return runs.select(
        "location_id", "run_date",
        F.col("w.doc_id").alias("doc_id"),
        F.col("w.fetched_at").alias("fetched_at"),
        bronze_object_key(F.col("location_id"), F.col("run_date")).alias("object_key"),
        F.col("w.payload").alias("payload"),
    )


def latest_fetch(docs: DataFrame) -> DataFrame:
    """Like ``latest_per_run`` but without the body: (location_id, run_date, doc_id,
    fetched_at) of every run's landed document, for bookkeeping that never parses."""
    winner = F.max(F.struct("fetched_at", "doc_id")).alias("w")
    runs = landed(docs).groupBy(*RUN_KEY).agg(winner)
    return runs.select("location_id", "run_date", F.col("w.doc_id").alias("doc_id"),
                       F.col("w.fetched_at").alias("fetched_at"))


def write_bronze(docs: DataFrame, path: str) -> None:
    """Write the landed document of every run as JSON partitioned by run_date; a rerun replaces
    only the runs it lands and carries over the other locations of the same run dates."""
    from stratolake.plans.lake import replace_runs
    replace_runs(docs.sparkSession, latest_by_date(docs), path, "json", BRONZE, latest_fetch(docs), by_date=True, **JSON_OPTIONS)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Scan the bronze layer with its declared schema; never inferred."""
    df = versions.read(spark, path, BRONZE, "json", timestampFormat=TIMESTAMP_FORMAT)
    df = spark.createDataFrame([], BRONZE) if df is None else df
    return df.select("location_id", "run_date", "doc_id", "fetched_at", "object_key", "payload")
