"""Layout of a lake root and the writers of its layers.

::

    <root>/bronze/run_date=D/        landed documents (JSON), one row per run
    <root>/silver/run_date=D/        accepted hourly readings (Parquet)
    <root>/quarantine/run_date=D/    rejected runs and the rule they fail (Parquet)
    <root>/csv_imports/run_date=D/   older CSV objects, taken over or refused (Parquet)
    <root>/gold/run_date=D/          daily summary of each run (gzipped CSV with a header)
    <root>/tables/weather_hourly/    keyed hourly table, first wins, by date_key
    <root>/tables/weather_daily/     keyed daily table, last wins, by month

A layer holds many locations per run date, so the number of objects follows
the number of run dates, not the number of locations; adaptive execution
splits a run date that outgrows the advisory partition size into several
objects (the ``rebalance`` hint). A run is replaced as a unit: a write reads
the stored rows of the run dates it touches, keeps those of runs it does not
replace (other locations), adds its own rows and stores those run dates anew.
A run that is replaced by no rows, such as one whose rerun was rejected, is gone
from the layer afterwards. Every write takes effect as a whole (``sources.versions``),
so the partition folders above lie within the folder of the write they belong to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stratolake.schemas import GOLD, SILVER
from stratolake.session import shared_dir
from stratolake.sources import versions
from stratolake.sources.stored import among, keys_of, values_of

RUN = ["location_id", "run_date"]

# Rejected runs keep their document, so they can be inspected and replayed.
QUARANTINE = StructType([StructField("location_id", LongType()), StructField("doc_id", LongType()),
                         StructField("reason", StringType()), StructField("payload", StringType()),
                         SILVER["run_date"]])


@dataclass(frozen=True)
class Lake:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def csv_imports(self) -> str:
        """Silver CSV objects taken into the lake, and those refused with the reason."""
        return f"{self.root}/csv_imports"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def hourly_table(self) -> str:
        return f"{self.root}/tables/weather_hourly"

    @property
    def hourly_checks(self) -> str:
        """Rule counts of the hourly table per day."""
        return f"{self.root}/tables/weather_hourly_checks"

    @property
    def daily_table(self) -> str:
        return f"{self.root}/tables/weather_daily"

    @property
    def ledger(self) -> str:
        return f"{self.root}/tables/run_ledger"


def read_layer(spark: SparkSession, path: str, fmt: str, schema: StructType, **options) -> DataFrame | None:
    """Scan a layer with its declared schema; None when nothing was written yet."""
    return versions.read(spark, path, schema, fmt, **options)


def replace_runs(spark: SparkSession, rows: DataFrame, path: str, fmt: str, schema: StructType,
                 runs: DataFrame | None = None, order: list[str] | None = None, by_date: bool = False, **options) -> bool:
    """Write ``rows`` in place of all stored rows of ``runs`` (by default, of the runs that rows hold).

    Other runs of the same run dates are carried over. Readers see the layer as it
    was until the write is complete. ``order`` sorts the lines within each file.
    ``by_date`` says that the rows of a run date already lie in few tasks. Returns
    whether the write holds nothing but ``rows``.
    """
    columns = schema.fieldNames()
    rows = rows.select(*columns, *[c for c in order or [] if c not in columns])
    version = versions.current(spark, path)
    dates, alone = [], True
    if version.batches:
        shared_dir(spark)
        if runs is None:
            rows = rows.checkpoint(eager=True)
        replaced = (rows if runs is None else runs).select(*RUN).distinct().checkpoint(eager=True)
        dates = values_of(replaced, "run_date")
        held = {name for names in versions.partitions(spark, path, version).values() for name in names}
        alone = held.isdisjoint(versions.partition_folder("run_date", date) for date in dates)
    if not alone:
        stored = versions.read(spark, path, schema, fmt, version.number or None, **options)
        carried = stored.where(among("run_date", dates)).join(keys_of(replaced), RUN, "left_anti")
        rows = carried.unionByName(rows, allowMissingColumns=True)
    # One object per run date; adaptive execution splits a run date that
    # outgrows the advisory partition size into several objects.
    if not (by_date and alone):
        rows = rows.hint("rebalance", "run_date")
    if order:
        rows = rows.sortWithinPartitions("run_date", *order)
    versions.commit(rows.select(*columns), path, "run_date", dates, fmt, read_at=version, **options)
    return alone


def write_silver(readings: DataFrame, lake: Lake, runs: DataFrame | None = None, by_date: bool = False) -> bool:
    """Silver as Parquet; ``pos`` is kept for first-wins tie-breaks. Returns whether the write holds only ``readings``."""
    return replace_runs(readings.sparkSession, readings, lake.silver, "parquet", SILVER, runs, by_date=by_date)


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    df = read_layer(spark, lake.silver, "parquet", SILVER)
    return df if df is not None else spark.createDataFrame([], SILVER)


def write_quarantine(rejected: DataFrame, lake: Lake, runs: DataFrame | None = None) -> None:
    replace_runs(rejected.sparkSession, rejected, lake.quarantine, "parquet", QUARANTINE, runs)


def read_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    df = read_layer(spark, lake.quarantine, "parquet", QUARANTINE)
    return df if df is not None else spark.createDataFrame([], QUARANTINE)


def write_gold(gold: DataFrame, lake: Lake, runs: DataFrame | None = None) -> bool:
    """Gold as CSV with a header. Returns whether the write holds only ``gold``."""
    return replace_runs(gold.sparkSession, gold, lake.gold, "csv", GOLD_FILE, runs, **GOLD_OPTIONS)


def read_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    df = read_layer(spark, lake.gold, "csv", GOLD_FILE, **GOLD_OPTIONS)
    if df is None:
        return spark.createDataFrame([], GOLD)
    return df.select(*GOLD.fieldNames())


# Gold files hold the partition column last, as Spark lays out partitioned CSV.
GOLD_FILE = StructType([f for f in GOLD.fields if f.name != "run_date"] + [GOLD["run_date"]])
GOLD_OPTIONS = {"header": "true", "compression": "gzip"}


# The CSV form of silver: header, no index, hours written with a space.
SILVER_CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"


def write_silver_csv(readings: DataFrame, path: str) -> None:
    """Write silver readings in the CSV-compatible form: ``timestamp,temperature,humidity``
    with a header, partitioned by run_date; each run replaces its own rows.

    CSV carries no array position, so lines are written in document order, on
    which a reader breaks ties. Runs carried over keep theirs as far as hours differ.
    """
    schema = StructType([SILVER["location_id"], SILVER["timestamp"], SILVER["temperature"],
                         SILVER["humidity"], SILVER["run_date"]])
    replace_runs(readings.sparkSession, readings, path, "csv", schema, order=["location_id", "pos"],
                 header="true", timestampNTZFormat=SILVER_CSV_TIMESTAMP)


def read_silver_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan the CSV form of silver with its declared schema; a malformed line fails the read."""
    schema = StructType([SILVER["location_id"], SILVER["timestamp"], SILVER["temperature"],
                         SILVER["humidity"], SILVER["run_date"]])
    df = read_layer(spark, path, "csv", schema, header="true", timestampNTZFormat=SILVER_CSV_TIMESTAMP,
                    mode="FAILFAST", enforceSchema="false")
    return df if df is not None else spark.createDataFrame([], schema)
