"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Layers and tables hold a file or more for each day, so writing them takes time by files, not
# by bytes: let small shuffles keep all cores busy. Large ones have the advisory size anyway.
SMALLEST_TASK = "64k"

# Shuffles start with this many parts at least, which adaptive execution merges up to the advisory size.
# With few parts, a task's share of a large input would outgrow its memory and spill while it is sorted.
SHUFFLE_PARTS = 512

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": SMALLEST_TASK,
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "1",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "stratolake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and dynamic partition overwrite."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Apply the session settings the operators rely on to an existing session.

    Hourly timestamps are zoneless and days are GMT days, so the session runs
    in UTC; keyed writes replace only the partitions they touch. Of a field
    repeated in a JSON document the last one counts.
    """
    # Folders are listed by as many tasks as run at once, not by a task for each day's folder.
    listers = 2 * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(listers))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", SMALLEST_TASK)
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    asked = [spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get(initial, None) or 0]
    spark.conf.set(initial, str(max(SHUFFLE_PARTS, *map(int, asked))))
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # A task that writes few days keeps their files open instead of sorting its rows by day.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "32")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written work tables.

    It is read from ``spark.checkpoint.dir``. Only when the session names none
    (a local session, as in tests) a fresh folder is made and set, so that
    ``DataFrame.checkpoint`` and work tables have a home. On a cluster a folder of
    one machine would scatter tables, so there the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="stratolake-")
        sc.setCheckpointDir(configured)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one job's output."""
    return f"{shared_dir(spark)}/stratolake/{name}-{uuid.uuid4().hex[:12]}"
