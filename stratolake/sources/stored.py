"""Stored tables and layers: whether they exist, and how to touch only some of their partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to ``path`` yet. Other errors are raised, never taken for an empty table."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def values_of(rows: DataFrame, column: str) -> list:
    """The partition values that ``rows`` touch: days or months, so the calendar bounds them."""
    return [r[0] for r in rows.select(column).distinct().collect()]


# Keys up to this number are sent to every task, so that the rows they are compared with need not move.
FEW_KEYS = 1_000_000


def keys_of(checkpointed: DataFrame) -> DataFrame:
    """Keys to join stored rows with: broadcast if they are few. Counting them must be cheap, as after a checkpoint."""
    return F.broadcast(checkpointed) if checkpointed.count() <= FEW_KEYS else checkpointed


SHARE = "_share"


def gathered(rows: DataFrame, part: str, parts: int) -> DataFrame:
    """Bring the rows of a partition into one task, or into a few where there are fewer ``parts`` than tasks.

    A grouping by ``part``, ``SHARE``, ``location_id`` and more columns then moves no rows, neither does a write by ``part``.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("location_id"), F.lit(-(-tasks // max(1, parts))))
    return rows.withColumn(SHARE, share).repartition(part, SHARE)


def among(column: str, values: list, kind: str | None = None) -> Column:
    """A partition filter on literal values, which prunes the scan; None stands for null.

    Values given as text are compared as type ``kind``.
    """
    literals = [F.lit(v) if kind in (None, "string") else F.lit(v).cast(kind) for v in values if v is not None]
    known = (F.col(column).cast("string") if kind == "string" else F.col(column)).isin(literals)
    return known | F.col(column).isNull() if None in values else known
