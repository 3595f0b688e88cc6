"""Gapless places of rows in a global order, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.session import shared_dir


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``: each row's place from 0 in the order of the columns ``order``.

    Rows are range-partitioned and sorted, and stored once in the shared folder.
    A row's place is its place within its partition plus the rows of the
    partitions before. What reaches the driver is one count per partition.
    Equal rows get neighbouring places.
    """
    shared_dir(rows.sparkSession)
    laid = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_at", 33)
    counts = sorted(laid.groupBy(part.alias("part")).count().collect())
    before, offsets = 0, []
    for number, count in counts:
        offsets.append((number, before))
        before += count
    starts = rows.sparkSession.createDataFrame(offsets, "_part long, _before long")
    return (laid.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1))
            .drop("_part", "_before", "_at"))
