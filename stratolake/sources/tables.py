"""Read the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratolake.schemas import INPUT_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table under ``root``; the schema is declared, never inferred."""
    schema = INPUT_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def on_all_cores(rows: DataFrame) -> DataFrame:
    """Deal rows out evenly if their scan has fewer tasks than the session has cores.

    For work that costs far more than moving the rows, such as parsing documents.
    What moves is at most one scan task's input for each core; larger inputs stay where they are read.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows
