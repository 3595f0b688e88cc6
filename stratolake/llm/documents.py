"""What identifies a document: its doc_id together with its text.

Results of an operation are narrow tables with the columns doc_id and text_key.
The functions here apply them to whole documents, moving each text once. They
also hold for missing and repeated ids and for repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NO_ID = -(1 << 63)
KEY = ["_id", "_key"]


def text_key() -> Column:
    """Tells documents with the same doc_id apart."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def with_key(docs: DataFrame) -> DataFrame:
    """Document keys and texts, without other columns."""
    return docs.select(_id().alias("_id"), text_key().alias("_key"), "text")


def packed(docs: DataFrame, *more: Column) -> DataFrame:
    """Whole documents in the column _doc, so that no name of theirs clashes with one used here."""
    return docs.select(_id().alias("_id"), text_key().alias("_key"), F.struct("*").alias("_doc"), *more)


def keys(found: DataFrame, *more: str | Column) -> DataFrame:
    """The keys of a result with the columns doc_id and text_key."""
    return found.select(_id().alias("_id"), F.col("text_key").alias("_key"), *more)


def keep_once(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents in ``found``, a repeated row only once."""
    held = packed(docs).join(keys(found).distinct(), KEY, "left_semi")
    copy = F.row_number().over(Window.partitionBy(*KEY).orderBy(*KEY))
    return held.withColumn("_copy", copy).where("_copy = 1").select("_doc.*")


def drop_found(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents that are not in ``found``."""
    return packed(docs).join(keys(found).distinct(), KEY, "left_anti").select("_doc.*")


def repeat_found(docs: DataFrame, uses: DataFrame) -> DataFrame:
    """Each document once for every pass that ``uses`` lists for it."""
    return packed(docs).join(keys(uses, "pass").distinct(), KEY).select("_doc.*")


def add_places(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Add the shard and slot that ``places`` holds for each row, instead of any that the documents had; repeated rows take one each."""
    copy = F.row_number().over(Window.partitionBy(*KEY).orderBy(*KEY))
    held = keys(places, F.struct("shard", "slot").alias("_place")).withColumn("_copy", copy)
    plain = [F.col("_doc")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return packed(docs).withColumn("_copy", copy).join(held, [*KEY, "_copy"]).select(*plain, "_place.shard", "_place.slot")
