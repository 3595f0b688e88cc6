"""Removal of repeated passages by overlapping windows of three units.

A unit ends with its line or its sentence, so a passage is also found inside
long lines. Every three consecutive units are hashed. A window that occurred
before, in the order of doc_id and unit, is a repeat; the units that repeated
windows cover are merged into ranges and removed. The first occurrence stays.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratolake.llm.documents import KEY, packed, with_key
from stratolake.session import shared_dir
from stratolake.sources.tables import read_table

UNITS = 3

# What lies between two units: a line break, or the blanks behind a sentence and its closing quotes.
STOP, CLOSE = "[.!?…。！？]", "[\"')\\]”’»」』）]"
BLANKS = rf"[ \t\n](?:(?<=\n)|(?:(?<={STOP}[ \t])|(?<={STOP}{CLOSE}[ \t])|(?<={STOP}{CLOSE}{CLOSE}[ \t]))[ \t]*(?=\S))"
BETWEEN = re.compile(f"({BLANKS})")
# A full-width stop needs no blank behind it.
FULL_WIDTH = re.compile("[。！？]")
BETWEEN_WIDE = re.compile(rf"({BLANKS}|(?:(?<=[。！？])|(?<=[。！？]{CLOSE}))(?!{STOP}|{CLOSE}|\s|\Z))")

WINDOW = "_id long, _key long, h long, g int, begins int, ends int"
_HASH = np.dtype([("h", "<i8"), ("g", "<i4")])


def split_units(text: str) -> list[str]:
    """Units and what lies between them, in turn; together they are the text."""
    return (BETWEEN_WIDE if FULL_WIDTH.search(text) else BETWEEN).split(text)


def _text(value: pa.Scalar) -> str:
    """A text from its bytes; those that are no UTF-8 survive a way back by the same rule."""
    return value.as_py().decode("utf-8", "surrogateescape")


def _hash(units: list[bytes]) -> bytes:
    return hashlib.blake2b(b"\n".join(units), digest_size=_HASH.itemsize).digest()


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, rows, begins, ends = [], [], [], []
        for row, value in enumerate(batch["text"]):
            units = [u.replace("\r", "").rstrip(" \t").encode("utf-8", "surrogateescape") for u in split_units(_text(value))[::2]]
            filled = [u for u in units if u]
            found = [(_hash(units[i:i + UNITS]), i, i + UNITS) for i in range(len(units) - UNITS + 1) if any(units[i:i + UNITS])]
            if 0 < len(filled) < UNITS:
                found.append((_hash(filled), 0, len(units)))
            for h, begin, end in found:
                hashes.append(h)
                begins.append(begin)
                ends.append(end)
            rows += [row] * len(found)
        packed = np.frombuffer(b"".join(hashes), _HASH)
        keys = [batch[k].take(pa.array(rows, pa.int64())) for k in KEY]
        yield pa.RecordBatch.from_arrays(
            [*keys, pa.array(packed["h"].copy()), pa.array(packed["g"].copy()), pa.array(begins, pa.int32()), pa.array(ends, pa.int32())],
            [*KEY, "h", "g", "begins", "ends"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(_id, _key, begins, ends) of units covered by each repeated window of documents with keys.

    Windows of blank units don't count. A repeat that overlaps its own first
    occurrence covers only the units after it. A text of fewer than three units
    that aren't blank is also a window as a whole.
    """
    texts = docs.where(F.length("text") > 0).select(*KEY, F.col("text").cast("binary").alias("text"))
    place = F.struct(*KEY, "begins", "ends")
    # In this order the first place streams along; a self-join would split all texts twice.
    alike = Window.partitionBy("h", "g").orderBy(*KEY, "begins", "ends")
    windows = texts.mapInArrow(_windows, WINDOW).withColumn("first", F.first(place).over(alike))
    after = F.when((F.col("first._id") == F.col("_id")) & (F.col("first._key") == F.col("_key")), F.col("first.ends"))
    return windows.where(place != F.col("first")).select(*KEY, F.greatest("begins", after).alias("begins"), "ends")


def without_units(text: str, spans: list[dict]) -> tuple[str, int]:
    """The text without the units in ``spans``, and their number. A line break among them still parts what stays."""
    parts = split_units(text)
    gone = bytearray(len(parts) // 2 + 1)
    for span in spans:
        gone[span["begins"]:span["ends"]] = b"\1" * (span["ends"] - span["begins"])
    kept, between = [], ""
    for i, unit in enumerate(parts[::2]):
        behind = parts[2 * i + 1] if 2 * i + 1 < len(parts) else ""
        if not gone[i]:
            kept += [between, unit]
            between = behind
        elif kept and behind == "\n":
            between = behind
    return "".join(kept), sum(gone)


def _cleaned(texts: pa.Array, spans: pa.Array) -> pa.Array:
    done = [without_units(_text(t), s.as_py()) if s.is_valid else (None, None) for t, s in zip(texts, spans)]
    cleaned = [t if t is None else t.encode("utf-8", "surrogateescape") for t, _ in done]
    return pa.StructArray.from_arrays([pa.array(cleaned, pa.binary()), pa.array([n for _, n in done], pa.int32())], ["text", "removed"])


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages removed, and removed_lines, the number of lines and sentences taken out.

    Needs doc_id and text. A text of fewer than three units goes if an earlier
    text has the same ones, null texts stay as they are, and a text whose units
    are all repeats becomes empty. Rows that repeat both id and text count as
    one document.
    """
    shared_dir(docs.sparkSession)
    doomed = (repeated_windows(with_key(docs)).where("begins < ends")
              .groupBy(*KEY).agg(F.collect_set(F.struct("begins", "ends")).alias("_gone")))
    held = packed(docs.drop("removed_lines")).join(doomed, KEY, "left")
    touched = F.when(F.col("_gone").isNotNull(), F.col("_doc.text").cast("binary"))
    text = F.when(F.col("_gone").isNotNull(), F.col("_cleaned.text").cast("string")).otherwise(F.col("_doc.text"))
    return (held.withColumn("_cleaned", F.arrow_udf(_cleaned, "text binary, removed int")(touched, F.col("_gone")))
            .select(*[(text if c == "text" else F.col("_doc")[c]).alias(c) for c in docs.columns if c != "removed_lines"],
                    F.coalesce("_cleaned.removed", F.lit(0)).alias("removed_lines")))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the passages of three or more lines or sentences removed that an earlier one holds."""
    return without_repeated_lines(read_table(spark, root, "documents"))
