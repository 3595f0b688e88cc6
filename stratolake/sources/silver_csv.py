"""Read silver CSV objects into typed hourly rows.

Objects are stored one per run; when an object was written twice, the newest
copy counts (latest written_at, ties to the larger file_id). A body is CSV
with an optional ``timestamp,temperature,humidity`` header, LF or CRLF line
ends and optionally double-quoted fields. Lines are split and numbered with
array functions inside each row, then parsed by Spark's CSV reader
(``from_csv``) against a declared all-text schema, and typed with ``try_cast``
so that a bad line is reported instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratolake.functions.timefmt import CSV_HOUR_PATTERN
from stratolake.operators.keyed import last_per_key

HEADER = ["timestamp", "temperature", "humidity"]
# A cast alone would take 1.5d and NaN for numbers.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_LINE_SCHEMA = "timestamp STRING, temperature STRING, humidity STRING"


def newest_objects(files: DataFrame) -> DataFrame:
    """One object per run: the latest written_at, ties to the larger file_id."""
    return last_per_key(files, ["location_id", "run_date"], ["written_at", "file_id"],
                        ["file_id", "object_key", "written_at", "body"])


def _is_header(line: Column) -> Column:
    bare = F.lower(F.regexp_replace(F.trim(line), '"', ""))
    return bare == ",".join(HEADER)


def _number(text: Column) -> tuple[Column, Column]:
    """(value, parses): empty or missing text is a null that parses."""
    t = F.trim(text)
    empty = t.isNull() | (t == "")
    value = F.when(t.rlike(_NUMBER), t.try_cast("double"))
    return value, empty | value.isNotNull()


def _typed_line(line: Column) -> Column:
    fields = F.from_csv(line, _LINE_SCHEMA, {"nullValue": "\u0000", "quote": '"'})
    ts_text = F.trim(fields["timestamp"])
    ts = F.when(ts_text.rlike(CSV_HOUR_PATTERN), ts_text.try_cast("timestamp_ntz"))
    temp, temp_ok = _number(fields["temperature"])
    hum, hum_ok = _number(fields["humidity"])
    ok = ts.isNotNull() & temp_ok & hum_ok
    return F.struct(ok.alias("ok"), F.when(ok, ts).alias("timestamp"),
                    F.when(ok, temp).alias("temperature"), F.when(ok, hum).alias("humidity"))


def _lines(objects: DataFrame) -> DataFrame:
    """One row per data line of each object, numbered from 1 and typed.

    Lines are split and exploded first and parsed afterwards: parsing inside
    an array lambda is interpreted and an order of magnitude slower.
    """
    lines = F.split(F.col("body"), "\r?\n")
    data = F.filter(lines, lambda ln: (F.trim(ln) != "") & ~_is_header(ln))
    exploded = objects.select("location_id", "run_date", F.posexplode(data).alias("_i", "_line"))
    typed = exploded.select("location_id", "run_date", (F.col("_i") + 1).cast("int").alias("line_no"),
                            _typed_line(F.col("_line")).alias("_l"))
    return typed.select("location_id", "run_date", "line_no", "_l.ok", "_l.timestamp", "_l.temperature",
                        "_l.humidity")


def scan_objects(objects: DataFrame) -> DataFrame:
    """One row per data line: line_no from 1, ok, and the typed values when ok."""
    return _lines(objects)


def scan_silver_files(files: DataFrame) -> DataFrame:
    """Typed lines of the newest copy of every silver object."""
    return scan_objects(newest_objects(files))


def clean_lines(files: DataFrame) -> DataFrame:
    """Lines of the newest objects whose every line parsed; lines without a
    timestamp dropped.

    The window runs per object over lines that are already partitioned by the
    object key (from picking the newest copy), so it adds no shuffle, and a
    group is one object's lines however skewed the locations are.
    """
    per_object = Window.partitionBy("location_id", "run_date")
    lines = _lines(newest_objects(files)).withColumn("_all_ok", F.min("ok").over(per_object))
    return lines.where(F.col("_all_ok") & F.col("timestamp").isNotNull()).drop("_all_ok")
