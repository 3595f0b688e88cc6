"""Stored tables that change as a whole: a crash leaves the old rows or the new ones.

A write puts its files into a folder of their own and then adds one small version
file that lists the folders which count from now on::

    <table>/_data/batch=v3-1f0c2a/date_key=2024-05-01/   files of one write
    <table>/_versions/000000003.json                     the folders that make up version 3

Readers take the newest complete version file, so they see a write entirely or not
at all, and a write may read the very partitions that it replaces. Files that no
longer count stay where they are: earlier versions remain readable, and clearing
them away is left to the storage's own retention rules.

A version file grows with the number of partitions, which the calendar bounds, and
of writes since the table was last compacted. Two writers at once are detected: the
second one to finish fails and changes nothing.

Plain partitioned folders written by other means can be read and changed as well;
their files count until the partitions they lie in are replaced.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratolake.sources.stored import among, exists

DATA, VERSIONS, FEEDS = "_data", "_versions", "_changes"
ALL = "*"  # every partition

# A task may keep the files of many partitions open, each with a row group in memory: small
# ones bound that memory. Repetitive texts take half the room that the default codec needs.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 << 20}


class ConcurrentWrite(RuntimeError):
    """Another write finished first; this one changed nothing and can be run again."""


@dataclass(frozen=True)
class Version:
    """``batches`` maps the folder of each write to the partitions of it that count, [ALL] for all.

    ``touched`` are the partitions whose rows this version changed, ``ended`` those whose
    earlier rows were ever replaced. ``feed`` is the folder of the changes stored with
    this version. ``notes`` are carried from version to version.
    """
    number: int = 0
    batches: dict = field(default_factory=dict)
    touched: list = field(default_factory=list)
    ended: list = field(default_factory=list)
    feed: str | None = None
    notes: dict = field(default_factory=dict)


def _fs(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []


def _load(spark: SparkSession, path: str, number: int) -> Version | None:
    """A version, or None where its file was never completed."""
    fs, file = _fs(spark, f"{path}/{VERSIONS}/{number:09d}.json")
    stream = fs.open(file)
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    try:
        return Version(number, **json.loads(text))
    except ValueError:
        return None


def _numbers(spark: SparkSession, path: str) -> list[int]:
    return sorted((int(n[:-5]) for n in _names(spark, f"{path}/{VERSIONS}") if n.endswith(".json") and n[0].isdigit()), reverse=True)


def current(spark: SparkSession, path: str, number: int | None = None) -> Version:
    """The newest complete version, up to ``number`` if given; an empty one where nothing was written yet."""
    for found in _numbers(spark, path):
        if number is None or found <= number:
            version = _load(spark, path, found)
            if version is not None:
                return version
    plain = [n for n in _names(spark, path) if not n.startswith(("_", "."))]
    return Version(batches={"": [ALL]} if plain else {})


def touched_since(spark: SparkSession, path: str, number: int) -> list[str]:
    """Partition folders whose rows changed after version ``number``; [ALL] if the table changed as a whole."""
    later = [_load(spark, path, n) for n in _numbers(spark, path) if n > number]
    names = {name for version in later if version is not None for name in version.touched}
    return [ALL] if ALL in names else sorted(names)


def partition_value(folder: str) -> str | None:
    """The value, as text, in the name of a partition folder."""
    value = folder.partition("=")[2]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else value


def partition_folder(column: str, value) -> str:
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def folders(path: str, version: Version) -> list[str]:
    """The folders that hold the version's files."""
    return [f"{path}/{DATA}/{batch}" + ("" if part == ALL else f"/{part}")
            for batch, parts in version.batches.items() if batch for part in parts]


def partitions(spark: SparkSession, path: str, version: Version) -> dict[str, list[str]]:
    """The partition folders that each write of ``version`` holds."""
    return {batch: parts if parts != [ALL] else [n for n in _names(spark, f"{path}/{DATA}/{batch}" if batch else path) if "=" in n]
            for batch, parts in version.batches.items()}


def read(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", number: int | None = None,
         **options) -> DataFrame | None:
    """The table's newest version, or version ``number``; None when nothing was written yet."""
    version = current(spark, path, number)
    if not version.number and not version.batches:
        return None
    return _scan(spark, path, version, schema, fmt, options)


def _scan(spark: SparkSession, path: str, version: Version, schema: StructType, fmt: str, options: dict) -> DataFrame:
    reader = spark.read.schema(schema).format(fmt).options(**options)
    live = folders(path, version)
    rows = reader.option("basePath", f"{path}/{DATA}").load(live) if live else None
    if version.batches.get(""):
        parts = version.batches[""]
        plain = reader.option("basePath", path).load([path if p == ALL else f"{path}/{p}" for p in parts])
        rows = plain if rows is None else rows.select(*schema.fieldNames()).unionByName(plain.select(*schema.fieldNames()))
    return spark.createDataFrame([], schema) if rows is None else rows.select(*schema.fieldNames())


def commit(rows: DataFrame, path: str, part: str | None = None, replaces: list | str = (), fmt: str = "parquet",
           read_at: Version | None = None, feed: DataFrame | None = None, notes: dict | None = None,
           same_rows: bool = False, **options) -> Version:
    """Write ``rows`` and make them part of the table in one step; returns the new version.

    ``replaces`` lists the values of the partition column ``part`` whose earlier rows
    end with this write; ALL ends every earlier row. ``read_at`` is the version that
    ``rows`` were computed from: if there is a newer one by now, nothing is changed.
    ``feed`` is stored with the version. ``same_rows`` says that the write only
    rearranges rows, so that tables which follow this one have nothing to do.
    """
    spark = rows.sparkSession
    old = current(spark, path)
    if read_at is not None and read_at.number != old.number:
        raise ConcurrentWrite(f"{path} changed from version {read_at.number} to {old.number} meanwhile")
    number = max([old.number, *_numbers(spark, path)[:1]]) + 1
    batch = f"batch=v{number}-{uuid.uuid4().hex[:8]}"
    writer = rows.write.format(fmt).options(**(PARQUET_OPTIONS if fmt == "parquet" else {}) | options)
    (writer.partitionBy(part) if part else writer).save(f"{path}/{DATA}/{batch}")

    if feed is not None:
        feed.write.parquet(f"{path}/{FEEDS}/{batch}")

    written = [n for n in _names(spark, f"{path}/{DATA}/{batch}") if not n.startswith(("_", "."))]
    written = [n for n in written if "=" in n] if part else [ALL] if written else []
    dead = ALL if replaces == ALL else {partition_folder(part, value) for value in replaces}
    kept = {name: _left(spark, path, name, parts, dead) for name, parts in old.batches.items()}
    batches = {name: parts for name, parts in kept.items() if parts}
    if written:
        batches[batch] = [ALL]
    touched = [] if same_rows else [ALL] if dead == ALL else sorted({*written, *dead})
    ended = old.ended if same_rows else [ALL] if dead == ALL else sorted({*old.ended, *dead})
    new = Version(number, batches, touched, ended, None if feed is None else batch, {**old.notes, **(notes or {})})
    _publish(spark, path, new)
    return new


def _left(spark: SparkSession, path: str, batch: str, parts: list[str], dead) -> list[str]:
    """The partitions of an earlier write that still count."""
    if not dead:
        return parts
    if dead == ALL:
        return []
    if parts == [ALL]:
        held = [n for n in _names(spark, f"{path}/{DATA}/{batch}" if batch else path) if "=" in n]
        parts = held if dead & set(held) else parts
    return [p for p in parts if p not in dead]


def _publish(spark: SparkSession, path: str, version: Version) -> None:
    text = json.dumps({k: v for k, v in asdict(version).items() if k != "number"})
    fs, file = _fs(spark, f"{path}/{VERSIONS}/{version.number:09d}.json")
    try:
        stream = fs.create(file, False)
    except Exception as err:
        if exists(spark, file.toString()):
            raise ConcurrentWrite(f"version {version.number} of {path} was written by another job") from err
        raise
    stream.write(bytearray(text.encode()))
    stream.close()


def own_batches(version: Version) -> dict:
    """What the write of ``version`` itself stored; empty if it had no rows."""
    return {b: parts for b, parts in version.batches.items() if b.startswith(f"batch=v{version.number}-")}


def added(spark: SparkSession, path: str, version: Version, schema: StructType, fmt: str = "parquet", **options) -> DataFrame:
    """The rows that the write of ``version`` stored."""
    return _scan(spark, path, Version(version.number, own_batches(version)), schema, fmt, options)


def changes(spark: SparkSession, path: str, schema: StructType, after: int = 0) -> DataFrame:
    """The changes stored with the versions after ``after``, and the ``version`` of each."""
    later = [_load(spark, path, n) for n in _numbers(spark, path) if n > after]
    feeds = [f"{path}/{FEEDS}/{v.feed}" for v in later if v is not None and v.feed]
    number = F.regexp_extract("batch", "^v([0-9]+)-", 1).cast("long").alias("version")
    if not feeds:
        return spark.createDataFrame([], schema).withColumn("version", F.lit(None).cast("long"))
    return spark.read.schema(schema).option("basePath", f"{path}/{FEEDS}").parquet(*feeds).select(*schema.fieldNames(), number)


def not_ended(version: Version, column: str) -> Column:
    """Rows stored elsewhere that still belong to the table: those of partitions it never replaced."""
    if ALL in version.ended:
        return F.lit(False)
    ended = [partition_value(name) for name in version.ended]
    return ~F.coalesce(among(column, ended, "string"), F.lit(False))


def compact(spark: SparkSession, path: str, part: str, schema: StructType, fmt: str = "parquet",
            merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, **options) -> Version:
    """Store partitions that several writes left files in as one write's files; others stay untouched.

    ``merge`` may drop rows that no reader of the table counts any more.
    """
    version = current(spark, path)
    holders: dict[str, int] = {}
    for held in partitions(spark, path, version).values():
        for name in held:
            holders[name] = holders.get(name, 0) + 1
    many = [partition_value(name) for name, writes in holders.items() if writes > 1]
    if not many:
        return version
    rows = read(spark, path, schema, fmt, version.number, **options).where(among(part, many, schema[part].dataType.simpleString()))
    return commit(merge(rows).select(*schema.fieldNames()).hint("rebalance", part), path, part, many, fmt, read_at=version,
                  same_rows=True, **options)


def as_sql(spark: SparkSession, path: str, schema: StructType, part: str | None = None) -> str:
    """A SELECT statement over the files of the newest version, for readers that only speak SQL."""
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    selects = []
    for batch, parts in current(spark, path).batches.items():
        where = ""
        if parts != [ALL]:
            values = [partition_value(name) for name in parts]
            known = ", ".join(f"'{v}'" for v in values if v is not None) or "NULL"
            where = f" WHERE CAST(`{part}` AS string) IN ({known})" + (f" OR `{part}` IS NULL" if None in values else "")
        selects.append(f"SELECT {columns} FROM parquet.`{path}/{DATA}/{batch}`{where}")
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    return " UNION ALL ".join(selects) or f"SELECT {nothing} WHERE false"
