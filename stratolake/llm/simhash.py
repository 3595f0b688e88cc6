"""Near-duplicate documents by SimHash: fingerprints within two differing bits, linked by pigeonring filtering.

A fingerprint is cut into a ring of segments. If two fingerprints differ in few
bits, then by the pigeonring principle there is a segment from which on every
chain of consecutive segments stays within its share of the allowed bits. The
first segments of that chain must be equal, which makes them a join key; the
rest of the chain prunes candidates before the full comparison.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from stratolake.llm.components import components
from stratolake.llm.documents import text_key
from stratolake.session import shared_dir
from stratolake.sources.tables import read_table

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 2
SEGMENTS = 16
SEGMENT_BITS = 64 // SEGMENTS
# Chains of up to this many segments have a share of less than one bit: those segments are equal.
EQUAL_SEGMENTS = -(-SEGMENTS // MAX_BITS) - 1
# Keys with more fingerprints than this are linked through midpoints instead of pairs.
PAIRED_AT_MOST = 64


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


@F.arrow_udf(LongType())
def _marks(texts: pa.Array) -> pa.Array:
    return pa.array(np.array([fingerprint(t.as_py()) for t in texts.cast(pa.binary())], np.uint64).view(np.int64))


def _turned(value: str, by: str | int) -> Column:
    """The 64 bits of ``value`` turned to the right, so that the segment at bit ``by`` comes first."""
    return F.expr(f"shiftrightunsigned({value}, {by}) | shiftleft({value}, 64 - {by})")


def _within_shares(difference: str, first_bit: str) -> Column:
    """Whether all chains of segments from ``first_bit`` on stay within their share of the bits.

    A chain of n segments may hold n / SEGMENTS of MAX_BITS, rounded down, so
    only the longest chain for each number of bits needs a look.
    """
    fits = F.bit_count(F.col(difference)) <= MAX_BITS
    for bits in reversed(range(MAX_BITS)):
        longest = -(-(bits + 1) * SEGMENTS // MAX_BITS) - 1
        chain = _turned(difference, first_bit).bitwiseAND((1 << longest * SEGMENT_BITS) - 1)
        fits = (F.bit_count(chain) <= bits) & fits
    return fits


def _keys(marks: DataFrame) -> DataFrame:
    """One row per fingerprint and segment: the equal segments that start there, as a key."""
    width = SEGMENT_BITS * EQUAL_SEGMENTS
    keys = [F.struct(F.lit(i * SEGMENT_BITS).alias("first_bit"),
                     _turned("mark", i * SEGMENT_BITS).bitwiseAND((1 << width) - 1).alias("equal"))
            for i in range(SEGMENTS)]
    return marks.select("mark", F.explode(F.array(*keys)).alias("key")).select("mark", "key.*")


def close_marks(marks: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``mark`` with at most two differing bits.

    Keys shared by few fingerprints are paired. Where many share a key, each of
    theirs is listed under itself and its 64 neighbours at one bit: two
    fingerprints meet there exactly if they differ in two bits or fewer, so one
    link from each to the smallest keeps them connected without any pairs.
    """
    shared_dir(marks.sparkSession)
    keys = _keys(marks)
    shared = keys.groupBy("first_bit", "equal").count().where("count > 1")
    held = keys.join(shared, ["first_bit", "equal"]).checkpoint()
    few = held.where(F.col("count") <= PAIRED_AT_MOST)
    groups = few.groupBy("first_bit", "equal").agg(F.collect_list("mark").alias("marks"))
    pairs = (groups.select("first_bit", "marks", F.explode("marks").alias("a"))
             .select("first_bit", "a", F.explode(F.filter("marks", lambda m: m > F.col("a"))).alias("b"))
             .withColumn("differs", F.col("a").bitwiseXOR(F.col("b")))
             .where(_within_shares("differs", "first_bit")))
    near = [F.lit(0)] + [F.lit((1 << i) - (1 << 64) if i == 63 else 1 << i) for i in range(64)]
    many = (held.where(F.col("count") > PAIRED_AT_MOST).select("mark").distinct()
            .select("mark", F.explode(F.array(*[F.col("mark").bitwiseXOR(n) for n in near])).alias("middle")))
    first = many.groupBy("middle").agg(F.min("mark").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = many.join(first, "middle").select(F.col("mark").alias("a"), "b").where("a != b")
    return pairs.select("a", "b").unionByName(stars).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, mark, component_id, root) of each document; needs columns doc_id and text.

    Documents are linked if their fingerprints differ in two bits or fewer;
    component_id is the smallest doc_id reachable over links, and root the
    component's smallest fingerprint, which tells components apart. Texts without
    words (null or empty, too) have fingerprint 0 and are linked like others.
    Rows without doc_id take part but never name a component, unless all its
    rows lack one. An empty table gives no rows; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
                         _marks("text").alias("mark")).checkpoint()
    classes = marked.groupBy("mark").agg(F.min("doc_id").alias("least_id")).checkpoint()
    roots = components(close_marks(classes.select("mark"))).withColumnRenamed("node", "mark")
    joined = classes.join(roots, "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    least = joined.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return marked.join(joined.join(least, "root").select("mark", "component_id", "root"), "mark")


def first_of_each(found: DataFrame) -> DataFrame:
    """The document of each component that stays: the one with the smallest doc_id, if any has one."""
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    return found.groupBy("root").agg(F.min(rank).alias("first")).select("first.doc_id", "first.text_key")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document: doc_id, fingerprint in hex and component_id."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), "component_id")
