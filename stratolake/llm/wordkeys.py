"""Words of whole texts as 64-bit keys, for counting words and phrases without a dictionary of all of them.

A key depends on the word alone, so that counts of different tasks add up. Keys are
hashes: among a billion different ones, two are equal with a chance of about 3 %.
"""

from __future__ import annotations

import gc
import time
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm.textbytes import BASE, flat, mix
from stratolake.session import fresh_dir

BLOCK = 1 << 20  # bytes hashed at once
CHUNK = 8 << 20  # bytes of texts whose words are held at once

# Upper-case ASCII letters become lower case.
FOLD = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)

_JOIN = np.uint64(0xA24BAED4963EE407)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The key of a pair of keys in this order."""
    return mix(left * _JOIN + right)


def chunks(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch's rows in runs of about ``CHUNK`` bytes; a longer text is a run of its own."""
    size = np.diff(flat(batch[text])[1])
    run = np.cumsum(size) // CHUNK
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1), len(size)]
    for begin, end in zip(edges, edges[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)


class Words:
    """Finds and hashes the words of a buffer of texts; every byte outside ``separators`` belongs to a word."""

    def __init__(self, separators: bytes):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.up, self.down = np.zeros(0, np.uint64), np.zeros(0, np.uint64)

    def _powers(self, n: int) -> None:
        if n > len(self.up):
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(max(n, BLOCK), base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def _cut(self, held: np.ndarray, at: int) -> int:
        """Where the block that begins at ``at`` ends: behind a separator, however long a word is."""
        end = at + BLOCK
        while end < len(held):
            gaps = np.flatnonzero(~self.inside[held[end - BLOCK:end]])
            if len(gaps):
                return end - BLOCK + int(gaps[-1]) + 1
            end += BLOCK
        return len(held)

    def __call__(self, held: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(key, begin, end) of each word. Texts must end in a separator."""
        found, at = [], 0
        while at < len(held):
            to = self._cut(held, at)
            piece = held[at:to]
            self._powers(len(piece))
            edges = np.flatnonzero(np.diff(self.inside[piece], prepend=False, append=False))
            begin, end = edges[::2], edges[1::2]
            total = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum((FOLD[piece].astype(np.uint64) + np.uint64(1)) * self.up[:len(piece)], out=total[1:])
            found.append((mix((total[end] - total[begin]) * self.down[begin]), begin + at, end + at))
            at = to
        if not found:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(parts) for parts in zip(*found))


def spelled(held: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words at the given places, in lower case; bytes that are no UTF-8 do not occur in Arrow texts."""
    size = end - begin
    ends = np.concatenate(([0], np.cumsum(size)))
    at = np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])
    return pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(FOLD[held[at]])])


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps.

    It does so once the driver collects its garbage, which may be long after the job.
    Spark's events still hold the last job for a moment, so one collection misses it.
    """
    for pause in (0, 1):
        time.sleep(pause)
        gc.collect()
        spark.sparkContext._jvm.System.gc()


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared folder and read back; smaller there than as a checkpoint.

    The steps before them are done with then; see ``release_shuffles``.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, name)
    release_shuffles(spark)
    rows.write.parquet(path)
    release_shuffles(spark)
    return spark.read.schema(rows.schema).parquet(path)


FILTER_BITS = 26


@dataclass(frozen=True)
class KeyFilter:
    """A set of keys in a bitmap of fixed size: every key of the set is found, and at times one that is not in it."""

    bits: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> np.uint64(64 - FILTER_BITS)
        return (self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def key_filter(keys: DataFrame) -> KeyFilter:
    """The filter of the column ``key``. What reaches the driver are at most 2**20 words of the 8 MB bitmap."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    words = keys.groupBy(F.shiftright(slot, 6).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return KeyFilter(bits)
