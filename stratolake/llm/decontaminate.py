"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items are joined on shared runs of five words. For each
pair, the longest common runs that do not overlap are marked one after another,
as running Karp-Rabin matching does, so a passage is found even if its parts
are reordered. A document is contaminated if the tiles cover enough of an item.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm.documents import text_key
from stratolake.llm.textbytes import BASE, WordHasher, flat, mix
from stratolake.session import shared_dir
from stratolake.sources.tables import read_table

SEED_WORDS = 5
COVERED = 0.6
# The prefilter has this many bits whatever the benchmark's size; a fuller one lets more rows through to the join.
FILTER_BITS = 22
PROBES = (0, 14, 28, 42)

# ASCII punctuation is told apart when words are hashed. The ranges spare most characters the dearer look-up of their class.
NO_WORD = r"[\x{80}-\x{10FFFF}&&[^\p{L}\p{M}\p{N}]]+"
# Scripts that put no blanks between words: each character counts as a word.
UNSPACED = r"([\x{E00}-\x{10FFFF}&&[" + "".join(rf"\p{{Is{script}}}" for script in (
    "Han", "Hiragana", "Katakana", "Bopomofo", "Yi", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan", "Javanese", "Balinese",
    "Tai_Le", "New_Tai_Lue", "Tai_Tham", "Tai_Viet")) + "]])"


def seeds(words: np.ndarray) -> np.ndarray:
    """A hash of the run of five words at each word that begins one."""
    n = max(0, len(words) - SEED_WORDS + 1)
    total = np.zeros(n, np.uint64)
    for i in range(SEED_WORDS):
        total = total * np.uint64(BASE) + words[i:i + n]
    return mix(total)


def tiled(text: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Which words of ``item`` are covered by tiles: common runs, longest first, none overlapping another."""
    in_text, in_item = seeds(text), seeds(item)
    order = np.argsort(in_item, kind="stable")
    low = np.searchsorted(in_item[order], in_text, "left")
    count = np.searchsorted(in_item[order], in_text, "right") - low
    at = np.repeat(np.arange(len(in_text)), count)
    to = order[np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]
    along = np.lexsort((at, at - to))
    at, to = at[along], to[along]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(at - to) != 0) | (np.diff(at) != 1)))) if len(at) else []
    runs = [(int(start - stop) - SEED_WORDS + 1, int(at[start]), int(to[start]))
            for start, stop in zip(first, [*first[1:], len(at)])]
    heapq.heapify(runs)
    used_text, used_item = np.zeros(len(text), bool), np.zeros(len(item), bool)
    while runs and not used_item.all():
        negative_length, x, y = heapq.heappop(runs)
        n = -negative_length
        used = used_text[x:x + n] | used_item[y:y + n]
        if not used.any():
            used_text[x:x + n] = used_item[y:y + n] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([True], used, [True]))))
        for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - begin >= SEED_WORDS:
                heapq.heappush(runs, (begin - end, x + begin, y + begin))
    return used_item


def _words(batches: Iterator[pa.RecordBatch], slots: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Word hashes and distinct seeds of each text; with ``slots``, only of texts with a seed that passes them."""
    hasher = WordHasher()
    for batch in batches:
        held, starts = flat(batch["_text"])
        hashes, places = hasher(held)
        bounds = np.searchsorted(places, starts)
        found = seeds(hashes)
        passed = np.arange(len(found))
        for by in PROBES if slots is not None else ():
            slot = (found[passed] >> np.uint64(by)) & np.uint64((1 << FILTER_BITS) - 1)
            passed = passed[slots[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) > 0]
        begin = np.searchsorted(passed, bounds[:-1])
        end = np.maximum(begin, np.searchsorted(passed, bounds[1:] - SEED_WORDS + 1))
        rows = np.flatnonzero(end > begin)
        yield pa.RecordBatch.from_arrays(
            [*(c.take(pa.array(rows)) for c in batch.columns[1:]),
             pa.array([hashes[bounds[i]:bounds[i + 1]].tobytes() for i in rows], pa.binary()),
             pa.array([np.unique(found[passed[begin[i]:end[i]]]).view(np.int64) for i in rows], pa.list_(pa.int64()))],
            [*batch.schema.names[1:], "words", "seeds"])


def _spaced() -> Column:
    """The column text in lower case, with blanks around all words if it isn't plain ASCII."""
    text = F.lower(F.coalesce("text", F.lit("")))
    parted = F.regexp_replace(F.regexp_replace(text, NO_WORD, " "), UNSPACED, " $1 ")
    return F.when(F.length(text) == F.octet_length(text), text).otherwise(parted)


def _hashed(texts: DataFrame, keep: dict[str, str], slots: np.ndarray | None = None) -> DataFrame:
    """Texts in lower case as word hashes, each ending in a byte that is no part of a word."""
    held = texts.select(F.concat(_spaced(), F.lit("\n")).alias("_text"), *keep)
    kinds = ", ".join(f"{name} {kind}" for name, kind in keep.items())
    return held.mapInArrow(lambda b: _words(b, slots), f"{kinds}, words binary, seeds array<long>")


def _filter_slots(item_seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of the items' seeds; its 64-bit words are put together on the cluster."""
    probes = [F.shiftrightunsigned("seed", by).bitwiseAND((1 << FILTER_BITS) - 1) for by in PROBES]
    bits = (item_seeds.select(F.explode(F.array(*probes)).alias("slot"))
            .groupBy(F.shiftright("slot", 6).alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))").alias("bits")).toArrow())
    slots = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    slots[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return slots


def _cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        covered = []
        for text, item in zip(batch["words"], batch["item_words"]):
            marks = tiled(np.frombuffer(text.as_py(), np.uint64), np.frombuffer(item.as_py(), np.uint64))
            covered.append(float(marks.mean()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], batch["item_id"], pa.array(covered, pa.float64())],
                                         ["doc_id", "text_key", "item_id", "covered"])


def contaminated(docs: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """(doc_id, text_key, item_id, covered) for each document and item of which it holds at least ``covered``.

    Needs doc_id and text of documents, item_id and text of the benchmark. Case
    and punctuation do not count, and in scripts without blanks between words
    each character is a word. Items and texts under five words, null and
    empty ones among them, give no rows; repeated rows give one row each pair.
    """
    shared_dir(docs.sparkSession)
    items = _hashed(benchmark, {"item_id": "long"}).dropDuplicates(["item_id", "words"]).checkpoint()
    items = items.withColumn("_item", F.xxhash64("item_id", "words"))
    item_seeds = items.select("_item", F.explode("seeds").alias("seed"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    held = (_hashed(texts, {"doc_id": "long", "text_key": "long"}, _filter_slots(item_seeds))
            .withColumn("_doc", F.monotonically_increasing_id()).checkpoint())
    pairs = held.select("_doc", F.explode("seeds").alias("seed")).join(item_seeds, "seed").select("_doc", "_item").distinct()
    both = (pairs.join(held.drop("seeds"), "_doc")
            .join(items.select("_item", "item_id", F.col("words").alias("item_words")), "_item")
            .select("doc_id", "text_key", "item_id", "words", "item_words"))
    found = both.mapInArrow(_cover, "doc_id long, text_key long, item_id long, covered double")
    return found.where(F.col("covered") >= covered).distinct()


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item they cover."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("text_key")
