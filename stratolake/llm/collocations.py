"""Collocations: phrases of two to five words that occur far more often than their parts suggest.

Phrases are counted level by level. A phrase of k + 1 words is a pair of two
overlapping phrases of k words, and only pairs of frequent ones can be frequent.
The most frequent words or phrases of a level are ranked, and a pair of ranked ones
is counted by address in a square tile of a table of all such pairs, if the tile is
busy enough to be worth its memory. All other pairs are sorted and counted as a list
of coordinates. The frequent pairs are then ranked anew as the symbols of the next level.

Nothing that grows with the corpus is broadcast: ranks cover a fixed number of symbols,
and the frequent symbols of a level are sent as a bitmap of fixed size. Where it lets an
infrequent one pass, its pairs are counted in vain and dropped by their exact counts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratolake.llm.textbytes import flat
from stratolake.llm.wordkeys import KeyFilter, Words, chunks, joined, key_filter, spelled, stored
from stratolake.sources.tables import read_table

NO_LANGUAGE = "und"
LONGEST = 5

BLANKS = b" \t"
BREAKS = b".,;:!?\n\x0b\x0c\r"

RANKS = 1 << 13  # symbols with a rank
SIDE = 1 << 9  # ranks on each side of a tile
CELLS = SIDE * SIDE
MOST_TILES = 48  # tiles held by a task, 2 MB each
BUSY = CELLS // 16  # pairs in a chunk of text that make a tile worth holding
PENDING = 1 << 21  # pairs sorted at once
SEVERAL = 3  # occurrences among those that make a pair worth describing beside its count

_SLOT_BITS = 18


@dataclass(frozen=True)
class Symbols:
    """The frequent symbols of a level, and the ranks of the most frequent ones."""

    frequent: KeyFilter
    ranked: np.ndarray  # key of each rank
    slots: np.ndarray  # rank by the first bits of a key

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, -1 for those without."""
        found = self.slots[keys >> np.uint64(64 - _SLOT_BITS)]
        return np.where(self.ranked[found] == keys, found, -1) if len(self.ranked) else np.full(len(keys), -1)


def rank_symbols(frequent: DataFrame) -> Symbols:
    """From the columns key and n. Of two symbols that share a slot the more frequent one is ranked."""
    top = frequent.orderBy(F.desc("n"), "key").limit(RANKS).select("key").toArrow()["key"].to_numpy().view(np.uint64)
    slots = np.zeros(1 << _SLOT_BITS, np.int32)
    places = top >> np.uint64(64 - _SLOT_BITS)
    slots[places[::-1]] = np.arange(len(top), dtype=np.int32)[::-1]
    return Symbols(key_filter(frequent), top, slots)


class PairCounter:
    """Counts pairs of keys: busy tiles of ranked pairs by address, all others by sorting."""

    def __init__(self, symbols: Symbols):
        self.symbols = symbols
        self.tiles: dict[int, np.ndarray] = {}
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> Iterator[pa.RecordBatch]:
        first, second = self.symbols.ranks(left), self.symbols.ranks(right)
        tile = np.where((first < 0) | (second < 0), -1, first // SIDE * (RANKS // SIDE) + second // SIDE)
        load = np.bincount(tile + 1)[1:]
        by_address = np.zeros(len(tile), bool)
        for number in sorted(np.flatnonzero(load), key=lambda t: -load[t]):
            if number not in self.tiles:
                if load[number] < BUSY or len(self.tiles) >= MOST_TILES:
                    continue
                self.tiles[number] = np.zeros(CELLS, np.int64)
            own = tile == number
            self.tiles[number] += np.bincount(first[own] % SIDE * SIDE + second[own] % SIDE, minlength=CELLS)
            by_address |= own
        self.waiting.append((left[~by_address], right[~by_address]))
        self.size += len(self.waiting[-1][0])
        if self.size >= PENDING:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        left, right = (np.concatenate(side) for side in zip(*self.waiting)) if self.waiting else (np.zeros(0, np.uint64),) * 2
        self.waiting, self.size = [], 0
        keys, at, n = np.unique(joined(left, right), return_index=True, return_counts=True)
        yield _counts(keys, left[at], right[at], n)

    def rest(self) -> Iterator[pa.RecordBatch]:
        yield from self.flush()
        for number, tile in self.tiles.items():
            cells = np.flatnonzero(tile)
            row, column = divmod(number, RANKS // SIDE)
            left = self.symbols.ranked[row * SIDE + cells // SIDE]
            right = self.symbols.ranked[column * SIDE + cells % SIDE]
            yield _counts(joined(left, right), left, right, tile[cells])


def _counts(keys: np.ndarray, left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Counts of pairs; only those seen ``SEVERAL`` times say what they consist of."""
    rare = n < SEVERAL
    halves = [pa.array(side.view(np.int64), mask=rare) for side in (left, right)]
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64)), *halves], ["key", "n", "left", "right"])


def _languages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(language, buffer, keys, begin, end, piece) of each run of texts in one language."""
    words = Words(BLANKS + BREAKS)
    is_break = np.zeros(256, bool)
    is_break[list(BREAKS)] = True
    for batch in batches:
        for chunk in chunks(batch):
            names = np.array(chunk["lang"].to_pylist(), object)
            for lang in dict.fromkeys(names):
                held, _ = flat(chunk["text"].filter(pa.array(names == lang)))
                keys, begin, end = words(held)
                own = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))
                piece = np.searchsorted(np.flatnonzero(is_break[held]), begin)
                yield lang, held, joined(np.full(len(keys), own), keys), begin, end, piece


WORD_COUNTS = "key long, n long, total_of string, lang string, word string"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts words, spelling out those seen ``SEVERAL`` times, and in rows without a key all words of a language."""
    totals = Counter()
    names = [c.split()[0] for c in WORD_COUNTS.split(", ")]
    for lang, held, keys, begin, end, _ in _languages(batches):
        totals[lang] += len(keys)
        found, at, n = np.unique(keys, return_index=True, return_counts=True)
        rare = n < SEVERAL
        words = spelled(held, begin[at[~rare]], end[at[~rare]]).cast(pa.string())
        place = pa.array(np.cumsum(~rare) - 1, mask=rare)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64)), pa.nulls(len(n), pa.string()),
                                          pa.array([lang]).take(pa.array(np.zeros(len(n), np.int64), mask=rare)), words.take(place)], names)
    none = pa.nulls(len(totals), pa.string())
    yield pa.RecordBatch.from_arrays([none.cast(pa.int64()), pa.array(list(totals.values()), pa.int64()), pa.array(list(totals), pa.string()),
                                      none, none], names)


def _levels(keys: np.ndarray, piece: np.ndarray, levels: list[Symbols]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(keys, frequent) of the phrases of each length that begin at each word."""
    ok = levels[0].frequent.holds(keys)
    beside = piece[1:] == piece[:-1]
    yield keys, ok
    for level in levels[1:]:
        # Longer phrases at neighbouring places share words, hence their piece.
        keys, ok = joined(keys[:-1], keys[1:]), ok[:-1] & ok[1:] & beside[:max(0, len(keys) - 1)]
        ok &= level.frequent.holds(keys)
        yield keys, ok


def _pairs(levels: list[Symbols]):
    """Counts the pairs of frequent symbols of the last level."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PairCounter(levels[-1])
        for _, _, keys, _, _, piece in _languages(batches):
            *_, (keys, ok) = _levels(keys, piece, levels)
            both = ok[:-1] & ok[1:] & (piece[1:] == piece[:-1])[:max(0, len(keys) - 1)]
            yield from counter.add(keys[:-1][both], keys[1:][both])
        yield from counter.rest()
    return count


PARTS = "key long, left long, right long, lang string, word string"


def _parts(levels: list[Symbols], wanted: KeyFilter):
    """What the wanted words and phrases consist of, once for each run of texts that holds them."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, held, keys, begin, end, piece in _languages(batches):
            shorter = None
            for keys, ok in _levels(keys, piece, levels):
                places = np.flatnonzero(ok & wanted.holds(keys))
                found, at = np.unique(keys[places], return_index=True)
                at = places[at]
                none = pa.nulls(len(found), pa.int64())
                if shorter is None:
                    rest = [none, none, pa.array([lang] * len(found), pa.string()), spelled(held, begin[at], end[at]).cast(pa.string())]
                else:
                    rest = [pa.array(shorter[at].view(np.int64)), pa.array(shorter[at + 1].view(np.int64)), *[none.cast(pa.string())] * 2]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *rest], [c.split()[0] for c in PARTS.split(", ")])
                shorter = keys
    return find


def _completed(texts: DataFrame, counts: list[DataFrame], symbols: list[Symbols]) -> list[DataFrame]:
    """The counts with the parts of words and phrases that no task saw ``SEVERAL`` times; those are looked up in the texts."""
    unknown = reduce(DataFrame.unionByName, [c.where(F.col(c.columns[-1]).isNull()).select("key") for c in counts])
    if unknown.isEmpty():
        return counts
    parts = stored(texts.mapInArrow(_parts(symbols, key_filter(unknown)), PARTS).groupBy("key")
                   .agg(*[F.min(c).alias(c) for c in ("left", "right", "lang", "word")]), "parts")
    out = []
    for level in counts:
        own = level.columns[2:]
        found = parts.select("key", *[F.col(c).alias(f"found_{c}") for c in own])
        out.append(level.join(found, "key", "left").select("key", "n", *[F.coalesce(c, f"found_{c}").alias(c) for c in own]))
    return out


def phrase_counts(docs: DataFrame, least: int = 100) -> tuple[DataFrame, list[DataFrame]]:
    """(words of each language, [frequent words, frequent phrases of two words, ... of five]).

    From the columns text and lang. Words are lower-cased (A-Z) runs between blanks and
    punctuation; phrases do not run across punctuation or line ends. Each level has the columns key,
    lang, phrase, last (its last word), n, and the counts of the phrases it begins with
    (``heads``) and ends with (``tails``), from one word to the whole.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("text"))
    words = stored(texts.mapInArrow(_count_words, WORD_COUNTS).groupBy("key", "total_of")
                   .agg(F.sum("n").alias("n"), F.min("lang").alias("lang"), F.min("word").alias("word"))
                   .where((F.col("n") >= least) | F.col("total_of").isNotNull()), "words")
    totals = words.where("total_of IS NOT NULL").select(F.col("total_of").alias("lang"), F.col("n").alias("total"))
    counts = [words.where("total_of IS NULL").select("key", "n", "lang", "word")]
    symbols = [rank_symbols(counts[0])]
    for _ in range(2, LONGEST + 1):
        found = (texts.mapInArrow(_pairs(list(symbols)), "key long, n long, left long, right long").groupBy("key")
                 .agg(F.sum("n").alias("n"), F.min("left").alias("left"), F.min("right").alias("right")))
        counts.append(stored(found.where(F.col("n") >= least), "phrases"))
        symbols.append(rank_symbols(counts[-1]))

    counts = _completed(texts, counts, symbols)
    one = F.array("n")
    levels = [counts[0].select("key", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n", one.alias("heads"), one.alias("tails"))]
    for level in counts[1:]:
        shorter = levels[-1]
        left = shorter.select(F.col("key").alias("left"), "lang", "phrase", "heads")
        right = shorter.select(F.col("key").alias("right"), "last", "tails")
        levels.append(stored(level.join(left, "left").join(right, "right").select(
            "key", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n",
            F.concat("heads", one).alias("heads"), F.concat("tails", one).alias("tails"), "left", "right"), "level"))
    return totals, levels


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``n`` all words of its language; ``l`` and ``r`` count the two
    parts of the cut at which the phrase scores lowest, floor(1000 * a * n / (l * r)). Phrases
    seen fewer than ``least`` times are left out, and so are those that always occur
    within one longer phrase. A null language is ``und``. Null and empty texts hold no
    words, repeated rows count each time, and an empty table gives no rows.
    """
    totals, levels = phrase_counts(docs, least)
    scored = []
    for size in range(2, LONGEST + 1):
        phrases = levels[size - 1]
        if size < LONGEST:
            longer = levels[size]
            within = (longer.select(F.explode(F.array("left", "right")).alias("key"), F.col("n").alias("around"))
                      .groupBy("key").agg(F.max("around").alias("around")))
            phrases = phrases.join(within, "key", "left").where("around IS NULL OR around < n")
        cuts = F.array(*[F.struct(F.col("heads")[k - 1].alias("l"), F.col("tails")[size - k - 1].alias("r"), F.lit(k).alias("k"))
                         for k in range(1, size)])
        scored.append(phrases.select("lang", "phrase", F.col("n").alias("a"), cuts.alias("cuts")))
    # Sizes of tables are far below 10**18, so products fit into 38 digits.
    exact = "CAST(1000 * CAST(a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(15, 0)) AS DECIMAL(38, 0))"
    score = f"{exact} div (CAST(cut.l AS DECIMAL(19, 0)) * CAST(cut.r AS DECIMAL(19, 0)))"
    best = F.expr(f"array_min(transform(cuts, cut -> struct({score} AS score, cut.k AS k, cut.l AS l, cut.r AS r)))")
    rows = reduce(DataFrame.unionByName, scored).join(totals.withColumnRenamed("total", "n"), "lang").withColumn("best", best)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))
    return rows.withColumn("rank", place).where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(read_table(spark, root, "documents"))
