"""Language identification by bit-sliced Bloom filters of byte n-grams.

Each language has a set of frequent n-grams. All sets share one table in which
every slot holds a bit per language, so that one look-up returns the languages
containing an n-gram. The bits are counted over a whole text, corrected for the
false positives of each language's filter, and the largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratolake.llm.textbytes import BLOCK, WORD_BYTE, flat, per_text
from stratolake.sources.tables import read_table

GRAM = 4
BLANK = 32
SLOT_BITS = 20
WORD_BITS = 64
HASHES = (0x9E3779B1, 0x85EBCA77)
UNKNOWN = "und"

# Bytes of words in lower case; everything else is a blank.
LETTER = np.where((WORD_BYTE == 0) | ((WORD_BYTE >= 48) & (WORD_BYTE < 58)), BLANK, WORD_BYTE).astype(np.uint8)


@dataclass(frozen=True)
class LanguageFilters:
    """``slots[l // 64, i]`` has bit l % 64 set if an n-gram of ``languages[l]`` falls on slot i.

    Up to 64 languages share one row of words as narrow as they allow.
    """

    languages: list[str]
    slots: np.ndarray

    def false_positives(self) -> np.ndarray:
        """For each language, the share of foreign n-grams that its filter lets through."""
        one = self.slots.dtype.type(1)
        filled = [np.count_nonzero(self.slots[i // WORD_BITS] >> self.slots.dtype.type(i % WORD_BITS) & one)
                  for i in range(len(self.languages))]
        return (np.array(filled, float) / self.slots.shape[1]) ** len(HASHES)


def _places(codes: np.ndarray) -> list[np.ndarray]:
    return [(codes * np.uint32(h)) >> np.uint32(32 - SLOT_BITS) for h in HASHES]


def gram_blocks(held: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
    """(codes, counted, begin, end) of each block of the texts.

    ``codes`` packs the n-gram at each byte, ``counted`` marks those whose second
    byte belongs to a word, and each text's n-grams lie from ``begin`` to ``end``.
    """
    for at in range(0, max(0, len(held) - GRAM + 1), BLOCK):
        piece = LETTER[held[at:at + BLOCK + GRAM - 1]]
        wide = piece.astype(np.uint32)
        n = len(piece) - GRAM + 1
        codes = wide[:n] | wide[1:n + 1] << np.uint32(8) | wide[2:n + 2] << np.uint32(16) | wide[3:] << np.uint32(24)
        begin = np.clip(starts[:-1] - at, 0, n)
        end = np.maximum(begin, np.clip(starts[1:] - GRAM + 1 - at, 0, n))
        yield codes, piece[1:n + 1] != BLANK, begin, end


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = np.array(batch["lang"].to_pylist(), object)
        for lang in dict.fromkeys(names):
            held, starts = flat(batch["text"].filter(pa.array(names == lang)))
            found = [codes[counted] for codes, counted, _, _ in gram_blocks(held, starts)]
            codes, n = np.unique(np.concatenate([np.zeros(0, np.uint32), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()),
                                              pa.array(codes.astype(np.int64)), pa.array(n.astype(np.int64))],
                                             ["lang", "code", "n"])


def learn_filters(labelled: DataFrame, max_rows: int = 10_000, max_grams: int = 8_000) -> LanguageFilters:
    """Learn from the columns doc_id, text and lang; rows without text or lang are left out.

    About ``max_rows`` documents of each language are read (a sample by hash of
    doc_id), and its ``max_grams`` most frequent n-grams are kept. Every label is
    learned; the filters take 8 MB for each 64 of them.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    rows = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not rows:
        return LanguageFilters([], np.zeros((1, 1 << SLOT_BITS), np.uint8))
    languages = [r["lang"] for r in rows]
    shares = F.create_map(*[F.lit(x) for r in rows for x in (r["lang"], min(1.0, max_rows / r["count"]))])
    luck = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    sample = labelled.where(luck < F.coalesce(shares[F.col("lang")], F.lit(0.0)))
    texts = sample.select("lang", _padded())
    counts = texts.mapInArrow(_count_grams, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    frequent = counts.withColumn("_place", place).where(F.col("_place") <= max_grams).select("lang", "code").toArrow()
    kind = np.min_scalar_type((1 << min(len(languages), WORD_BITS)) - 1)
    slots = np.zeros((-(-len(languages) // WORD_BITS), 1 << SLOT_BITS), kind)
    own = pc.index_in(frequent["lang"], pa.array(languages, frequent["lang"].type)).to_numpy()
    for places in _places(frequent["code"].to_numpy().astype(np.uint32)):
        np.bitwise_or.at(slots, (own // WORD_BITS, places), kind.type(1) << (own % WORD_BITS).astype(kind))
    return LanguageFilters(languages, slots)


def shares_in(filters: LanguageFilters, held: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each text and language, the share of the text's n-grams that the language contains."""
    hits = np.zeros((len(starts) - 1, len(filters.languages)))
    grams = np.zeros(len(starts) - 1)
    one = filters.slots.dtype.type(1)
    for codes, counted, begin, end in gram_blocks(held, starts):
        first, second = _places(codes)
        grams += per_text(counted, begin, end)
        for word, slots in enumerate(filters.slots):
            masks = slots[first] & slots[second]
            masks[~counted] = 0
            for i in range(word * WORD_BITS, min(len(filters.languages), (word + 1) * WORD_BITS)):
                hits[:, i] += per_text(masks >> slots.dtype.type(i % WORD_BITS) & one, begin, end)
    false = filters.false_positives()
    found = hits / np.maximum(grams, 1)[:, None]
    return np.clip((found - false) / (1 - false), 0, 1)


def _padded() -> Column:
    """Blanks around a text make n-grams of its first and last letters."""
    return F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit("  ")).alias("text")


def predict(filters: LanguageFilters) -> Column:
    """The struct (lang_pred, score) of the column text.

    ``score`` is the share of the text's n-grams that the predicted language
    contains. Texts without a letter (null and empty ones, too) are ``und`` with
    score 0. Equal shares go to the language with more labelled documents. If no
    language was learned, all texts are ``und``.
    """
    @F.arrow_udf("lang_pred string, score double")
    def decide(texts: pa.Array, letters: pa.Array) -> pa.Array:
        names = np.array([*filters.languages, UNKNOWN], object)
        shares = shares_in(filters, *flat(texts))
        known = np.array(letters.to_pylist(), bool) & bool(filters.languages)
        best = np.where(known, shares.argmax(axis=1) if filters.languages else 0, len(names) - 1)
        score = np.where(known, shares.max(axis=1, initial=0), 0.0)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    return decide(_padded(), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning: a fixed part by checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out(4, 2))
    filters = learn_filters(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", predict(filters).alias("_found")).select("doc_id", "held_out", "_found.*")
