"""A quality score for documents: gradient-boosted trees over statistics of the text.

The statistics are shares of kinds of characters and words, counted over whole
texts. Trees are grown on histograms of a bounded sample of labelled documents
and kept as flat arrays, so that numpy scores a batch of documents level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from stratolake.llm.language import held_out
from stratolake.llm.textbytes import BLOCK, WORD_BYTE, flat, per_text
from stratolake.session import shared_dir
from stratolake.sources.tables import read_table

ACCEPT = 0.3
BINS = 32
SYMBOLS = "!#$%&*|<>{}=_~^"


def _kinds(piece: np.ndarray) -> list[np.ndarray]:
    """Flags of each byte, all decided by the byte and the one before; the first byte only gives context."""
    now, before = piece[1:], piece[:-1]
    word, gap = WORD_BYTE[now] > 0, WORD_BYTE[before] == 0
    upper = (now >= 65) & (now <= 90)
    blank = (now == 32) | (now == 10) | (now == 9) | (now == 13)
    symbol = np.isin(now, np.frombuffer(SYMBOLS.encode(), np.uint8))
    return [word, word & gap, upper, upper & ~gap, (now >= 48) & (now <= 57), now == 10, blank, symbol,
            symbol & (now == before), (now == 46) | (now == 44), ~word & ~blank, now >= 0xC0]


N_KINDS = 12


def statistics(held: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row for each text: its log length, and counts of kinds of bytes by length and by words."""
    counts = np.zeros((len(starts) - 1, N_KINDS))
    for at in range(0, len(held), BLOCK):
        piece = np.concatenate((held[at - 1:at] if at else np.array([32], np.uint8), held[at:at + BLOCK]))
        begin, end = np.clip(starts[:-1] - at, 0, len(piece) - 1), np.clip(starts[1:] - at, 0, len(piece) - 1)
        for i, flags in enumerate(_kinds(piece)):
            counts[:, i] += per_text(flags, begin, end)
    size, words = np.diff(starts).astype(float), counts[:, 1]
    return np.column_stack([np.log1p(size), counts / np.maximum(size, 1)[:, None],
                            counts / np.maximum(words, 1)[:, None]]).astype(np.float32)


@F.arrow_udf(ArrayType(FloatType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    values = statistics(*flat(texts))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


@dataclass(frozen=True)
class Forest:
    """Complete trees of equal depth: the inner nodes' features and limits, and the leaves' values, tree by tree."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(rows), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > limit[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15,
         calm: float = 5.0) -> Forest:
    """Boost logistic loss; ``calm`` is added to each leaf's weight, so that few rows decide little."""
    inner = (1 << depth) - 1
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T if len(rows) else np.zeros((rows.shape[1], BINS - 1))
    binned = np.stack([np.searchsorted(e, r, "left") for e, r in zip(edges, rows.T)], axis=1)
    n_features = binned.shape[1]
    feature, limit = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value, total = np.zeros((trees, inner + 1)), np.full(len(rows), base)
    slots = binned + np.arange(n_features) * BINS
    for t in range(trees):
        guess = 1 / (1 + np.exp(-total))
        slope, bend = labels - guess, guess * (1 - guess)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, n = (1 << level) - 1, 1 << level
            at = ((node - first)[:, None] * n_features * BINS + slots).ravel()
            g, h = (np.bincount(at, np.repeat(x, n_features), n * n_features * BINS).reshape(n, n_features, BINS).cumsum(axis=2)
                    for x in (slope, bend))
            left, right = g[:, :, :-1], g[:, :, -1:] - g[:, :, :-1]
            gain = left ** 2 / (h[:, :, :-1] + calm) + right ** 2 / (h[:, :, -1:] - h[:, :, :-1] + calm)
            best = gain.reshape(n, -1).argmax(axis=1)
            feature[t, first:first + n], cut = best // (BINS - 1), best % (BINS - 1)
            limit[t, first:first + n] = edges[feature[t, first:first + n], cut]
            own = node - first
            node = 2 * node + 1 + (binned[np.arange(len(rows)), feature[t, node]] > cut[own])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + calm)
        total += value[t][leaf]
    return Forest(base, feature, limit.astype(np.float32), value)


def learn(described: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> Forest:
    """Learn ``labels.quality`` from described(doc_id, stats); about ``max_rows`` labelled documents are used.

    Labels other than 0 and 1 and missing ones are left out; of repeated labels of a doc_id the smallest counts.
    """
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = described.join(known, "doc_id").select("doc_id", "stats", "quality").checkpoint()
    luck = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    sample = labelled.where(luck <= max_rows / max(1, labelled.count())).select("stats", "quality").toArrow()
    width = 1 + 2 * N_KINDS
    rows = sample["stats"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    return grow(rows, sample["quality"].to_numpy().astype(float))


def scored(forest: Forest) -> Column:
    """The score from 0 to 1 of the column stats."""
    @F.arrow_udf("double")
    def score(stats: pa.Array) -> pa.Array:
        return pa.array(forest.score(stats.flatten().to_numpy().reshape(len(stats), -1)))

    return score("stats")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labelled ones.

    Null and empty texts are scored by their statistics, which are all 0.
    """
    shared_dir(spark)
    docs = read_table(spark, root, "documents")
    described = docs.select("doc_id", held_out(5, 0).alias("held_out"),
                            text_statistics(F.coalesce("text", F.lit(""))).alias("stats")).checkpoint()
    forest = learn(described.where("NOT held_out"), read_table(spark, root, "labels"))
    found = described.select("doc_id", "held_out", scored(forest).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
