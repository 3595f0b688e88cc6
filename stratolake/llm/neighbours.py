"""Approximate nearest neighbours by inner product, over low-dimensional stable projections.

Vectors are projected to a few Gaussian dimensions, where squared distances
follow the true ones times a chi-square variable. A kd-tree over the projections
splits all vectors into cells and each cell into leaves. A query verifies true
distances leaf by leaf in projected order, until the chi-square test says that
what is left is unlikely to hold a nearer vector. It searches its own cell
first, which bounds the other cells worth a visit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratolake.session import shared_dir
from stratolake.sources.tables import read_table

DIMENSIONS = 8
LEAF_ROWS = 64
LEAVES_AT_ONCE = 8


def chi_square_bound(confidence: float, dimensions: int = DIMENSIONS) -> float:
    """The value that a chi-square variable of an even number of dimensions stays under with this confidence."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < confidence else (low, middle)
    return high


@dataclass(frozen=True)
class Cells:
    """A kd-tree of projected points: inner nodes in breadth-first order, and the box of each cell."""

    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def split(points: np.ndarray, depth: int) -> tuple[Cells, np.ndarray]:
        """Split at the median of the widest axis, ``depth`` times; also the cell of each point."""
        axis, cut = np.zeros((1 << depth) - 1, np.int64), np.zeros((1 << depth) - 1)
        low = np.full((1, points.shape[1]), -np.inf)
        high = -low
        node = np.zeros(len(points), np.int64)
        for level in range(depth):
            first, order = (1 << level) - 1, np.argsort(node, kind="stable")
            bounds = np.searchsorted(node[order], np.arange((1 << level) + 1))
            for i in range(1 << level):
                own = points[order[bounds[i]:bounds[i + 1]]]
                if len(own):
                    axis[first + i] = np.argmax(np.ptp(own, axis=0))
                    cut[first + i] = np.median(own[:, axis[first + i]])
            ax, at = axis[first:first + (1 << level)], cut[first:first + (1 << level)]
            low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
            left = np.arange(1 << level) * 2
            high[left, ax] = at
            low[left + 1, ax] = at
            node = node * 2 + (points[np.arange(len(points)), ax[node]] > at[node])
        return Cells(axis, cut, low, high), node

    def locate(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        while len(self.axis) and node[:1].size and node[0] < len(self.axis):
            node = node * 2 + 1 + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - len(self.axis)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared projected distance from a point to each cell's box."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return (gap * gap).sum(axis=1)


@dataclass(frozen=True)
class Projection:
    """Maps vectors so that the nearest by distance has the largest inner product.

    One more component brings stored vectors to the length of the longest, and
    queries are scaled to it. Then squared distances are 2 longest² − 2 longest · score / |query|.
    """

    longest: float
    matrix: np.ndarray

    @staticmethod
    def of(size: int, longest: float, seed: int = 0) -> Projection:
        return Projection(longest, np.random.default_rng(seed).standard_normal((size + 1, DIMENSIONS)))

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - (vectors * vectors).sum(axis=1), 0))
        return vectors @ self.matrix[:-1] + rest[:, None] * self.matrix[-1]

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        return vectors @ self.matrix[:-1] * (self.longest / lengths)[:, None]

    def distance(self, score: float, length: float) -> float:
        return max(0.0, 2 * self.longest ** 2 - 2 * self.longest * score / length)


class Cell:
    """The vectors of one cell in the leaves of a kd-tree of their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        depth = max(0, math.ceil(math.log2(max(1, len(ids)) / LEAF_ROWS)))
        self.leaves, leaf = Cells.split(projection.stored(vectors), depth)
        order = np.lexsort((ids, leaf))
        self.ids, self.vectors, self.projection = ids[order], vectors[order], projection
        self.bounds = np.searchsorted(leaf[order], np.arange((1 << depth) + 1))

    def nearest(self, query: np.ndarray, point: np.ndarray, k: int, bound: float, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The k largest scores found above ``least``, with their ids; equal scores go to smaller ids."""
        away = self.leaves.distances(point)
        order = np.argsort(away, kind="stable")
        length = math.sqrt(float(query @ query))
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for i in range(0, len(order), LEAVES_AT_ONCE):
            worst = max(least, scores[-1]) if len(scores) == k else least
            if away[order[i]] > bound * self.projection.distance(worst, length):
                break
            rows = np.concatenate([np.arange(self.bounds[x], self.bounds[x + 1]) for x in order[i:i + LEAVES_AT_ONCE]])
            ids = np.concatenate((ids, self.ids[rows]))
            scores = np.concatenate((scores, (self.vectors[rows] * query).sum(axis=1)))
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _search(stored: DataFrame, asked: DataFrame, projection: Projection, size: int, k: int, bound: float) -> DataFrame:
    """Search each query of ``asked`` (cell, vec_id, embedding, least) in its cell of ``stored``.

    A cell's vectors come first and are held, then its queries stream by.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, pending, cell = None, [], None
        for batch in batches:
            cells, asks = batch["cell"].to_numpy(), batch["ask"].to_numpy(zero_copy_only=False)
            ids, least = batch["vec_id"].to_numpy(), batch["least"].to_numpy()
            vectors = _matrix(batch["embedding"], size)
            edges = np.flatnonzero(np.concatenate(([True], (np.diff(cells) != 0) | (asks[1:] != asks[:-1]), [True])))
            for a, b in zip(edges[:-1], edges[1:]):
                if cells[a] != here:
                    here, pending, cell = cells[a], [], None
                if not asks[a]:
                    pending.append((ids[a:b], vectors[a:b]))
                    continue
                if not pending and cell is None:
                    continue
                if cell is None:
                    cell = Cell(*(np.concatenate(x) for x in zip(*pending)), projection)
                    pending = []
                points = projection.asked(vectors[a:b])
                for at in range(a, b):
                    found, scores = cell.nearest(vectors[at], points[at - a], k, bound, least[at])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), ids[at])), pa.array(found), pa.array(scores)],
                                                     ["query", "vec_id", "score"])

    rows = (stored.select("cell", F.lit(False).alias("ask"), "vec_id", "embedding", F.lit(-math.inf).alias("least"))
            .unionByName(asked.select("cell", F.lit(True).alias("ask"), "vec_id", "embedding", "least")))
    return rows.repartition("cell").sortWithinPartitions("cell", "ask").mapInArrow(search, "query long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of vectors that have a direction: finite, not all zero, and of the most common size."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    held = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    sizes = held.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return held.where(F.size("embedding") == (sizes["size"] if sizes else 0)).select("vec_id", "embedding")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, confidence: float = 0.95, cell_rows: int = 8192,
            sample_rows: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k vectors found with the largest inner product.

    Needs vec_id and embedding. A query never finds its own vec_id. The cells are
    cut by a sample of about ``sample_rows``; every vector is indexed. Each near
    vector is found with a probability of at least ``confidence``. Of equal
    vectors only the k + 1 with the smallest ids are indexed, since no others
    can be among the nearest, and equal queries are searched once.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    held = usable(vectors).checkpoint()
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    stored = held.withColumn("_copy", copy).where(F.col("_copy") <= k + 1).drop("_copy").checkpoint()
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows, longest, size = stored.agg(F.count("*"), F.max(F.sqrt(squares)), F.max(F.size("embedding"))).first()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    projection, bound = Projection.of(size, longest), chi_square_bound(confidence)
    luck = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1_000_000)) / 1e6
    sample = _matrix(stored.where(luck <= sample_rows / rows).select("embedding").toArrow()["embedding"].combine_chunks(), size)
    depth = max(0, math.ceil(math.log2(min(rows / cell_rows, max(1, len(sample) / 32)))))
    cells, _ = Cells.split(projection.stored(sample), depth)

    @F.arrow_udf("int")
    def cell_of(embedding: pa.Array) -> pa.Array:
        return pa.array(cells.locate(projection.stored(_matrix(embedding, size))).astype(np.int32))

    @F.arrow_udf("int")
    def home_of(embedding: pa.Array) -> pa.Array:
        return pa.array(cells.locate(projection.asked(_matrix(embedding, size))).astype(np.int32))

    @F.arrow_udf("array<int>")
    def worth_a_visit(embedding: pa.Array, least: pa.Array) -> pa.Array:
        queries = _matrix(embedding, size)
        reach = [bound * projection.distance(x, math.sqrt(float(q @ q))) for q, x in zip(queries, least.to_numpy())]
        return pa.array([np.flatnonzero(cells.distances(p) <= r) for p, r in zip(projection.asked(queries), reach)],
                        pa.list_(pa.int32()))

    index = stored.withColumn("cell", cell_of("embedding")).checkpoint()
    queries = held.where(is_query)
    asked = (queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
             .withColumn("home", home_of("embedding")).checkpoint())
    first = _search(index, asked.select(F.col("home").alias("cell"), "vec_id", "embedding", F.lit(-math.inf).alias("least")),
                    projection, size, k + 1, bound).checkpoint()
    worst = first.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).otherwise(-math.inf).alias("least"))
    bounded = (asked.join(worst, asked["vec_id"] == worst["query"], "left")
               .withColumn("least", F.coalesce("least", F.lit(-math.inf))))
    visits = (bounded.withColumn("cell", F.explode(worth_a_visit("embedding", "least"))).where("cell != home"))
    found = _best(first.unionByName(_search(index, visits, projection, size, k + 1, bound)), k + 1)
    lists = found.groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("away"), "vec_id"))).alias("near"))
    near = asked.select("vec_id", "embedding").join(lists, F.col("vec_id") == F.col("query")).select("embedding", "near")
    own = queries.select(F.col("vec_id").alias("query_id"), "embedding").join(near, "embedding")
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return (own.select("query_id", F.posexplode(others).alias("place", "n"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "n.vec_id", (-F.col("n.away")).alias("score")))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
