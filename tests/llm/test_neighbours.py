"""Nearest vectors against brute force on small clustered and odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from stratolake.llm.neighbours import chi_square_bound, nearest

SCHEMA = "vec_id long, embedding array<float>"


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)] + 0.3 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[100:900] = vectors[100]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [None] * 16), (9060, [float("nan")] * 16), (9080, [1.0]), (9100, [float("inf")] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, SCHEMA)
    got = {}
    for r in nearest(rows, F.col("vec_id") % 20 == 0, k=10, cell_rows=400).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 3000, 20))
    wide, hits = vectors.astype(float), 0
    for q, found in got.items():
        scores = (wide * wide[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -scores))[:12] if i != q][:10]
        hits += len({i for i, _ in found} & set(best))
        assert len(found) == 10 and all(s == scores[i] for i, s in found)
        assert found == sorted(found, key=lambda f: (-f[1], f[0]))
    assert hits / (10 * len(got)) > 0.9


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 0.0]), (20, [0.0, 1.0])], SCHEMA)
    got = nearest(few, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").select("query_id", "vec_id").collect()
    assert [tuple(r) for r in got] == [(0, 2), (0, 1), (0, 20), (20, 1), (20, 0), (20, 2)]
    assert nearest(few.limit(0), F.lit(True)).count() == 0


def test_chi_square_bound():
    assert abs(chi_square_bound(0.95, 8) - 15.507) < 0.001
