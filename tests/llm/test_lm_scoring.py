"""Scores of the backoff automaton against the model's formula, word by word, on made-up texts."""

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratolake.llm import lm_scoring
from stratolake.llm.lm_scoring import DISCOUNT, score_texts

END = None


def tokens(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), END]


class Brute:
    def __init__(self, texts, least_state, least_arc):
        self.c, self.pairs = Counter(), Counter()
        for text in texts:
            words = tokens(text)
            self.c.update(words)
            self.pairs.update(zip([END, *words], words))
        self.n, self.v = sum(self.c.values()), len(self.c)
        self.arcs = {p: n for p, n in self.pairs.items() if n >= least_arc and all(self.c[w] >= least_state for w in p)}

    def single(self, w):
        return (self.c[w] + 1) / (self.n + self.v + 1)

    def after(self, v, w):
        kept = sum(n - DISCOUNT for (a, _), n in self.arcs.items() if a == v)
        if not kept:
            return self.single(w)
        own = (self.arcs[v, w] - DISCOUNT) / self.c[v] if (v, w) in self.arcs else 0
        return own + (1 - kept / self.c[v]) * self.single(w)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    words = ["The", "cat", "sat", "on", "mat.", "É", "\x00", "dog", "ran", "far"]
    texts = [" ".join(rng.choice(words, n)) for n in (5, 40, 900, 1, 7, 60)]
    return [*enumerate(texts), (6, None), (7, ""), (8, " \n"), (0, texts[0]), (None, "cat unseen"), (10, "unseen cat\tsat"), (11, "the cat sat")]


def test_equals_the_formula(spark, rows, monkeypatch):
    monkeypatch.setattr(lm_scoring, "STRETCH", 16)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, key int, block string").repartition(3)
    learn = F.coalesce(F.col("doc_id") < 8, F.lit(False))
    brute = Brute([t for i, t in rows if i is not None and i < 8], 3, 2)
    assert brute.arcs
    for v in (END, "cat", "far"):
        assert math.isclose(sum(brute.after(v, w) for w in [*brute.c, "new"]), 1)
    want = []
    for i, text in rows:
        words = tokens(text)
        want.append((i or -1, i is None or i >= 8, len(words), sum(brute.c[w] > 0 for w in words), brute.n,
                     sum(math.log10(brute.single(w)) for w in words),
                     sum(math.log10(brute.after(v, w)) for v, w in zip([END, *words], words))))
    got = sorted((r[0] or -1, *r[1:]) for r in map(tuple, score_texts(docs, learn, 3, 2).collect()))
    assert len(got) == len(want)
    for a, b in zip(got, sorted(want)):
        assert a[:5] == b[:5] and np.allclose(a[5:], b[5:])


def test_blocks_ask_for_each_key_once(monkeypatch):
    asked = lm_scoring._Asked(3)
    got = []
    for keys in ([5, 1, 5], [1, 9], [9, 9]):
        asked.add(np.array(keys, np.uint64))
        got.append(asked.fresh()["key"].to_pylist())
    assert got == [[1, 5], [9], []]
    monkeypatch.setattr(lm_scoring, "REMEMBERED", 3)
    asked.add(np.array([2, 9], np.uint64))
    assert asked.fresh()["key"].to_pylist() == [2] and asked.seen.tolist() == [2, 9]


def test_nothing_to_learn_from(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(r.score == r.base_score == 0 and r.n_known == 0 for r in score_texts(docs, F.lit(False)).collect())
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_a_block_needs_little_more_room_than_its_part_of_the_model():
    size, pieces = 1 << 16, 16
    rng = np.random.default_rng(5)
    entries = [[lm_scoring._to_bytes(c) for c in (rng.integers(1, 1 << 62, size), rng.integers(1, 9, size), np.full(size, np.nan))]
               for _ in range(pieces)]
    model = {name: [e[i] for e in entries] for i, name in enumerate(("keys", "n", "kept"))}
    nothing = {"doc_id": pa.nulls(pieces, pa.int64()), "held_out": pa.nulls(pieces, pa.bool_()), "text": pa.nulls(pieces, pa.string())}
    rows = [pa.RecordBatch.from_pydict({"block": np.zeros(pieces, np.int32), "is_text": [False] * pieces, **model, **nothing}),
            pa.RecordBatch.from_pydict({"block": np.zeros(1, np.int32), "is_text": [True], **{c: pa.nulls(1, pa.binary()) for c in model},
                                        "doc_id": [1], "held_out": [True], "text": ["the cat "]})]
    lm_scoring.Words(lm_scoring.SEPARATORS)(np.frombuffer(b"warm up ", np.uint8))
    tracemalloc.start()
    scored = [batch.num_rows for batch in lm_scoring._score(100, 10)(iter(rows))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scored == [1] and peak < 60 * size * pieces  # an entry has 24 bytes
