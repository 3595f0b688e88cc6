"""Collocations against a plain count of all phrases, on made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest

from stratolake.llm import collocations, wordkeys


def brute(rows, least, most):
    count, total = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, 6):
                    if i + k <= len(words):
                        count.setdefault(lang, Counter())[tuple(words[i:i + k])] += 1
    out = []
    for lang, f in count.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    vocabulary = ["The", "new", "york", "times", "of", "É", "x\x00y", "|", "café", "a", "b"]
    rows = []
    for i in range(60):
        words = list(rng.choice(vocabulary, 80))
        for at in rng.integers(0, 70, 6):
            words[at:at + 4] = ["in", "New", "York", "city"]
        marks = rng.choice([" ", "  ", ", ", "\t", "\n", ".", " "], len(words), p=[.6, .1, .05, .1, .05, .05, .05])
        rows.append(("".join(w + m for w, m in zip(words, marks)), [None, "en", "fr"][i % 3]))
    return [*rows, *rows[:5], (None, "en"), ("", None), ("...", "xx"), ("tick " * 300, "en"), ("w" * 3_000_000 + " end", "fr")]


@pytest.mark.parametrize("busy,several,most", [(1, 3, 1000), (1 << 30, 60, 7)])
def test_equals_a_plain_count(spark, rows, monkeypatch, busy, several, most):
    monkeypatch.setattr(collocations, "BUSY", busy)
    monkeypatch.setattr(collocations, "SEVERAL", several)
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, key int, phrase string").repartition(3)
    got = sorted(map(tuple, collocations.collocations(docs, 8, most).collect()))
    assert got == brute(rows, 8, most) and len(got) > 15


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_words_are_hashed_alike_in_every_place():
    words = wordkeys.Words(b" ")
    held = np.frombuffer(b"Amber " + b"z" * (wordkeys.BLOCK * 2) + b" amber aMBER b ", np.uint8)
    keys, begin, end = words(held)
    assert len(keys) == 5 and keys[0] == keys[2] == keys[3] and len(set(keys.tolist())) == 3
    assert wordkeys.spelled(held, begin[[0, 4]], end[[0, 4]]).to_pylist() == ["amber", "b"]
