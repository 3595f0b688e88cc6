"""Repairs against a search over all edits, on made-up conversations."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from stratolake.llm.conversation_repair import Repair, repair_conversations, repair_report


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        stripped = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not stripped else "duplicate" if (role, text) in seen else None if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def brute(turns):
    """(cost, audit, repaired turns) of the best of all edits, inserting up to two turns at each place."""
    found, best = faults(turns), None
    for edits in product("DKR", repeat=len(turns)):
        if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(found, edits)):
            continue
        for inserts in product(range(3), repeat=len(turns) + 1):
            cost = 2 * sum(inserts) + sum({"D": 3, "R": 2, "K": 0}[e] + (f == "truncated" and e != "D") for e, f in zip(edits, found))
            if best is not None and cost > best[0]:
                continue
            audit = "".join("I" * n + e for n, e in zip(inserts, [*edits, ""]))
            if best is not None and (cost, audit) >= best[:2]:
                continue
            kept = [p for n, e, t in zip(inserts, [*edits, "D"], [*turns, None]) for p in [("?", "")] * n + ([] if e == "D" else [("?" if e == "R" else t[1], t[2])])]
            # Changed and inserted turns are whatever fits, which is unique.
            for system in (0, 1):
                roles = ["s"] * system + ["u", "a"] * len(kept)
                if len(kept) > system and (len(kept) - system) % 2 == 0 and all(r == "?" and w != "s" or r[:1] == w for (r, _), w in zip(kept, roles)) \
                        or not kept and not system:
                    names = {"u": "user", "a": "assistant"}
                    best = cost, audit, [(names[w] if r == "?" else r, t) for (r, t), w in zip(kept, roles)]
                    break
    return best


@pytest.fixture(scope="module")
def conversations():
    rng = np.random.default_rng(11)
    out = {}
    for conv in range(60):
        n = int(rng.integers(1, 6))
        out[conv] = [(int(t), str(rng.choice(["system", "user", "assistant", "", "usher", "tool"], p=[.15, .3, .3, .05, .1, .1])),
                      str(rng.choice(["Hi.", "Yes", "  ", "No! \n", "é?", f"{t}."], p=[.1, .2, .1, .1, .1, .4])))
                     for t in np.sort(rng.integers(0, 8, n))]
    return out


def test_equals_a_search_over_all_edits(spark, conversations):
    rows = [(c, t, r, x, 1, "z") for c, turns in conversations.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int, fault string").repartition(4)
    edits = repair_conversations(turns)
    got = {r.conv_id: r for r in repair_report(edits).collect()}
    assert len(got) == len(conversations)
    for conv, own in conversations.items():
        own = sorted(own)
        cost, audit, repaired = brute(own)
        numbers = [t for t, _, _ in own]
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        want = (conv, max(numbers) - min(numbers) + 1 - len(set(numbers)), *[faults(own).count(f) for f in ("blank", "duplicate", "truncated")],
                sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
                hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())
        assert tuple(got[conv]) == want, own


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (None, 1, "assistant", "Yes."), (2, 1, "system", "Be brief.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.audit for r in repair_report(repair_conversations(turns)).collect()}
    assert got == {1: "DKDI", None: "IK", 2: "D"} or got == {1: "DDKI", None: "IK", 2: "D"}
    assert repair_report(repair_conversations(turns.limit(0))).count() == 0


def test_a_long_conversation_is_held_in_part():
    """Turns without a role never tell which of two ways is cheaper, all others settle at once."""
    repair, held, audit = Repair(), 0, []
    for i in range(20_000):
        role = "user" if i % 2 == 0 else "assistant"
        audit += [e[2] for e in repair.read((i, role if i % 1000 else "tool", f"{i}.", None))]
        held = max(held, i + 1 - len(audit))
    audit += [e[2] for e in repair.finish()]
    assert held < 50 and re.fullmatch("R?(K{999}R)*K*", "".join(audit)) and len(audit) == 20_000
