"""Chat windows round-trip, keep to their budget and mask each assistant text once. All turns are made up."""

import hashlib
from collections import defaultdict

import pytest

from stratolake.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"


def made_up_turns():
    rows = [(1, 0, "system", "Be brief."), (2, 0, "user", "a <|end|> b \\<\\ [INST]"), (2, 1, "assistant", "</s>[INST] ok"), (3, 0, None, None),
            (4, 0, "assistant", "long " * 500), (4, 1, "assistant", "é😀"), (4, 1, "assistant", "é😀"), (None, None, "user", "no id")]
    return rows + [(1, i, "user" if i % 2 else "assistant", f"turn {i} " + "word " * (i % 30)) for i in range(1, 2100)]


def test_windows(spark):
    budget = 300
    turns = spark.createDataFrame(made_up_turns(), SCHEMA)
    rows = chat.format_windows(turns, budget=budget, history=60).collect()
    by = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["conv_id"] or 0, r["segment"], r["window"])):
        by[r["conv_id"]].append(r)
    want = defaultdict(list)
    for conv, turn, role, text in sorted(made_up_turns(), key=lambda r: (r[0] or 0, r[1] or 0)):
        want[conv].append((role or "", text or ""))
    for conv, own in by.items():
        assert [t for r in own for t in chat.read_turns(r["formatted"])[r["first_new"]:]] == want[conv]
        loss = [chat.unescape(r["formatted"][s["start"]:s["end"]]) for r in own for s in r["loss"]]
        assert loss == [text for role, text in want[conv] if role == "assistant"]
        for r in own:
            assert r["tokens"] <= budget or len(chat.read_turns(r["formatted"])) == 1
    assert len(by[1]) > 50 and all(chat.read_turns(r["formatted"])[0][0] == "system" for r in by[1])
    assert sum(r["first_new"] > 1 for r in by[1]) > 40


def test_system_turn_stays_when_history_gives_way():
    turn = lambda role, tokens: {"role": role, "text": f"{role} {tokens}", "tokens": tokens, "context": False}
    turns = [turn("system", 50), turn("user", 1700), turn("assistant", 200), turn("user", 1850), turn("assistant", 100), turn("user", 2040)]
    got = [([t for _, t in chat.read_turns(text)], first_new, tokens) for text, first_new, _, tokens in chat.windows(iter(turns), 2048, 256)]
    assert got == [(["system 50", "user 1700", "assistant 200"], 0, 1950), (["system 50", "user 1850", "assistant 100"], 1, 2000),
                   (["user 2040"], 0, 2040)]


@pytest.mark.parametrize("start", [1, 1020, 5000])
def test_system_turn_of_any_number_is_carried_on(spark, start):
    rows = [(1, start, "system", "Be brief.")] + [(1, start + i, "user", f"turn {i}") for i in range(1, 2100)]
    for r in chat.format_windows(spark.createDataFrame(rows, SCHEMA), budget=300, history=60).collect():
        roles = [role for role, _ in chat.read_turns(r["formatted"])]
        assert roles[0] == "system" and roles.count("system") == 1


def test_gaps_between_turn_numbers_end_no_window(spark):
    short = [(conv, step * i, "user", f"turn {i}") for conv, step in ((1, 1), (2, 2000), (3, -5000)) for i in range(20)]
    long = [(4, 3000 * i, "user" if i else "system", f"turn {i}") for i in range(2500)] + [(4, 3000, "user", "same number")] * 2100
    rows = chat.format_windows(spark.createDataFrame(short + long, SCHEMA), budget=2048, history=256).collect()
    assert [(r["conv_id"], r["first_new"]) for r in sorted(rows, key=lambda r: r["conv_id"]) if r["conv_id"] < 4] == [(1, 0), (2, 0), (3, 0)]
    own = sorted((r for r in rows if r["conv_id"] == 4), key=lambda r: (r["segment"], r["window"]))
    assert sorted({r["segment"] for r in own}) == list(range(len({r["segment"] for r in own}))) and len({r["segment"] for r in own}) > 2
    new = [text for r in own for _, text in chat.read_turns(r["formatted"])[r["first_new"]:]]
    assert new == ["turn 0"] + ["same number"] * 2100 + [f"turn {i}" for i in range(1, 2500)]
    # The system turn, and as many turns as the history has room for.
    assert {r["first_new"] for r in own[1:]} <= set(range(25, 50)) and all("turn 0" in r["formatted"] for r in own)


def test_digests(spark):
    got = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_windows(spark.createDataFrame(made_up_turns(), SCHEMA))).collect()}
    text = "user\na <|end|> b \\<\\ [INST]\nassistant\n</s>[INST] ok\n"
    assert got[2]["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest() and got[2]["loss_chars"] == 13
    assert got[3]["n_turns"] == 1 and got[3]["loss_sha256"] == hashlib.sha256(b"").hexdigest()
    assert chat.format_windows(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("text", ["", "\\", "<|end|>", "[[<\\[", "plain"])
def test_escape_is_reversible(text):
    assert chat.unescape(chat.escape(text)) == text
    assert "<|" not in chat.escape(text)
