"""Repair of damaged conversations with the fewest changes: an optional system turn, then user and assistant by turns.

Turns are read in order by a Viterbi search over the roles that a repaired conversation
may end in. Each role keeps its cheapest way so far, as a leaf of a tree of edits whose
nodes count their branches. As soon as all ways share a beginning, its edits are final and
are emitted, so a task holds only the part of a conversation that is still open.

Among equally cheap ways the one whose edits' initials come first in ASCII order wins.
Ways that have read the same turns never begin one another, as each ends in the edit of its last turn. So their order
stays what it is, whatever follows, and a rank stands for a comparison of all their open edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLANK = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

BLANK_TURN, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

REROLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1  # costs; keeping a turn is free

# A way can follow the continuation of any other for at most this much more: by inserting a turn or two, and by
# deleting a system turn that only the beginning allows. Ways further behind the cheapest one are given up.
HOPELESS = INSERT + DELETE

# What may follow: the role of the next turn in each state, and the states by the initial of the last role.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIAL = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
NAME = {USER: "user", ASSISTANT: "assistant"}
ALLOWED = {"su", "ua", "au"}


def _ways(initial: str, fault: str | None) -> list[list[tuple[int, int, str]]]:
    """For each state the (next state, cost, edits) worth considering at a turn whose role has this initial."""
    table = []
    unfinished = UNFINISHED if fault == TRUNCATED else 0
    for state in range(4):
        best: dict[int, tuple[int, str]] = {}
        at, inserted = state, ""
        for _ in range(4):
            cost = INSERT * len(inserted)
            found = [(at, cost + DELETE, inserted + "D")]
            if fault in (None, TRUNCATED):
                found.append((NEXT[at], cost + REROLE + unfinished, inserted + "R"))
                kept = [s for s, letter in INITIAL.items() if letter == initial and (s == NEXT[at] or (s, at) == (SYSTEM, START))]
                found += [(s, cost + unfinished, inserted + "K") for s in kept]
            for to, price, edits in found:
                best[to] = min(best.get(to, (price, edits)), (price, edits))
            at, inserted = NEXT[at], inserted + "I"
        table.append([(to, *way) for to, way in best.items()])
    return table


WAYS = {(initial, fault): _ways(initial, fault) for initial in ("s", "u", "a", "") for fault in (None, BLANK_TURN, DUPLICATE, TRUNCATED)}


class _Node:
    __slots__ = ("parent", "edits", "state", "turn", "branches")

    def __init__(self, parent, edits, state, turn):
        self.parent, self.edits, self.state, self.turn, self.branches = parent, edits, state, turn, 0


class Repair:
    """The open part of one conversation."""

    def __init__(self):
        self.root = _Node(None, "", START, None)
        # Per state: cost, rank in ASCII order, leaf.
        self.ways = {START: (0, 0, self.root)}

    def read(self, turn: tuple) -> Iterator[tuple]:
        """Take in a turn (turn, role, text, fault); yields the edits that became final."""
        _, role, _, fault = turn
        table = WAYS[role[:1] if role[:1] in ("s", "u", "a") else "", fault]
        best: dict[int, tuple] = {}
        for state, (cost, rank, leaf) in self.ways.items():
            for to, price, edits in table[state]:
                way = (cost + price, rank, edits, state)
                if to not in best or way < best[to]:
                    best[to] = way
        least = min(way[0] for way in best.values())
        best = {to: way for to, way in best.items() if way[0] <= least + HOPELESS}
        leaves = {}
        order = {way[1:3]: place for place, way in enumerate(sorted(best.values(), key=lambda way: way[1:3]))}
        for to, (cost, rank, edits, state) in best.items():
            parent = self.ways[state][2]
            parent.branches += 1
            leaves[to] = (cost, order[rank, edits], _Node(parent, edits, to, turn))
        for _, _, leaf in self.ways.values():
            self._prune(leaf)
        self.ways = leaves
        if self.root.branches == 1:
            yield from self._settle()

    def _prune(self, node: _Node) -> None:
        while node.branches == 0 and node is not self.root:
            node = node.parent
            node.branches -= 1

    def _settle(self) -> Iterator[tuple]:
        """Emit the common beginning of all ways."""
        path, node = [], next(iter(self.ways.values()))[2]
        while node is not self.root:
            path.append(node)
            node = node.parent
        while path and self.root.branches == 1:
            last, self.root = self.root, path.pop()
            yield from _emit(last.state, self.root)
            self.root.parent = None

    def finish(self) -> Iterator[tuple]:
        """The remaining edits, with the turns missing at the end."""
        ends = []
        for state, (cost, rank, leaf) in self.ways.items():
            missing = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}[state]
            ends.append((cost + INSERT * missing, rank, "I" * missing, state))
        _, _, missing, state = min(ends)
        path, node = [], self.ways[state][2]
        while node is not self.root:
            path.append(node)
            node = node.parent
        at = self.root.state
        for node in reversed(path):
            yield from _emit(at, node)
            at = node.state
        for _ in missing:
            at = NEXT[at]
            yield None, None, "I", NAME[at], "", None


def _emit(state: int, node: _Node) -> Iterator[tuple]:
    """(turn, role before, edit, role, text, fault) of each edit of a node."""
    turn, role, text, fault = node.turn
    for edit in node.edits[:-1]:
        state = NEXT[state]
        yield None, None, edit, NAME[state], "", None
    edit = node.edits[-1]
    yield turn, role, edit, NAME[NEXT[state]] if edit == "R" else role, text, fault


EDITS = ("conv_id long, place long, turn long, role_before string, edit string, role string, text string, fault string")
_NAMES = [part.split()[0] for part in EDITS.split(", ")]
ROWS = 4096


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, size = [], 0
    current, repair, place = None, None, 0

    def add(edits: Iterator[tuple]) -> int:
        nonlocal place
        added = 0
        for turn, before, edit, role, text, fault in edits:
            out.append((current[0], place, turn, before, edit, role, text, fault))
            place += 1
            added += len(text)
        return added

    def batch() -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), *[pa.string()] * 5]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], _NAMES)

    for rows in batches:
        for conv_id, *turn in zip(*[rows[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")]):
            if current != (conv_id,):
                if repair:
                    size += add(repair.finish())
                current, repair, place = (conv_id,), Repair(), 0
            size += add(repair.read(tuple(turn)))
            if len(out) >= ROWS or size > 1 << 22:
                yield batch()
                out, size = [], 0
    if repair:
        add(repair.finish())
    if out:
        yield batch()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that turn each conversation into ``(system)? (user assistant)*``, at the least cost.

    From the columns conv_id, turn, role and text; nulls in role and text are read as empty. One
    row for each edit, in order of ``place``: K keeps a turn, R gives it another role, D deletes it and I
    inserts an empty one. Blank turns and repeated ones (same role and text as an earlier turn) must
    go; a text without a sentence end costs 1 where it stays. ``fault`` names the first of these faults.
    Turns with equal numbers are read in order of role and text, those without a number first.

    Rows of a conversation lie together and in order in the result's partitions.
    """
    end = F.rtrim(F.col("text"), F.lit(BLANK))
    # Partitioned by conversation once; both orders within it are local sorts.
    rows = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").withColumn("hash", F.sha2("text", 256)))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "hash").orderBy(F.asc_nulls_first("turn")))
    fault = (F.when(F.length(end) == 0, BLANK_TURN).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.right(end, F.lit(1)).isin(*SENTENCE_ENDS), TRUNCATED))
    return (rows.withColumn("copy", copy).withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy")
            .select("conv_id", "turn", "role", "text", "fault").mapInArrow(_repair, EDITS))


COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


class _Summary:
    def __init__(self, conv_id):
        self.conv_id, self.first, self.last, self.numbers = conv_id, None, None, 0
        self.faults = {BLANK_TURN: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal, self.cost, self.audit, self.before = 0, 0, [], None
        self.digest, self.turns = hashlib.sha256(), 0

    def add(self, turn, role_before, edit, role, text, fault) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (UNFINISHED if fault == TRUNCATED and edit != "D" else 0)
        if edit != "I":
            if self.before is not None and self.before + role_before[:1] not in ALLOWED:
                self.illegal += 1
            self.before = role_before[:1]
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.numbers = turn, self.numbers + 1
        if edit != "D":
            self.digest.update(("\n" if self.turns else "").encode() + f"{role}:{text}".encode())
            self.turns += 1

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in SUMMARY.split(", ")]
    kinds = [*[pa.int64()] * 7, pa.string(), pa.string()]
    one, done = None, []
    for rows in batches:
        for conv_id, *edit in zip(*[rows[c].to_pylist() for c in ("conv_id", "turn", "role_before", "edit", "role", "text", "fault")]):
            if one is None or one.conv_id != conv_id:
                if one:
                    done.append(one.row())
                one = _Summary(conv_id)
            one.add(*edit)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
            done = []
    if one:
        yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(one.row(), kinds)], names)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation, from the edits as ``repair_conversations`` returns them.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles may not follow
    each other, ``audit`` joins the edits, and ``repaired_sha256`` is the digest of the
    repaired turns as lines ``role:text``.
    """
    return edits.mapInArrow(_summarise, SUMMARY)
