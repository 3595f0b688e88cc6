"""Chat formatting in budgeted windows for training.

A conversation becomes one or more texts of at most a budget of tokens. Prefix
sums of the turns' tokens decide where a window ends, always between turns.
Every window starts with the system turn and repeats a little history, and only
assistant texts that no earlier window held count for the loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratolake.llm.wordkeys import stored

ROLE, TEXT, END = "<|start|>", "<|text|>", "<|end|>\n"

# Control strings of chat templates begin with one of these; a mark after it takes away their meaning.
OPENING = re.compile(r"([<\[\\])")
MARKED = re.compile(r"([<\[\\])\\")
TURN = re.compile(re.escape(ROLE) + r"(.*?)" + re.escape(TEXT) + r"(.*?)" + re.escape(END), re.DOTALL)

# A token is a run of word characters or a single other character.
TOKEN = r"\w+|[^\w\s]"

# Tokens that mark a turn, whatever its text.
TURN_TOKENS = 4

# Longer conversations are cut after about so many turns, so that no task gathers one of any length.
SEGMENT_TURNS = 1024

WINDOW = ("conv_id long, segment long, window long, formatted string, first_new int, "
          "loss array<struct<start:int,end:int>>, tokens long")


def escape(text: str) -> str:
    return OPENING.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return MARKED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted window."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _window(repeated: list[dict], new: list[dict]) -> tuple[str, int, list[dict], int]:
    """A window's text, its number of repeated turns, the spans of its loss mask and its tokens."""
    parts, at, loss = [], 0, []
    for i, turn in enumerate([*repeated, *new]):
        head, text = f"{ROLE}{escape(turn['role'])}{TEXT}", escape(turn["text"])
        if i >= len(repeated) and turn["role"] == "assistant":
            loss.append({"start": at + len(head), "end": at + len(head) + len(text)})
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(parts), len(repeated), loss, sum(t["tokens"] for t in [*repeated, *new])


def most_repeated(history: int) -> int:
    """No more turns than this fit into ``history`` tokens."""
    return max(1, history // TURN_TOKENS)


def windows(turns: Iterator[dict], budget: int, history: int) -> Iterator[tuple]:
    """Cut turns (role, text, tokens, context) into windows; ``context`` turns are only repeated, never new.

    Holds one window at a time. A turn longer than the budget gets a window of its own.
    """
    system, past, new = [], [], []
    most = most_repeated(history)

    def repeated() -> list[dict]:
        room = budget - sum(t["tokens"] for t in system)
        kept: list[dict] = []
        for turn in reversed(past):
            room -= turn["tokens"]
            if room < budget - history:
                break
            kept.insert(0, turn)
        return [*system, *kept]

    before, filled = [], 0
    for turn in turns:
        if turn["context"]:
            if turn["role"] == "system" and not system and not past:
                system = [turn]
            elif turn not in system:
                past = [*past, turn][-most:]
            before = repeated()
            filled = sum(t["tokens"] for t in before)
            continue
        if new and filled + turn["tokens"] > budget:
            yield _window(before, new)
            past = [*past, *(t for t in new if t not in system)][-most:]
            before, new = repeated(), []
            filled = sum(t["tokens"] for t in before)
        while not new and before and filled + turn["tokens"] > budget:  # repeats give way to a long turn, the system turn last
            filled -= before.pop(len(system) if len(before) > len(system) else 0)["tokens"]
        if turn["role"] == "system" and not system and not past and not new:
            system = [turn]
        new.append(turn)
        filled += turn["tokens"]
    if new:
        yield _window(before, new)


def _segments(rows: DataFrame) -> DataFrame:
    """(conv_id, stretch, segment, last) of long conversations: which segment each stretch of turn numbers belongs to.

    Segments follow the number of turns, so gaps between turn numbers end none. Only
    counts of stretches are gathered for each conversation.
    """
    counts = rows.where("conv_id IS NOT NULL").groupBy("conv_id", "stretch").count()
    own = Window.partitionBy("conv_id")
    before = F.coalesce(F.sum("count").over(own.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (counts.withColumn("full", F.floor(before / SEGMENT_TURNS))
            .withColumn("segment", F.dense_rank().over(own.orderBy("full")) - 1)
            .withColumn("last", F.max("segment").over(own)).where("last > 0").select("conv_id", "stretch", "segment", "last"))


def format_windows(conversations: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """One row for each window of each conversation; needs conv_id, turn, role and text.

    ``formatted`` is the window's text, of which the first ``first_new`` turns
    repeat earlier ones, and ``loss`` has the spans of new assistant texts in
    code points. Windows follow one another by segment and window. Turns with
    equal or missing numbers are ordered by role and text, and none is dropped;
    null roles and texts are empty. A turn counts its tokens after escaping.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(0))
    text = F.coalesce("text", F.lit(""))
    marked = F.regexp_replace(text, r"([<\[\\])", r"$1\\")
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"), (F.regexp_count(marked, F.lit(TOKEN)) + TURN_TOKENS).cast("long").alias("tokens"),
        F.floor(turn / SEGMENT_TURNS).alias("stretch"))
    # Stored, so that Spark knows its size and moves no texts to join it while it is small.
    segments = stored(_segments(rows), "segments")
    rows = (rows.join(segments, ["conv_id", "stretch"], "left")
            .withColumns({"segment": F.coalesce("segment", F.lit(0)).cast("long"), "last": F.coalesce("last", F.lit(0))}))
    columns = ["conv_id", "turn", "role", "text", "tokens", "segment"]
    # What a later segment repeats: the last turns of the one before, and the system turn.
    newest = Window.partitionBy("conv_id", "segment").orderBy(F.desc("turn"), F.desc("role"), F.desc("text"))
    ends = (rows.where("segment < last").withColumn("back", F.row_number().over(newest))
            .where(F.col("back") <= most_repeated(history)).withColumn("segment", F.col("segment") + 1).select(columns))
    first = F.min(F.struct("turn", "role", "text", "tokens")).alias("first")
    system = (rows.where("last > 0 AND segment = 0").groupBy("conv_id").agg(first, F.max("last").alias("last"))
              .where("first.role = 'system'")
              .select("conv_id", "first.*", F.explode(F.sequence(F.lit(1), "last").cast("array<long>")).alias("segment")))
    context = ends.unionByName(system).withColumn("context", F.lit(True))
    rows = rows.select(*columns, F.lit(False).alias("context"))
    order = ["conv_id", "segment", F.desc("context"), "turn", "role", "text"]
    laid = rows.unionByName(context).repartition("conv_id", "segment").sortWithinPartitions(*order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in batch.to_pylist())
        for (conv, segment), own in groupby(turns, lambda t: (t["conv_id"], t["segment"])):
            for i, (formatted, first_new, loss, tokens) in enumerate(windows(own, budget, history)):
                yield pa.RecordBatch.from_pylist(
                    [{"conv_id": conv, "segment": segment, "window": i, "formatted": formatted, "first_new": first_new,
                      "loss": loss, "tokens": tokens}], schema=_ARROW)

    return laid.mapInArrow(cut, WINDOW)


_ARROW = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("window", pa.int64()), ("formatted", pa.string()),
                    ("first_new", pa.int32()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    ("tokens", pa.int64())])
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_windows", pa.int64())])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation as read back from its windows: its new turns and the text under the loss mask.

    Windows stream through a running hash, so a conversation of any length needs no memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv, own in groupby(rows, lambda r: r["conv_id"]):
            turns, loss, n, masked, length, count = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, 0
            for row in own:
                for role, text in read_turns(row["formatted"])[row["first_new"]:]:
                    turns.update(f"{role}\n{text}\n".encode())
                    n += 1
                for span in row["loss"]:
                    text = unescape(row["formatted"][span["start"]:span["end"]])
                    loss.update(text.encode())
                    masked += len(text)
                length += len(row["formatted"])
                count += 1
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conv, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": masked,
                "loss_sha256": loss.hexdigest(), "formatted_chars": length, "n_windows": count}], schema=_DIGESTS)

    laid = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "window")
    return laid.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long, n_windows long")
