"""Log-probabilities of texts under a smoothed n-gram model, read as a weighted backoff automaton.

Each word that is frequent enough is a state: the word just read. A state has an arc for
every word that followed it more than once, and a failure arc to the root, which has
arcs for all words. Reading a text from left to right follows one arc for each word,
after a failure arc where the state lacks it, and adds up their weights.

The model grows with the corpus, so no task holds all of it. Texts are dealt to blocks,
and each block gets the states and arcs that its own texts can use. Within a block many
stretches of text are read at once, each beginning in the state that the word before it leads to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm.language import held_out
from stratolake.llm.textbytes import flat
from stratolake.llm.wordkeys import KeyFilter, Words, chunks, joined, key_filter, stored
from stratolake.sources.tables import read_table

SEPARATORS = b" \t\n\x0b\x0c\r"
END = np.uint64(0x5851F42D4C957F2D)  # the key of the end of a text, where the next one begins
DISCOUNT = 0.75
STRETCH = 256  # words read one after another; stretches are read side by side
BLOCK_BYTES = 32 << 20  # a task holds the part of the model that this much text can reach, several times the text
PENDING = 1 << 22  # tokens counted at once
REMEMBERED = 1 << 23  # keys that a block knows it asked for


def _tokens(held: np.ndarray, starts: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(keys of all tokens, place of each text's end token)."""
    keys, begin, _ = words(held)
    text = np.searchsorted(starts[1:], begin, "right")
    ends = np.cumsum(np.bincount(text, minlength=len(starts) - 1) + 1) - 1
    tokens = np.full(len(keys) + len(ends), END, np.uint64)
    tokens[np.arange(len(keys)) + text] = keys
    return tokens, ends


def _before(tokens: np.ndarray) -> np.ndarray:
    return np.concatenate(([END], tokens[:-1]))


def _batch(schema: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], schema)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Tokens of many texts at a time, so that each distinct one is sent on seldom."""
    words, held, size = Words(SEPARATORS), [], 0
    for batch in batches:
        for chunk in chunks(batch):
            held.append(_tokens(*flat(chunk["text"]), words)[0])
            size += len(held[-1])
            if size >= PENDING:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in _gathered(batches):
        keys, n = np.unique(tokens, return_counts=True)
        yield _batch(["key", "n"], keys, n.astype(np.int64))


def _count_arcs(states: KeyFilter):
    """Counts pairs of neighbouring tokens that are both frequent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _gathered(batches):
            left = _before(tokens)
            frequent = states.holds(tokens)
            both = frequent & np.concatenate((states.holds(left[:1]), frequent[:-1]))
            keys, at, n = np.unique(joined(left[both], tokens[both]), return_index=True, return_counts=True)
            left = left[both][at]
            order = np.argsort(left)  # runs of one state take less room in a shuffle
            yield _batch(["state", "key", "n"], left[order], keys[order], n[order].astype(np.int64))
    return count


class Model:
    """Counts of a corpus: ``tokens`` (key, n, kept) and ``arcs`` (key, n), and how many tokens there are, in all and distinct.

    ``kept`` is the weight that a state gives to its own arcs, counted in tokens.
    """

    def __init__(self, texts: DataFrame, least_state: int, least_arc: int):
        counts = stored(texts.mapInArrow(_count_tokens, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "tokens")
        size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        self.total, self.distinct = size
        frequent = counts.where(F.col("n") >= least_state).select("key", "n")
        self.states = key_filter(frequent)
        pairs = (texts.mapInArrow(_count_arcs(self.states), "state long, key long, n long").groupBy("key")
                 .agg(F.sum("n").alias("n"), F.min("state").alias("state")).where(F.col("n") >= least_arc))
        # The bitmap lets a few infrequent words pass; they are no states.
        arcs = stored(pairs.join(frequent.select(F.col("key").alias("state")), "state", "left_semi"), "arcs")
        self.arcs = arcs.select("key", "n")
        self.has_arc = key_filter(arcs)
        kept = arcs.groupBy(F.col("state").alias("key")).agg(F.sum(F.col("n") - DISCOUNT).alias("kept"))
        self.tokens = counts.join(kept, "key", "left")


class _Asked:
    """The keys that a block has asked for. It forgets them when they are too many, and may then ask again."""

    def __init__(self, block: int):
        self.block, self.seen, self.held, self.size = block, np.zeros(0, np.uint64), [], 0

    def add(self, keys: np.ndarray) -> None:
        self.held.append(keys)
        self.size += len(keys)

    def fresh(self) -> pa.RecordBatch:
        keys = np.unique(np.concatenate(self.held))
        at = np.minimum(np.searchsorted(self.seen, keys), max(0, len(self.seen) - 1))
        new = keys[self.seen[at] != keys] if len(self.seen) else keys
        self.seen = np.sort(np.concatenate((self.seen, new))) if len(self.seen) + len(new) <= REMEMBERED else keys
        self.held, self.size = [], 0
        return _batch(["block", "key"], np.full(len(new), self.block, np.int32), new)


def _needs(states: KeyFilter, has_arc: KeyFilter):
    """The keys that each block's texts may look up. Rows of one block should come together."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, asked = Words(SEPARATORS), None
        for batch in batches:
            blocks = batch["block"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
            for begin, end in zip(edges, edges[1:]):
                if begin == end:
                    continue
                if asked is None or asked.block != blocks[begin]:
                    if asked is not None and asked.size:
                        yield asked.fresh()
                    asked = _Asked(blocks[begin])
                for chunk in chunks(batch.slice(begin, end - begin)):
                    tokens = _tokens(*flat(chunk["text"]), words)[0]
                    arcs = joined(_before(tokens), tokens)
                    asked.add(tokens)
                    asked.add(arcs[states.holds(tokens) & has_arc.holds(arcs)])
                    if asked.size >= PENDING:
                        yield asked.fresh()
        if asked is not None and asked.size:
            yield asked.fresh()
    return find


def _to_bytes(values: np.ndarray) -> bytes:
    """64-bit values with their bytes of equal weight together, which compresses counts well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_bytes(held: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(held, np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


PACKED = "block int, keys binary, n binary, kept binary"
COLUMNS = {"keys": np.uint64, "n": np.int64, "kept": float}


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many entries of a block in one row: they take half the room of single ones in a shuffle."""
    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        block, key, n, kept = (np.concatenate([b[c].to_numpy(zero_copy_only=False) for b in held]) for c in ("block", "key", "n", "kept"))
        order = np.argsort(block, kind="stable")
        edges = np.flatnonzero(np.diff(block[order], prepend=-1, append=-1))
        runs = [order[begin:end] for begin, end in zip(edges, edges[1:])]
        columns = [pa.array([block[r[0]] for r in runs], pa.int32())]
        columns += [pa.array([_to_bytes(c[r]) for r in runs], pa.binary()) for c in (key, n, kept.astype(float))]
        return pa.RecordBatch.from_arrays(columns, ["block", "keys", "n", "kept"])

    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
        if size >= PENDING // 4:
            yield packed(held)
            held, size = [], 0
    if held:
        yield packed(held)


def _taken(pieces: list[np.ndarray]) -> np.ndarray:
    """The pieces as one array. They take as much room as it does, so they are let go."""
    whole = np.concatenate(pieces)
    pieces.clear()
    return whole


class Automaton:
    """The part of the model that one block of texts can reach, made from pieces of its columns keys, n and kept."""

    def __init__(self, entries: tuple[list, list, list], total: int, distinct: int):
        keys = _taken(entries[0])
        order = np.argsort(keys)
        self.keys = np.append(keys[order], ~np.uint64(0))  # one behind all others, so that a search ends there
        del keys
        self.n, self.kept = (_taken(pieces)[order] for pieces in entries[1:])
        # Keys are evenly spread, so few share their leading bits: a search begins at the first of those.
        bits = max(1, len(self.keys).bit_length() - 1)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.keys, np.arange(1 << bits, dtype=np.uint64) << self.shift)
        self.size = total + distinct + 1

    def single(self, places: np.ndarray) -> np.ndarray:
        """The root's probability of the token at each place, -1 for tokens that the model lacks."""
        n = np.zeros(len(places))
        n[places >= 0] = self.n[places[places >= 0]]
        return (n + 1) / self.size

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for those the model lacks."""
        at = self.first[keys >> self.shift]
        behind = np.flatnonzero(self.keys[at] < keys)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < keys[behind]]
        return np.where(self.keys[at] == keys, at, -1)

    def read(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place of each token, log10 probability of each token after those before it)."""
        words = self.find(tokens)
        root = self.single(words)
        rows = -(-len(tokens) // STRETCH)
        out = np.zeros(rows * STRETCH)
        first = np.arange(rows) * STRETCH
        state = self.find(_before(tokens)[first])
        for step in range(STRETCH):
            at = first + step
            at = at[at < len(tokens)]
            state = state[:len(at)]
            # Words that are no states leave everything to the root.
            inside = np.flatnonzero(state >= 0)
            inside = inside[~np.isnan(self.kept[state[inside]])]
            held = state[inside]
            arc = self.find(joined(self.keys[held], tokens[at[inside]]))
            own = np.zeros(len(arc))
            own[arc >= 0] = (self.n[arc[arc >= 0]] - DISCOUNT) / self.n[held[arc >= 0]]
            weight = root[at]
            weight[inside] = own + (1 - self.kept[held] / self.n[held]) * weight[inside]
            out[at] = np.log10(weight)
            state = words[at]
        return words, out[:len(tokens)]


def _score(total: int, distinct: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(SEPARATORS)
        block = entries = automaton = None
        for batch in batches:
            kind = batch["block"].to_numpy() * 2 + batch["is_text"].to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(kind)) + 1), len(kind)]
            for begin, end in zip(edges, edges[1:]):
                if begin == end:
                    continue
                if kind[begin] // 2 != block:
                    block, automaton = kind[begin] // 2, None
                    entries = tuple([np.zeros(0, of)] for of in COLUMNS.values())
                rows = batch.slice(begin, end - begin)
                if kind[begin] % 2 == 0:
                    for pieces, (name, of) in zip(entries, COLUMNS.items()):
                        pieces += [_from_bytes(held.as_py(), of) for held in rows[name]]
                    continue
                if automaton is None:
                    automaton = Automaton(entries, total, distinct)
                for chunk in chunks(rows):
                    yield _scored(chunk, automaton, words, total)
    return score


def _scored(chunk: pa.RecordBatch, automaton: Automaton, words: Words, total: int) -> pa.RecordBatch:
    tokens, ends = _tokens(*flat(chunk["text"]), words)
    places, log = automaton.read(tokens)
    known = places >= 0
    base = np.log10(automaton.single(places))
    begins = np.concatenate(([0], ends[:-1] + 1))
    sums = [np.add.reduceat(values, begins) for values in (known.astype(np.int64), base, log)]
    return pa.RecordBatch.from_arrays(
        [chunk["doc_id"], chunk["held_out"], pa.array(ends - begins + 1), pa.array(sums[0]), pa.array(np.full(len(ends), total)),
         pa.array(sums[1]), pa.array(sums[2])], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(docs: DataFrame, learn: Column, least_state: int = 100, least_arc: int = 2) -> DataFrame:
    """Learn from the documents where ``learn`` holds and score all, from the columns doc_id and text.

    Tokens are words in lower case (A-Z), and one end for each text; null and empty texts
    consist of their end. ``base_score`` is the log10 probability by single tokens alone,
    ``score`` that of the automaton. Words seen ``least_state`` times are states; pairs of such words seen
    ``least_arc`` times are arcs. Each row is scored, repeated ones alike; from an empty table
    nothing is learned and nothing scored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), (~learn).alias("held_out"), F.concat(F.coalesce("text", F.lit("")), F.lit(" ")).alias("text"))
    model = Model(texts.where("NOT held_out").select("text"), least_state, least_arc)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // BLOCK_BYTES))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))

    # Where a block's texts lie together, each key they share is asked for once.
    together = texts.select("block", "text").repartitionById(int(blocks), F.col("block"))
    needs = (together.mapInArrow(_needs(model.states, model.has_arc), "block int, key long")
             .repartition("key").dropDuplicates(["key", "block"]))
    held = model.tokens.unionByName(model.arcs.withColumn("kept", F.lit(None).cast("double")))
    entries = stored(needs.join(held, "key").select("block", "key", "n", "kept").mapInArrow(_pack, PACKED), "entries")
    # One column for either kind of row keeps both narrow in the shuffle.
    entries = entries.select("block", F.struct("keys", "n", "kept").alias("entry"))
    rows = entries.unionByName(texts.select("block", F.struct("doc_id", "held_out", "text").alias("doc")), allowMissingColumns=True)
    return (rows.repartitionById(int(blocks), F.col("block")).sortWithinPartitions("block", F.col("doc").isNotNull())
            .select("block", F.col("doc").isNotNull().alias("is_text"), "entry.*", "doc.*")
            .mapInArrow(_score(model.total, model.distinct), "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                                             "train_tokens long, base_score double, score double"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log-probability of every document, learned from six sevenths of them."""
    return score_texts(read_table(spark, root, "documents"), ~held_out(7, 2))
