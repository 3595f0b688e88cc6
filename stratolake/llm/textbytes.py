"""Whole Arrow text columns as flat byte arrays, for vectorised passes in Python workers.

A column of texts is one buffer of UTF-8 bytes and the place where each text
begins. The passes below walk that buffer in blocks of fixed size, so a worker's
memory does not depend on the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20

# Multiplier of the word hash; any odd number has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back, and the len(texts) + 1 places where they begin and end."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, data = texts.buffers()
    starts = np.frombuffer(places, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[starts[0]:starts[-1]], starts - starts[0]


def per_text(flags: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many flags are set from each ``begin`` to its ``end``."""
    total = np.zeros(len(flags) + 1, np.int32)
    np.cumsum(flags, out=total[1:])
    return total[end] - total[begin]


def _fold_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for c in range(256):
        if chr(c).isdecimal() and c < 128 or "a" <= chr(c) <= "z" or c >= 128:
            table[c] = c
        elif "A" <= chr(c) <= "Z":
            table[c] = c + 32
    return table


# Bytes of words: ASCII letters in lower case, digits and all of UTF-8's longer characters; 0 for others.
WORD_BYTE = _fold_table()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordHasher:
    """Hashes every word of a flat buffer by prefix sums of a Karp-Rabin polynomial."""

    def __init__(self, block: int = BLOCK):
        self.block = block
        self._grow(block)

    def _grow(self, n: int) -> None:
        self.up = self._powers(BASE, n)
        self.down = self._powers(pow(BASE, -1, 1 << 64), n)

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    def _blocks(self, held: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Blocks that end between words; one that begins with a longer word goes on to its end."""
        at = 0
        while at < len(held):
            end = at + self.block
            while end < len(held):
                gaps = np.flatnonzero(WORD_BYTE[held[end - self.block:end]] == 0)
                if len(gaps):
                    end += int(gaps[-1]) + 1 - self.block
                    break
                end += self.block
            piece = WORD_BYTE[held[at:end]]
            if len(piece) > len(self.up):
                self._grow(len(piece))
            yield at, piece
            at += len(piece)

    def __call__(self, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hash, place) of each word. Texts must end in a byte that is no part of a word."""
        hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for at, piece in self._blocks(held):
            inside = np.concatenate(([False], piece > 0, [False]))
            begin = np.flatnonzero(inside[1:-1] & ~inside[:-2])
            end = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
            total = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(piece * self.up[:len(piece)], out=total[1:])
            hashes.append(mix((total[end] - total[begin]) * self.down[begin]))
            places.append(begin + at)
        return np.concatenate(hashes), np.concatenate(places)
