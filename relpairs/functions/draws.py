"""Keyed draws of many pairs at once.

:func:`relpairs.functions.keyed.keyed_uniform` hashes one text per row.  Ranking every item
for every key needs a hash per pair, so here one item is hashed together with all keys in
one go: MD5 (RFC 1321) on arrays of 32-bit words, as far as its first four bytes need it.
"""

from __future__ import annotations

import math

import numpy as np

from relpairs.functions.keyed import DEFAULT_SEED

START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
ADDED = [int(abs(math.sin(i + 1)) * 2**32) for i in range(64)]
TURNS = [*(7, 12, 17, 22) * 4, *(5, 9, 14, 20) * 4, *(4, 11, 16, 23) * 4, *(6, 10, 15, 21) * 4]
WORDS = [*range(16), *((5 * i + 1) % 16 for i in range(16)), *((3 * i + 5) % 16 for i in range(16)),
         *(7 * i % 16 for i in range(16))]
# The draw of an item that a key may not have, and of missing items.
NONE = np.uint64(2**64 - 1)


def _mixed(i: int, b: np.ndarray, c: np.ndarray, d: np.ndarray, out: np.ndarray) -> None:
    """The function of step ``i`` of the three words."""
    if i < 16:
        np.bitwise_xor(c, d, out)
        np.bitwise_and(out, b, out)
        np.bitwise_xor(out, d, out)
    elif i < 32:
        np.bitwise_xor(b, c, out)
        np.bitwise_and(out, d, out)
        np.bitwise_xor(out, c, out)
    elif i < 48:
        np.bitwise_xor(b, c, out)
        np.bitwise_xor(out, d, out)
    else:
        np.invert(d, out)
        np.bitwise_or(out, b, out)
        np.bitwise_xor(out, c, out)


def _steps(steps: range, message: list[np.ndarray], state: tuple[np.ndarray, ...], spare: np.ndarray) -> tuple[np.ndarray, ...]:
    """Run steps of one block on the four words, in place; returns them in their new order."""
    a, b, c, d = state
    for i in steps:
        _mixed(i, b, c, d, spare)
        np.add(spare, a, spare)
        word = message[WORDS[i]]
        if len(word) == 1:
            np.add(spare, np.uint32(int(word[0]) + ADDED[i] & 0xFFFFFFFF), spare)
        else:
            np.add(spare, word, spare)
            np.add(spare, np.uint32(ADDED[i]), spare)
        np.left_shift(spare, np.uint32(TURNS[i]), a)
        np.right_shift(spare, np.uint32(32 - TURNS[i]), spare)
        np.bitwise_or(a, spare, a)
        np.add(a, b, a)
        a, b, c, d = d, a, b, c
    return a, b, c, d


class Heads:
    """Texts that start the hashed messages, which all fill the same number of 64-byte blocks."""

    def __init__(self, heads: list[bytes]):
        self.lengths, self.kind = np.unique([len(head) for head in heads], return_inverse=True)
        width = -(-int(self.lengths[-1]) // 4) * 4
        grid = np.frombuffer(b"".join(head.ljust(width, b"\0") for head in heads), "<u4")
        self.words = np.ascontiguousarray(grid.reshape(len(heads), width // 4).T)
        self.state, self.spare = np.empty((4, len(heads)), np.uint32), np.empty(len(heads), np.uint32)
        # The first steps only see words that lie within all heads, whatever follows.
        self.done = min(16, int(self.lengths[0]) // 4)
        self.state[:] = np.array(START, np.uint32)[:, None]
        self.begun = np.stack(_steps(range(self.done), list(self.words), tuple(self.state), self.spare))

    def _message(self, tail: bytes) -> list[np.ndarray]:
        """The words of all messages; such that all have in common are arrays of one element."""
        blocks = (int(self.lengths[-1]) + len(tail) + 8) // 64 + 1
        rests = np.frombuffer(b"".join(
            (bytes(n) + tail + b"\x80").ljust(64 * blocks - 8, b"\0") + (8 * (n + len(tail))).to_bytes(8, "little")
            for n in self.lengths.tolist()), "<u4").reshape(len(self.lengths), -1)
        message = []
        for i, word in enumerate(rests.T):
            word = word[:1] if (word == word[0]).all() else word[self.kind]
            message.append(word + self.words[i] if i < len(self.words) else word)
        return message

    def hashes(self, tail: bytes) -> np.ndarray:
        """The first four bytes of the MD5 digest of each head with ``tail``, as a number."""
        message = self._message(tail)
        self.state[:] = self.begun
        before, done = [np.uint32(word) for word in START], self.done
        for block in range(0, len(message) - 16, 16):
            state = _steps(range(done, 64), message[block:block + 16], tuple(self.state), self.spare)
            before = [word + total for word, total in zip(state, before, strict=True)]
            self.state[:], done = before, 0
        # The last three steps do not change the word that the digest starts with.
        word = _steps(range(done, 61), message[-16:], tuple(self.state), self.spare)[1]
        return (word + before[0]).byteswap()


def smallest_draws(salt: str, keys: list[str], items: list[str], k: int, seed: int = DEFAULT_SEED,
                   barred: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each key the ``k`` items with the smallest ``u(salt, key, item)``, ties by place in ``items``.

    ``barred`` are places of keys and of items that must not meet, sorted by item.  Returns the
    places of keys and items and the draws, as whole numbers below 2^32.
    """
    heads = [f"{seed}:{salt}:{key}:".encode() for key in keys]
    sizes = np.array([len(head) for head in heads])
    tails = [item.encode() for item in items]
    best = np.full((k, len(keys)), NONE)
    groups: dict[bytes, tuple[np.ndarray, Heads]] = {}
    for place, tail in enumerate(tails):
        blocks = (sizes + len(tail) + 8) // 64
        draws = np.empty(len(keys), np.uint64)
        for count in np.unique(blocks):
            rows = np.flatnonzero(blocks == count)
            name = rows.tobytes() if len(rows) < len(keys) else b""
            if name not in groups:
                groups[name] = rows, Heads([heads[i] for i in rows.tolist()])
            draws[rows] = groups[name][1].hashes(tail)
        draws = draws << np.uint64(32) | np.uint64(place)
        if barred is not None:
            draws[barred[0][slice(*np.searchsorted(barred[1], [place, place + 1]))]] = NONE
        for kept in best:
            kept[:], draws = np.minimum(kept, draws), np.maximum(kept, draws)
    ranks, own = np.nonzero(best != NONE)
    found = best[ranks, own]
    return own, (found & np.uint64(0xFFFFFFFF)).astype(np.int64), (found >> np.uint64(32)).astype(np.int64)
