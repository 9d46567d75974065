"""Canonical Huffman codes of limited length, coded and decoded with NumPy."""

from __future__ import annotations

import numpy as np

MAX_BITS = 20
CHECKPOINT_IDS = 512


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Code length of each symbol that gives the shortest total within ``limit`` bits; 0 if never used.

    Package-merge: pairs of the cheapest items of one level become items of
    the next, and a symbol's length is the number of levels that choose it.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes of more than {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    packages, levels = np.zeros(0), []
    for _ in range(limit):
        items = np.concatenate([weights, packages])
        by_weight = np.argsort(items, kind="stable")
        levels.append(np.cumsum(by_weight < len(weights)))
        items = items[by_weight]
        packages = items[0 : len(items) // 2 * 2 : 2] + items[1::2]
    chosen = 2 * len(used) - 2
    for symbols in reversed(levels):
        own = int(symbols[chosen - 1]) if chosen else 0
        lengths[order[:own]] += 1
        chosen = 2 * (chosen - own)
    return lengths


class Code:
    """The canonical code given by code lengths: shorter codes first, then smaller symbols."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.order = np.lexsort((np.arange(len(lengths)), lengths))
        self.order = self.order[lengths[self.order] > 0]
        span = np.int64(1) << (MAX_BITS - self.lengths[self.order])
        begin = np.cumsum(span) - span
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self.order] = begin >> (MAX_BITS - self.lengths[self.order])
        self._leading = self.codes << (64 - np.maximum(self.lengths, 1)).astype(np.uint64)
        self._span = span

    def table(self) -> np.ndarray:
        """Symbol, times 32, plus length for every possible next ``MAX_BITS`` bits."""
        symbols = np.zeros(1 << MAX_BITS, np.uint32)
        symbols[: self._span.sum()] = np.repeat(self.order, self._span)
        return symbols << np.uint32(5) | self.lengths.astype(np.uint32)[symbols]

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bits as 32-bit words, and the bit offset of every 512th id."""
        ids = ids.astype(np.intp)
        size = self.lengths[ids]
        ends = np.cumsum(size)
        at = ends - size
        bits = self._leading[ids] >> (at & 31).view(np.uint64)
        word = at >> 5
        words = np.zeros((int(ends[-1]) >> 5) + 3 if len(ids) else 2, np.uint32)
        if len(ids):
            first = np.append(0, np.flatnonzero(word[1:] != word[:-1]) + 1)
            own, pairs = word[first], np.add.reduceat(bits, first)  # codes share no bits, so their sum joins them
            words[own] |= (pairs >> np.uint64(32)).astype(np.uint32)
            words[own + 1] |= pairs.astype(np.uint32)
        return words, at[::CHECKPOINT_IDS]


def decode(words: np.ndarray, checkpoints: np.ndarray, count: int, table: np.ndarray) -> np.ndarray:
    """The ids of a block; all stretches between checkpoints are read side by side."""
    out = np.zeros((CHECKPOINT_IDS, len(checkpoints)), np.uint32)
    at = checkpoints.astype(np.int64)
    pairs = words.astype(np.uint64)
    pairs[:-1] = pairs[:-1] << np.uint64(32) | pairs[1:]
    rest = count - CHECKPOINT_IDS * (len(checkpoints) - 1)
    for k in range(min(count, CHECKPOINT_IDS)):
        if k == rest:
            at = at[:-1]
        window = pairs[at >> 5] << (at & 31).view(np.uint64)
        following = (window >> np.uint64(64 - MAX_BITS)).view(np.int64)
        found = table[following]
        out[k, : len(at)] = found
        at = at + (found & np.uint32(31))
    return (out >> np.uint32(5)).T.ravel()[:count]
