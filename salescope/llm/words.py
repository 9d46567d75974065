"""Words and word windows of whole batches of texts, hashed with NumPy.

A word is a maximal run of characters other than the space and the control
characters 9 to 13. Hashes are 64 bits wide and equal in every process, so
they can be compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SMALL_SLICE_BYTES = 1 << 19  # for steps that hold dozens of bytes for each byte of text

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_KEYS = np.random.Generator(np.random.PCG64(20240501)).integers(1, 2**64 - 1, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse. Only those for a slice of usual size are kept."""
    powers = _POWERS
    if len(powers[0]) < n:
        size = next(size for size in (SMALL_SLICE_BYTES + 1, SLICE_BYTES + 1, n) if size >= n)
        powers = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            powers.append(np.multiply.accumulate(steps, out=steps))
        if size <= SLICE_BYTES + 1:
            _POWERS[:] = powers
    return powers[0][:n], powers[1]


class Texts:
    """Some consecutive texts of a batch as one byte array.

    ``begin``/``end`` bound each text in ``data``; ``word_begin``/``word_end``
    bound each word and ``first_word`` gives each text's range of words.
    ``gaps`` tells for each byte whether it separates words.
    """

    def __init__(self, column: pa.Array, lower: bool = False, gaps: np.ndarray = _SPACE):
        column = column.cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.data = _LOWER[data] if lower else data
        self.begin, self.end = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = ~gaps[data]
        starts, stops = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
        inner = self.begin[(self.begin > 0) & (self.begin < len(data))]
        starts[inner] = solid[1:-1][inner]
        stops[inner - 1] = solid[1:-1][inner - 1]
        self.word_begin, self.word_end = np.flatnonzero(starts), np.flatnonzero(stops) + 1
        self.first_word = np.searchsorted(self.word_begin, np.append(self.begin, len(data)))

    def __len__(self) -> int:
        return len(self.begin)

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first_word)

    def word_hashes(self) -> np.ndarray:
        up, down = _powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[self.data] * up[:-1], out=sums[1:])
        size = (self.word_end - self.word_begin).astype(np.uint64)
        return mix((sums[self.word_end] - sums[self.word_begin]) * down[self.word_begin] + size)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``width`` words, and where each text's runs begin.

        A text with fewer words (but at least one) has one run, all its words.
        """
        words, n = self.word_hashes(), self.n_words
        counts = np.where(n >= width, n - width + 1, np.minimum(n, 1))
        first = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(first[-1]) + np.repeat(self.first_word[:-1] - first[:-1], counts)
        limit = np.repeat(self.first_word[1:], counts)
        hashes = np.zeros(len(at), np.uint64)
        for k in range(width):
            inside = at + k < limit
            part = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else hashes
            hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + np.where(inside, part, np.uint64(k + 1))
        return mix(hashes), first


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of up to ``size`` bytes of text (one row at least), nulls made empty."""
    at = batch.schema.get_field_index(column)
    text = batch.column(at).fill_null("")
    batch = batch.set_column(at, column, text)
    ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < batch.num_rows:
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(begin, end - begin)
        begin = end
