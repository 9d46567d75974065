"""Token ids of many text pieces, each distinct piece encoded once."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa


def flatten(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of some lists in a row, and the length of each list."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(itertools.chain.from_iterable(lists), np.int32, int(sizes.sum())), sizes


def pick(ids: np.ndarray, first: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some pieces in a row, and how many each has; those of piece ``k`` begin at ``first[k]``."""
    sizes = first[codes + 1] - first[codes]
    ends = np.cumsum(sizes)
    return ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[codes] - (ends - sizes), sizes)], sizes


class ColumnIds:
    """Looks up columns of texts, each distinct text of a column once.

    ``encode`` gives, for the distinct texts, all ids in a row and the number
    of ids of each.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self._encode_distinct = encode

    def lookup_column(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        coded = pieces.dictionary_encode()
        ids, sizes = self._encode_distinct(coded.dictionary)
        return pick(ids, np.concatenate([[0], np.cumsum(sizes)]), coded.indices.to_numpy())


class PieceIds(ColumnIds):
    """Remembers the ids of pieces and looks up whole lists of pieces at once.

    ``encode`` gives, for a list of pieces, all ids in a row and the number of
    ids of each piece. After ``limit`` distinct
    pieces the memory is emptied, so it stays bounded however long a task runs.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 600_000):
        super().__init__(lambda distinct: self.lookup(distinct.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()))  # as UTF-8
        self._encode, self._limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self._codes = defaultdict(itertools.count().__next__)  # numbers pieces in the order in which they are first looked up
        self._ids, self._first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def lookup(self, pieces: Sequence) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each piece."""
        if len(self._codes) > self._limit:
            self._clear()
        known = len(self._codes)
        codes = np.fromiter(map(self._codes.__getitem__, pieces), np.int64, len(pieces))
        if len(self._codes) > known:
            new = list(itertools.islice(reversed(self._codes), len(self._codes) - known))
            ids, sizes = self._encode(new[::-1])
            self._ids = np.concatenate([self._ids, ids])
            self._first = np.concatenate([self._first, self._first[-1] + np.cumsum(sizes)])
        return pick(self._ids, self._first, codes)
