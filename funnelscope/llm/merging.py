"""Merges of adjacent symbols, made in many short rows side by side.

Each step merges one pair in every row that still has one, so the rows that are left
are always of one width, and that shrinks by a column a step.
"""

from __future__ import annotations

import numpy as np

_NONE = np.int32(2**31 - 1)


def _without(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``table`` with one entry fewer in each row, that at ``at``."""
    return table[np.arange(table.shape[1]) != at[:, None]].reshape(len(table), table.shape[1] - 1)


class PairMerger:
    """Merges by a table of pairs: the lowest rank first, the leftmost of equals first.

    ``left``, ``right``, ``ranks`` and ``made`` say for each pair which symbols it joins, its
    rank and the symbol that it becomes. Symbols are numbers below ``size``; ``size`` itself
    fills rows up and joins with nothing.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray, made: np.ndarray, size: int):
        self.size = size
        keys = left.astype(np.int64) * (size + 1) + right
        order = np.argsort(keys)
        # The last entry stands for neighbours that form no pair.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order].astype(np.int32), _NONE)
        self._made = np.append(made[order].astype(np.int32), np.int32(size))

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * (self.size + 1) + right
        found = np.searchsorted(self._keys, keys)
        return np.where(self._keys[found] == keys, found, len(self._keys) - 1)

    def merge(self, rows: np.ndarray) -> list[bytes]:
        """For each row the symbols that are left when no neighbours form a pair, packed as 32-bit numbers."""
        result = np.full(rows.shape, self.size, np.int32)
        own, rows = np.arange(len(rows)), rows.astype(np.int32)
        ranks = self._ranks[self._find(rows[:, :-1], rows[:, 1:])]
        while len(own) and ranks.shape[1]:
            at = ranks.argmin(axis=1)
            live = ranks[np.arange(len(own)), at] < _NONE
            result[own[~live], : rows.shape[1]] = rows[~live]
            own, rows, ranks, at = own[live], rows[live], ranks[live], at[live]
            each = np.arange(len(own))
            rows[each, at] = self._made[self._find(rows[each, at], rows[each, at + 1])]
            rows, ranks = _without(rows, at + 1), _without(ranks, at)
            for pair, changed in ((at - 1, at > 0), (at, at < ranks.shape[1])):
                i, j = each[changed], pair[changed]
                ranks[i, j] = self._ranks[self._find(rows[i, j], rows[i, j + 1])]
        result[own, : rows.shape[1]] = rows
        used = result < self.size
        packed, ends = result[used].tobytes(), (4 * used.sum(axis=1).cumsum()).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]
