"""How far two places of a long sequence stay equal, from a sort of few of its suffixes.

Only suffixes that start in a difference cover are sorted: places whose remainder modulo
``STEP`` is in ``COVER``.  Any two places reach such a pair after the same few items, less than
``STEP``; these are compared one by one.  From there on the answer is the least common prefix
between neighbours in sorted order, which a table over powers of two gives at once.
"""

from __future__ import annotations

import numpy as np

STEP = 7
# Every difference modulo 7 is one between two of these.
COVER = (0, 1, 3)
# For remainders (a, b): the least shift that takes both into the cover.
SHIFTS = np.array([[next(d for d in range(STEP) if (a + d) % STEP in COVER and (b + d) % STEP in COVER)
                    for b in range(STEP)] for a in range(STEP)])


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Ranks of the keys from 0; equal keys have equal ranks."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


class CommonPrefixes:
    """Common prefix lengths within one sequence of whole numbers from 0."""

    def __init__(self, items: np.ndarray):
        self.size = len(items)
        # Past the end lies one item of its own, less than all others.
        self.items = np.concatenate([items.astype(np.int64) + 1, np.zeros(2 * STEP, np.int64)])
        starts = np.concatenate([np.arange(r, self.size, STEP) for r in COVER])
        self.slot = np.full(self.size + 2 * STEP, -1)
        self.slot[starts] = np.arange(len(starts))
        self._sort(starts)

    def _sort(self, starts: np.ndarray) -> None:
        """Sort the sampled suffixes by doubling, and measure neighbours by the same ranks."""
        kinds = top = int(self.items.max()) + 1
        ranks = self.items[starts]
        for shift in range(1, STEP):
            if top * kinds >= 1 << 63:
                ranks, top = dense_ranks(ranks), len(starts)
            ranks, top = ranks * kinds + self.items[starts + shift], top * kinds
        ranks = dense_ranks(ranks)
        levels, length, end = [ranks], STEP, len(starts)
        while ranks.max() + 1 < end:
            there = starts + length
            later = np.where(there < len(self.slot), self.slot[np.minimum(there, len(self.slot) - 1)], -1)
            ranks = dense_ranks(ranks * (end + 1) + np.where(later >= 0, ranks[later] + 1, 0))
            levels.append(ranks)
            length *= 2
        self.place = ranks
        order = np.empty(end, np.int64)
        order[ranks] = np.arange(end)
        left, right = starts[order[:-1]], starts[order[1:]]
        shared = np.zeros(end - 1, np.int64)
        for k in range(len(levels) - 1, -1, -1):
            a, b = left + shared, right + shared
            inside = np.maximum(a, b) < len(self.slot)
            a, b = (self.slot[np.where(inside, x, 0)] for x in (a, b))
            same = inside & (a >= 0) & (b >= 0) & (levels[k][a] == levels[k][b])
            shared += np.where(same, STEP << k, 0)
        shared += self._compare(left + shared, right + shared, STEP)
        self.table = [shared]
        while (width := 1 << len(self.table)) <= len(shared):
            before = self.table[-1]
            self.table.append(np.minimum(before[:len(shared) - width + 1], before[width >> 1:][:len(shared) - width + 1]))

    def _compare(self, a: np.ndarray, b: np.ndarray, most) -> np.ndarray:
        """Equal items from each pair of places on, up to ``most`` (less than one step more)."""
        last = len(self.items) - 1
        found, going = np.zeros(len(a), np.int64), np.ones(len(a), bool)
        for d in range(STEP):
            x, y = np.minimum(a + d, last), np.minimum(b + d, last)
            going &= (d < most) & (self.items[x] == self.items[y]) & (np.maximum(a, b) + d < self.size)
            found += going
        return found

    def at(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places: how many items from there on are equal."""
        shift = SHIFTS[a % STEP, b % STEP]
        found = self._compare(a, b, shift)
        going = (found == shift) & (np.maximum(a, b) + shift < self.size)
        x, y = (self.place[self.slot[p[going] + shift[going]]] for p in (a, b))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        least = np.empty(len(low), np.int64)
        for k in np.unique(level):
            of = level == k
            least[of] = np.minimum(self.table[k][low[of]], self.table[k][high[of] - (1 << k)])
        found[going] += least
        return found
