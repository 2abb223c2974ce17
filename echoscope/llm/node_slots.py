"""Slots for the nodes of a tree, found by hash without gaps or mistakes."""

from __future__ import annotations

import numpy as np

from echoscope.llm.texts import scramble


def _cells(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    return (scramble(scramble(digests[:, 0] + np.uint64(level)) + digests[:, 1]) % np.uint64(size)).astype(np.int64)


class NodeSlots:
    """A minimal perfect hash: every distinct digest has its own slot, and slots have no gaps.

    ``digests`` has two 64-bit words in each row; rows may repeat. On each level, digests alone in their
    cell are placed, and the others go on to the next. Slots keep their digests, so that one never
    placed is told apart.
    """

    def __init__(self, digests: np.ndarray):
        left = digests[np.lexsort((digests[:, 1], digests[:, 0]))]
        left = left[np.concatenate(([True], (left[1:] != left[:-1]).any(axis=1)))[: len(left)]]
        self.levels: list[np.ndarray] = []
        placed, n = [np.zeros((0, 2), np.uint64)], 0
        while len(left):
            size = 2 * len(left) + 1
            cells = _cells(left, len(self.levels), size)
            alone = np.bincount(cells, minlength=size) == 1
            slots = np.where(alone, n + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            mine = alone[cells]
            placed.append(left[mine][np.argsort(cells[mine])])
            n += len(placed[-1])
            left = left[~mine]
        self.digests = np.concatenate(placed)

    def __len__(self) -> int:
        return len(self.digests)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 where it has none."""
        found = np.full(len(digests), -1, np.int64)
        waiting = np.arange(len(digests))
        for level, slots in enumerate(self.levels):
            found[waiting] = slots[_cells(digests[waiting], level, len(slots))]
            waiting = waiting[found[waiting] < 0]
        placed = np.flatnonzero(found >= 0)
        found[placed[(self.digests[found[placed]] != digests[placed]).any(axis=1)]] = -1
        return found
