"""Disjoint sets inside one task: turns any number of pairs into at most one link a row."""

from __future__ import annotations

import numpy as np


class Forest:
    """Disjoint sets of the numbers from 0 to ``size`` - 1."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, items: np.ndarray) -> np.ndarray:
        found = self.parent[items]
        while True:
            above = self.parent[found]
            if np.array_equal(above, found):
                self.parent[items] = found
                return found
            found = above

    def join_pairs(self, left: np.ndarray, right: np.ndarray) -> None:
        """Put both ends of every pair into one set.

        Each round hangs the larger root of every pair below a smaller one, so the
        pairs still apart shrink quickly.
        """
        while len(left):
            a, b = self.roots(left), self.roots(right)
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """(item, root) of every item that is in a set with others, roots included."""
        roots = self.roots(np.arange(len(self.parent)))
        shared = np.bincount(roots, minlength=len(roots))[roots] > 1
        return np.flatnonzero(shared), roots[shared]
