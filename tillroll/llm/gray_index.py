"""A hierarchical index over 64-bit fingerprints in Gray order, for NumPy arrays.

In the order of the Gray code neighbours share most bits. Runs of neighbours form
nodes that know the bits all their fingerprints share; runs of nodes form nodes
above them. The bits in which two nodes' shared patterns differ are differences
of every pair below them, so a pair of nodes with too many is dropped whole.
"""

from __future__ import annotations

import numpy as np

FAN = 8
_AT_ONCE = 1 << 15  # pairs of nodes expanded together, which bounds the memory of a search


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Position of each fingerprint in the sequence of Gray codes."""
    rank = fingerprints.copy()
    for shift in (32, 16, 8, 4, 2, 1):
        rank ^= rank >> np.uint64(shift)
    return rank


class Forest:
    """Which of n members are known to be connected."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, members: np.ndarray) -> np.ndarray:
        found = self.parent[members]
        while True:
            above = self.parent[found]
            if np.array_equal(above, found):
                return found
            found = above

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(self.parent, b, a)


def connect_near(groups: np.ndarray, fingerprints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what chains of near fingerprints in the same group connect.

    ``groups`` is sorted and ``fingerprints`` (uint64) runs beside it. Two of a
    group are near if at most ``most`` bits differ. Returns a star around one
    fingerprint per connected set instead of all near pairs.
    """
    order = np.lexsort((gray_rank(fingerprints), groups))
    groups, prints = groups[order], fingerprints[order]
    forest = Forest(len(prints))
    for step in range(1, FAN + 1):
        near = np.flatnonzero((groups[step:] == groups[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= most))
        forest.connect(near, near + step)

    # levels[0] are the fingerprints; each level has: bits set in any, bits set in all, first child, number of children
    levels = [(prints, prints, np.arange(len(prints)), np.ones(len(prints), np.int64))]
    owner = groups
    labels = forest.roots(np.arange(len(prints)))
    spans = [(labels, labels)]
    while len(owner) > 1 and (owner[1:] == owner[:-1]).any():
        starts_group = np.r_[True, owner[1:] != owner[:-1]]
        place = np.arange(len(owner)) - np.maximum.accumulate(np.where(starts_group, np.arange(len(owner)), 0))
        first = np.flatnonzero(place % FAN == 0)
        some, every, _, _ = levels[-1]
        levels.append(
            (np.bitwise_or.reduceat(some, first), np.bitwise_and.reduceat(every, first), first, np.diff(np.r_[first, len(owner)]))
        )
        low, high = spans[-1]
        spans.append((np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)))
        owner = owner[first]

    top = np.arange(len(owner))
    pending = [(len(levels) - 1, top, top)]
    grid = np.arange(FAN)
    while pending:
        level, a, b = pending.pop()
        if level == 0:
            forest.connect(a, b)
            continue
        if len(a) > _AT_ONCE:
            half = len(a) // 2
            pending += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        low, high = spans[level]
        whole = (low[a] == high[a]) & (low[b] == high[b])
        whole[whole] = forest.roots(low[a[whole]]) == forest.roots(low[b[whole]])
        a, b = a[~whole], b[~whole]  # pairs already connected throughout need no search
        _, _, first, children = levels[level]
        i, j = np.broadcast_arrays(grid[None, :, None], grid[None, None, :])
        keep = (i < children[a][:, None, None]) & (j < children[b][:, None, None])
        keep &= (a != b)[:, None, None] | ((i < j) if level == 1 else (i <= j))
        left = (first[a][:, None, None] + i)[keep] if len(a) else a
        right = (first[b][:, None, None] + j)[keep] if len(a) else b
        some, every, _, _ = levels[level - 1]
        shared = ~(some[left] ^ every[left]) & ~(some[right] ^ every[right])
        near = np.bitwise_count((every[left] ^ every[right]) & shared) <= most
        if near.any():
            pending.append((level - 1, left[near], right[near]))
    roots = forest.roots(np.arange(len(prints)))
    tied = roots != np.arange(len(prints))
    return prints[roots[tied]], prints[tied]
