"""Multiway number partitioning by largest differencing (Karmarkar-Karp)."""

from __future__ import annotations

import heapq

import numpy as np


def partition(sizes: np.ndarray, ways: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal ``sizes`` into ``ways`` near-equal sums; return each item's part and the sums.

    Every item starts as a partial partition of its own. The two partial
    partitions with the largest imbalance merge, the fullest parts of one with
    the emptiest of the other, until one is left.
    """
    if not len(sizes):
        return np.zeros(0, np.int64), np.zeros(ways, np.int64)
    merges: list[tuple[int, int, np.ndarray]] = []
    heap = []
    for k, size in enumerate(sizes.tolist()):
        sums = np.zeros(ways, np.int64)
        sums[0] = size
        heap.append((-size if ways > 1 else 0, k, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heap[0]
        sums = left + right[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        merges.append((a, b, order))
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), len(sizes) + len(merges) - 1, sums))
    _, root, sums = heap[0]
    # From the last merge back: where each part of a partial partition ended up.
    where: dict[int, np.ndarray] = {root: np.arange(ways)}
    for k in range(len(merges) - 1, -1, -1):
        a, b, order = merges[k]
        now = np.empty(ways, np.int64)
        now[order] = where.pop(len(sizes) + k)
        where[a], where[b] = now, now[::-1]
    return np.array([where[k][0] for k in range(len(sizes))]), sums


def fill(sizes: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Cut and deal items into the fewest parts of at most ``capacity``.

    Returns (item, start within it, length, part, offset within it) per piece.
    Differencing makes the parts near-equal. What still exceeds a part's
    capacity is cut off and goes to parts with room; the number of parts is
    the total over the capacity, rounded up, so there always is room.
    """
    parts, sums = partition(sizes, max(1, -(-int(sizes.sum()) // capacity)))
    used = [0] * len(sums)
    pieces, over = [], []
    for item, (size, part) in enumerate(zip(sizes.tolist(), parts.tolist(), strict=True)):
        length = min(size, capacity - used[part])
        if length:
            pieces.append((item, 0, length, part, used[part]))
            used[part] += length
        if length < size:
            over.append((item, length, size - length))
    room = 0
    for item, start, left in over:
        while left:
            while used[room] == capacity:
                room += 1
            length = min(left, capacity - used[room])
            pieces.append((item, start, length, room, used[room]))
            used[room] += length
            start, left = start + length, left - length
    return pieces
