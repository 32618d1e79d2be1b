"""A plan that adds up many overlapping term sets without repeating sums."""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable


def share_sums(term_sets: Iterable[Iterable[int]], terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Find sets of terms that several items have in common: (sums, parts of each item).

    Terms are numbered 0 to ``terms`` - 1. Sum ``k`` gets number ``terms + k`` and
    adds two earlier numbers, terms or sums. An item is the sum of its parts. The
    pair that most items hold is replaced first, again and again, so that sums
    build on one another like a directed graph, until no pair is in two items.
    """
    parts = [set(s) for s in term_sets]
    holders: dict[int, set[int]] = {}
    for item, own in enumerate(parts):
        for t in own:
            holders.setdefault(t, set()).add(item)
    pairs = Counter((a, b) for own in parts for a in own for b in own if a < b)
    queue = [(-n, pair) for pair, n in pairs.items() if n > 1]
    heapq.heapify(queue)
    sums: list[tuple[int, int]] = []
    while queue:
        n, (a, b) = heapq.heappop(queue)
        both = holders[a] & holders[b]
        if len(both) < 2:
            continue
        if len(both) < -n:  # earlier replacements took some items away
            heapq.heappush(queue, (-len(both), (a, b)))
            continue
        new = terms + len(sums)
        sums.append((a, b))
        holders[new] = both
        for t in (a, b):
            holders[t] = holders[t] - both
        beside = Counter(t for item in both for t in parts[item] if t not in (a, b))
        for item in both:
            parts[item] = parts[item] - {a, b} | {new}
        for t, k in beside.items():
            if k > 1:
                heapq.heappush(queue, (-k, (t, new)))
    return sums, [sorted(own) for own in parts]
