"""Re-Pair grammars over token ids: frequent neighbours become rules.

Each round counts all neighbouring pairs, gives the frequent ones a rule each
and replaces their occurrences from left to right. A rule's two sides may be
rules of earlier rounds. Rounds go on until no pair is frequent, so a long passage
that repeats often enough shrinks to few symbols.
"""

from __future__ import annotations

import numpy as np

SLOT_BITS = 18


def compress(ids: np.ndarray, first_rule: int, rules_per_round: int = 3000, min_count: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Return (symbols, rules); rule ``k`` stands for the pair ``rules[k]`` and is written ``first_rule + k``."""
    symbols, rules = ids.astype(np.int64), []
    size = first_rule
    while len(symbols) > 1:
        pairs = symbols[:-1] << 24 | symbols[1:]
        # Only pairs whose slot is met often enough can be frequent; later rounds have few of them.
        slots = _slot(pairs)
        maybe = np.flatnonzero((np.bincount(slots, minlength=1 << SLOT_BITS) >= min_count)[slots])
        if not len(maybe):
            break
        some = pairs[maybe]
        ordered = np.sort(some)
        at = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        counts = np.diff(np.r_[at, len(ordered)])
        often = np.flatnonzero(counts >= min_count)
        often = often[np.argsort(-counts[often], kind="stable")[:rules_per_round]]
        if not len(often):
            break
        chosen = np.sort(ordered[at[often]])
        seen = np.zeros(1 << SLOT_BITS, bool)
        seen[_slot(chosen)] = True
        likely = seen[slots[maybe]]
        maybe, some = maybe[likely], some[likely]
        rank = np.minimum(np.searchsorted(chosen, some), len(chosen) - 1)
        hit = chosen[rank] == some
        places, rank = maybe[hit], rank[hit]
        # Overlapping pairs form runs of consecutive places; every other one of a run is replaced.
        begins = np.r_[True, np.diff(places) != 1]
        run_start = np.maximum.accumulate(np.where(begins, np.arange(len(places)), 0))
        taken = (np.arange(len(places)) - run_start) % 2 == 0
        places, rank = places[taken], rank[taken]
        symbols[places] = size + rank
        keep = np.ones(len(symbols), bool)
        keep[places + 1] = False
        symbols = symbols[keep]
        rules.append(np.stack([chosen >> 24, chosen & 0xFFFFFF], axis=1))
        size += len(chosen)
    return symbols.astype(np.uint32), np.concatenate(rules or [np.zeros((0, 2), np.int64)]).astype(np.uint32)


def _slot(pairs: np.ndarray) -> np.ndarray:
    return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.ones(len(rules), np.int64)
    for k, (a, b) in enumerate(rules.tolist()):
        lengths[k] = (lengths[a - first_rule] if a >= first_rule else 1) + (lengths[b - first_rule] if b >= first_rule else 1)
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of the compressed sequence; only symbols that touch the range are expanded."""
    symbols = symbols.astype(np.int64)
    sizes = np.ones(len(symbols), np.int64)
    ruled = symbols >= first_rule
    sizes[ruled] = lengths[symbols[ruled] - first_rule]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, np.uint32)
    i, j = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = start - int(ends[i] - sizes[i])
    symbols, sizes = symbols[i:j], sizes[i:j]
    # Every rule's ids lie one after the other in ``flat``; shorter rules come first when it is filled.
    used = np.unique(symbols[symbols >= first_rule]) - first_rule
    flat, at = _flatten(used, rules, lengths, first_rule)
    base = np.zeros(len(symbols), np.int64)
    ruled = symbols >= first_rule
    base[ruled] = at[symbols[ruled] - first_rule]
    places = np.cumsum(sizes) - sizes
    source = np.repeat(base - places, sizes) + np.arange(int(sizes.sum()))
    out, inside = np.repeat(symbols, sizes), np.repeat(ruled, sizes)
    out[inside] = flat[source[inside]]
    return out[skipped : skipped + stop - start].astype(np.uint32)


def _flatten(used: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    at = np.zeros(len(rules), np.int64)
    at[used] = np.cumsum(lengths[used]) - lengths[used]
    flat = np.repeat(used + first_rule, lengths[used]).astype(np.int64)
    heads = at[used]
    symbols = used + first_rule
    while len(symbols):
        pair = rules[symbols - first_rule].astype(np.int64)
        left = np.where(pair[:, 0] >= first_rule, lengths[np.maximum(pair[:, 0] - first_rule, 0)], 1)
        symbols, heads = np.r_[pair[:, 0], pair[:, 1]], np.r_[heads, heads + left]
        plain = symbols < first_rule
        flat[heads[plain]] = symbols[plain]
        symbols, heads = symbols[~plain], heads[~plain]
    return flat, at
