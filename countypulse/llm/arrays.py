"""Text columns as byte arrays: word spans, span hashes and weighted word shingles.

Arrow hands every text column over as one byte buffer. Working on that buffer
with numpy keeps per-word Python objects out of the hot path; slices of whole
documents bound the memory that a batch needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
SLICE_ROWS = 1 << 15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Lower-cases A-Z and leaves all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Digits, letters and every byte of a non-ASCII character belong to words.
WORD_BYTES = np.zeros(256, bool)
for _lo, _hi in ((48, 58), (65, 91), (97, 123), (128, 256)):
    WORD_BYTES[_lo:_hi] = True


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, offsets, bytes) of consecutive whole texts; null counts as empty."""
    col = column.fill_null("").cast(pa.binary()).cast(pa.large_binary())
    offsets = np.frombuffer(col.buffers()[1], np.int64, len(col) + 1, col.offset * 8) if len(col) else np.zeros(1, np.int64)
    raw = col.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(col):
        j = int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1
        j = min(max(j, i + 1), i + SLICE_ROWS, len(col))
        yield i, offsets[i : j + 1] - offsets[i], data[offsets[i] : offsets[j]]
        i = j


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ascending, disjoint byte spans, the same for equal bytes anywhere."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(int(np.searchsorted(ends, base + SLICE_BYTES, "right")), i + 1)
        n = int(ends[j - 1] - base)
        if len(_powers[0]) <= n:
            for k, m in enumerate((_MULTIPLIER, _INVERSE)):
                steps = np.full(max(n, SLICE_BYTES) + 1, m, np.uint64)
                steps[0] = 1
                _powers[k] = np.cumprod(steps)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[base : base + n]] * _powers[0][:n], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[e] - sums[s]) * _powers[1][s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


def word_spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each document and the total) of maximal runs of ``member`` bytes."""
    flags = member[data]
    edge = offsets[offsets < len(data)]
    first, last = flags.copy(), flags.copy()
    first[1:] &= ~flags[:-1]
    first[edge] = flags[edge]
    last[:-1] &= ~flags[1:]
    edge = edge[edge > 0]
    last[edge - 1] = flags[edge - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def shingles(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Weighted word shingles of slices of a text column.

    Yields (first row, rows, keys, counts): keys are sorted and distinct, with
    the row within the slice in the upper 16 bits and the shingle's hash in the
    lower 48; counts say how often the text repeats the shingle. Words are
    compared without the case of A-Z. A text of fewer than ``size`` words, but
    not none, is a single shingle.
    """
    for row, offsets, data in text_slices(column):
        lowered = LOWER[data]
        starts, ends, bounds = word_spans(lowered, offsets)
        words, per_text = hash_spans(lowered, starts, ends), np.diff(bounds)
        n, texts = len(words), len(per_text)
        hashes = np.zeros(n, np.uint64)
        left = np.repeat(bounds[1:], per_text) - np.arange(n)  # words from here to the text's end
        for k in range(size):
            m = max(n - k, 0)
            hashes[:m] += np.where(left[:m] > k, words[k:], 0) * np.uint64(2 * k + 3)
            hashes = hashes * _MULTIPLIER
        keep = (left >= size) | ((left == np.repeat(per_text, per_text)) & (left < size))
        text = np.repeat(np.arange(texts, dtype=np.uint64), per_text)[keep]
        keys = np.sort(text << np.uint64(48) | mix(hashes[keep]) >> np.uint64(16))
        at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        yield row, texts, keys[at], np.diff(np.r_[at, len(keys)])


class SpanTable:
    """Numbers for byte strings, remembered across batches of one Python worker.

    ``add`` gets the texts not seen before and stores whatever belongs to them
    in the order given. Beyond ``most`` entries the table starts afresh. Only
    short texts are looked up by their hash; a longer one is new every time,
    since different long texts with a regular pattern can have equal hashes.
    """

    LONGEST = 128

    def __init__(self, add: Callable[[list[str]], None], clear: Callable[[], None], slots: int = 1 << 21, most: int = 1 << 21):
        self.add, self.clear, self.most = add, clear, most
        self.keys, self.numbers, self.mask = np.zeros(slots, np.uint64), np.zeros(slots, np.int32), np.uint64(slots - 1)
        self.size = self.long_bytes = 0

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = hash_spans(data, starts, ends) | np.uint64(1)
        if self.size > self.most or self.long_bytes > self.most * 16:
            self.keys[:], self.size, self.long_bytes = 0, 0, 0
            self.clear()
        slots = (hashes >> np.uint64(8)) & self.mask
        out = self.numbers[slots]
        long = ends - starts > self.LONGEST
        miss = np.flatnonzero((self.keys[slots] != hashes) & ~long)
        other = (hashes[miss] >> np.uint64(40)) & self.mask
        out[miss] = self.numbers[other]
        miss = miss[self.keys[other] != hashes[miss]]
        if len(miss):
            new, at, back = np.unique(hashes[miss], return_index=True, return_inverse=True)
            view = memoryview(np.ascontiguousarray(data))
            spans = zip(starts[miss[at]].tolist(), ends[miss[at]].tolist(), strict=True)
            self.add([str(view[s:e], "utf-8", "replace") for s, e in spans])
            numbers = np.arange(self.size, self.size + len(new), dtype=np.int32)
            out[miss] = numbers[back]
            self.size += len(new)
            slots = (new >> np.uint64(8)) & self.mask
            slots = np.where(self.keys[slots] == 0, slots, (new >> np.uint64(40)) & self.mask)
            # Of several new texts for one slot only one is kept; both arrays must keep the same one.
            _, one = np.unique(slots, return_index=True)
            self.keys[slots[one]], self.numbers[slots[one]] = new[one], numbers[one]
        if len(at := np.flatnonzero(long)):
            self.add([data[starts[k] : ends[k]].tobytes().decode("utf-8", "replace") for k in at])
            out[at] = np.arange(self.size, self.size + len(at), dtype=np.int32)
            self.size, self.long_bytes = self.size + len(at), self.long_bytes + int((ends - starts)[at].sum())
        return out
