"""ProbMinHash signatures of weighted shingles.

Every shingle is a Poisson process whose rate is its weight: its arrivals fall
into random registers, and a register keeps the shingle that arrived first. Two
texts agree in a register with their probability Jaccard similarity. A process
ends as soon as it is later than all registers of its text, so most shingles
need one or two arrivals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from countypulse.llm.arrays import mix

_LOW = np.uint64(0xFFFFFFFF)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def signatures(keys: np.ndarray, counts: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """Register contents (rows x registers, 32-bit shingle names) of keys as made by ``arrays.shingles``.

    A row without shingles has only empty registers.
    """
    row = (keys >> np.uint64(48)).astype(np.int64)
    seed = mix(keys & np.uint64((1 << 48) - 1))
    name, weight, time = seed & _LOW, counts.astype(np.float64), np.zeros(len(keys))
    state = np.full(rows * registers, _EMPTY, np.uint64)
    step = 0
    while len(row):
        step += 1
        draw = mix(seed + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weight
        register = (mix(draw) % np.uint64(registers)).astype(np.int64)
        # Time in the upper half and name in the lower: the smallest value is the first arrival.
        stamp = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | name
        np.minimum.at(state, row * registers + register, stamp)
        open_rows, at = np.unique(row, return_inverse=True)
        latest = state.reshape(rows, registers)[open_rows].max(axis=1)
        limit = np.where(latest == _EMPTY, np.inf, (latest >> np.uint64(32)).astype(np.uint32).view(np.float32))
        on = time < limit[at]
        row, seed, name, weight, time = (x[on] for x in (row, seed, name, weight, time))
    return (state & _LOW).astype(np.uint32).reshape(rows, registers)


def packed(signature: np.ndarray) -> np.ndarray:
    """The last four bits of every register: for 64 registers, one 64-bit number per bit. Missing registers are zero."""
    rows, registers = signature.shape
    last = np.zeros((rows, -(-registers // 64) * 64), np.uint64)
    last[:, :registers] = signature
    planes = last.reshape(rows, -1, 1, 64) >> np.arange(4, dtype=np.uint64)[:, None] & np.uint64(1)
    return (planes << np.arange(64, dtype=np.uint64)).sum(axis=3, dtype=np.uint64).reshape(rows, -1).view(np.int64)


def may_be_similar(x: Column, y: Column, registers: int, similarity: float) -> Column:
    """Whether two packed signatures leave room for a similarity.

    Registers of unlike shingles still agree in four bits once in sixteen times.
    The limit lies 3.5 standard deviations above the expected number of differences.
    """
    share = (1 - similarity) * 15 / 16
    limit = registers * share + 3.5 * (registers * share * (1 - share)) ** 0.5
    unlike = []
    for k in range(0, -(-registers // 64) * 4, 4):
        a, b, c, d = (F.get(x, F.lit(k + bit)).bitwiseXOR(F.get(y, F.lit(k + bit))) for bit in range(4))
        unlike.append(F.bit_count(a.bitwiseOR(b).bitwiseOR(c).bitwiseOR(d)))
    return sum(unlike[1:], unlike[0]) <= limit


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per row and band; rows share it if they agree in all registers of the band."""
    parts = signature.reshape(len(signature), bands, -1).astype(np.uint64)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), 1))
    for k in range(parts.shape[2]):
        keys = mix(keys + parts[:, :, k])
    return keys.view(np.int64)
