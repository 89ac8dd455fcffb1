"""Hashes of all words of many texts at once, straight from Arrow's buffers.

A word's hash is a polynomial over its bytes, taken from running sums of the
whole buffer, so a batch costs a few array passes whatever its word lengths.
Words are maximal runs without ASCII white space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = _VALUES.copy()
_LOWER[65:91] = _VALUES[97:123]
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False

#: Powers that a process keeps; callers hand over texts of a few megabytes, but one may be longer.
KEPT_POWERS = 1 << 21

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, at least ``n`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(KEPT_POWERS, n), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        # A table for one long text is not kept, as a process serves many tasks.
        if n <= KEPT_POWERS:
            _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all ``texts`` in order, and how many words each text has.

    With ``lower``, A-Z count as a-z.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    begin, end = int(offsets[0]), int(offsets[-1])
    if begin == end:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(data, np.uint8)[begin:end]
    offsets = offsets - begin
    inside = _IS_WORD[data]
    first = np.empty(len(data), bool)
    first[0] = True
    np.logical_not(inside[:-1], out=first[1:])
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & inside)
    last = np.empty(len(data), bool)
    last[-1] = True
    last[:-1] = first[1:] | ~inside[1:]
    ends = np.flatnonzero(last & inside)

    sums = (_LOWER if lower else _VALUES)[data]
    sums *= _power_table(_BASE, len(data))[: len(data)]
    own = sums[starts]
    np.cumsum(sums, out=sums)
    found = (sums[ends] - sums[starts] + own) * _power_table(_INVERSE, len(data))[starts]
    return mix(found + (ends - starts).astype(np.uint64)), np.diff(np.searchsorted(starts, offsets))
