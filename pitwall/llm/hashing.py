"""Rolling hashes over sequences and the window minima that select anchors.

An anchor is the position of the smallest hash of some window. Which position
a window selects depends only on what the window holds, so two equal stretches
of at least one window always share an anchor, wherever they stand.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_POSITION_BITS = 20
_LOW = np.uint64((1 << _POSITION_BITS) - 1)
_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_tables[0]) < n:
        size = 1 << max(14, (n - 1).bit_length())
        for slot, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _tables[slot] = np.cumprod(steps, dtype=np.uint64)
    return _tables[0], _tables[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> _SHIFT)) * _MIX
    return (h ^ (h >> _SHIFT)) * _MIX


def _prefix(elements: np.ndarray) -> np.ndarray:
    power, _ = _powers(len(elements) + 1)
    out = np.zeros(len(elements) + 1, np.uint64)
    np.cumsum(elements * power[:len(elements)], out=out[1:])
    return out


def gram_hashes(elements: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive elements."""
    count = len(elements) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    prefix = _prefix(elements)
    return mix((prefix[size:] - prefix[:-size]) * _powers(count)[1][:count])


def slice_hashes(elements: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each given slice."""
    prefix = _prefix(elements)
    return mix((prefix[ends] - prefix[starts]) * _powers(len(elements) + 1)[1][starts])


def byte_values(data: bytes) -> np.ndarray:
    """A fixed random 64-bit value for every byte."""
    return _BYTE_VALUES[np.frombuffer(data, np.uint8)]


def _word_table() -> np.ndarray:
    table = np.zeros(256, np.bool_)
    table[0x30:0x3A] = table[0x61:0x7B] = table[0x80:] = True
    return table


_IS_WORD = _word_table()


def word_hashes(text: str) -> np.ndarray:
    """A hash of every word of a text: runs of digits, lower-cased letters and non-ASCII characters."""
    data = text.encode("utf-8", "surrogatepass").lower()
    if not data:
        return np.empty(0, np.uint64)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IS_WORD[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    return slice_hashes(byte_values(data), starts, ends)


def window_minima(h: np.ndarray, window: int) -> np.ndarray:
    """Positions holding the smallest hash, rightmost among equals, of some ``window`` neighbours.

    A sequence shorter than one window has none. Long sequences are handled in
    overlapping stretches, so memory stays bounded by a small multiple of them.
    """
    if len(h) < window:
        return np.empty(0, np.int64)
    stretch, found = 1 << (_POSITION_BITS - 1), []
    if window > stretch:
        raise ValueError(f"window of {window} hashes is too wide")
    for start in range(0, len(h) - window + 1, stretch):
        part = h[start:start + stretch + window - 1]
        low = (part & ~_LOW) | (_LOW - np.arange(len(part), dtype=np.uint64))
        size = 1
        while 2 * size <= window:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        if size < window:
            low = np.minimum(low[:size - window], low[window - size:])
        at = (_LOW - (low & _LOW)).astype(np.int64) + start
        found.append(at[np.append(True, at[1:] != at[:-1])])
    at = np.concatenate(found)
    return at[np.append(True, at[1:] != at[:-1])]
