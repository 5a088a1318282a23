"""Vectorised access to Arrow string columns: bytes and offsets, words, word hashes, byte scatters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19  # numpy needs some 40 bytes for each of them, which a Python worker keeps
LONG_SEGMENT = 1 << 16
WORD_SPACE = np.zeros(256, bool)
WORD_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the ``n + 1`` offsets of its values; null counts as empty."""
    a = column.cast(pa.large_string())
    if a.null_count:
        a = a.fill_null("")
    _, offsets, data = a.buffers()
    off = np.frombuffer(offsets, np.int64)[a.offset:a.offset + len(a) + 1] if len(a) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[off[0]:off[-1]], off - off[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose ``column`` holds about ``limit`` bytes, one row at least."""
    off = np.append(0, np.cumsum(pc.binary_length(batch[column]).fill_null(0)))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(off, off[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
    pa.default_memory_pool().release_unused()  # a worker lives on, and would keep what its largest batch needed


def words(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of non-space bytes, and how many words precede each text (``n + 1``)."""
    inside = ~WORD_SPACE[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    cuts = off[:-1][off[:-1] < len(data)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, off)


def _power(base: int, n: int) -> np.ndarray:
    p = _powers[base]
    if len(p) < n:
        p = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        p[0] = 1
        p = _powers[base] = np.multiply.accumulate(p)
    return p


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that their order is unrelated to their origin."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of words, the same for A-Z and a-z, from prefix sums of a polynomial in the byte position."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + SLICE_BYTES, "right")))
        part = data[first:ends[to - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _power(_BASE, len(part))[:len(part)], out=sums[1:])
        a, b = starts[at:to] - first, ends[at:to] - first
        out[at:to] = (sums[b] - sums[a]) * _power(_INVERSE, len(part))[a]
        at = to
    return mix(out)


def scatter(out: np.ndarray, to: np.ndarray, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
    """Copies ``data[start:start + length]`` to ``out[to:]`` for many segments at once."""
    for i in np.flatnonzero(length > LONG_SEGMENT):
        out[to[i]:to[i] + length[i]] = data[start[i]:start[i] + length[i]]
    short = length <= LONG_SEGMENT
    to, start, length = to[short], start[short], length[short]
    within = ranges(np.zeros_like(length), length)
    out[np.repeat(to, length) + within] = data[np.repeat(start, length) + within]


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``start[0], start[0] + 1, ...`` for ``length[0]`` values, then the same for each further pair."""
    ends = np.cumsum(length)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(start - (ends - length), length)
