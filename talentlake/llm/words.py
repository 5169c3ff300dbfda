"""Words of whole batches as 64-bit hashes, computed on the bytes with numpy.

A word is a run of bytes other than space and tab to carriage return. Its hash
depends on its bytes alone, so equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
CHUNK_BYTES = 1 << 20
# Limits on what a task works on at once.
SLICE_ROWS, SLICE_BYTES = 512, 4 << 20

_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = _BYTE_VALUES.copy()
_LOWERED[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_POWERS = {k: np.ones(1, np.uint64) for k in (MULTIPLIER, INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of MULTIPLIER or INVERSE, modulo 2**64."""
    if len(_POWERS[base]) < n:
        _POWERS[base] = np.concatenate(
            [np.ones(1, np.uint64), np.cumprod(np.full(max(n, CHUNK_BYTES), base, np.uint64))]
        )
    return _POWERS[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """The bits of each value well mixed."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut at SLICE_ROWS rows or SLICE_BYTES of text, whichever comes first."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        first, size = 0, 0
        for i, n in enumerate(sizes.tolist()):
            if i > first and (i - first == SLICE_ROWS or size + n > SLICE_BYTES):
                yield batch.slice(first, i - first)
                first, size = i, 0
            size += n
        if len(sizes):
            yield batch.slice(first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes one after another, and where each starts (and the last ends)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of words before each text (and in all)."""
    hashes, counts = [np.empty(0, np.uint64)], np.zeros(len(starts), np.int64)
    values = _LOWERED if lower else _BYTE_VALUES
    first = 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + CHUNK_BYTES, "right")) - 1)
        part, ends = data[starts[first] : starts[last]], starts[first : last + 1] - starts[first]
        n = len(part)
        if n:
            breaks = np.zeros(n + 1, bool)  # a text starts here
            breaks[ends] = True
            blank = _IS_SPACE[part]
            inner = ~blank
            begins = inner.copy()
            begins[1:] &= blank[:-1] | breaks[1:n]
            stops = inner
            stops[:-1] &= blank[1:] | breaks[1:n]
            begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(values[part] * powers(MULTIPLIER, n), out=sums[1:])
            hashes.append(mixed((sums[stops] - sums[begins]) * powers(INVERSE, n)[begins]))
            counts[first + 1 : last + 1] = np.diff(np.searchsorted(begins, ends))
        first = last
    return np.concatenate(hashes), np.cumsum(counts)
