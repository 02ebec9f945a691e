"""UTF-8 views and range hashes of Arrow text columns, shared by the text operators.

A text column reaches a task as Arrow batches. ``utf8_blocks`` hands out its
bytes without copying, a few megabytes at a time, so that the arrays computed
over them stay small however many rows a batch has. A NULL text counts as an
empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_VALUES = np.random.default_rng(20_260_101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def utf8_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of at most ``limit`` bytes.

    The offsets have one entry more than the run has rows and start at 0. A
    row longer than ``limit`` stands alone and whole.
    """
    if len(column) == 0:
        return
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class RangeHasher:
    """Makes ``RangeHash`` objects of block after block, with tables that all of them share."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray) -> RangeHash:
        if len(self.up) <= len(data):
            size = max(len(data), BLOCK_BYTES) + 1
            self.up, self.down = _powers(_MULTIPLIER, size), _powers(_INVERSE, size)
        return RangeHash(data, self.up, self.down)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


class RangeHash:
    """64-bit hashes of any byte ranges of one block, after one pass over its bytes."""

    def __init__(self, data: np.ndarray, up: np.ndarray, down: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * down[: len(data)], out=self.sums[1:])
        self.up = up

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal bytes give equal hashes wherever they stand."""
        return mix((self.sums[ends] - self.sums[starts]) * self.up[starts] + (ends - starts).astype(np.uint64))


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True in ``mask``, cut at the row offsets."""
    change = np.empty(len(mask) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(mask[1:], mask[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    inside = mask[edges[:-1]] if len(mask) else np.zeros(0, bool)
    return edges[:-1][inside], edges[1:][inside]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one range after the other."""
    total = int(lengths.sum())
    skip = np.cumsum(lengths) - lengths
    return np.repeat(starts - skip, lengths) + np.arange(total)
