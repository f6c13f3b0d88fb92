"""Whole texts as byte arrays: blocks of an Arrow column, words and their hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Arrays of eight bytes for each byte of a block then fit in a core's cache.
BLOCK_BYTES = 1 << 17


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) over a text or binary column.

    A block has about ``most`` bytes, or one longer text, so that the arrays made
    from it stay small. Null counts as empty.
    """
    pa.default_memory_pool().release_unused()  # what earlier batches took; a worker lives on between tasks
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        end = min(end, len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def strings(column: pa.Array, most: int = 8 * BLOCK_BYTES) -> Iterator[tuple[int, int, list[str]]]:
    """Yield (first row, end row, texts) over larger blocks."""
    for first, end, data, offsets in blocks(column, most):
        block = data.tobytes()
        yield first, end, [str(block[a:b], "utf-8") for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that is true within the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in a block, and each row's first word (one more at the end).

    A word is a longest run of bytes flagged in ``word_bytes``; none crosses rows.
    """
    inside = word_bytes[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    before[offsets] = False
    starts = np.flatnonzero(after[:-1] & ~before[:-1])
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


_KEPT_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    kept = _KEPT_POWERS.get(base)
    if kept is None or len(kept) < count:
        kept = np.full(max(count, BLOCK_BYTES + 1), base, np.uint64)
        kept[0] = 1
        kept = _KEPT_POWERS[base] = np.multiply.accumulate(kept)
    return kept[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class SpanHasher:
    """64-bit hashes of spans of a block, equal for equal bytes in any block.

    All spans share one running sum of byte times power, so the cost doesn't depend on
    how they overlap.
    """

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=self.sums[1:])
        self.scales = _powers(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.scales[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span's bytes."""
    return SpanHasher(data).of(starts, ends)


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
