"""Vectorised text features: the bytes and words of many documents at once.

An Arrow string column already holds all its texts in one buffer.  ``blocks``
cuts that buffer into runs of whole documents; ``words`` finds every word of a
run and hashes it with array operations, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1024

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)

ASCII = np.arange(256)
IS_LETTER = ((ASCII >= 65) & (ASCII <= 90)) | ((ASCII >= 97) & (ASCII <= 122)) | (ASCII >= 128)
IS_WORD = IS_LETTER | ((ASCII >= 48) & (ASCII <= 57))
IS_SPACE = (ASCII == 32) | ((ASCII >= 9) & (ASCII <= 13))


@dataclass
class Block:
    """Whole documents ``first`` to ``first + len(ends) - 1`` of a column."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return self.ends - self.starts


@dataclass
class Words:
    """Words in text order: document number, byte range and hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sums: np.ndarray

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """Hash of each word, or of its first ``longest`` bytes."""
        end = self.end if longest is None else np.minimum(self.end, self.start + longest)
        value = (self.sums[end] - self.sums[self.start]) * _powers(len(self.sums))[1][self.start]
        return mix(value)


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``size`` of each."""
    if len(_POWERS[0]) < size:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


def mix(value: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    value = (value ^ (value >> np.uint64(32))) * _MIX
    return value ^ (value >> np.uint64(29))


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int = BLOCK_ROWS) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null is an empty text.

    A text longer than ``max_bytes`` forms a block of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), first + max_rows, len(column))
        base = offsets[first]
        yield Block(first, data[base : offsets[last]], offsets[first:last] - base, offsets[first + 1 : last + 1] - base)
        first = last


def lower(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII and the accented Latin-1 letters of UTF-8 bytes."""
    out = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    lead = np.flatnonzero(data[:-1] == 0xC3) + 1
    upper = lead[(data[lead] >= 0x80) & (data[lead] <= 0x9E) & (data[lead] != 0x97)]
    out[upper] += 32
    return out


def words(block: Block, data: np.ndarray, member: np.ndarray) -> Words:
    """Maximal runs of the bytes that ``member`` marks, never across texts."""
    size = len(data)
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = member[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = block.starts[(block.sizes > 0)]
    first[edges] = inside[1:-1][edges]
    last[edges[1:] - 1] = inside[1:-1][edges[1:] - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(size + 1)[0][:size], out=sums[1:])
    doc = np.searchsorted(block.ends, start, "right")
    return Words(doc, start, end, sums)
