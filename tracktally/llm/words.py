"""Words of Arrow text columns as numpy arrays: positions, lengths and hashes.

A word is a longest run of bytes other than space and the ASCII controls 9
to 13. Texts stay in Arrow's UTF-8 buffer; no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The pattern of a word, for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Bytes of text handled at a time, so that a task's memory does not follow
#: the size of its Arrow batches. A longer text is a piece of its own.
PIECE_BYTES = 1 << 19

_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that nearby ones get unrelated values."""
    x = x + _U(0x9E3779B97F4A7C15)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUE = mix(np.arange(256, dtype=_U))
_BASE = _U(0x9E3779B97F4A7C15)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans ascend and do not overlap."""
    out = np.zeros(len(start), _U)
    length = end - start
    powers = np.cumprod(np.full(int(length.max(initial=0)) + 1, _BASE))
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + (1 << 16), "right")))
        size = length[first:last]
        offset = np.cumsum(size) - size
        inside = np.arange(int(size.sum())) - np.repeat(offset, size)
        value = _BYTE_VALUE[data[inside + np.repeat(start[first:last], size)]] * powers[inside]
        full = np.flatnonzero(size)
        if len(full):
            out[first + full] = np.add.reduceat(value, offset[full])
        first = last
    return mix(out ^ length.astype(_U))


@dataclass
class Piece:
    """Some whole texts of a column and their words."""

    data: np.ndarray  # UTF-8 bytes of the texts, one after another
    bounds: np.ndarray  # byte offset of each text, and the end
    start: np.ndarray  # byte offset of each word
    end: np.ndarray
    first: np.ndarray  # number of the first word of each text, and the end

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.first))

    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)


def pieces(column: pa.Array, lower: bool = False, between: np.ndarray = _SPACE) -> Iterator[Piece]:
    """The column's texts in order, in pieces of bounded size; a null text is empty.

    ``lower`` maps A-Z to a-z. ``between`` tells for each of the 256 bytes whether it separates words.
    """
    binary = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(binary):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        bounds = offsets[row : stop + 1] - offsets[row]
        part = data[offsets[row] : offsets[stop]]
        yield _piece(_LOWER[part] if lower else part, bounds, between)
        row = stop


def _piece(data: np.ndarray, bounds: np.ndarray, between: np.ndarray) -> Piece:
    inside = ~between[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    before, after = before.copy(), after.copy()
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Piece(data, bounds, start, end, np.searchsorted(start, bounds))


def code_points_before(data: np.ndarray) -> np.ndarray:
    """Number of code points that begin before each byte offset."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``size`` words, and the number of its first word.

    Windows do not reach from one text into the next.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    value = np.zeros(count, _U)
    for k in range(size):
        value = value * _BASE + hashes[k : k + count]
    ends = np.repeat(first[1:], np.diff(first))[:count]
    at = np.flatnonzero(np.arange(count) + size <= ends)
    return mix(value[at]), at
