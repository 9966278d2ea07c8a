"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space and the control characters 9 to 13. All
hashes are 64 bits wide and depend on content alone, so equal words and shingles have
equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; a longer text is handled alone.
CHUNK_BYTES = 2 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_CODES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[SPACE] = 0
_FOLDED = _CODES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]

#: Codes that tell all bytes apart, white space too.
_BYTES = np.random.default_rng(20_023).integers(1, 1 << 63, 256, dtype=np.uint64)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD1342543DE82EF95)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; the table grows to the longest text seen."""
    table = _powers.get(base)
    if table is None or len(table) < count:
        table = np.full(max(count, CHUNK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        _powers[base] = table
    return table[:count]


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of parts of at most ``most`` bytes; null texts are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
        yield start, stop, data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
        start = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and the word offsets of each text. fold: A-Z count as a-z."""
    solid = ~SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = solid[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    codes = (_FOLDED if fold else _CODES)[data]
    codes *= powers(_BASE, len(data))
    sums = np.add.reduceat(codes, starts)
    sums *= powers(_INVERSE, len(data))[starts]
    return mix(sums), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, running over the ends of texts."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total *= _STEP
        total += words[k:k + count]
    return mix(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and their offsets.

    A text of fewer than ``size`` words has its whole word sequence as its only shingle;
    a text without words has none.
    """
    words, ends = word_hashes(data, offsets, fold=True)
    windows = window_hashes(words, size)
    parts = []
    for begin, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if end - begin >= size:
            own = np.sort(windows[begin:end - size + 1])
            parts.append(own[np.append(True, own[1:] != own[:-1])])
        elif end > begin:
            parts.append(window_hashes(words[begin:end], end - begin) + np.uint64(end - begin))
        else:
            parts.append(words[:0])
    lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    return np.concatenate(parts), np.append(0, np.cumsum(lengths))


class ByteHashes:
    """Hashes of any byte strings of one chunk of text, from running sums."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * powers(_BASE, len(data)), out=self._sums[1:])
        self._size = len(data)

    def every(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each byte on."""
        count = max(0, self._size - length + 1)
        found = self._sums[length:length + count] - self._sums[:count]
        found *= powers(_INVERSE, self._size + 1)[:count]
        return mix(found)

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each string from starts to ends."""
        found = (self._sums[ends] - self._sums[starts]) * powers(_INVERSE, self._size + 1)[starts]
        return mix(found + (ends - starts).astype(np.uint64))
