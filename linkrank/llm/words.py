"""Word and line hashes of whole Arrow columns of text, computed on their UTF-8 bytes with numpy.

Words are stretches without ASCII white space (space, tab to carriage return). Hashes are 64-bit
polynomials over the bytes, finished by a bit mixer, and depend on the content alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20  # bytes hashed at once, which bounds the 64-bit temporaries
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def codes(size: int) -> np.ndarray:
    """A fixed 64-bit code for each symbol 0 .. size - 1."""
    return mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_BASE))


BYTE_CODES = codes(256)
_lower = np.arange(256)
_lower[ord("A") : ord("Z") + 1] += 32
FOLDED_CODES = BYTE_CODES[_lower]  # A-Z hash as a-z

IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False

_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < size:
        steps = np.full(max(size, BLOCK) + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:size]


class Texts(NamedTuple):
    """Some rows of a text column: their bytes, and where each row begins and ends in them."""

    first_row: int
    data: np.ndarray
    edges: np.ndarray

    def per_row(self, starts: np.ndarray) -> np.ndarray:
        """Index into ``starts`` (ascending byte positions) where each row begins, and its end."""
        return np.searchsorted(starts, self.edges)


def chunks(column: pa.Array, size: int = 4 << 20) -> Iterator[Texts]:
    """Split a text column into runs of whole rows of about ``size`` bytes; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def runs(inside: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches where ``inside`` holds, broken at the edges of rows."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins, ends = edges[edges < len(inside)], edges[edges > 0] - 1
    first[begins], last[ends] = inside[begins], inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hashes(symbols: np.ndarray, table: np.ndarray | None, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each stretch of symbols; ``table`` gives their codes unless they are codes."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, "right")))
        low, high = int(starts[at]), int(ends[to - 1])
        part = symbols[low:high] if table is None else table[symbols[low:high]]
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(part * _power(_BASE, high - low), out=total[1:])
        begin = starts[at:to] - low
        out[at:to] = mix((total[ends[at:to] - low] - total[begin]) * _power(_INVERSE, high - low)[begin])
        at = to
    return out


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every stretch of ``size`` neighbouring word hashes."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k, factor in enumerate(codes(size) | np.uint64(1)):
        total += words[k : k + count] * factor
    return mix(total)


def counted(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many of ``flags`` hold between consecutive edges."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), edges))
