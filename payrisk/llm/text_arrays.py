"""Whole batches of texts as NumPy arrays: words, word hashes and n-gram hashes.

Texts arrive from Spark as Arrow batches. Their UTF-8 bytes are handled in
slices of about a megabyte that always hold whole texts, so memory follows the
slice or the longest single text, never the partition. Words are maximal runs
of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (the splitmix64 finaliser)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _U(0xD1342543DE82EF95))
_STEPS = mix(np.arange(1, 65, dtype=np.uint64) * _U(0xA0761D6478BD642F)) | _U(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = 1 << int(n).bit_length()
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


@dataclass
class Slice:
    """Consecutive texts of one batch: rows first..last, their bytes and where each text begins and ends."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


@dataclass
class Words:
    """Words of a slice: byte positions, and for text i the words cuts[i]..cuts[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    cuts: np.ndarray


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case."""
    return _LOWER[data]


def slices(column: pa.Array, lower: bool = False, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of whole texts; a null text counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        part = data[offsets[first] : offsets[last]]
        yield Slice(first, last, _LOWER[part] if lower else part, offsets[first : last + 1] - offsets[first])
        first = last


def words(part: Slice) -> Words:
    """Word boundaries of every text of a slice; a word never crosses a text's end."""
    inside = np.zeros(len(part.data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[part.data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = part.bounds[:-1][np.diff(part.bounds) > 0]
    begins[edges] = inside[1:-1][edges]
    before = edges[edges > 0] - 1
    ends[before] = inside[1:-1][before]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, part.bounds))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes, so that any substring's hash costs one subtraction."""
    up, _ = _power_tables(len(data) + 1)
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=running[1:])
    return running


def span_hashes(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings start..end, equal for equal bytes wherever they stand."""
    _, down = _power_tables(len(running))
    return mix((running[end] - running[start]) * down[start] + (end - start).astype(np.uint64))


def word_hashes(part: Slice, found: Words) -> np.ndarray:
    return span_hashes(prefix_hashes(part.data), found.start, found.end)


def gram_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of n consecutive codes; element i covers codes i..i + n."""
    if len(codes) < n:
        return np.zeros(0, dtype=np.uint64)
    size = len(codes) - n + 1
    total = np.full(size, n, dtype=np.uint64)
    for j in range(n):
        total += codes[j : j + size] * _STEPS[j]
    return mix(total)


def distinct(codes: np.ndarray) -> np.ndarray:
    """The distinct codes in rising order."""
    ordered = np.sort(codes)
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))] if len(ordered) else ordered
