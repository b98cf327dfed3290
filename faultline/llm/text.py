"""Array kernels over the UTF-8 bytes of many texts at once.

A word is a run of bytes other than space and the controls 0x09 to 0x0D. All kernels work
on a ``Slice``: the joined bytes of some texts and where each text starts. Slices are kept
to a few MB, so that the temporary arrays of a task stay small; a longer text gets a slice
of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def factors(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit multipliers, the first ones equal for every ``n``."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


@dataclass
class Slice:
    """Texts ``first`` to ``first + rows`` of a batch: their bytes and ``rows + 1`` offsets."""
    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


@dataclass
class Spans:
    """Byte ranges in a slice, in order, with the text each belongs to."""
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about ``limit`` bytes; null texts count as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Slice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def _runs(inside: np.ndarray, part: Slice) -> Spans:
    """Maximal runs of flagged bytes that stay within one text."""
    if not len(inside):
        none = np.zeros(0, np.int64)
        return Spans(none, none, none)
    fresh = np.zeros(len(inside) + 1, bool)
    fresh[part.offsets] = True  # a text's first byte starts a new run
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    start = np.flatnonzero(inside & (~before | fresh[:-1]))
    end = np.flatnonzero(inside & (~after | fresh[1:])) + 1
    return Spans(start, end, np.searchsorted(part.offsets, start, "right") - 1)


def words(part: Slice) -> Spans:
    return _runs(~_SPACE[part.data], part)


def lines(part: Slice) -> Spans:
    """Lines that hold a word, without their line feeds."""
    found = _runs(part.data != 0x0A, part)
    filled = np.concatenate(([0], np.cumsum(~_SPACE[part.data], dtype=np.int64)))
    keep = filled[found.end] > filled[found.start]
    return Spans(found.start[keep], found.end[keep], found.text[keep])


def hashes(part: Slice, spans: Spans, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span's bytes; ``lower`` ignores the case of A to Z."""
    size = spans.end - spans.start
    if not len(size):
        return np.zeros(0, np.uint64)
    first = np.concatenate(([0], np.cumsum(size)[:-1]))
    place = np.arange(int(size.sum())) - np.repeat(first, size)
    data = part.data[place + np.repeat(spans.start, size)]
    if lower:
        data = _LOWER[data]
    products = (data.astype(np.uint64) + np.uint64(1)) * factors(int(size.max()), 7)[place]
    return mix(np.add.reduceat(products, first))


def windows(values: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` neighbouring values of one text, and where each starts."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for j, factor in enumerate(factors(width, 11)):
        total += values[j:j + n] * factor
    start = np.flatnonzero(owner[:n] == owner[width - 1:])
    return mix(total[start]), start


def symbols(part: Slice, chars: str) -> np.ndarray:
    """How many of the given ASCII characters each text has."""
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return part.per_text(table[part.data])
