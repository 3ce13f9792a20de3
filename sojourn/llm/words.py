"""Words, word hashes and shingles of whole texts, vectorised over Arrow buffers.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, so all positions are the same whatever the language of a text. Hashes are 64-bit
and depend on nothing but the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_EXACT = np.arange(256, dtype=np.uint8)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] += 32
_ODD = 0x9E3779B97F4A7C15 | 1
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


def _power_table(base: int, length: int) -> np.ndarray:
    """base ** 0 .. base ** (length - 1) modulo 2 ** 64, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        factors = np.full(max(length, SLICE_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return table[:length]


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, from one running sum over all values."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_ODD, len(values)), dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_ODD_INVERSE, len(values) + 1)[starts])


@dataclass(frozen=True)
class Words:
    """The words of consecutive texts: word i spans bytes starts[i]:ends[i] of data.

    The words of text t are first[t]:first[t + 1].
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of size words that lies within one text."""
        last = np.repeat(self.first[1:], np.diff(self.first)) - size
        begin = np.flatnonzero(np.arange(len(self.hashes)) <= last)
        return begin, _range_hashes(self.hashes, begin, begin + size)


def find_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Words of the texts data[offsets[t]:offsets[t + 1]]; fold_case lower-cases A to Z only."""
    inside = ~_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    codes = _BYTE_CODES[(_FOLDED if fold_case else _EXACT)[data]]
    return Words(
        data, starts, ends, np.searchsorted(starts, offsets), _range_hashes(codes, starts, ends)
    )


def text_slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES, slice_texts: int | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row of the first text, bytes, text offsets) for runs of texts of about slice_bytes.

    A run has slice_texts texts at most, if given. Texts are never cut: one longer than slice_bytes forms a slice of its own. Nulls are empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, np.searchsorted(offsets, offsets[row] + slice_bytes, "right") - 1)
        end = min(end, row + slice_texts) if slice_texts else end
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = int(end)
