"""Fixed-size bit maps of the hashes that occur in a corpus, for screening before a shuffle.

A map never misses a hash. When a corpus outgrows the map, more hashes pass the screen by chance
and the shuffle behind it carries more rows; results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG2_BITS = 27
_LOG2_CHUNK = 20

BITS = "prefix long, places binary"
_HELD = 1 << 21  # positions that a task collects before it emits them


def bit_of(hashes: np.ndarray, log2_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - log2_bits)).astype(np.int64)


def look_up(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Whether each position's bit is set."""
    return (bits[positions >> 3] >> (positions & 7).astype(np.uint8)) & 1 == 1


def _pack(table: pa.Table) -> pa.Table:
    prefix = table["prefix"].to_numpy()
    places = np.frombuffer(b"".join(table["places"].to_pylist()), dtype=np.uint16)
    length = pc.binary_length(table["places"]).to_numpy() // 2
    within = (prefix & ((1 << (_LOG2_CHUNK - 16)) - 1)) << 16
    count = np.bincount(np.repeat(within, length) + places, minlength=1 << _LOG2_CHUNK)
    once, often = (np.packbits(count > least, bitorder="little").tobytes() for least in (0, 1))
    return pa.table(
        {
            "chunk": pa.array([int(prefix[0]) >> (_LOG2_CHUNK - 16)], pa.int64()),
            "once": pa.array([once], pa.binary()),
            "often": pa.array([often], pa.binary()),
        }
    )


def occurrence_maps(
    bits: DataFrame, log2_bits: int = LOG2_BITS, wanted: tuple[str, ...] = ("once", "often")
) -> tuple[np.ndarray, ...]:
    """Packed maps of the positions in bits, rows of BITS, that occur at all, and more than once.

    Counting and packing run on the executors; the wanted maps, 2 ** log2_bits bits each whatever the
    size of the corpus, are what reaches the driver.
    """
    packed = bits.groupBy(F.shiftright("prefix", _LOG2_CHUNK - 16)).applyInArrow(
        _pack, "chunk long, once binary, often binary"
    )
    size = max(1 << log2_bits, 1 << _LOG2_CHUNK) >> 3
    maps = tuple(np.zeros(size, dtype=np.uint8) for _ in wanted)
    width = 1 << (_LOG2_CHUNK - 3)
    for row in packed.select("chunk", *wanted).collect():
        for name, found in zip(wanted, maps):
            start = row["chunk"] * width
            found[start : start + width] = np.frombuffer(row[name], dtype=np.uint8)
    return maps


def _bit_batch(positions: np.ndarray) -> pa.RecordBatch:
    positions = np.sort(positions)
    needed = np.ones(len(positions), dtype=bool)
    needed[2:] = positions[2:] != positions[:-2]  # a third occurrence tells nothing new
    positions = positions[needed]
    prefix = positions >> 16
    begin = np.flatnonzero(np.diff(prefix, prepend=-1))
    offsets = 2 * np.append(begin, len(positions)).astype(np.int32)
    places = pa.py_buffer((positions & 0xFFFF).astype(np.uint16))
    return pa.record_batch(
        {
            "prefix": pa.array(prefix[begin], pa.int64()),
            "places": pa.BinaryArray.from_buffers(
                pa.binary(), len(begin), [None, pa.py_buffer(offsets), places]
            ),
        }
    )


def bit_rows(positions: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows of BITS: the positions that share all but their last 16 bits take two bytes each."""
    held, count = [], 0
    for some in positions:
        held.append(some)
        count += len(some)
        if count >= _HELD:
            yield _bit_batch(np.concatenate(held))
            held, count = [], 0
    if count:
        yield _bit_batch(np.concatenate(held))
