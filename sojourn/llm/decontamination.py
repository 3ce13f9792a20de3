"""Search of documents for benchmark items, exact or edited.

A random walk over words (the CGK embedding) repeats or skips along a text as hash bits of the words
tell it. Walks over two texts that differ by few edits soon fall into step again, so edit distance
turns into Hamming distance between the words they pass. Sampling a few places of a walk then gives
hash keys that similar texts often share; several walks and samples reach the wanted recall. Walks
start at every word of every document and at several words of each item. Items too short for a walk
are cut into one segment more than they may have edits, so that one segment stays whole and serves as
a key. Each shared key proposes an item-sized window, whose edit distance to the item is then computed
exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm.words import find_words, mix, text_slices

MAX_DISTANCE = 0.25
WALKS = 2
STEPS = 16
#: Sampled steps of each walk, one tuple per table.
SAMPLES = ((0, 3, 6, 10, 15), (1, 4, 8, 11, 14), (2, 5, 9, 12, 15), (0, 5, 7, 11, 13))
ITEM_STRIDE = 3
#: Words of benchmark items that one pass over the documents broadcasts at most.
BLOCK_WORDS = 1_000_000

# Words of the shortest items that are found edited, and of the shortest that are found by walks.
_SHORTEST = 9
_WALKED = 18
_FILTER_BITS = 22

# Words are compared without case and ASCII punctuation, so a copied item that was capitalised,
# quoted or decorated still counts.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32
_PLAIN[65:91] += 32


def _words(data: np.ndarray, offsets: np.ndarray):
    plain = _PLAIN[data]
    if len(data) > 1:  # accented capitals of two bytes
        second = plain[1:]
        second[(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] += 32
    return find_words(plain, offsets)


def _walk_keys(hashes: np.ndarray, starts: np.ndarray, last: np.ndarray) -> Iterator[np.ndarray]:
    """One key per start for each table; a walk that would leave its text waits at the last word."""
    for walk in range(WALKS):
        coins = mix(hashes + np.uint64(walk + 1))
        at = starts.copy()
        visited = []
        for step in range(STEPS):
            visited.append(at)
            at = np.minimum(at + ((coins[at] >> np.uint64(step)) & np.uint64(1)).astype(np.int64), last)
        for number, sample in enumerate(SAMPLES):
            key = np.full(len(starts), walk * len(SAMPLES) + number, dtype=np.uint64)
            for place in sample:
                key = key * np.uint64(0x9E3779B97F4A7C15) + hashes[visited[place]]
            yield mix(key)


@dataclass(frozen=True)
class ItemIndex:
    """Benchmark items and the sorted keys of their walks."""

    ids: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    keys: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    filled: np.ndarray
    segments: tuple[int, ...]
    short: dict[int, dict[int, list[int]]]


def index_items(items: list[tuple[int, str]], max_distance: float = MAX_DISTANCE) -> ItemIndex:
    texts = pa.array([text for _, text in items], pa.string())
    lengths, hashes = [], []
    for _, data, offsets in text_slices(texts):
        words = _words(data, offsets)
        lengths.append(np.diff(words.first))
        hashes.append(words.hashes)
    lengths = np.concatenate(lengths) if items else np.zeros(0, dtype=np.int64)
    hashes = np.concatenate(hashes) if items else np.zeros(0, dtype=np.uint64)
    first = np.concatenate(([0], np.cumsum(lengths)))
    keys, item, offset = [], [], []
    short: dict[int, dict[int, list[int]]] = {}
    segments = set()
    for number, length in enumerate(lengths):
        own = hashes[first[number] : first[number + 1]]
        if 0 < length < _SHORTEST:
            key = int(_sequence_hash(own, np.zeros(1, dtype=np.int64), length)[0])
            short.setdefault(int(length), {}).setdefault(key, []).append(number)
        elif length and length < _WALKED:
            edges = np.arange(int(length * max_distance) + 2) * length // (int(length * max_distance) + 1)
            for start, end in zip(edges[:-1], edges[1:]):
                segments.add(int(end - start))
                keys.append(_sequence_hash(own, np.array([start]), end - start))
                item.append(np.array([number]))
                offset.append(np.array([start]))
        elif length:
            starts = np.arange(0, length - STEPS // 2, ITEM_STRIDE)
            for table in _walk_keys(own, starts, length - 1):
                keys.append(table)
                item.append(np.full(len(starts), number))
                offset.append(starts)
    joined = [np.concatenate(x) if x else np.zeros(0, dtype=t)
              for x, t in ((keys, np.uint64), (item, np.int64), (offset, np.int64))]
    order = np.argsort(joined[0])
    filled = np.zeros(1 << _FILTER_BITS, dtype=bool)
    filled[joined[0] >> np.uint64(64 - _FILTER_BITS)] = True
    return ItemIndex(
        np.array([i for i, _ in items], dtype=np.int64), first, hashes,
        *(x[order] for x in joined), filled, tuple(sorted(segments)), short,
    )


def _sequence_hash(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    key = np.full(len(starts), length, dtype=np.uint64)
    for place in range(length):
        key = mix(key + hashes[starts + place])
    return key


def _distances(
    text: np.ndarray, low: np.ndarray, high: np.ndarray, items: ItemIndex, item: np.ndarray
) -> np.ndarray:
    """Least edit distance, in words, of each item to any stretch of text[low:high]."""
    length = items.first[item + 1] - items.first[item]
    width = int((high - low).max())
    columns = low[:, None] + np.arange(width)
    outside = columns >= high[:, None]
    window = text[np.minimum(columns, len(text) - 1)]
    steps = np.arange(width + 1)
    row = np.zeros((len(item), width + 1), dtype=np.int64)
    result = np.zeros(len(item), dtype=np.int64)
    for place in range(int(length.max())):
        word = items.hashes[np.minimum(items.first[item] + place, len(items.hashes) - 1)]
        new = np.empty_like(row)
        new[:, 0] = place + 1
        new[:, 1:] = np.minimum(row[:, :-1] + ((window != word[:, None]) | outside), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - steps, axis=1) + steps
        done = length == place + 1
        if done.any():
            result[done] = row[done].min(axis=1)
    return result


def _text_keys(hashes: np.ndarray, last: np.ndarray, index: ItemIndex) -> Iterator[np.ndarray]:
    """Keys of walks and segments that start at each word; last has the last word of its text."""
    yield from _walk_keys(hashes, np.arange(len(hashes)), last)
    for size in index.segments:
        yield _sequence_hash(hashes, np.arange(len(hashes) - size + 1), size)


def _candidates(hashes: np.ndarray, last: np.ndarray, index: ItemIndex) -> np.ndarray:
    """Distinct (item, place of its first word in the text) that share a key."""
    found = []
    for keys in _text_keys(hashes, last, index):
        near = np.flatnonzero(index.filled[keys >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(index.keys, keys[near], "left")
        count = np.searchsorted(index.keys, keys[near], "right") - low
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        found.append(np.stack((index.item[entry], np.repeat(near, count) - index.offset[entry])))
    return np.unique(np.concatenate(found, axis=1), axis=1)


_MATCHES = "doc_id long, item_id long, distance int, item_words int, position int"


def _find(index, max_distance: float) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: ItemIndex = index.value
        length = np.diff(items.first)
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"]):
                words = _words(data, offsets)
                if not len(words.hashes):
                    continue
                text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
                item, place = _candidates(words.hashes, words.first[text_of + 1] - 1, items)
                # The place may fall before the text's first word when its start was cut off.
                margin = (length[item] * max_distance).astype(np.int64)
                text = text_of[np.clip(place + length[item] // 2, 0, len(text_of) - 1)]
                low = np.maximum(place - margin, words.first[text])
                high = np.minimum(place + length[item] + margin, words.first[text + 1])
                distance = np.zeros(len(item), dtype=np.int64)
                for part in range(0, len(item), 4096):
                    cut = slice(part, part + 4096)
                    distance[cut] = _distances(
                        words.hashes, low[cut], high[cut], items, item[cut]
                    )
                near = distance <= margin
                matches = [np.stack((text, item, distance, place))[:, near]]
                for size, by_key in items.short.items():
                    starts = np.flatnonzero(
                        np.arange(len(text_of)) + size <= words.first[1:][text_of]
                    )
                    keys = _sequence_hash(words.hashes, starts, size)
                    for at in np.flatnonzero(np.isin(keys, np.array([*by_key], dtype=np.uint64))):
                        for number in by_key[int(keys[at])]:
                            matches.append([[text_of[starts[at]]], [number], [0], [starts[at]]])
                text, item, distance, place = np.concatenate(matches, axis=1).astype(np.int64)
                order = np.lexsort((place, distance, item, text))
                text, item, distance, place = (x[order] for x in (text, item, distance, place))
                best = np.ones(len(text), dtype=bool)
                best[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1])
                text, item, distance, place = (x[best] for x in (text, item, distance, place))
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(row).cast(pa.int64()).take(pa.array(text)),
                        pa.array(items.ids[item]),
                        pa.array(distance.astype(np.int32)),
                        pa.array(length[item].astype(np.int32)),
                        pa.array(np.maximum(place - words.first[text], 0).astype(np.int32)),
                    ],
                    names=["doc_id", "item_id", "distance", "item_words", "position"],
                )

    return emit


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    rows = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    for item_id, text in rows.distinct().toLocalIterator():
        block.append((item_id, text))
        size += len(text) // 6 + 1
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, item_id, distance, item_words, position) of benchmark items held by documents.

    An item is held where some stretch of the text differs from it by at most max_distance of its
    words, counted as inserted, deleted or replaced words; items of up to 8 words must occur
    unchanged. One row per document row and item, for its closest and then first occurrence;
    position counts the words before it. Null texts, null ids of items and items without words match
    nothing. Repeated rows of docs are each returned; further columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    nothing = spark.sparkContext.broadcast(index_items([]))
    found = texts.where("false").mapInArrow(_find(nothing, max_distance), _MATCHES)
    for block in _blocks(benchmark):
        index = spark.sparkContext.broadcast(index_items(block, max_distance))
        found = found.union(texts.mapInArrow(_find(index, max_distance), _MATCHES))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs that hold no benchmark item; rows without doc_id stay."""
    held = find_benchmark_items(docs, benchmark).select(F.col("doc_id")).distinct()
    return docs.join(held, "doc_id", "left_anti").select(docs.columns)
