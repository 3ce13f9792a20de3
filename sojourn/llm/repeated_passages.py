"""Removal of long passages that an earlier document already holds.

Non-overlapping blocks of words, cut at fixed places in every document, are the anchors. A passage
of `window` words holds several consecutive anchors of any document it also occurs in, wherever the
two start. Every rolling position of every document is probed for such a series of anchors, and only
the windows around hits go on: their exact word sequences are compared across the whole corpus. The
windows that an earlier document holds overlap into maximal repeated passages, which are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm.repeats import BITS, LOG2_BITS, bit_of, bit_rows, look_up, occurrence_maps
from sojourn.llm.words import Words, find_words, text_slices

WINDOW_WORDS = 50
BLOCK_WORDS = 12
#: Windows that hold more than one in so many of all rows are spread over several tasks.
COMMON_SHARE = 1000
_TRACKED = 4 * COMMON_SHARE


def _text_of(words: Words, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.first, positions, "right") - 1


def _anchor_bits(block: int, log2_bits: int) -> Callable:
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                words = find_words(data, offsets)
                begin, hashes = words.shingles(block)
                fixed = (begin - words.first[_text_of(words, begin)]) % block == 0
                yield bit_of(hashes[fixed], log2_bits)

    return lambda batches: bit_rows(anchors(batches))


def _windows_with_anchors(
    words: Words, window: int, block: int, log2_bits: int, once: np.ndarray, often: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window that may occur in another document."""
    begin, hashes = words.shingles(block)
    bits = bit_of(hashes, log2_bits)
    hit = np.zeros(len(words.hashes) + 1, dtype=bool)
    hit[begin] = look_up(once, bits)
    # A document's own anchors are always in the map: they count where they occur more than once.
    fixed = (begin - words.first[_text_of(words, begin)]) % block == 0
    hit[begin[fixed]] = look_up(often, bits[fixed])
    series = (window - block + 1) // block
    run = hit.copy()
    for step in range(1, series):
        shifted = np.zeros_like(hit)
        shifted[: -step * block] = hit[step * block :]
        run &= shifted
    reached = np.concatenate(([0], np.cumsum(run)))
    start, keys = words.shingles(window)
    last = start + window - series * block + 1
    chosen = reached[last] > reached[start]
    return start[chosen], keys[chosen]


_WINDOWS = "window_hash long, doc_id long, text_hash long, position int"


def _text_hashes(words: Words) -> np.ndarray:
    """One hash per text, which tells apart rows that repeat a doc_id with other words."""
    everything = np.zeros(len(words.hashes) + 1, dtype=np.uint64)
    np.cumsum(words.hashes * (np.arange(len(words.hashes), dtype=np.uint64)
                              - np.repeat(words.first[:-1], np.diff(words.first))
                              .astype(np.uint64) + np.uint64(1)), out=everything[1:])
    return (everything[words.first[1:]] - everything[words.first[:-1]]).view(np.int64)


def _candidate_windows(window: int, block: int, log2_bits: int, maps) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"]):
                words = find_words(data, offsets)
                start, keys = _windows_with_anchors(words, window, block, log2_bits, *maps.value)
                text = _text_of(words, start)
                ids = batch["doc_id"].slice(row, len(offsets) - 1).cast(pa.int64())
                yield pa.record_batch(
                    [
                        pa.array(keys.view(np.int64)),
                        ids.take(pa.array(text)),
                        pa.array(_text_hashes(words)[text]),
                        pa.array((start - words.first[text]).astype(np.int32)),
                    ],
                    names=["window_hash", "doc_id", "text_hash", "position"],
                )

    return emit


_HASHED = "doc_id long, text string, text_hash long"
_CLEANED = "doc_id long, n_words long, n_removed long, kept_text string"


def _with_text_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch["text"]):
            hashes = _text_hashes(find_words(data, offsets))
            part = batch.slice(row, len(hashes))
            yield pa.record_batch(
                [part["doc_id"].cast(pa.int64()), part["text"], pa.array(hashes)],
                names=["doc_id", "text", "text_hash"],
            )


def _remove(window: int) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"]):
                words = find_words(data, offsets)
                count = np.diff(words.first)
                part = batch["positions"].slice(row, len(count))
                where = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                lengths = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                where += np.repeat(words.first[:-1], lengths)
                change = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(change, where, 1)
                np.add.at(change, where + window, -1)
                kept = np.cumsum(change)[:-1] == 0
                total = np.concatenate(([0], np.cumsum(kept)))
                left = total[words.first[1:]] - total[words.first[:-1]]
                # Kept words with one space after each, then without the last space of each text.
                starts, sizes = words.starts[kept], (words.ends - words.starts)[kept] + 1
                ends = np.cumsum(sizes)
                source = np.arange(ends[-1] if len(ends) else 0)
                source += np.repeat(starts - (ends - sizes), sizes)
                joined = np.append(data, np.uint8(32))[source]
                joined[ends - 1] = 32
                bounds = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(left)))]
                raw = joined.tobytes()
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(row, len(count)),
                        pa.array(count, pa.int64()),
                        pa.array(count - left, pa.int64()),
                        pa.array([raw[a : max(a, b - 1)].decode("utf-8", "replace")
                                  for a, b in zip(bounds[:-1], bounds[1:])], pa.string()),
                    ],
                    names=["doc_id", "n_words", "n_removed", "kept_text"],
                )

    return emit


def _common_windows(windows: DataFrame) -> DataFrame:
    """(window_hash, parts): windows so common that one task should not hold all their rows.

    A frequent-items sketch of fixed size sees every row and misses none of this share. There are
    fewer than COMMON_SHARE of them whatever the size of the corpus. They only guide the shuffle.
    """
    total, top = windows.agg(
        F.count("*"), F.expr(f"approx_top_k(window_hash, {COMMON_SHARE}, {_TRACKED})")
    ).first()
    common = [(r["item"], r["count"] * COMMON_SHARE // total + 1) for r in top or []
              if r["count"] * COMMON_SHARE > total]
    return windows.sparkSession.createDataFrame(common, "window_hash long, parts long")


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    block: int = BLOCK_WORDS,
    log2_bits: int = LOG2_BITS,
) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of docs(doc_id, text).

    Removes each word covered by a run of `window` words that also occurs in a document with a
    smaller doc_id, judged on the input texts. kept_text has the remaining words joined by single
    spaces. Null texts have no words. Repeats within one document, and between rows that share a
    doc_id, stay; so does every word of a row without doc_id. Further columns are ignored.
    """
    if not 2 * block <= window + 1:
        raise ValueError("a window must hold at least one whole block at any offset")
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    maps = spark.sparkContext.broadcast(
        occurrence_maps(texts.mapInArrow(_anchor_bits(block, log2_bits), BITS), log2_bits)
    )
    windows = texts.where("doc_id is not null").mapInArrow(
        _candidate_windows(window, block, log2_bits, maps), _WINDOWS
    )
    common = F.broadcast(_common_windows(windows))
    first = windows.groupBy("window_hash").agg(F.min("doc_id").alias("first_doc"),
                                               F.max("doc_id").alias("last_doc"))
    in_each_part = first.where("first_doc < last_doc").join(common, "window_hash", "left").select(
        "window_hash", "first_doc", F.expr("explode(sequence(0L, coalesce(parts, 1L) - 1))").alias("part")
    )
    in_one_part = windows.join(common, "window_hash", "left").withColumn(
        "part", F.expr("pmod(xxhash64(doc_id, position), coalesce(parts, 1L))")
    )
    repeated = (
        in_one_part.join(in_each_part, ["window_hash", "part"])
        .where("doc_id > first_doc")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("positions"))
    )
    return (
        texts.mapInArrow(_with_text_hash, _HASHED)
        .join(repeated, ["doc_id", "text_hash"], "left")
        .select("doc_id", "text", "positions")
        .mapInArrow(_remove(window), _CLEANED)
    )
