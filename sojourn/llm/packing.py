"""Harmonic packing of tokenized documents into training sequences of fixed capacity.

A piece of length l belongs to the class k for which k pieces of its length fill a sequence, and
every sequence of that class takes exactly k pieces. No sequence depends on another, so classes are
filled independently, in shards of bounded size. Documents are cut where that makes pieces fill
their share of a sequence: at the capacity, then at a reciprocal part of it whenever the rest would
otherwise waste more than a few tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.llm.memory import releasing
from sojourn.llm.stored import store
from sojourn.llm.word_tokens import WordEncoder

CAPACITY = 4096
END_OF_DOCUMENT = 2
WASTE = 32
SHARD_PIECES = 50_000

VOCABULARY = "word_bpe_49k.json"


def class_counts(capacity: int) -> list[int]:
    """Pieces per sequence of each class: 1 to 8, then in steps of about a quarter."""
    counts = [k for k in range(1, 9) if k <= capacity]
    while counts[-1] < capacity:
        counts.append(min(capacity, counts[-1] * 5 // 4 + (counts[-1] < 4)))
    return counts


def cut(length: int, capacity: int, waste: int) -> list[tuple[int, int]]:
    """(length, class) of the pieces of a document, in order."""
    counts = class_counts(capacity)
    pieces = [(capacity, 1)] * (length // capacity)
    rest = length % capacity
    while rest:
        fitting = max(k for k in counts if capacity // k >= rest)
        if capacity // fitting - rest <= waste:
            pieces.append((rest, fitting))
            break
        below = min(k for k in counts if capacity // k <= rest)
        pieces.append((capacity // below, below))
        rest -= capacity // below
    return pieces


def _pieces(definition, capacity: int, waste: int, end_id: int, with_ids: bool) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition.value)
        end = end_id.to_bytes(4, "little")
        cuts = [cut(rest, capacity, waste) for rest in range(capacity)]
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in _piece_names(with_ids)}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + end
                total, start = len(ids) // 4, 0
                for length, per_sequence in (
                    [(capacity, 1)] * (total // capacity) + cuts[total % capacity]
                ):
                    part = ids[4 * start : 4 * (start + length)]
                    values = (doc_id, start, length, zlib.crc32(part), total, per_sequence, part)
                    for column, value in zip(rows.values(), values):
                        column.append(value)
                    start += length
            yield pa.record_batch(rows, schema=_piece_schema(with_ids))

    return emit


def _piece_names(with_ids: bool) -> list[str]:
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "per_sequence"]
    return names + ["ids"] * with_ids


def _piece_schema(with_ids: bool) -> pa.Schema:
    return pa.schema(
        [(name, pa.binary() if name == "ids" else pa.int64()) for name in _piece_names(with_ids)]
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = CAPACITY,
    waste: int = WASTE,
    end_id: int = END_OF_DOCUMENT,
    with_ids: bool = False,
) -> DataFrame:
    """Pieces of docs(doc_id, text) placed in sequences of at most `capacity` tokens.

    A document's tokens are those of its whole text and `end_id`; a null text is empty. One row per
    piece: doc_id, start (of the document's tokens before it), length, ids_crc32, doc_tokens,
    sequence_id, offset (in its sequence, without gaps from 0), and with `with_ids` the piece's
    token ids as little-endian unsigned 32-bit numbers. Repeated rows are packed each; further
    columns are ignored. The vocabulary file is read from tokenizer_dir, by default the folder in
    the environment variable TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    types = ", ".join(f"{x} {'binary' if x == 'ids' else 'long'}" for x in _piece_names(with_ids))
    pieces = store(
        docs.select("doc_id", "text").mapInArrow(
            releasing(_pieces(definition, capacity, waste, end_id, with_ids)), types
        ),
        "pieces",
    )
    shards = pieces.count() // SHARD_PIECES + 1
    shard = Window.partitionBy("shard", "per_sequence")
    placed = (
        pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)))
        .withColumn("place", F.row_number().over(shard.orderBy("doc_id", "start")) - 1)
        .withColumn("bin", F.floor(F.col("place") / F.col("per_sequence")))
    )
    before = (
        Window.partitionBy("shard", "per_sequence", "bin")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        ((F.col("shard") * (capacity + 1) + F.col("per_sequence")) * (1 << 20) + F.col("bin"))
        .alias("sequence_id"),
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
        *["ids"] * with_ids,
    )
