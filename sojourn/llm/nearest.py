"""Nearest neighbours by inner product over one-bit codes of rotated vectors.

Every vector is turned by the same random rotation and kept as one sign bit per dimension, its length
and the cosine between the vector and its signs. Those give an unbiased estimate of the inner product
with any query, and a bound on its error. Only vectors whose upper bound reaches the lower bounds of
enough others are compared exactly, on the original components in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
#: Standard deviations of the estimate that the bounds allow for.
CONFIDENCE = 3.0
#: Vectors and queries that one task compares.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096


@cache
def _rotation(dimensions: int) -> np.ndarray:
    square = np.random.default_rng(5).standard_normal((dimensions, dimensions))
    return np.linalg.qr(square)[0]


_CODED = "vec_id long, dimensions int, embedding array<double>, code binary, length double, agreement double"


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.array(batch["embedding"].value_lengths())
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            vectors = part["embedding"].flatten().to_numpy().reshape(-1, size)
            turned = vectors @ _rotation(int(size))
            length = np.linalg.norm(vectors, axis=1)
            agreement = np.abs(turned).sum(axis=1) / (length * np.sqrt(size))
            codes = np.packbits(turned > 0, axis=1)
            yield pa.record_batch(
                [part["vec_id"], pa.array(np.full(len(part), size, dtype=np.int32)),
                 part["embedding"], pa.array([x.tobytes() for x in codes], pa.binary()),
                 pa.array(length), pa.array(agreement)],
                names=["vec_id", "dimensions", "embedding", "code", "length", "agreement"],
            )


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, size)


_FOUND = "query_id long, vec_id long, score double"


def _search(neighbours: int, confidence: float) -> Callable:
    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(vectors):
            size = vectors["dimensions"][0].as_py()
            asked, known = _matrix(queries["embedding"], size), _matrix(vectors["embedding"], size)
            ids = vectors["vec_id"].to_numpy()
            packed = np.frombuffer(b"".join(vectors["code"].to_pylist()), dtype=np.uint8)
            bits = np.unpackbits(packed.reshape(len(ids), -1), axis=1)[:, :size]
            signs = (bits.astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
            length, agreement = vectors["length"].to_numpy(), vectors["agreement"].to_numpy()
            scale = (length / agreement).astype(np.float32)
            spread = length * np.sqrt(np.maximum(1 - agreement**2, 0)) / agreement
            spread = (confidence * spread / np.sqrt(max(size - 1, 1))).astype(np.float32)
            turned = (asked @ _rotation(size)).astype(np.float32)
            reach = np.linalg.norm(asked, axis=1)
            query_ids = queries["vec_id"].to_numpy()
            for start in range(0, len(query_ids), 256):
                estimates = (turned[start : start + 256] @ signs.T) * scale
                for row, estimate in enumerate(estimates, start):
                    other = ids != query_ids[row]
                    margin = spread * np.float32(reach[row]) + np.float32(1e-6)
                    low = np.where(other, estimate - margin, -np.inf)
                    count = min(neighbours, len(low))
                    least = np.partition(low, len(low) - count)[len(low) - count]
                    chosen = np.flatnonzero(other & (estimate + margin >= least))
                    exact = (known[chosen] * asked[row]).sum(axis=1)
                    order = np.lexsort((ids[chosen], -exact))[:neighbours]
                    found["query_id"].append(np.full(len(order), query_ids[row]))
                    found["vec_id"].append(ids[chosen[order]])
                    found["score"].append(exact[order])
        return pa.table(
            {name: pa.array(np.concatenate(x) if x else [], pa.float64() if name == "score"
                            else pa.int64()) for name, x in found.items()}
        )

    return compare


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    neighbours: int = NEIGHBOURS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """(query_id, rank, vec_id, score): nearest rows of vectors(vec_id, embedding) to the queries.

    Queries are the rows for which the SQL condition is_query holds; candidates are all rows but
    those with the query's own vec_id. score is the inner product in double precision, rank counts
    from 1, and equal scores go to the smaller vec_id. Vectors that are null or zero, or hold null
    or non-finite components, take no part, and neither do rows without vec_id; vectors of different
    length are never compared. A repeated vec_id with the same vector counts once. Blocks of vectors
    meet blocks of queries, so no task or broadcast grows with the table.
    """
    usable = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.expr(is_query).alias("is_query"),
    ).where(
        "vec_id is not null and size(embedding) > 0"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x != 0)"
    ).dropDuplicates(["vec_id", "embedding"])
    total, asked = usable.agg(F.count("*"), F.count_if("is_query")).first()
    vector_blocks, query_blocks = total // BLOCK_VECTORS + 1, asked // BLOCK_QUERIES + 1

    def block(name: str, count: int) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(name)

    def every(name: str, count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    coded = usable.select("vec_id", "embedding").mapInArrow(_encode, _CODED).select(
        "*", block("vector_block", vector_blocks), every("query_block", query_blocks)
    )
    queries = usable.where("is_query").select(
        "vec_id", F.size("embedding").alias("dimensions"), "embedding",
        block("query_block", query_blocks), every("vector_block", vector_blocks),
    )
    keys = ["query_block", "vector_block", "dimensions"]
    found = queries.groupBy(*keys).cogroup(coded.groupBy(*keys)).applyInArrow(
        _search(neighbours, confidence), _FOUND
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= neighbours
    ).select("query_id", "rank", "vec_id", "score")
