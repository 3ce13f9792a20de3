"""Document quality by nearest-neighbour voting among labelled documents.

Texts become vectors of a latent semantic space over character-class trigrams, which show layout,
shouting, stray signs and repetition whatever the language. A bounded sample of labelled documents is
broadcast with its vectors; every document is compared with all of them in exact blocked cosine
products, and the labels of its nearest neighbours vote in proportion to their similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm.memory import releasing
from sojourn.llm.stored import store
from sojourn.llm.words import text_slices

#: Labelled documents of each class that are fitted at most.
SAMPLE_PER_CLASS = 2000
#: Commonest trigrams of the sample, from which the space is built.
TRIGRAMS = 2048
DIMENSIONS = 64
NEIGHBOURS = 25
SHARPNESS = 16
THRESHOLD = 0.3

# Texts whose trigram counts are held at once.
_TEXTS = 512

_CLASSES = 32
_CLASS = np.full(256, 31, dtype=np.int64)  # control characters and the like
_CLASS[0x80:] = 30
_CLASS[97:123] = 1
_CLASS[[97, 101, 105, 111, 117]] = 2
_CLASS[65:91] = 3
_CLASS[48:58] = 4
for _number, _sign in enumerate(" \n.,!?|*#$%&@'\"()-/:;=_<>", start=5):
    _CLASS[ord(_sign)] = min(_number, 29)


def _counts(data: np.ndarray, offsets: np.ndarray, column: np.ndarray, width: int) -> np.ndarray:
    """Trigram counts of each text; column maps a trigram to its column, or to width if unused."""
    codes = _CLASS[data]
    trigrams = (codes[:-2] * _CLASSES + codes[1:-1]) * _CLASSES + codes[2:]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(trigrams)]
    inside = np.arange(len(trigrams)) + 2 < offsets[text + 1]
    cells = text[inside] * (width + 1) + column[trigrams[inside]]
    flat = np.bincount(cells, minlength=(len(offsets) - 1) * (width + 1))
    return flat.reshape(-1, width + 1)[:, :width]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class Voters:
    """Labelled vectors and the way texts get theirs."""

    column: np.ndarray
    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        counts = _counts(data, offsets, self.column, len(self.weights))
        shares = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        return _unit((shares * self.weights).astype(np.float32) @ self.axes)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest votes; texts without a known trigram get that of all."""
        if not len(self.labels):
            return np.full(len(offsets) - 1, 0.5)
        vectors = self.embed(data, offsets)
        cosines = vectors @ self.vectors.T
        count = min(NEIGHBOURS, cosines.shape[1])
        nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        similar = np.take_along_axis(cosines, nearest, 1).astype(np.float64)
        votes = np.maximum(similar, 1e-3) ** SHARPNESS
        scores = (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)
        return np.clip(np.where(vectors.any(axis=1), scores, self.labels.mean()), 0, 1)


def fit_voters(counts: np.ndarray, labels: np.ndarray, column: np.ndarray) -> Voters:
    """Latent semantic vectors of labelled texts from their trigram counts.

    column maps a trigram to its column of counts. Without texts every score is one half.
    """
    held = (counts > 0).sum(axis=0)
    weights = (np.log((1 + len(counts)) / (1 + held)) + 0.1).astype(np.float32)
    weighted = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * weights
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    axes = axes[:, ::-1][:, :DIMENSIONS].astype(np.float32)
    return Voters(column, weights, axes, _unit(weighted @ axes).astype(np.float32),
                  labels.astype(np.float32))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """(text, label) of at most per_class documents of each label, chosen by a hash of the id."""
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", "label")
    chosen = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for value in (0, 1)
    ]
    ids = F.broadcast(chosen[0].union(chosen[1]).distinct())
    return store(
        docs.select("doc_id", "text").join(ids, "doc_id").where("text is not null")
        .select("text", F.col("label").cast("int").alias("label")),
        "labelled",
    )


def _held_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts that hold each trigram."""
    every = np.arange(_CLASSES**3)
    held = np.zeros(len(every), dtype=np.int64)
    for batch in batches:
        for _, data, offsets in text_slices(batch["text"], slice_texts=32):
            held += (_counts(data, offsets, every, len(every)) > 0).sum(axis=0)
    found = np.flatnonzero(held)
    yield pa.record_batch({"trigram": pa.array(found, pa.int32()), "n": pa.array(held[found])})


def _trigram_rows(column: np.ndarray, width: int) -> Callable:
    """Counts of the chosen trigrams of each text, as packed 32-bit numbers."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"], slice_texts=_TEXTS):
                counts = _counts(data, offsets, column, width).astype("<f4")
                yield pa.record_batch({
                    "label": batch["label"].slice(row, len(counts)),
                    "counts": pa.array([x.tobytes() for x in counts], pa.binary()),
                })

    return emit


def learn_voters(docs: DataFrame, labels: DataFrame) -> Voters:
    """Voters from a bounded sample of labelled documents.

    The executors count; TRIGRAMS numbers for each text of the sample are what reaches the driver,
    however long the texts are.
    """
    sample = labelled_sample(docs, labels)
    commonest = (
        sample.select("text").mapInArrow(_held_trigrams, "trigram int, n long")
        .groupBy("trigram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "trigram").limit(TRIGRAMS)
    )
    used = np.sort(np.array([row["trigram"] for row in commonest.collect()], dtype=np.int64))
    column = np.full(_CLASSES**3, len(used))
    column[used] = np.arange(len(used))
    rows = sample.mapInArrow(_trigram_rows(column, len(used)), "label int, counts binary")
    table = rows.orderBy("label", "counts").toArrow()
    packed = b"".join(x.as_py() for x in table["counts"])
    counts = np.frombuffer(packed, dtype="<f4").reshape(len(table), len(used))
    return fit_voters(counts, table["label"].to_numpy(), column)


def _score(voters) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"], slice_texts=_TEXTS):
                part = batch.slice(row, len(offsets) - 1)
                scores = pa.array(voters.value.score(data, offsets), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, scores], names=[*part.schema.names, "quality_score"]
                )

    return emit


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs with quality_score, 0 to 1, higher where label 1 is likelier.

    labels(doc_id, label) are the documents to learn from; labels other than 0 and 1 are ignored.
    Only the text decides a score. Null and empty texts, and others without a trigram that the labelled
    ones have, get the share of label 1 in the sample.
    A column quality_score that docs has already is replaced.
    """
    voters = docs.sparkSession.sparkContext.broadcast(learn_voters(docs, labels))
    plain = docs.drop("quality_score")
    schema = plain.withColumn("quality_score", F.lit(0.0)).schema
    return plain.mapInArrow(releasing(_score(voters)), schema)
