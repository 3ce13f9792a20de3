"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of signs. The vector of a letter trigram binds, by product,
the vectors of its letters, each permuted by its place; the profile of a text bundles, by sum, those
of its trigrams. A language's prototype is the profile of all its labelled texts, and a text gets the
language whose prototype has the greatest cosine with its own profile.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
UNKNOWN = "und"

_CODES = 1024
_letters: list[np.ndarray] = []


def _letter_codes() -> np.ndarray:
    """Code of every character: 0 for all but letters."""
    if not _letters:
        points = np.arange(sys.maxunicode + 1)
        letters = np.array([chr(i).isalpha() for i in range(len(points))])
        codes = np.where(letters, points % (_CODES - 1) + 1, 0)
        signs = np.random.default_rng(7).integers(0, 2, (_CODES, DIMENSIONS), dtype=np.int8) * 2 - 1
        _letters.extend([codes, np.roll(signs, 2, axis=1), np.roll(signs, 1, axis=1), signs])
    return _letters[0]


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter trigrams of the lower-cased text, with a gap between words, and counts."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = _letter_codes()[points]
    codes = np.concatenate(([0], codes, [0]))
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    if not codes.any():
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.unique((codes[:-2] * _CODES + codes[1:-1]) * _CODES + codes[2:], return_counts=True)


def profile(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bundle of the trigrams' vectors."""
    _letter_codes()
    total = np.zeros(DIMENSIONS, dtype=np.float64)
    for start in range(0, len(grams), 8192):
        part = grams[start : start + 8192]
        bound = _letters[1][part // _CODES**2] * _letters[2][part // _CODES % _CODES]
        bound *= _letters[3][part % _CODES]
        total += counts[start : start + 8192].astype(np.float32) @ bound.astype(np.float32)
    return total


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            sums[lang] = sums.get(lang, 0) + profile(*trigrams(text.as_py()))
    for lang, total in sums.items():
        yield pa.record_batch(
            {"lang": pa.array([lang] * DIMENSIONS), "place": np.arange(DIMENSIONS, dtype=np.int32),
             "value": total}
        )


@dataclass(frozen=True)
class Prototypes:
    languages: list[str]
    vectors: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and cosine; UNKNOWN and 0 for a text without letters."""
        grams, counts = trigrams(text or "")
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        own = profile(grams, counts)
        cosines = self.vectors @ own / max(float(np.linalg.norm(own)), 1e-12)
        best = int(np.argmax(cosines))
        return self.languages[best], float(np.clip(cosines[best], 0, 1))


def learn_prototypes(samples: DataFrame) -> Prototypes:
    """Prototypes from all of samples(text, lang); rows with a null in either are skipped.

    Executors bundle; one vector per language comes back.
    """
    rows = (
        samples.select("text", "lang").where("text is not null and lang is not null")
        .mapInArrow(_count, "lang string, place int, value double")
        .groupBy("lang", "place").agg(F.sum("value").alias("value")).orderBy("lang", "place")
        .collect()
    )
    vectors = np.array([row["value"] for row in rows]).reshape(-1, DIMENSIONS)
    lengths = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return Prototypes([row["lang"] for row in rows[::DIMENSIONS]], vectors / lengths)


def _predict(prototypes) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [prototypes.value.predict(text.as_py()) for text in batch["text"]]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": pa.array([x for x, _ in found], pa.string()),
                 "score": pa.array([x for _, x in found], pa.float64())}
            )

    return emit


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of docs(doc_id, text).

    score is the cosine with the chosen prototype, 0 to 1. Null texts and texts without letters get
    UNKNOWN. Equal cosines go to the first language by name. Further columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(prototypes)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _predict(known), "doc_id long, lang_pred string, score double"
    )
