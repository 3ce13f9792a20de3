"""Quality scores against votes counted one by one, and their memory. All texts are made up."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sojourn.llm import quality

SCHEMA = "doc_id long, text string, quality_score string, label int"


@pytest.fixture(scope="module")
def voters(spark):
    draw = random.Random(1)
    good = [(i, " ".join(draw.choices(["the", "old", "house", "stood."], k=40)), "x", 1) for i in range(60)]
    bad = [(100 + i, "".join(draw.choices("#$% !A1", k=200)), "x", 0) for i in range(20)]
    rows = spark.createDataFrame(good + bad, SCHEMA)
    return rows, quality.learn_voters(rows, rows)


def test_texts_without_trigrams_get_the_labelled_share(spark, voters):
    rows, _ = voters
    odd = spark.createDataFrame([(500, None, "x", 1), (501, "", "x", 1), (502, "ab", "x", 1), (None, "", "", 1)],
                                SCHEMA)
    found = quality.with_quality(rows.union(odd), rows).where("doc_id >= 500 or doc_id is null").collect()
    assert [r.quality_score for r in found] == [0.75] * 4
    assert quality.with_quality(odd.where("false"), rows).count() == 0


def test_scores_equal_votes_counted_one_by_one(voters):
    rows, known = voters
    texts = ["the old house", "AAA### 11", "a house of #1 old %", "über"]
    _, data, offsets = next(quality.text_slices(pa.array(texts)))
    scores = known.score(data, offsets)
    for text, score in zip(texts, scores):
        codes = quality._CLASS[np.frombuffer(text.encode(), dtype=np.uint8)]
        grams = Counter((int(a) * 32 + int(b)) * 32 + int(c) for a, b, c in zip(codes, codes[1:], codes[2:]))
        used = {known.column[g]: n for g, n in grams.items() if known.column[g] < len(known.weights)}
        vector = np.zeros(len(known.weights))
        for column, n in used.items():
            vector[column] = (n / sum(used.values())) ** 0.5 * known.weights[column]
        vector = vector @ known.axes
        if not vector.any():
            assert score == pytest.approx(known.labels.mean())
            continue
        nearest = sorted(((float(vector @ v) / np.linalg.norm(vector), y)
                          for v, y in zip(known.vectors, known.labels)), reverse=True)[: quality.NEIGHBOURS]
        votes = [max(s, 1e-3) ** quality.SHARPNESS for s, _ in nearest]
        assert score == pytest.approx(sum(v * y for v, (_, y) in zip(votes, nearest)) / sum(votes), abs=1e-3)


def test_short_texts_take_little_memory(voters):
    batch = pa.record_batch({"text": pa.array([f"a short text {i}" for i in range(10_000)])})
    holder = type("Held", (), {"value": voters[1]})
    tracemalloc.start()
    assert sum(len(x) for x in quality._score(holder)(iter([batch]))) == 10_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
