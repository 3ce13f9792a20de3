"""Share of benchmark items found, by length and edits, in invented texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sojourn.llm import decontamination


def found(items, texts, size):
    """(doc_id, item_id) pairs when the texts come in batches of the given size."""
    holder = type("Held", (), {"value": decontamination.index_items(items)})
    find = decontamination._find(holder, decontamination.MAX_DISTANCE)
    batches = [pa.record_batch({"doc_id": np.arange(i, min(i + size, len(texts))),
                                "text": pa.array(texts[i : i + size])}) for i in range(0, len(texts), size)]
    return {(d, i) for b in find(iter(batches)) for d, i in zip(b["doc_id"].to_pylist(), b["item_id"].to_pylist())}


@pytest.mark.parametrize("length", [3, 8, 9, 10, 12, 15, 17, 18, 20, 30, 59])
def test_recall_of_each_length(length):
    draw = random.Random(length)
    word = lambda: "w" + str(draw.randrange(3000))
    items = [(i, " ".join(word() for _ in range(length))) for i in range(200)]
    for edits in {0, length // 8, length // 4} if length > 8 else {0}:
        texts = []
        for _, text in items:
            words = text.split()
            for _ in range(edits):
                place = draw.randrange(len(words))
                words[place : place + draw.randrange(2)] = [word()] * draw.randrange(2)
            filler = [[word() for _ in range(draw.choice([0, 40]))] for _ in range(2)]
            texts.append(" ".join(filler[0] + words + filler[1]))
        pairs = found(items, texts, 200)
        own = sum(i == d for d, i in pairs) / len(items)
        assert own == 1 if edits == 0 or 8 < length < 18 else own >= 0.9, (edits, own)
        assert all(i == d for d, i in pairs)
        assert pairs == found(items, texts, 7)
