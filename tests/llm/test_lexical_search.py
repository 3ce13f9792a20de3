"""Ranked search against direct scores of all documents. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sojourn.llm import lexical_search
from sojourn.llm.words import text_slices

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SCHEMA = "{} long, text string, score long, rank string"


def terms(text):
    return TERM.findall((text or "").translate(str.maketrans(UPPER, UPPER.lower())))


def ranked(docs, items, top):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    documents = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    found = []
    for item in sorted({i for i, _ in items if i is not None}):
        wanted = {term for i, text in items if i == item for term in terms(text)}
        scores = []
        for doc, own in counts:
            norm = 100 - 50 + 50 * sum(own.values()) * documents // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1)))
                * (1_000_000_000 * own[t] // (1000 * own[t] + 20 * norm)) for t in wanted if own[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score)
                  for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return found


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    word = lambda: draw.choice(["É", "x-", "Ab", "ß9", "q"]) + str(int(draw.expovariate(0.02)))
    docs = [(i, " ".join(word() for _ in range(draw.choice([3, 40, 300])))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "..!"), (None, docs[0][1]), (403, docs[7][1]),
             (404, docs[7][1]), (7, docs[7][1]), (405, "q1 " * 50_000)]
    items = [(i, " ".join(word() for _ in range(draw.randrange(1, 40)))) for i in range(40)]
    return docs, items + [(50, None), (51, "?"), (None, "Ab1"), (52, "nowhere"), (3, "Ab1 Ab2"), (4, docs[7][1])]


@pytest.mark.parametrize("width,top", [(1024, 50), (8, 5)])
def test_finds_what_direct_scores_find(spark, texts, width, top):
    docs, items = texts
    frames = [spark.createDataFrame([(*row, 1, "r") for row in rows], SCHEMA.format(name))
              for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    found = lexical_search.search(*frames, top=top, width=width).collect()
    assert sorted(map(tuple, found)) == ranked(docs, items, top)


def test_blocks_of_items_give_the_same(spark, texts, monkeypatch):
    docs, items = texts
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 25)
    docs, items = docs[:100], items[:40]
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 50)


def test_bounds_spare_most_exact_scores():
    draw = random.Random(6)
    texts = pa.array([" ".join(str(int(draw.paretovariate(0.5))) for _ in range(60)) for _ in range(20_000)])
    queries = lexical_search.read_queries([(i, texts[i].as_py()) for i in range(10)])
    weights = lexical_search.Weights(20_000, 1_200_000, np.full(len(queries.vocabulary), 1000))
    ranking = lexical_search.Ranking(queries, weights, 10, 1024)
    for row, data, offsets in text_slices(texts, 100_000):
        ranking.add(np.arange(row, row + len(offsets) - 1), lexical_search._terms(data, offsets))
    assert ranking.rescored < 0.2 * 10 * 20_000


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{name} long, text string")
                   for name in ("doc_id", "item_id"))
    assert lexical_search.search(docs.where("false"), items).count() == 0
    assert lexical_search.search(docs, items.where("false")).count() == 0
