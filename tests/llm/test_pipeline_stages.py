"""Each pipeline stage on small made-up documents with odd rows and clashing column names."""

import os
import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = ("doc_id long, text string, n_chars long, secrets string, known string, quality_score double, "
          "label int, text_hash string")


def _text(draw, words, count=60):
    return " ".join(draw.choice(words) for _ in range(count))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents by id: 0-19 clean, 20-39 junk, then odd rows; with their labels and a benchmark."""
    draw = random.Random(4)
    clean = [a + b for a in ("mar", "lon", "tes", "vin", "sol") for b in ("ina", "ero", "ala", "umi", "eta")]
    junk = ["$$", "xxq", "zzk", "!!win", "qqj", "kxz"]
    texts = {i: _text(draw, clean) for i in range(20)} | {i: _text(draw, junk) for i in range(20, 40)}
    leaked = _text(draw, clean, 30)
    # An invented credential.
    texts |= {40: None, 41: "", 42: texts[3], 43: f"{texts[5]} {leaked} {texts[6]}",
              44: f"{_text(draw, clean)} password = Zq81kkWm30xP"}
    rows = [(i, t, None if t is None else len(t), "own", "own", -1.0, 7, "own") for i, t in texts.items()]
    rows.append(rows[7])
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i < 20), 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(
        os.path.join(folder, "benchmark.parquet"))
    return spark.createDataFrame(rows, SCHEMA), folder


def _kept(spark, corpus, stage):
    docs, folder = corpus
    found = STAGES[stage](spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all((r["secrets"], r["known"], r["quality_score"], r["label"], r["text_hash"])
               == ("own", "own", -1.0, 7, "own") for r in rows)
    return {r["doc_id"]: r for r in rows}


def test_quality_drops_junk_only(spark, corpus):
    kept = set(_kept(spark, corpus, "quality classifier"))
    assert kept >= {*range(20), 42, 43, 44} and not kept & set(range(20, 40))


def test_the_first_of_equal_documents_stays(spark, corpus):
    assert set(_kept(spark, corpus, "near duplicates")) == set(range(45)) - {42}


def test_only_the_document_with_a_benchmark_item_goes(spark, corpus):
    assert set(_kept(spark, corpus, "benchmark decontamination")) == set(range(45)) - {43}


def test_secrets_are_masked_and_lengths_follow(spark, corpus):
    kept = _kept(spark, corpus, "secret scan")
    before = {r["doc_id"]: r["text"] for r in corpus[0].collect()}
    assert set(kept) == set(before)
    assert "Zq81kkWm30xP" not in kept[44]["text"] and kept[44]["n_chars"] == len(kept[44]["text"])
    assert all(kept[i]["text"] == before[i] for i in [*range(20), 40, 41])


def test_every_document_is_packed(spark, corpus):
    docs, folder = corpus
    pieces = STAGES["packing"](spark, docs, folder).collect()
    assert {p["doc_id"] for p in pieces} == set(range(45))


@pytest.mark.parametrize("stage", list(STAGES))
def test_no_documents(spark, corpus, stage):
    docs, folder = corpus
    assert STAGES[stage](spark, docs.limit(0), folder).collect() == []
