"""Intermediate tables leave the checkpoint folder once no later step reads them."""

import os

import pytest

from sojourn.llm import near_duplicates
from sojourn.llm.stored import discard, store
from sojourn.session import checkpoint_dir


def _stored(spark):
    folder = checkpoint_dir(spark).removeprefix("file:")
    return {os.path.join(folder, name) for name in os.listdir(folder)}


def test_only_the_discarded_table_is_deleted(spark):
    before = _stored(spark)
    kept, dropped = (store(spark.range(n), "numbers") for n in (3, 5))
    assert len(_stored(spark) - before) == 2
    discard(dropped)
    assert len(_stored(spark) - before) == 1 and kept.count() == 3


def test_tables_that_were_not_stored_are_refused(spark, tmp_folder):
    spark.range(3).write.parquet(f"{tmp_folder}/own")
    with pytest.raises(KeyError):
        discard(spark.read.parquet(f"{tmp_folder}/own"))
    assert os.path.isdir(f"{tmp_folder}/own")


def test_near_duplicates_leave_no_shingles_behind(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [words, [*words[:-1], "x"], ["y", *words[1:]], [f"v{i}" for i in range(60)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    before = _stored(spark)
    groups = near_duplicates.near_duplicate_groups(docs)
    columns = {c for path in _stored(spark) - before for c in spark.read.parquet(path).columns}
    assert "set_id" in columns and "shingles" not in columns and "key" not in columns
    assert sorted((r.doc_id, r.component_id) for r in groups.collect()) == [(0, 0), (1, 0), (2, 0), (3, 3)]
