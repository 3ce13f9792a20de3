"""Maps of the hashes that occur in a corpus, and the rows they are made from."""

import numpy as np

from sojourn.llm import near_duplicates
from sojourn.llm.repeats import BITS, bit_rows, look_up, occurrence_maps


def test_maps_know_what_occurs_once_and_more_often(spark):
    positions = np.random.default_rng(5).integers(0, 1 << 22, 50_000)
    rows = spark.range(3, numPartitions=3).mapInArrow(
        lambda batches: bit_rows(positions[int(i) :: 3] for b in batches for i in b["id"].to_pylist()), BITS)
    once, often = occurrence_maps(rows, 22)
    count = np.bincount(positions, minlength=1 << 22)
    every = np.arange(1 << 22)
    assert (look_up(once, every) == (count > 0)).all()
    assert (look_up(often, every) == (count > 1)).all()


def test_a_position_takes_about_two_bytes():
    positions = np.random.default_rng(5).integers(0, 1 << 28, 4_000_000)
    assert sum(batch.nbytes for batch in bit_rows([positions])) < 3 * len(positions)


def test_map_grows_with_the_corpus():
    assert near_duplicates._map_size(3_000_000) > near_duplicates._map_size(250_000)
