"""Long texts that differ are told apart before their shingles are compared."""

import numpy as np

from sojourn.llm import near_duplicates as nd


def test_unlike_long_sets_are_no_candidates(spark):
    draw = np.random.default_rng(5)
    first, other = draw.integers(0, 2**63, (2, 3000), dtype=np.uint64)
    near = np.concatenate((first[:2800], other[:200]))
    count = np.array([3000])
    rows = [
        (i, 3000, 0, nd._parities(s, count).tolist(), nd._parities(s, count, nd._FINE_WORDS).tolist())
        for i, s in enumerate((first, near, other))
    ]
    sets = spark.createDataFrame(
        rows, "set_id long, n_shingles long, own long, parities array<long>, fine_parities array<long>"
    )
    pairs = spark.createDataFrame([(0, 1), (0, 2)], "a long, b long")
    assert [tuple(r) for r in nd._possible(pairs, sets, 80).collect()] == [(0, 1)]


def test_a_set_without_fine_parities_stays_a_candidate(spark):
    rows = [(0, 512, 0, [0] * 8, []), (1, 513, 0, [0] * 8, [0] * nd._FINE_WORDS)]
    sets = spark.createDataFrame(
        rows, "set_id long, n_shingles long, own long, parities array<long>, fine_parities array<long>"
    )
    pairs = spark.createDataFrame([(0, 1)], "a long, b long")
    assert nd._possible(pairs, sets, 80).count() == 1
