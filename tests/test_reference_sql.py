"""Each query with reference SQL returns the same rows as DuckDB running that SQL.

Doubles are compared after rounding to six places.
"""

import pytest

from compare import duckdb_rows, diff
from sojourn.plans import from_folder, jobs
from sojourn.plans.oracle import ORACLE_SQL
from sojourn.streaming import runs

# Queries whose rank column numbers every row once.
NUMBERS_ALL_ROWS = {"mart_best_time": "best_time_rank", "rescore_with_weights": "best_time_rank"}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, sf001, name):
    query = next(getattr(m, name) for m in (from_folder, jobs, runs) if hasattr(m, name))
    df = query(spark, sf001)
    columns, oracle_rows = duckdb_rows(sf001, ORACLE_SQL[name])
    assert columns == df.columns
    rows = [tuple(r) for r in df.collect()]
    if name in NUMBERS_ALL_ROWS:
        idx = df.columns.index(NUMBERS_ALL_ROWS[name])
        assert sorted(r[idx] for r in rows) == list(range(1, len(rows) + 1))
    problem = diff(rows, oracle_rows)
    assert not problem, problem
