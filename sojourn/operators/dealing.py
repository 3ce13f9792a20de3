"""Rows dealt to tasks before they are grouped.

Spark groups every input split by itself before it shuffles.  That saves little where most rows are
different, and a split of well-compressed rows holds tens of millions of them, all kept in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task is to group, as long as MOST_TASKS suffice.
ROWS = 500_000
#: Spark writes rows for up to so many tasks straight to files; for more it would sort them in memory.
MOST_TASKS = 200


def dealt(df: DataFrame, keys: list[str] | None = None, rows: int | None = None) -> DataFrame:
    """``df`` with the rows that agree on ``keys`` in one task; a small table stays as it is.

    Keys are all columns unless given.  Floating-point ones are left out, as equal values (0.0 and
    -0.0) may have different hashes.  ``rows`` saves the count where the caller knows it.
    """
    kinds = dict(df.dtypes)
    hashed = [c for c in keys or df.columns if kinds[c] not in ("double", "float")]
    rows = df.count() if rows is None else rows
    if rows <= ROWS or not hashed:
        return df
    return df.repartition(min(-(-rows // ROWS), MOST_TASKS), *hashed)
