"""Equal rows kept once with their number, and written out again only where rows are wanted.

Repeated loads of one destination multiply in joins, so a result may hold far more rows than its inputs,
most of them equal.  Counted rows are small enough to shuffle and store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.operators.dealing import ROWS

#: Column that holds how many equal rows a counted row stands for.
COUNT = "_rows"
#: Equal rows that one stored row stands for at most, so that many of them spread over tasks.
BLOCK = 50_000
#: Tasks for a result of any size.
MOST_TASKS = 1_000


def counted(df: DataFrame, rows: Column | None = None) -> DataFrame:
    """Every different row of ``df`` once, with its number of rows; ``rows`` weighs rows counted before."""
    return df.groupBy(*[c for c in df.columns if c != COUNT]).agg(
        F.sum(F.lit(1) if rows is None else rows).alias(COUNT))


def tasks_for(rows: int) -> int:
    """Tasks among which so many rows are dealt."""
    return max(1, min(-(-rows // ROWS), MOST_TASKS))


def in_blocks(df: DataFrame, rows: int) -> DataFrame:
    """Counted rows that stand for ``rows`` rows in all, split into blocks and dealt evenly to tasks."""
    last = F.floor((F.col(COUNT) - 1) / BLOCK)
    blocks = df.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    size = F.least(F.lit(BLOCK), F.col(COUNT) - F.col("_block") * BLOCK)
    return blocks.withColumn(COUNT, size).drop("_block").repartition(tasks_for(rows))


def written_out(blocks: DataFrame) -> DataFrame:
    """The rows that the blocks stand for; equal rows follow each other, which Parquet stores as one run."""
    each = F.explode(F.sequence(F.lit(1), F.col(COUNT).cast("int")))
    return blocks.withColumn("_row", each).drop("_row", COUNT)
