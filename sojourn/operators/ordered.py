"""Order-dependent operators that stay balanced under key skew.

A window partitioned by destination sends every row of a destination to one
task.  When one destination holds a large share of the rows that task becomes
the job.  The helpers here avoid that:

* :func:`with_positions` numbers rows in a total order with a range-partitioned
  sort (Spark samples the keys, so a hot key is split across many tasks).
  Per-partition row counts -- one row per partition, a size bounded by the
  partition count -- give each partition its starting offset.
* :func:`with_places_before` does the same for rows that stand for many rows each.
* :func:`number_rows` numbers the rows of stored files without sorting them.

The sorted, numbered rows go to the shared checkpoint folder before the count
pass, so the count pass and the numbering pass read the same rows even when an
executor is lost between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.session import checkpoint_dir

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _attach_offsets(numbered: DataFrame, name: str, start: int) -> DataFrame:
    part = F.shiftright(F.col("_rid"), _PART_SHIFT)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: an unpartitioned window over it is bounded by the
    # partition count, and so is the broadcast below.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = numbered.join(F.broadcast(offsets), part == F.col("_part"))
    position = (F.col("_offset") + F.col("_rid")
                - F.shiftleft(F.col("_part"), _PART_SHIFT) + F.lit(start))
    return joined.withColumn(name, position.cast("long")).drop("_rid", "_part", "_offset")


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   start: int = 0) -> DataFrame:
    """Add ``name``: the row's rank in the total order ``order`` (``start``-based).

    Rows equal in every sort key get distinct, consecutive positions.
    """
    checkpoint_dir(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    return _attach_offsets(numbered.checkpoint(eager=True), name, start)


def with_places_before(df: DataFrame, order: list[Column], size: str, name: str) -> DataFrame:
    """Add ``name``: how many rows the rows before this one in ``order`` stand for, ``size`` each."""
    checkpoint_dir(df.sparkSession)
    numbered = (df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
                .withColumn("_part", F.shiftright(F.col("_rid"), _PART_SHIFT)))
    # One row per partition, as above.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy("_part").agg(F.sum(size).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy("_part").orderBy("_rid").rowsBetween(Window.unboundedPreceding, -1)
    return (numbered.withColumn(name, F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col(name) + F.col("_offset")).drop("_rid", "_part", "_offset"))


def number_rows(table: DataFrame, name: str = "id", start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... to a table as read from Parquet files.

    A row's number is its place in its file plus the rows of the files before it, so nothing is
    sorted or copied and a rerun over the same files gives the same numbers.
    """
    rows = table.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row"))
    sizes = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per file.
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (rows.join(offsets, "_file")
            .withColumn(name, (F.col("_offset") + F.col("_row") + start).cast("long"))
            .drop("_file", "_row", "_offset"))
