"""Table input and output beyond the raw-table readers: JDBC, staged Parquet, raw appends.

Everything here is Spark's own data source API with the load conventions of
the raw layer: an empty input is skipped, every appended batch is stamped
with one load time, and names can be case-folded for stores that expect it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD_TIME = "fetched_at"


def stamp_load_time(df: DataFrame, as_of: _dt.datetime | None = None,
                    column: str = LOAD_TIME) -> DataFrame:
    """Add one load time for the whole batch (the given one, else the current local time)."""
    value = F.lit(as_of).cast("timestamp_ntz") if as_of else F.localtimestamp()
    return df.withColumn(column, value)


def fold_column_case(df: DataFrame, upper: bool = True) -> DataFrame:
    """Upper- or lower-case every column name."""
    return df.toDF(*[c.upper() if upper else c.lower() for c in df.columns])


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a whole database table, split into ``num_partitions`` range reads when a
    numeric ``partition_column`` and its bounds are given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=properties)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                as_of: _dt.datetime | None = None, batch_size: int = 1000) -> bool:
    """Append a batch to a database table, stamped with its load time.

    An empty batch is skipped (returns False).  Errors propagate to the caller.
    """
    if df.isEmpty():
        return False
    (stamp_load_time(df, as_of).write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))
    return True


def append_raw(df: DataFrame, table: str, as_of: _dt.datetime | None = None,
               upper_case: bool = False) -> bool:
    """Append a batch to an existing catalog table, stamped with its load time.

    The table must exist (create it with :func:`sojourn.plans.jobs.create_raw_tables`);
    an empty batch is skipped (returns False).
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table} does not exist")
    if df.isEmpty():
        return False
    batch = stamp_load_time(df, as_of)
    if upper_case:
        batch = fold_column_case(batch)
    batch.select(*spark.table(table).columns).write.insertInto(table)
    return True


def write_parquet_stage(df: DataFrame, uri: str) -> str:
    """Write ``df`` as Parquet to a staging key, replacing what was there; returns the key."""
    df.write.mode("overwrite").parquet(uri)
    return uri


def read_parquet_stage(spark: SparkSession, uri: str) -> DataFrame:
    """Read a staged Parquet key back."""
    return spark.read.parquet(uri)
