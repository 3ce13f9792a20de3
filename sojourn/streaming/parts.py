"""Stored tables that micro-batches update part by part, safe against crashes and replays.

A table is divided into parts, such as days or destination buckets.  Every part has two slots.  A
batch reads a part's newest rows from one slot and writes the updated rows, marked with the batch's
number, to the other, so a crash never harms the rows that a replay starts from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART, SLOT, BATCH = "part", "slot", "written_by"


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType()),
                         T.StructField(PART, T.StringType()), T.StructField(SLOT, T.IntegerType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def _newest(rows: DataFrame) -> DataFrame:
    """The slot that holds each part's newest rows: one row per part."""
    return rows.groupBy(PART).agg(F.max_by(SLOT, BATCH).alias(SLOT))


def read_parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest rows of every part."""
    rows = _stored(spark, path, schema)
    return rows.join(_newest(rows), [PART, SLOT]).select(*schema.fieldNames())


def update_parts(fresh: DataFrame, path: str, schema: T.StructType, part: Column, batch_id: int,
                 merge: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the parts that ``fresh`` touches by ``merge`` of their stored and fresh rows.

    ``part`` computes a row's part, never NULL, from columns that both ``fresh`` and the merged
    rows have.  Other parts are neither read nor written.
    """
    before = _stored(fresh.sparkSession, path, schema).where(F.col(BATCH) < batch_id)
    touched = fresh.select(part.cast("string").alias(PART)).distinct()
    slots = touched.join(_newest(before), PART, "left")
    old = before.join(slots, [PART, SLOT], "left_semi").select(*fresh.columns)
    merged = merge(fresh.unionByName(old)).select(*schema.fieldNames())
    free = slots.select(PART, (1 - F.coalesce(SLOT, F.lit(1))).alias(SLOT))
    (merged.withColumn(PART, part.cast("string")).join(free, PART)
     .withColumn(BATCH, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART, SLOT).parquet(path))
