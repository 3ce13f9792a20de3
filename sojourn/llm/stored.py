"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from sojourn.session import scratch_path

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def store(frame: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write frame as Parquet under the checkpoint folder and return the written table.

    The table outlives lost executors, cuts the lineage and lets later steps read single columns.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path, compression=compression)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that store returned, as soon as no later step reads them."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
