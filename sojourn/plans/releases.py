"""Table versions of a warehouse, replaced together by one final switch.

A table that is replaced is written to a new folder under ``<warehouse>/_versions``, beside the rows it
replaces.  Which folder is current stands in a numbered list there; the highest number counts.  A
release writes any number of tables and then adds one list, by renaming a finished file, so whoever
opens the warehouse sees all of a release or nothing of it, wherever a run may have stopped.  Replaced
folders stay until their owner removes them.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

VERSIONS = "_versions"
_LIST = re.compile(r"tables-(\d+)\.json")

#: Tables written by the releases under way: warehouse -> table -> folder.
_pending: dict[str, dict[str, str]] = {}


def _files(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _latest(spark: SparkSession, warehouse: str) -> int:
    """Number of the list that counts; 0 without any."""
    folder, files = _files(spark, os.path.join(warehouse, VERSIONS))
    if not files.exists(folder):
        return 0
    names = [_LIST.fullmatch(status.getPath().getName()) for status in files.listStatus(folder)]
    return max((int(name[1]) for name in names if name), default=0)


def visible_folders(spark: SparkSession, warehouse: str) -> dict[str, str]:
    """The current folders, and within a release also those that it has written so far."""
    return current_folders(spark, warehouse) | _pending.get(warehouse, {})


def current_folders(spark: SparkSession, warehouse: str) -> dict[str, str]:
    """Folder of every table that was ever replaced, by its qualified name."""
    number = _latest(spark, warehouse)
    if not number:
        return {}
    path = os.path.join(warehouse, VERSIONS, f"tables-{number}.json")
    listed = json.loads(spark.read.text(path, wholetext=True).first()[0])
    return {name: os.path.join(warehouse, VERSIONS, folder) for name, folder in listed.items()}


def new_folder(warehouse: str, name: str) -> str:
    return os.path.join(warehouse, VERSIONS, f"{name}-{uuid.uuid4().hex[:12]}")


def switch(spark: SparkSession, warehouse: str, folders: dict[str, str]) -> None:
    """Make the given folders the current ones of their tables, all at once."""
    number = _latest(spark, warehouse)
    listed = current_folders(spark, warehouse) | folders
    text = json.dumps({name: os.path.basename(folder) for name, folder in sorted(listed.items())})
    draft, files = _files(spark, os.path.join(warehouse, VERSIONS, f"draft-{uuid.uuid4().hex[:12]}"))
    out = files.create(draft, False)
    out.writeBytes(text)
    out.close()
    final, _ = _files(spark, os.path.join(warehouse, VERSIONS, f"tables-{number + 1}.json"))
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"another release of {warehouse} came first")


def written(spark: SparkSession, warehouse: str, name: str, folder: str) -> None:
    """Note a completely written table: current with its release, or at once outside of one."""
    if warehouse in _pending:
        _pending[warehouse][name] = folder
    else:
        switch(spark, warehouse, {name: folder})


@contextmanager
def release(spark: SparkSession, warehouse: str) -> Iterator[None]:
    """Tables replaced inside become current together at the end, and not at all after an error."""
    if warehouse in _pending:  # part of a larger release
        yield
        return
    _pending[warehouse] = {}
    try:
        yield
        if _pending[warehouse]:
            switch(spark, warehouse, _pending[warehouse])
    finally:
        del _pending[warehouse]
