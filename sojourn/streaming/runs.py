"""Run the streaming jobs against a folder of raw Parquet tables.

Each function takes ``(spark, folder)``, streams the ``responses`` files of
that folder as the landing zone, writes its sink and checkpoint under a fresh folder
beneath the session's checkpoint folder, drains everything landed so far and
returns the sink's rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sojourn.session import scratch_path
from sojourn.sources.tables import read_table, table_path
from sojourn.streaming import best_time, fares, landing


def landing_zone(spark: SparkSession, folder: str,
                 name: str = "responses") -> tuple[str, str | None]:
    """Folder to stream a table's files from, and the file-name filter it needs.

    A table of several part files is its own landing zone; a single file is picked out of the folder
    that holds it, as streams read folders only.
    """
    table = table_path(folder, name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (table, None) if files.getFileStatus(path).isDirectory() else (folder, path.getName())


def stream_flight_offers(spark: SparkSession, folder: str) -> DataFrame:
    landed, pattern = landing_zone(spark, folder)
    return landing.stream_flight_offers(spark, landed, scratch_path(spark, "flight-stream"),
                                        pattern=pattern)


def stream_fare_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    landed, pattern = landing_zone(spark, folder)
    out = scratch_path(spark, "fare-snapshots")
    return landing.stream_fare_snapshots(spark, landed, os.path.join(out, "hist_flight"),
                                         os.path.join(out, "_checkpoint"), pattern=pattern)


def stream_hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    landed, pattern = landing_zone(spark, folder)
    return landing.stream_hourly_weather(spark, landed, scratch_path(spark, "weather-stream"),
                                         pattern=pattern)


def stream_quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    landed, pattern = landing_zone(spark, folder)
    return landing.stream_quarantine_counts(spark, landed, scratch_path(spark, "quarantine-counts"),
                                            pattern=pattern)


def track_fares(spark: SparkSession, folder: str) -> DataFrame:
    landed, pattern = landing_zone(spark, folder)
    return fares.track_fares(spark, landed, read_table(spark, folder, "hist_flight"),
                             scratch_path(spark, "fare-tracker"), pattern=pattern)


def track_fare_offers(spark: SparkSession, folder: str) -> DataFrame:
    landed, pattern = landing_zone(spark, folder)
    return fares.track_fare_offers(spark, landed, read_table(spark, folder, "hist_flight"),
                                   scratch_path(spark, "offer-tracker"), pattern=pattern)


def incremental_fare_trend(spark: SparkSession, folder: str) -> DataFrame:
    history, pattern = landing_zone(spark, folder, "hist_flight")
    return fares.incremental_fare_trend(spark, history, scratch_path(spark, "fare-trend-store"),
                                        pattern)


def new_low_fare_alerts(spark: SparkSession, folder: str) -> DataFrame:
    landed, pattern = landing_zone(spark, folder)
    return fares.new_low_fare_alerts(spark, landed, scratch_path(spark, "fare-alerts"),
                                     pattern=pattern)


def live_best_time(spark: SparkSession, folder: str) -> DataFrame:
    landed, pattern = landing_zone(spark, folder)
    return best_time.live_best_time(spark, landed, scratch_path(spark, "live-best-time"),
                                    pattern=pattern)
