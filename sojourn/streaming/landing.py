"""Structured Streaming over the landing zone of API responses.

Responses arrive as Parquet files in a landing folder, in landing order.  The
streams below read that folder with the file source, which records every file
it has processed in the checkpoint, so a restart resumes after the last
committed batch.  Sinks are written with ``foreachBatch`` into tables
partitioned by the micro-batch id, each batch overwriting only its own
partition (dynamic partition overwrite): replaying a batch after a failure
rewrites the same rows instead of appending them twice.

Results never depend on batch boundaries, so a landing folder can be drained
in one ``availableNow`` run or over many.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.plans import loaders as L
from sojourn.plans.reports import latest_of_hours
from sojourn.sources import payloads as P
from sojourn.sources.tables import RAW_SCHEMAS
from sojourn.streaming.parts import path_exists, read_parts, update_parts

BATCH_COLUMN = "batch_id"


def read_landing(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                 pattern: str | None = None) -> DataFrame:
    """Stream of response rows from the landing folder.

    ``pattern`` restricts the stream to matching file names in the folder;
    ``files_per_batch`` caps how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["responses"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(landing)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own partition, replacing it on a replay."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH_COLUMN).parquet(path))


def read_batches(spark: SparkSession, path: str, schema, keep_batch: bool = False) -> DataFrame:
    """All rows written by :func:`write_batch`, with the batch's number only if asked for."""
    if path_exists(spark, path):
        rows = spark.read.schema(schema).parquet(path)
    else:
        rows = spark.createDataFrame([], schema)
    if not keep_batch:
        return rows.drop(BATCH_COLUMN)
    known = F.col(BATCH_COLUMN) if BATCH_COLUMN in rows.columns else F.lit(None)
    return rows.withColumn(BATCH_COLUMN, known.cast("long"))


def run_until_drained(stream: DataFrame, checkpoint: str, handler, name: str) -> None:
    """Process everything landed so far, then stop (``availableNow`` trigger)."""
    query = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).foreachBatch(handler).start())
    query.awaitTermination()


def stream_flight_offers(spark: SparkSession, landing: str, out: str,
                         files_per_batch: int | None = None,
                         pattern: str | None = None) -> DataFrame:
    """Flatten newly landed flight-offer responses into flight rows; rejects to quarantine.

    Layout under ``out``: ``flight/``, ``quarantine/`` and ``_checkpoint/``.
    Returns every flight row written so far.
    """
    flight_path, quarantine_path = os.path.join(out, "flight"), os.path.join(out, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = P.parse_flight_offers(batch.where(F.col("kind") == P.FLIGHT_OFFERS)).persist()
        write_batch(L.flight_rows(parsed), flight_path, batch_id)
        write_batch(P.rows_where(parsed, F.col("reason").isNotNull(), "response_id", "location",
                                 "kind", "fetched_at", "reason"),
                    quarantine_path, batch_id)
        parsed.unpersist()

    run_until_drained(read_landing(spark, landing, files_per_batch, pattern),
                      os.path.join(out, "_checkpoint"), handle, "flight_offers")
    return read_batches(spark, flight_path, RAW_SCHEMAS["flight"])


def stream_fare_snapshots(spark: SparkSession, landing: str, history: str,
                          checkpoint: str, files_per_batch: int | None = None,
                          pattern: str | None = None) -> DataFrame:
    """Append one mean-fare row per landed flight-offer response to ``history``.

    Rows keep the response's ``fetched_at``, so late responses land at their
    fetch time.  Returns every row appended so far.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = P.parse_flight_offers(batch.where(F.col("kind") == P.FLIGHT_OFFERS))
        write_batch(L.fare_snapshots(parsed), history, batch_id)

    run_until_drained(read_landing(spark, landing, files_per_batch, pattern), checkpoint, handle,
                      "fare_snapshots")
    return read_batches(spark, history, RAW_SCHEMAS["hist_flight"])


def stream_quarantine_counts(spark: SparkSession, landing: str, out: str,
                             files_per_batch: int | None = None,
                             pattern: str | None = None) -> DataFrame:
    """Running count of landed and rejected responses per kind and landing day.

    A stateful streaming aggregation keyed by (kind, landing day) in update
    mode: each batch emits the keys it changed with their running totals.
    The state holds one row per kind and calendar day, a size set by the
    calendar rather than by the number of responses.  A response counts on
    the day it landed, so once landing has moved on, a day's counts are final.
    """
    counts_path = os.path.join(out, "counts")
    stream = (read_landing(spark, landing, files_per_batch, pattern)
              .select("kind", F.to_date("landed_at").alias("landed_day"),
                      P.rejection_reason().isNotNull().alias("rejected"))
              .groupBy("kind", "landed_day")
              .agg(F.count(F.lit(1)).alias("landed"), F.count_if("rejected").alias("rejected")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, counts_path, batch_id)

    query = (stream.writeStream.queryName("quarantine_counts").outputMode("update")
             .option("checkpointLocation", os.path.join(out, "_checkpoint"))
             .trigger(availableNow=True).foreachBatch(handle).start())
    query.awaitTermination()
    updates = read_batches(spark, counts_path,
                           "kind string, landed_day date, landed bigint, rejected bigint")
    # Later updates of a key carry the running totals, so the latest is the largest.
    return (updates.groupBy("kind", "landed_day")
            .agg(F.max("landed").alias("landed"), F.max("rejected").alias("rejected")))


def stream_hourly_weather(spark: SparkSession, landing: str, out: str,
                          files_per_batch: int | None = None,
                          pattern: str | None = None) -> DataFrame:
    """Upsert landed hourly weather into a latest-value-per-hour table.

    Each batch merges its rows with the stored ones of the days it touches, keeping the latest
    fetch of each hour, so an older fetch landing late never overwrites a newer one.
    """
    table, schema = os.path.join(out, "latest_weather"), RAW_SCHEMAS["weather"]
    day = F.coalesce(F.col("hour_date").cast("string"), F.lit("none"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = P.parse_hourly_weather(batch.where(F.col("kind") == P.HOURLY_WEATHER))
        update_parts(L.hourly_rows(parsed), table, schema, day, batch_id, latest_of_hours)

    run_until_drained(read_landing(spark, landing, files_per_batch, pattern),
                      os.path.join(out, "_checkpoint"), handle, "hourly_weather")
    return read_parts(spark, table, schema)
