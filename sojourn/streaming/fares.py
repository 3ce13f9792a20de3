"""The recurring fare tracker: stream landed fares into the history, keep the trend current.

Every new fare changes the mean, signals and ranks of its destination's older rows.  The stored trend
therefore keeps what does not change: the fares themselves and how often each price occurs, both as
each micro-batch brought them.  A batch writes its own rows only, however long the history is, and
reading the trend adds the parts up.  Late fares need no watermark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sojourn.operators import quality as Q
from sojourn.operators.trend import fare_trend, price_counts
from sojourn.plans import loaders as L
from sojourn.plans.staging import stg_hist_flight
from sojourn.sources import payloads as P
from sojourn.sources.tables import RAW_SCHEMAS
from sojourn.streaming.landing import (BATCH_COLUMN, read_batches, read_landing, run_until_drained,
                                       write_batch)
from sojourn.streaming.parts import path_exists, read_parts, update_parts

# Hash buckets of destinations in the stored fare alerts: the unit of recomputation.
BUCKETS = 64

FARE_SCHEMA = "fetch_date date, location string, flight_price double"
COUNT_SCHEMA = "location string, flight_price double, fares long"


def merge_trend(new_history: DataFrame, mart_path: str, batch_id: int) -> None:
    """Add history rows to the stored trend; merging a batch again changes nothing."""
    fares = stg_hist_flight(new_history)
    # The fares come last: a batch counts once they are there.
    write_batch(price_counts(fares), os.path.join(mart_path, "price_counts"), batch_id)
    write_batch(fares, os.path.join(mart_path, "fares"), batch_id)


def read_trend(spark: SparkSession, mart_path: str) -> DataFrame:
    """The fare trend over all merged history rows."""
    fares = read_batches(spark, os.path.join(mart_path, "fares"), FARE_SCHEMA, keep_batch=True)
    counts = read_batches(spark, os.path.join(mart_path, "price_counts"), COUNT_SCHEMA, keep_batch=True)
    complete = fares.select(BATCH_COLUMN).distinct()
    return fare_trend(fares.drop(BATCH_COLUMN), counts=counts.join(complete, BATCH_COLUMN, "left_semi"))


def track_fares(spark: SparkSession, landing: str, base_history: DataFrame, out: str,
                files_per_batch: int | None = None, pattern: str | None = None,
                grain: str = "mean") -> DataFrame:
    """Stream landed fares into the history and bring the trend mart up to date per batch.

    ``grain`` is ``"mean"`` for one history row per response, its mean fare, or ``"offer"`` for one
    per kept offer.  ``base_history`` is the history as it stood before the tracker first ran (it
    is never rewritten).  Appended rows live under ``out/hist_flight_appended``, one partition per
    micro-batch; the mart lives under ``out/mart_hist_flight``.  Returns the mart.
    """
    grains = {"mean": L.fare_snapshots, "offer": L.flight_rows}
    columns = RAW_SCHEMAS["hist_flight"].fieldNames()
    mart_path, checkpoint = os.path.join(out, "mart_hist_flight"), os.path.join(out, "_checkpoint")
    if not path_exists(spark, checkpoint):
        merge_trend(base_history, mart_path, -1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = P.parse_flight_offers(batch.where(F.col("kind") == P.FLIGHT_OFFERS))
        fresh = grains[grain](parsed).select(*columns).persist()
        write_batch(fresh, os.path.join(out, "hist_flight_appended"), batch_id)
        merge_trend(fresh, mart_path, batch_id)
        fresh.unpersist()

    run_until_drained(read_landing(spark, landing, files_per_batch, pattern), checkpoint, handle,
                      "track_fares")
    return read_trend(spark, mart_path)


def track_fare_offers(spark: SparkSession, landing: str, base_history: DataFrame, out: str,
                      files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """The scheduled tracker: every offered fare joins the history, then the mart is checked.

    Each run adds a row to ``out/run_log``; a run with violations is logged as failed and the mart
    stays published.  Returns the mart.
    """
    trend = track_fares(spark, landing, base_history, out, files_per_batch, pattern, grain="offer")
    failed = Q.failed_checks(Q.fare_trend_report(trend))
    Q.run_outcome(spark, "track_fare_offers", failed).write.mode("append").parquet(
        os.path.join(out, "run_log"))
    return trend


def incremental_fare_trend(spark: SparkSession, history: str, store: str,
                           pattern: str | None = None) -> DataFrame:
    """Merge newly appended history files into a stored fare-trend mart.

    ``history`` is a folder of Parquet files that only ever grows.  The file stream's checkpoint in
    ``store`` knows the files already merged, so a run reads new files only.
    """
    mart_path = os.path.join(store, "mart")
    if path_exists(spark, history):
        reader = spark.readStream.schema(RAW_SCHEMAS["hist_flight"])
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        run_until_drained(reader.parquet(history), os.path.join(store, "_checkpoint"),
                          lambda batch, batch_id: merge_trend(batch, mart_path, batch_id),
                          "incremental_fare_trend")
    return read_trend(spark, mart_path)


ALERT_SCHEMA = T.StructType([
    *[RAW_SCHEMAS["responses"][c] for c in ("response_id", "location", "fetched_at", "landed_at")],
    T.StructField("price", T.DoubleType()), T.StructField("previous_low", T.DoubleType())])


def _with_previous_low(fares: DataFrame) -> DataFrame:
    """Lowest fare of the responses that landed before: within the day, and on earlier days."""
    earlier = (Window.unboundedPreceding, -1)
    dated = fares.withColumn("_day", F.struct("location", F.to_date("landed_at").alias("day")))
    in_day = Window.partitionBy("_day").orderBy("landed_at", "response_id").rowsBetween(*earlier)
    by_day = Window.partitionBy("_day.location").orderBy("_day.day").rowsBetween(*earlier)
    days = dated.groupBy("_day").agg(F.min("price").alias("_low")).select(
        "_day", F.min("_low").over(by_day).alias("_before"))
    low = F.least(F.min("price").over(in_day), "_before")
    return dated.join(days, "_day").withColumn("previous_low", low)


def new_low_fare_alerts(spark: SparkSession, landing: str, out: str,
                        files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Landed flight-offer responses whose lowest fare is below all earlier ones of the destination.

    Landing order decides, however files arrive, so each batch looks again at the destination
    buckets it touches.  The fares seen so far, with the low before each, live in ``out/fares``.
    """
    path, bucket = os.path.join(out, "fares"), F.pmod(F.hash("location"), F.lit(BUCKETS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = P.parse_flight_offers(batch.where(F.col("kind") == P.FLIGHT_OFFERS))
        lowest = F.array_min(F.transform("offers", lambda o: o["price"]))
        fresh = P.rows_where(parsed, F.col("reason").isNull() & lowest.isNotNull(),
                             *ALERT_SCHEMA.fieldNames()[:4], lowest.alias("price"))
        update_parts(fresh, path, ALERT_SCHEMA, bucket, batch_id, _with_previous_low)

    run_until_drained(read_landing(spark, landing, files_per_batch, pattern),
                      os.path.join(out, "_checkpoint"), handle, "new_low_fare_alerts")
    return read_parts(spark, path, ALERT_SCHEMA).where("price < previous_low")
