"""The best-time mart kept current as responses land.

Each batch stores the newest monthly rows among its own responses and the scores of the destinations
they belong to.  Scores are relative within a destination, so the others stay as they are; only the
rank is taken over all, on reading.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sojourn.plans import loaders as L
from sojourn.plans import marts as M
from sojourn.sources.tables import RAW_SCHEMAS
from sojourn.streaming.landing import (BATCH_COLUMN, read_batches, read_landing, run_until_drained,
                                       write_batch)

# Monthly table -> its loader, the value that makes a row worth keeping, and its calendar month.
MONTHLY = {
    "monthly_weather": (L.load_monthly_weather, "temperature_2m", "month"),
    "monthly_flight": (L.load_monthly_flight, "price", "start_date"),
    "monthly_hotel": (L.load_monthly_hotel, "price", "start_date"),
}
SCORES = ("location string, months string, avg_temp double, avg_temp_min double, avg_rain double, "
          "avg_sunshine double, avg_flight_price decimal(10,2), avg_hotel_price decimal(10,2), "
          "sunshine_score double, temp_score double, temp_min_score double, rain_score double, "
          "weather_score double, flight_price_score double, hotel_price_score double, "
          "overall_score double")


def newest_rows(rows: DataFrame, value: str, month: str) -> DataFrame:
    """One row per destination and month name: the newest that has ``value``, else the newest."""
    order = F.struct(F.col(value).isNotNull(), "fetched_at", "response_id", month)
    return rows.groupBy("location", "months").agg(
        F.max_by(F.struct(*rows.columns), order).alias("row")).select("row.*")


def live_best_time(spark: SparkSession, landing: str, out: str, files_per_batch: int | None = None,
                   pattern: str | None = None) -> DataFrame:
    """Score newly landed responses and return the whole best-time mart.

    Every destination with monthly weather has twelve rows, from its newest known values: a later
    load replaces an earlier one and a failed call replaces nothing.  Unusable responses go to
    ``quarantine/`` under ``out``.  Batches, restarts and landing order do not change the result.
    """
    def stored(name: str) -> DataFrame:
        month = MONTHLY[name][2]
        schema = T.StructType([*RAW_SCHEMAS[name].fields, T.StructField("response_id", T.LongType()),
                               T.StructField(month, T.DateType())])
        return read_batches(spark, os.path.join(out, name), schema, keep_batch=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(L.quarantine_bad_payloads(batch), os.path.join(out, "quarantine"), batch_id)
        for name, (load, value, month) in MONTHLY.items():
            write_batch(newest_rows(load(batch, "response_id", month), value, month),
                        os.path.join(out, name), batch_id)
        known = {name: stored(name) for name in MONTHLY}
        touched = reduce(DataFrame.union, [
            rows.where(F.col(BATCH_COLUMN) == batch_id).select("location") for rows in known.values()
        ]).distinct()
        tables = M.materialize(*[
            newest_rows(rows.join(touched, "location", "left_semi"), *MONTHLY[name][1:])
            .select(*RAW_SCHEMAS[name].fieldNames()) for name, rows in known.items()])
        write_batch(M.score_features(M.best_time_panel(*tables)), os.path.join(out, "scores"), batch_id)

    run_until_drained(read_landing(spark, landing, files_per_batch, pattern),
                      os.path.join(out, "_checkpoint"), handle, "best_time")
    scores = read_batches(spark, os.path.join(out, "scores"), SCORES, keep_batch=True)
    newest = scores.groupBy("location").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    current = scores.join(newest, ["location", BATCH_COLUMN])
    return M.rank_all_rows(current).select(*M.BEST_TIME_COLUMNS)
