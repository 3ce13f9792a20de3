"""Reports for whoever runs the loads: late or missing tracker runs, requests to repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.text import canonical_place
from sojourn.sources import payloads as P

RUN_WEEKDAYS = [0, 2, 4]  # the fare tracker starts on Mondays, Wednesdays and Fridays
RUN_HOUR = 19


def tracker_run_sla(responses: DataFrame, window_days: int = 8) -> DataFrame:
    """Every scheduled fare-tracker run, with its destinations on time, late and failed.

    A run is missed when no destination was answered within ``window_days`` or one was answered
    only after them.  Scheduled runs without any response count as missed; responses fetched outside
    a run's evening belong to none.
    """
    day = F.to_date("fetched_at")
    in_run = F.weekday(day).isin(RUN_WEEKDAYS) & (F.hour("fetched_at") >= RUN_HOUR)
    landed = P.parse_flight_offers(responses.where(in_run)).select(
        day.alias("day"), canonical_place("location").alias("place"),
        F.when(F.col("reason").isNull(), F.col("landed_at")).alias("answered_at"))
    start = F.col("day").cast("timestamp_ntz") + F.expr(f"INTERVAL {RUN_HOUR} HOURS")
    due = start + F.expr(f"INTERVAL {window_days} DAYS")
    answered = F.col("answered_at")
    places = landed.groupBy("day", "place").agg(F.min("answered_at").alias("answered_at"))
    runs = places.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_called"), F.count_if(answered <= due).alias("n_on_time"),
        F.count_if(answered > due).alias("n_late"), F.count_if(answered.isNull()).alias("n_failed"))
    # One row per calendar day between the first and the last run.
    scheduled = runs.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day")).where(F.weekday("day").isin(RUN_WEEKDAYS))
    counts = ["n_called", "n_on_time", "n_late", "n_failed"]
    return scheduled.join(runs, "day", "left").select(
        start.alias("run_at"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]).withColumn(
        "missed", (F.col("n_on_time") == 0) | (F.col("n_late") > 0))


def unanswered_requests(responses: DataFrame, destinations: DataFrame) -> DataFrame:
    """Requests for listed destinations that no landed response answers, ready to be called again.

    Spellings of a destination that differ in outer white space and case only are one request.  A
    monthly price search without any price is no answer.
    """
    request = [canonical_place("location").alias("place"), "kind", "start_date", "end_date"]
    asked = responses.groupBy(*request).agg(
        F.bool_or(P.answers_request()).alias("answered"),
        F.count_distinct("fetched_at").alias("n_calls"), F.max("fetched_at").alias("last_fetched_at"))
    listed = destinations.withColumn("place", canonical_place("location"))
    return asked.where(~F.col("answered")).join(listed, "place").select(
        "location", "origin", "airport", "kind", "start_date", "end_date", "n_calls",
        "last_fetched_at")
