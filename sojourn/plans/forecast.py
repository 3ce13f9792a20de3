"""Forecast of each trip's fares for the coming weeks.

Fares follow the weeks left before departure.  Their usual course is learned from all trips as a
chain of steps from one week to the next, each the ratio of the fares of the trips seen in both
weeks, so trips still on sale teach the weeks they have been through.  A trip's own level is the
mean of its fares freed of that course, recent ones weighing more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRIP = ["location", "origin", "outbound_date", "return_date"]
LAST_WEEK = 104  # fares further ahead count as this many weeks ahead


def _week(days_ahead: Column) -> Column:
    return F.least(F.greatest(F.floor(days_ahead / 7), F.lit(0)), F.lit(LAST_WEEK)).cast("int")


def _course(fares: DataFrame) -> DataFrame:
    """(week, log_fare, step): usual log fare of each week ahead, and how it differs a week earlier."""
    weekly = fares.groupBy(*TRIP, _week(F.col("days_ahead")).alias("week")).agg(
        F.avg("fare").alias("fare"))
    trip = Window.partitionBy(*TRIP).orderBy("week")
    pairs = weekly.select("week", "fare", F.lead("week").over(trip).alias("earlier_week"),
                          F.lead("fare").over(trip).alias("earlier_fare"))
    steps = pairs.where("earlier_week = week + 1").groupBy("week").agg(
        F.ln(F.try_divide(F.sum("fare"), F.sum("earlier_fare"))).alias("log_step"))
    weeks = fares.sparkSession.range(LAST_WEEK + 1).select(F.col("id").cast("int").alias("week"))
    order = Window.orderBy(F.desc("week"))  # over LAST_WEEK + 1 rows
    summed = weeks.join(steps, "week", "left").withColumn(
        "log_fare", F.sum(F.coalesce("log_step", F.lit(0.0))).over(order))
    return summed.select("week", "log_fare", F.coalesce(
        F.lag("log_fare").over(order) - F.col("log_fare"), F.lit(0.0)).alias("step"))


def _with_course(rows: DataFrame, course: DataFrame) -> DataFrame:
    """Add ``usual``: the usual fare ``days_ahead``, on a line between the middles of the weeks."""
    from_middle = F.greatest(F.col("days_ahead") - 3, F.lit(0))
    part = F.when(from_middle < 7 * LAST_WEEK, (from_middle % 7) / 7).otherwise(0.0)
    return (rows.withColumn("week", _week(from_middle)).join(F.broadcast(course), "week")
            .withColumn("usual", F.exp(F.col("log_fare") + part * F.col("step")))
            .drop("week", "log_fare", "step"))


def fare_forecast(route_fares: DataFrame, cutoff: dt.date | None = None, horizon: int = 28,
                  half_life: int = 21) -> DataFrame:
    """Expected mean fare of each trip on each of the ``horizon`` days after ``cutoff``.

    Learns from the fares fetched up to ``cutoff`` only (by default ``horizon`` days before the
    latest fetch).  A fare ``half_life`` days older weighs half as much in its trip's level.  Rows
    without a price or route are left out; days on or after departure get no row.
    """
    if cutoff is None:
        latest = route_fares.agg(F.to_date(F.max("fetched_at"))).first()[0]
        cutoff = latest and latest - dt.timedelta(days=horizon)
    today = F.lit(cutoff).cast("date")
    fetched_by = F.date_add(today, 1).cast("timestamp_ntz")
    known = route_fares.where(F.col("fetched_at") < fetched_by).dropna(
        subset=["price", "origin", "outbound_date", "return_date"])
    fares = known.groupBy(*TRIP, F.to_date("fetched_at").alias("day")).agg(
        F.avg("price").alias("fare")).withColumn("days_ahead", F.date_diff("outbound_date", "day"))
    course = _course(fares)
    weight = F.pow(F.lit(0.5), F.date_diff(today, F.col("day")) / half_life)
    trips = _with_course(fares, course).groupBy(*TRIP).agg(
        F.max_by("fare", "day").alias("last_fare"),
        F.try_divide(F.sum(weight * F.col("fare") / F.col("usual")), F.sum(weight)).alias("level"))
    days = trips.select("*", F.explode(F.sequence(F.date_add(today, 1), F.date_add(today, horizon)))
                        .alias("day")).where("day < outbound_date")
    ahead = days.withColumn("days_ahead", F.date_diff("outbound_date", "day"))
    return _with_course(ahead, course).select(
        *TRIP, "day", "last_fare",
        F.coalesce(F.col("level") * F.col("usual"), "last_fare").alias("forecast"))
