"""Loaders: landed responses to the raw tables, and reports on what they drop.

Each loader reads the ``responses`` table, parses bodies with
:mod:`sojourn.sources.payloads` and produces the rows of one raw table.  All
work happens inside each response row (explode, higher-order functions), so
the loaders never shuffle.  Rejected responses produce no rows and appear in
:func:`quarantine_bad_payloads` with a reason, so one bad payload never stops
the others.  ``carried`` names response columns that a loader passes on beside
the table's own, such as ``response_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.calendar import month_name
from sojourn.functions.numeric import mean_half_even, mean_of, round_half_even
from sojourn.functions.text import (check_in_out, last_item_of_class, leading_int, near_airport,
                                    split_date_time, trailing_int)
from sojourn.sources import payloads as P

FLIGHT_COLUMNS = ["location", "airline", "flight_number", "airplane", "departure_date",
                  "departure_time", "arrival_date", "arrival_time", "duration", "leg_room",
                  "price", "fetched_at"]
HOTEL_COLUMNS = ["location", "name", "stay_type", "rating", "price", "noPeople", "beds", "bedroom",
                 "bathroom", "check_in_out", "close_to_airport", "fetched_at"]
WEATHER_COLUMNS = ["location", "latitude", "longitude", "elevation", "hour_date", "hour_time",
                   "hour_temp", "hour_precipitation", "fetched_at"]
MONTHLY_WEATHER_COLUMNS = ["latitude", "longitude", "location", "months", "temperature_2m",
                           "temperature_2m_max", "temperature_2m_min", "precipitation",
                           "sunshine_duration", "fetched_at"]


def flight_rows(parsed: DataFrame, *carried: str) -> DataFrame:
    """Rows of the flight table from :func:`payloads.parse_flight_offers` output."""
    offers = parsed.select("location", "fetched_at", *carried,
                           F.explode(F.when(F.col("reason").isNull(), F.col("offers"))).alias("o"))
    leg = F.get(F.col("o.flights"), 0)
    dep_date, dep_time = split_date_time(leg["departure_airport"]["time"])
    arr_date, arr_time = split_date_time(leg["arrival_airport"]["time"])
    return offers.select(
        "location", leg["airline"].alias("airline"), leg["flight_number"].alias("flight_number"),
        leg["airplane"].alias("airplane"), dep_date.alias("departure_date"),
        dep_time.alias("departure_time"), arr_date.alias("arrival_date"),
        arr_time.alias("arrival_time"), F.col("o.total_duration").alias("duration"),
        leg["legroom"].alias("leg_room"), F.col("o.price").alias("price"), "fetched_at", *carried)


def load_flight_offers(responses: DataFrame, *carried: str) -> DataFrame:
    """One flight row per kept offer, first leg only."""
    return flight_rows(P.parse_flight_offers(responses), *carried)


def hotel_rows(parsed: DataFrame, *carried: str) -> DataFrame:
    """Rows of the hotel table from :func:`payloads.parse_hotel_offers` output."""
    props = parsed.select("location", "fetched_at", *carried,
                          F.explode(F.when(F.col("reason").isNull(), F.col("properties"))).alias("p"))
    info = F.coalesce(F.col("p.essential_info"), F.array().cast("array<string>"))
    return props.select(
        "location", F.col("p.name").alias("name"), F.col("p.type").alias("stay_type"),
        F.col("p.location_rating").alias("rating"),
        F.col("p.total_rate.extracted_lowest").alias("price"),
        trailing_int(last_item_of_class(info, "sleeps")).alias("noPeople"),
        leading_int(last_item_of_class(info, "beds")).alias("beds"),
        leading_int(last_item_of_class(info, "bedroom")).alias("bedroom"),
        leading_int(last_item_of_class(info, "bathroom")).alias("bathroom"),
        check_in_out(F.col("p.check_in_time"), F.col("p.check_out_time")).alias("check_in_out"),
        near_airport(F.col("p.nearby_places")).alias("close_to_airport"),
        "fetched_at", *carried)


def load_hotel_offers(responses: DataFrame, *carried: str) -> DataFrame:
    """One hotel row per listed, typed property before the first unpriced one."""
    return hotel_rows(P.parse_hotel_offers(responses), *carried)


def hourly_rows(parsed: DataFrame, *carried: str) -> DataFrame:
    """Rows of the weather table from :func:`payloads.parse_hourly_weather` output."""
    hourly = F.col("doc.hourly")
    zipped = F.arrays_zip(hourly["time"].alias("t"), hourly["temperature_2m"].alias("temp"),
                          hourly["precipitation"].alias("rain"))
    hours = parsed.select(
        "location", "fetched_at", *carried, F.col("doc.latitude").alias("lat"),
        F.col("doc.longitude").alias("lon"), F.col("doc.elevation").alias("elevation"),
        F.explode(F.when(F.col("reason").isNull(), zipped)).alias("h"))
    ts = F.col("h.t").try_cast("timestamp_ntz")
    return hours.select(
        "location", round_half_even("lat").alias("latitude"),
        round_half_even("lon").alias("longitude"), "elevation",
        F.to_date(ts).alias("hour_date"), F.substring(ts.cast("string"), 12, 8).alias("hour_time"),
        F.col("h.temp").alias("hour_temp"), F.col("h.rain").alias("hour_precipitation"),
        "fetched_at", *carried)


def load_hourly_weather(responses: DataFrame, *carried: str) -> DataFrame:
    """One weather row per hour of each usable hourly response."""
    return hourly_rows(P.parse_hourly_weather(responses), *carried)


def _daily_zip() -> Column:
    daily = F.col("doc.daily")
    return F.arrays_zip(
        F.transform(daily["time"], lambda t: t.try_cast("date")).alias("day"),
        daily["temperature_2m_mean"].alias("temperature_2m"),
        daily["temperature_2m_max"].alias("temperature_2m_max"),
        daily["temperature_2m_min"].alias("temperature_2m_min"),
        daily["precipitation_hours"].alias("precipitation"),
        daily["sunshine_duration"].alias("sunshine_duration"))


def flatten_daily_weather(responses: DataFrame) -> DataFrame:
    """One row per response and day of each usable daily-weather response."""
    parsed = P.parse_daily_weather(responses)
    days = parsed.select("response_id", "location", "fetched_at",
                         F.col("doc.latitude").alias("latitude"),
                         F.col("doc.longitude").alias("longitude"),
                         F.explode(F.when(F.col("reason").isNull(), _daily_zip())).alias("d"))
    return days.select("response_id", "location", "latitude", "longitude",
                       F.col("d.day").alias("day"), "d.temperature_2m", "d.temperature_2m_max",
                       "d.temperature_2m_min", "d.precipitation", "d.sunshine_duration",
                       "fetched_at")


MEASURES = ["temperature_2m", "temperature_2m_max", "temperature_2m_min", "precipitation",
            "sunshine_duration"]


def monthly_weather_rows(parsed: DataFrame, *carried: str) -> DataFrame:
    """Monthly climate means per response, densified from its first to last month.

    Each usable response explodes into one row per day plus one marker row
    per calendar month between its first and last day, so months without
    days still appear (with NULL measures and coordinates).  A grouped mean
    per (response, month) follows; partial aggregation reduces each
    response's days to one row per month before the shuffle.  Numbers round
    half to even to 2 places; sunshine is converted from seconds to hours.
    ``carried`` may name ``response_id`` and ``month``, the month's first day.
    """
    usable = parsed.withColumn("doc", F.when(F.col("reason").isNull(), F.col("doc")))
    days = F.filter(_daily_zip(), lambda d: d["day"].isNotNull())
    day_list = F.transform(days, lambda d: d["day"])
    months = F.sequence(F.trunc(F.array_min(day_list), "month"),
                        F.trunc(F.array_max(day_list), "month"), F.expr("interval 1 month"))
    lat, lon = F.col("doc.latitude"), F.col("doc.longitude")
    no_value = F.lit(None).cast("double")

    def day_row(d: Column) -> Column:
        return F.struct(F.trunc(d["day"], "month").alias("month"), lat.alias("latitude"),
                        lon.alias("longitude"), *[d[m].alias(m) for m in MEASURES])

    def month_row(m: Column) -> Column:
        return F.struct(m.alias("month"), no_value.alias("latitude"), no_value.alias("longitude"),
                        *[no_value.alias(x) for x in MEASURES])

    rows = usable.select(
        "response_id", "location", "fetched_at",
        F.explode(F.concat(F.transform(days, day_row),
                           F.coalesce(F.transform(F.when(F.array_size(days) > 0, months), month_row),
                                      F.array()))).alias("r"))
    means = rows.groupBy("response_id", "location", "fetched_at", F.col("r.month").alias("month")).agg(
        F.max("r.latitude").alias("latitude"), F.max("r.longitude").alias("longitude"),
        *[mean_half_even(f"r.{m}", 3600 if m == "sunshine_duration" else 1).alias(m)
          for m in MEASURES])
    return means.select(
        round_half_even("latitude").alias("latitude"),
        round_half_even("longitude").alias("longitude"),
        "location", month_name(F.col("month")).alias("months"),
        *MEASURES,
        "fetched_at", *carried)


def load_monthly_weather(responses: DataFrame, *carried: str) -> DataFrame:
    """Monthly climate rows from daily-weather responses."""
    return monthly_weather_rows(P.parse_daily_weather(responses), *carried)


def load_monthly_flight(responses: DataFrame, *carried: str) -> DataFrame:
    """One sampled-month fare row per price-insight response, failures included."""
    pi = P.parse_price_insights(responses)
    return pi.select("location", month_name("start_date").alias("months"),
                     round_half_even("lowest_price").alias("price"),
                     F.col("price_level").alias("price_range"), "fetched_at", *carried)


def load_monthly_hotel(responses: DataFrame, *carried: str) -> DataFrame:
    """One sampled-month hotel row per monthly hotel search, failures included."""
    hm = P.parse_hotel_monthly(responses)
    return hm.select("location", month_name("start_date").alias("months"), "price", "fetched_at",
                     *carried)


def fare_snapshots(parsed: DataFrame) -> DataFrame:
    """Mean offered fare per usable flight-offer response (the fare-history row)."""
    prices = F.transform("offers", lambda o: o["price"])
    return P.rows_where(parsed, F.col("reason").isNull(), "location",
                        round_half_even(mean_of(prices)).alias("price"), "fetched_at")


def fare_snapshot_run(responses: DataFrame) -> DataFrame:
    """Mean offered fare per destination and tracker call."""
    return fare_snapshots(P.parse_flight_offers(responses))


def quarantine_bad_payloads(responses: DataFrame) -> DataFrame:
    """Every unusable response with the code of the first rule it fails (one pass)."""
    reason = P.rejection_reason()
    return P.rows_where(responses, reason.isNotNull(), "response_id", "location", "kind",
                        "fetched_at", reason.alias("reason"))


def flatten_hotel_monthly(responses: DataFrame) -> DataFrame:
    """One row per priced property (any position) of the monthly hotel searches."""
    raw = F.from_json(F.col("body"), "struct<properties:array<string>>")["properties"]
    usable = responses.where((F.col("kind") == P.HOTEL_MONTHLY) & P.usable_body()).select(
        "response_id", "location", "start_date", "fetched_at", raw.alias("_raw"))
    items = usable.where(F.col("_raw").isNotNull()).select(
        "response_id", "location", "start_date", "fetched_at",
        F.posexplode("_raw").alias("position", "_p"))
    priced = items.where(F.coalesce(F.array_contains(F.json_object_keys("_p"), F.lit("total_rate")),
                                    F.lit(False)))
    p = F.from_json("_p", P.PROPERTY_SCHEMA)
    return priced.select("response_id", "location", "start_date", "fetched_at",
                         F.col("position").cast("int").alias("position"),
                         p["name"].alias("name"), p["type"].alias("stay_type"),
                         p["total_rate"]["extracted_lowest"].alias("price"))


def offer_list_cutoffs(responses: DataFrame) -> DataFrame:
    """Per usable flight or hotel response: offers listed, rows kept, and the cut position."""
    flights = P.rows_where(
        P.parse_flight_offers(responses), _passed_shared_checks(),
        "response_id", "location", "kind", "listed",
        F.when(F.col("reason").isNull(), F.array_size("offers")).otherwise(0).cast("int").alias("kept"),
        "cut_at")
    hotels = P.rows_where(
        P.parse_hotel_offers(responses), _passed_shared_checks(),
        "response_id", "location", "kind", "listed",
        F.when(F.col("reason").isNull(), F.array_size("properties")).otherwise(0).cast("int").alias("kept"),
        "cut_at")
    return flights.unionByName(hotels)


def _passed_shared_checks() -> Column:
    """The response passed the checks every kind shares (body parses, no error key)."""
    return ~F.coalesce(F.col("reason").isin("null_body", "unparseable", "error"), F.lit(False))


def parse_price_insights(responses: DataFrame) -> DataFrame:
    """Typed fields of every price-insight response."""
    return P.parse_price_insights(responses).select(
        "response_id", "location", "start_date", "end_date", "fetched_at", "ok", "lowest_price",
        "price_level", "typical_low", "typical_high")


def daily_weather_extremes(daily: DataFrame) -> DataFrame:
    """Per destination and month name: hottest and coldest daily values, rain days, days."""
    return (daily.groupBy("location", month_name("day").alias("months"))
            .agg(F.max("temperature_2m_max").alias("max_temp"),
                 F.min("temperature_2m_min").alias("min_temp"),
                 F.count(F.when(F.col("precipitation") > 0, 1)).alias("rain_days"),
                 F.count(F.lit(1)).alias("n_days")))
