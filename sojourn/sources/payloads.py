"""Landed API responses: explicit body schemas, validation and per-row parsing.

Each response row carries one JSON body.  Everything here is a column
expression over that row -- ``from_json`` against an explicit schema plus
higher-order array functions -- so parsing is map-only: no shuffle, and a
destination with many responses costs no more per task than any other.

Two details need more than a struct schema:

* Whether a key is *present* (an offer list stops at the first offer without
  a ``price`` key, while ``"price": null`` does not stop it).  Struct parsing
  merges absent and null, so offer lists are parsed as arrays of raw JSON
  strings and keys are tested with ``json_object_keys``.
* Whether the body is JSON at all: ``json_object_keys`` is NULL for text that
  is not a JSON object, which is the unparseable test.

Every parser returns the response columns plus ``reason``: NULL for a usable
response, else a short code naming the first failing rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.numeric import mean_of, round_half_even

FLIGHT_OFFERS = "flight_offers"
HOTEL_OFFERS = "hotel_offers"
HOTEL_MONTHLY = "hotel_monthly"
PRICE_INSIGHTS = "price_insights"
HOURLY_WEATHER = "hourly_weather"
DAILY_WEATHER = "daily_weather"
KINDS = [FLIGHT_OFFERS, HOTEL_OFFERS, HOTEL_MONTHLY, PRICE_INSIGHTS, HOURLY_WEATHER, DAILY_WEATHER]

OFFER_SCHEMA = (
    "struct<price:double,total_duration:int,flights:array<struct<airline:string,"
    "flight_number:string,airplane:string,legroom:string,departure_airport:struct<time:string>,"
    "arrival_airport:struct<time:string>>>>")
PROPERTY_SCHEMA = (
    "struct<name:string,type:string,location_rating:double,"
    "total_rate:struct<extracted_lowest:double>,essential_info:array<string>,"
    "check_in_time:string,check_out_time:string,nearby_places:array<struct<name:string>>>")
HOURLY_ARRAYS = ["time", "temperature_2m", "precipitation"]
HOURLY_SCHEMA = (
    "struct<latitude:double,longitude:double,elevation:double,hourly:struct<time:array<string>,"
    "temperature_2m:array<double>,precipitation:array<double>>>")
DAILY_ARRAYS = ["time", "temperature_2m_mean", "temperature_2m_max", "temperature_2m_min",
                "precipitation_hours", "sunshine_duration"]
DAILY_SCHEMA = (
    "struct<latitude:double,longitude:double,daily:struct<time:array<string>,"
    "temperature_2m_mean:array<double>,temperature_2m_max:array<double>,"
    "temperature_2m_min:array<double>,precipitation_hours:array<double>,"
    "sunshine_duration:array<double>>>")
INSIGHTS_SCHEMA = (
    "struct<price_insights:struct<lowest_price:double,price_level:string,"
    "typical_price_range:array<double>>>")
MONTHLY_STAYS_SCHEMA = (
    "struct<properties:array<struct<total_rate:struct<extracted_lowest:double>>>>")

RESPONSE_KEYS = ["response_id", "location", "kind", "start_date", "end_date", "fetched_at",
                 "landed_at"]


def _has_key(keys: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False))


def rows_where(df: DataFrame, condition: Column, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from the rows where ``condition`` holds, evaluating both once.

    A plain ``where`` on a column computed from the body would be pushed
    below the projection that computes it, so the body would be parsed twice
    (once to filter, once to project).  Exploding a one-element array that is
    NULL when the condition fails filters inside the same projection.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return (df.select(F.explode(F.when(condition, F.array(F.struct(*cols)))).alias("_row"))
            .select("_row.*"))


def body_keys() -> Column:
    """Top-level keys of the body; NULL when it is not a JSON object."""
    return F.json_object_keys(F.col("body"))


def generic_reason() -> Column:
    """The checks every kind shares: null body, not JSON, an ``error`` key."""
    keys = body_keys()
    return (F.when(F.col("body").isNull(), F.lit("null_body"))
            .when(keys.isNull(), F.lit("unparseable"))
            .when(_has_key(keys, "error"), F.lit("error")))


def usable_body() -> Column:
    """Body parses as a JSON object and has no ``error`` key."""
    return generic_reason().isNull()


def _cut_position(items: Column, required: list[str]) -> Column:
    """1-based position of the first item missing any ``required`` key; 0 if none."""
    def complete(o: Column) -> Column:
        keys = F.json_object_keys(o)
        cond = None
        for k in required:
            c = _has_key(keys, k)
            cond = c if cond is None else cond & c
        return cond
    return F.array_position(F.transform(items, complete), F.lit(False)).cast("int")


def _prefix(items: Column, cut: Column) -> Column:
    return F.when(cut == 0, items).otherwise(F.slice(items, F.lit(1), cut - F.lit(1)))


def _parsed_offers(raw: Column, cut: Column) -> Column:
    return F.transform(_prefix(raw, cut), lambda o: F.from_json(o, OFFER_SCHEMA))


def _flight_reason(raw: Column, offers: Column) -> Column:
    """Why parsed flight offers cannot be used; NULL when they can."""
    def no_legs(o: Column) -> Column:
        return F.coalesce(F.array_size(o["flights"]), F.lit(0)) < 1

    def no_times(o: Column) -> Column:
        leg = F.get(o["flights"], 0)
        return leg["departure_airport"]["time"].isNull() | leg["arrival_airport"]["time"].isNull()

    return (F.when(raw.isNull(), F.lit("no_offers"))
            .when(F.coalesce(F.exists(offers, no_legs), F.lit(False)), F.lit("empty_legs"))
            .when(F.coalesce(F.exists(offers, no_times), F.lit(False)), F.lit("missing_leg_time")))


def _hotel_reason(raw: Column) -> Column:
    """Why a list of hotel properties cannot be used; NULL when it can."""
    return F.when(raw.isNull(), F.lit("no_properties"))


def _series_reason(series: Column, names: list[str], missing: str) -> Column:
    """Why parallel weather arrays cannot be used; NULL when they can."""
    absent, first = series.isNull(), F.array_size(series[names[0]])
    equal = F.lit(True)
    for name in names:
        absent = absent | series[name].isNull()
        equal = equal & (F.array_size(series[name]) == first)
    return F.when(absent, F.lit(missing)).when(~equal, F.lit("unequal_arrays"))


def parse_flight_offers(responses: DataFrame) -> DataFrame:
    """Flight-offer responses with ``offers`` (kept, parsed), ``listed``, ``cut_at``, ``reason``.

    Offers are walked in order and the list stops at the first offer without
    a ``price`` or ``flights`` key.  A kept offer with no legs, or whose first
    leg lacks a departure or arrival time, rejects the whole response.
    """
    raw = F.from_json(F.col("body"), "struct<other_flights:array<string>>")["other_flights"]
    base = responses.where(F.col("kind") == FLIGHT_OFFERS).select(
        *RESPONSE_KEYS, generic_reason().alias("_generic"), raw.alias("_raw"))
    cut = _cut_position(F.col("_raw"), ["price", "flights"])
    staged = base.select(*RESPONSE_KEYS, "_generic", "_raw", cut.alias("_cut"))
    offers = _parsed_offers(F.col("_raw"), F.col("_cut"))
    parsed = staged.select(*RESPONSE_KEYS, "_generic", "_raw", "_cut", offers.alias("offers"))
    reason = F.coalesce("_generic", _flight_reason(F.col("_raw"), F.col("offers")))
    return parsed.select(
        *RESPONSE_KEYS, "offers",
        F.coalesce(F.array_size("_raw"), F.lit(0)).cast("int").alias("listed"),
        F.when(F.col("_cut") > 0, F.col("_cut") - 1).cast("int").alias("cut_at"),
        reason.alias("reason"))


def parse_hotel_offers(responses: DataFrame, kind: str = HOTEL_OFFERS) -> DataFrame:
    """Hotel responses with ``properties`` (kept, parsed), ``listed``, ``cut_at``, ``reason``.

    Properties are walked in order, stopping at the first without a
    ``total_rate`` key; properties without a ``type`` key are skipped.
    """
    raw = F.from_json(F.col("body"), "struct<properties:array<string>>")["properties"]
    base = responses.where(F.col("kind") == kind).select(
        *RESPONSE_KEYS, generic_reason().alias("_generic"), raw.alias("_raw"))
    cut = _cut_position(F.col("_raw"), ["total_rate"])
    staged = base.select(*RESPONSE_KEYS, "_generic", "_raw", cut.alias("_cut"))
    typed = F.filter(_prefix(F.col("_raw"), F.col("_cut")),
                     lambda p: _has_key(F.json_object_keys(p), "type"))
    props = F.transform(typed, lambda p: F.from_json(p, PROPERTY_SCHEMA))
    reason = F.coalesce("_generic", _hotel_reason(F.col("_raw")))
    return staged.select(
        *RESPONSE_KEYS, props.alias("properties"),
        F.coalesce(F.array_size("_raw"), F.lit(0)).cast("int").alias("listed"),
        F.when(F.col("_cut") > 0, F.col("_cut") - 1).cast("int").alias("cut_at"),
        reason.alias("reason"))


def parse_hourly_weather(responses: DataFrame) -> DataFrame:
    """Hourly-weather responses with the parsed ``doc`` and a ``reason``."""
    doc = F.from_json(F.col("body"), HOURLY_SCHEMA)
    base = responses.where(F.col("kind") == HOURLY_WEATHER).select(
        *RESPONSE_KEYS, generic_reason().alias("_generic"), doc.alias("doc"))
    reason = F.coalesce("_generic", _series_reason(F.col("doc.hourly"), HOURLY_ARRAYS, "no_hourly"))
    return base.select(*RESPONSE_KEYS, "doc", reason.alias("reason"))


def parse_daily_weather(responses: DataFrame) -> DataFrame:
    """Daily-weather responses with the parsed ``doc`` and a ``reason``."""
    doc = F.from_json(F.col("body"), DAILY_SCHEMA)
    base = responses.where(F.col("kind") == DAILY_WEATHER).select(
        *RESPONSE_KEYS, generic_reason().alias("_generic"), doc.alias("doc"))
    reason = F.coalesce("_generic", _series_reason(F.col("doc.daily"), DAILY_ARRAYS, "no_daily"))
    return base.select(*RESPONSE_KEYS, "doc", reason.alias("reason"))


def parse_price_insights(responses: DataFrame) -> DataFrame:
    """Price-insight responses with ``ok`` and the typed insight fields."""
    doc = F.from_json(F.col("body"), INSIGHTS_SCHEMA)
    base = responses.where(F.col("kind") == PRICE_INSIGHTS).select(
        *RESPONSE_KEYS, generic_reason().alias("_generic"), doc["price_insights"].alias("pi"))
    ok = F.col("_generic").isNull() & F.col("pi").isNotNull()
    return base.select(
        *RESPONSE_KEYS, ok.alias("ok"),
        F.when(ok, F.col("pi.lowest_price")).alias("lowest_price"),
        F.when(ok, F.col("pi.price_level")).alias("price_level"),
        F.when(ok, F.get(F.col("pi.typical_price_range"), 0)).alias("typical_low"),
        F.when(ok, F.get(F.col("pi.typical_price_range"), 1)).alias("typical_high"))


def parse_hotel_monthly(responses: DataFrame) -> DataFrame:
    """Monthly hotel searches with the mean priced stay per response (``price``)."""
    doc = F.from_json(F.col("body"), MONTHLY_STAYS_SCHEMA)
    base = responses.where(F.col("kind") == HOTEL_MONTHLY).select(
        *RESPONSE_KEYS, generic_reason().alias("_generic"), doc["properties"].alias("_props"))
    ok = F.col("_generic").isNull() & F.col("_props").isNotNull()
    mean = mean_of(F.transform("_props", lambda p: p["total_rate"]["extracted_lowest"]))
    return base.select(*RESPONSE_KEYS, ok.alias("ok"),
                       F.when(ok, round_half_even(mean)).alias("price"))


def rejection_reason() -> Column:
    """Why a response of any kind cannot be used (NULL when it can), as one column.

    The shared checks apply to every kind; the loaders of flight offers,
    hotel offers, hourly and daily weather add their own.  Because this is a
    single expression over one row it serves batch jobs and streams alike.
    """
    kind, body = F.col("kind"), F.col("body")
    flights = F.from_json(body, "struct<other_flights:array<string>>")["other_flights"]
    offers = _parsed_offers(flights, _cut_position(flights, ["price", "flights"]))
    props = F.from_json(body, "struct<properties:array<string>>")["properties"]
    hourly = F.from_json(body, HOURLY_SCHEMA)["hourly"]
    daily = F.from_json(body, DAILY_SCHEMA)["daily"]
    return F.coalesce(
        generic_reason(),
        F.when(kind == FLIGHT_OFFERS, _flight_reason(flights, offers))
        .when(kind == HOTEL_OFFERS, _hotel_reason(props))
        .when(kind == HOURLY_WEATHER, _series_reason(hourly, HOURLY_ARRAYS, "no_hourly"))
        .when(kind == DAILY_WEATHER, _series_reason(daily, DAILY_ARRAYS, "no_daily")))


def answers_request() -> Column:
    """Whether a response is usable and, for the monthly price searches, holds a price."""
    kind, body = F.col("kind"), F.col("body")
    fare = F.from_json(body, INSIGHTS_SCHEMA)["price_insights"]["lowest_price"]
    stays = F.from_json(body, MONTHLY_STAYS_SCHEMA)["properties"]
    priced = F.exists(stays, lambda p: p["total_rate"]["extracted_lowest"].isNotNull())
    return rejection_reason().isNull() & (
        F.when(kind == PRICE_INSIGHTS, fare.isNotNull())
        .when(kind == HOTEL_MONTHLY, F.coalesce(priced, F.lit(False)))
        .otherwise(F.lit(True)))
