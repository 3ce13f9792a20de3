"""Reports and flattened responses on small tables with known answers."""

import datetime as dt
from decimal import Decimal

from rows import T0, prop, responses, table
from sojourn.plans import loaders, marts, reports, staging

MART = "location string, months string, avg_flight_price decimal(10,2), " \
       "avg_hotel_price decimal(10,2), overall_score double, best_time_rank int"


def found(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_values_that_overflow_staging_are_named(spark):
    def hour(temp, rain, elevation=12.0):
        return ("Testville", 1.0, 2.0, elevation, dt.date(2025, 1, 8), "10:00:00", temp, rain, T0)
    rows = [hour(9999.9, 99.9), hour(10000.0, 1.0), hour(None, 100.0, 1e6), hour(-5.0, None)]
    out = staging.weather_overflows(table(spark, "weather", rows))
    assert found(out.select("hour_temp", "overflow_columns")) == [
        (10000.0, ["hour_temp"]), (None, ["elevation", "hour_precipitation"])]


def test_monthly_hotel_stays_are_flattened(spark):
    landed = responses(spark, [
        {"kind": "hotel_monthly", "body": {"properties": [prop("Inn", 30.0), prop("Old Inn"), prop("Far Inn", 50.0)]}},
        {"kind": "hotel_monthly", "body": {"error": "no results"}},
        {"kind": "hotel_monthly", "body": None},
        {"kind": "hotel_offers", "body": {"properties": [prop("Inn", 10.0)]}}])
    out = loaders.flatten_hotel_monthly(landed).select("response_id", "position", "name", "price")
    assert found(out) == [(1, 0, "Inn", 30.0), (1, 2, "Far Inn", 50.0)]


def test_extremes_of_daily_weather(spark):
    days = spark.createDataFrame(
        [("Testville", dt.date(2025, 1, 1), 4.0, 9.0, -2.0, 1.0, 10.0),
         ("Testville", dt.date(2025, 1, 2), 5.0, 7.0, -3.0, 2.0, 20.0),
         ("Testville", dt.date(2025, 1, 3), None, None, None, None, None)],
        "location string, day date, temperature_2m double, temperature_2m_max double,"
        " temperature_2m_min double, precipitation double, sunshine_duration double")
    assert found(loaders.daily_weather_extremes(days)) == [("Testville", "January", 9.0, -3.0, 2, 3)]


def test_coverage_counts_months_with_values(spark):
    weather = [(1.0, 2.0, "Testville", m, t, t, t, 0.0, 1.0, T0)
               for m, t in [("January", 1.0), ("January", 2.0), ("May", None)]]
    flight = [("Testville", "May", p, None, T0) for p in (5.0, None)] + [("Testville", "June", 1.0, None, T0)]
    hotel = [("Elsewhere", "May", 5.0, T0)]
    out = reports.coverage_report(
        table(spark, "destinations", [("Testville", "AAA", "TST"), ("Elsewhere", "AAA", "ELS")]),
        table(spark, "monthly_weather", weather), table(spark, "monthly_flight", flight),
        table(spark, "monthly_hotel", hotel))
    assert found(out) == [("Elsewhere", False, 0, 0, 1, 0), ("Testville", True, 1, 2, 0, 2)]


def test_spellings_are_gathered_across_tables(spark):
    one = spark.createDataFrame([("Porto Alto",), ("Porto Alto",), ("Lone",), (None,)], "location string")
    two = spark.createDataFrame([(" porto alto",), ("Lone",)], "location string")
    assert found(reports.location_variants({"one": one, "two": two})) == [
        ("porto alto", [" porto alto", "Porto Alto"], 3)]


def test_repeats_count_equal_nulls(spark):
    rows = [("Testville", "May", None, T0)] * 3 + [("Testville", "May", 1.0, T0)]
    hotel = table(spark, "monthly_hotel", rows)
    assert found(reports.repeated_loads({"hotels": hotel, "none": hotel.limit(0)})) == [
        ("hotels", 4, 2, 2), ("none", 0, 0, 0)]


def test_trips_at_the_budget_are_kept(spark):
    def trip(place, flight, hotel):
        return (place, "May", flight and Decimal(flight), hotel and Decimal(hotel), 0.5, 1)
    mart = spark.createDataFrame([trip("At", "60.00", "40.00"), trip("Over", "60.00", "40.01"),
                                  trip("Unpriced", "1.00", None)], MART)
    assert found(marts.trips_within_budget(mart, "100.00")) == [("At", "May", Decimal("100.00"), 0.5, 1)]


def test_cheapest_month_takes_the_first_of_equal_totals(spark):
    def prices(column, rows):
        return spark.createDataFrame([("Testville", m, p and Decimal(p)) for m, p in rows],
                                     f"location string, months string, {column} decimal(10,2)")
    flight = prices("avg_flight_price", [("May", "10.00"), ("June", "20.00"), ("July", "1.00")])
    hotel = prices("avg_hotel_price", [("May", "20.00"), ("June", "10.00"), ("July", None)])
    assert found(marts.cheapest_month(flight, hotel)) == [
        ("Testville", "June", Decimal("20.00"), Decimal("10.00"), Decimal("30.00"))]


def test_score_methods_are_compared_on_their_best_rows(spark):
    schema = "location string, months string, overall_score double"
    mart = spark.createDataFrame([("A", "May", 0.5), ("A", "May", 0.75), ("A", "June", 0.5)], schema)
    neutral = spark.createDataFrame([("A", "May", 0.25), ("B", "May", 0.5)], schema)
    assert found(marts.compare_best_time_methods(mart, neutral)) == [
        ("A", "June", 0.5, None, None), ("A", "May", 0.75, 0.25, 0.5), ("B", "May", None, 0.5, None)]


def test_loaders_and_quarantine_reject_for_the_same_reasons(spark):
    """One response per rule and kind; each parser and the shared report name the same rule."""
    series = {"time": ["2025-01-01"], "temperature_2m": [1.0], "precipitation": [0.0, 1.0]}
    landed = responses(spark, [
        {"kind": kind, "body": body} for kind, body in [
            ("flight_offers", {}), ("flight_offers", {"other_flights": [{"price": 1, "flights": []}]}),
            ("flight_offers", {"other_flights": [{"price": 1, "flights": [{}]}]}),
            ("flight_offers", {"other_flights": []}), ("hotel_offers", {}), ("hotel_offers", "{"),
            ("hourly_weather", {}), ("hourly_weather", {"hourly": series}),
            ("daily_weather", {"error": True}), ("daily_weather", {"daily": {}})]])
    parsers = {"flight_offers": loaders.P.parse_flight_offers, "hotel_offers": loaders.P.parse_hotel_offers,
               "hourly_weather": loaders.P.parse_hourly_weather, "daily_weather": loaders.P.parse_daily_weather}
    parsed = {r.response_id: r.reason for parse in parsers.values() for r in parse(landed).collect()}
    shared = landed.select("response_id", loaders.P.rejection_reason().alias("reason")).collect()
    assert {r.response_id: r.reason for r in shared} == parsed
    assert [parsed[i] for i in range(1, 11)] == [
        "no_offers", "empty_legs", "missing_leg_time", None, "no_properties", "unparseable",
        "no_hourly", "unequal_arrays", "error", "no_daily"]
