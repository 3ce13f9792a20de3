"""Fare forecasts against held-out fares, and cheaper alternatives against a direct search."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rows import table
from sojourn.plans import advice, forecast, from_folder
from sojourn.sources.tables import read_table

DAY = dt.datetime(2025, 3, 3, 19)
OUT, BACK = dt.date(2025, 3, 20), dt.date(2025, 3, 27)


def _fare(price, days=0, location="Testville", out=OUT, origin="AAA"):
    return (location, origin, "BBB", out, BACK, price, DAY + dt.timedelta(days=days))


@pytest.mark.parametrize("days_back", [28, 120, 300, 400])
def test_forecast_beats_the_last_fare_on_later_fares(spark, days_back):
    fares = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "route_fares")
    cutoff = fares.agg(F.to_date(F.max("fetched_at"))).first()[0] - dt.timedelta(days=days_back)
    found = forecast.fare_forecast(fares, cutoff)
    actual = fares.groupBy(*forecast.TRIP, F.to_date("fetched_at").alias("day")).agg(
        F.avg("price").alias("actual")).where("actual IS NOT NULL")
    n, error, last_error = found.join(actual, [*forecast.TRIP, "day"]).agg(
        F.count(F.lit(1)), F.avg(F.abs(F.col("forecast") - F.col("actual"))),
        F.avg(F.abs(F.col("last_fare") - F.col("actual")))).first()
    assert n >= 100 and error <= 0.9 * last_error


def test_only_fares_up_to_the_cutoff_count(spark):
    rows = [_fare(100.0), _fare(100.0), _fare(40.0), _fare(7.0, days=-3), _fare(None, days=1),
            _fare(50.0, location="No route", origin=None), _fare(90.0, location="Gone", out=DAY.date())]
    later = [_fare(9000.0, days=1), _fare(1.0, days=1, location="New")]
    cutoff = DAY.date()
    before, after = [sorted(forecast.fare_forecast(table(spark, "route_fares", r), cutoff).collect())
                     for r in (rows, rows + later)]
    assert before == after
    assert [r["day"] for r in before] == [cutoff + dt.timedelta(days=d) for d in range(1, 17)]
    assert {r["last_fare"] for r in before} == {80.0} and all(r["forecast"] > 0 for r in before)


def test_a_single_fare_is_its_own_forecast(spark):
    found = forecast.fare_forecast(table(spark, "route_fares", [_fare(0.0)]), DAY.date()).collect()
    assert {(r["last_fare"], r["forecast"]) for r in found} == {(0.0, 0.0)}
    assert forecast.fare_forecast(table(spark, "route_fares", [])).collect() == []


def _alternatives(mart, k, gaps):
    """Every pair of places compared in exact fractions."""
    grouped = defaultdict(list)
    for r in mart:
        grouped[r["months"], r["location"].strip().lower()].append(r)
    months = defaultdict(dict)
    for (month, place), rows in grouped.items():
        climate = []
        for c in advice.CLIMATE:
            values = [Fraction(str(r[c])) for r in rows if r[c] is not None]
            climate.append(sum(values) / len(values) if values else None)
        prices = [r["avg_flight_price"] + r["avg_hotel_price"] for r in rows
                  if None not in (r["avg_flight_price"], r["avg_hotel_price"])]
        if prices and None not in climate:
            months[month][place] = (min(prices), climate)
    for month, places in months.items():
        for place, (price, climate) in places.items():
            alike = sorted((p, name) for name, (p, other) in places.items() if p < price and all(
                abs(a - b) <= gap for a, b, gap in zip(climate, other, gaps)))
            for i, (p, name) in enumerate(alike[:k]):
                yield place, month, i + 1, name, price, p


@pytest.mark.parametrize("k, gaps", [(3, (2, 1, 1)), (1, (12, 3, 3)), (5, (0, 0, 0))])
def test_alternatives_match_a_search_of_all_pairs(spark, odd, k, gaps):
    mart = from_folder.mart_best_time(spark, odd)
    found = advice.cheaper_alternatives(mart, k, *gaps).collect()
    assert sorted(map(tuple, found)) == sorted(_alternatives(mart.collect(), k, gaps))


def test_alternatives_on_the_edge_of_the_gaps(spark):
    def row(place, temp, price):
        return (place, "May", temp, 3.0, 8.0, Decimal(price), Decimal(0))
    mart = spark.createDataFrame(
        [row("Dear", 20.1, 100), row("edge", 22.1, 50), row("beyond", 22.11, 10), row("b tie", 18.1, 50),
         row("same price", 20.1, 100), row("no climate", None, 1), row(" dear ", 20.1, 300)],
        "location string, months string, avg_temp double, avg_rain double, avg_sunshine double, "
        "avg_flight_price decimal(10,2), avg_hotel_price decimal(10,2)")
    found = advice.cheaper_alternatives(mart).where("place = 'dear'").orderBy("position").collect()
    assert [(r["position"], r["alternative"]) for r in found] == [(1, "b tie"), (2, "edge")]
