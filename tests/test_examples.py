"""Worked examples for gap filling, scoring, the fare trend and the calendar."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rows import T0, table
from sojourn.functions.calendar import MONTH_NAMES, sampling_calendar
from sojourn.plans import intermediate as I
from sojourn.plans import marts as M
from sojourn.plans import reports as R
from sojourn.plans import staging as S

GAP_INPUT = {"January": 100, "February": None, "March": 300, "April": None, "May": 500,
             "June": None, "July": None, "August": 800, "September": None, "October": 1000}


def _weather_rows(location, months=MONTH_NAMES, fetched=T0):
    return [(1.0, 2.0, location, m, 10.0, 12.0, 8.0, 1.0, 5.0, fetched) for m in months]


def _monthly_flight(spark, prices, location="Testville", fetched=T0):
    return table(spark, "monthly_flight",
                 [(location, m, None if p is None else float(p), None, fetched)
                  for m, p in prices.items()])


def test_gap_fill_by_month_name_then_spine_mean(spark):
    weather = table(spark, "monthly_weather", _weather_rows("Testville"))
    flight = _monthly_flight(spark, GAP_INPUT)
    staged = {r["months"]: r for r in S.stg_monthly_flight(flight).collect()}
    expected_stg = {"January": 100, "February": 450, "March": 300, "April": 800, "May": 500,
                    "June": 200, "July": 200, "August": 800, "September": 1000, "October": 1000}
    assert {m: int(r["imputed_price"]) for m, r in staged.items()} == expected_stg
    assert staged["February"]["is_stg_imputed"] and not staged["March"]["is_stg_imputed"]
    spine = I.month_spine(weather)
    ints = {r["months"]: r for r in I.int_monthly_flight(spine, S.stg_monthly_flight(flight)).collect()}
    assert len(ints) == 12
    for m in ("November", "December"):
        assert ints[m]["avg_flight_price"] == Decimal("535.00")
        assert ints[m]["is_stg_imputed"] is None and ints[m]["is_int_imputed"]
    assert ints["January"]["is_int_imputed"] is False


def test_gap_fill_calendar_order_densified_first(spark):
    weather = table(spark, "monthly_weather", _weather_rows("Testville"))
    flight = _monthly_flight(spark, GAP_INPUT)
    out = {r["months"]: r["avg_flight_price"]
           for r in R.fill_price_gaps_calendar(I.month_spine(weather), flight).collect()}
    expected = [100, 200, 300, 400, 500, 650, 650, 800, 900, 1000, 1000, 1000]
    assert [int(out[m]) for m in MONTH_NAMES] == expected


def test_gap_fill_all_null_stays_null_and_no_weather_drops(spark):
    weather = table(spark, "monthly_weather", _weather_rows("Has Weather"))
    flight = (_monthly_flight(spark, {"January": None, "March": None}, "Has Weather")
              .unionByName(_monthly_flight(spark, {"January": 5}, "No Weather")))
    ints = I.int_monthly_flight(I.month_spine(weather), S.stg_monthly_flight(flight)).collect()
    assert {r["location"] for r in ints} == {"Has Weather"}
    assert all(r["avg_flight_price"] is None for r in ints)


def test_peers_are_not_neighbours(spark):
    # Two identical loads of January: each must see March, not its own copy.
    rows = {"January": 100, "March": None}
    flight = _monthly_flight(spark, rows).unionByName(_monthly_flight(spark, {"January": 100}))
    out = S.stg_monthly_flight(flight).where("months = 'January'").collect()
    assert len(out) == 2 and all(r["prev_value"] is None for r in out)


def test_gap_fill_independent_of_input_order_and_partitions(spark):
    flight = _monthly_flight(spark, GAP_INPUT)
    a = sorted(map(tuple, S.stg_monthly_flight(flight).collect()), key=str)
    b = sorted(map(tuple, S.stg_monthly_flight(flight.repartition(7).orderBy(F.rand(3))).collect()),
               key=str)
    assert a == b


SCORING = [("January", 10.0, 0.0, 0.0, 8.0, 100.0, 50.0),
           ("February", 14.0, 2.0, 1.0, 7.0, 300.0, 50.0),
           ("March", 20.0, 10.0, 4.0, 4.0, 220.0, 50.0)]


def test_scoring_arithmetic_warehouse_rules(spark):
    features = spark.createDataFrame(
        [("Testville", m, t, tm, r, s, Decimal(str(f)), Decimal(str(h)))
         for m, t, tm, r, s, f, h in SCORING],
        "location string, months string, avg_temp double, avg_temp_min double, avg_rain double, "
        "avg_sunshine double, avg_flight_price decimal(10,2), avg_hotel_price decimal(10,2)")
    out = {r["months"]: r for r in M.score_features(features).collect()}
    assert [out[m]["weather_score"] for m in ("January", "February", "March")] == [1.0, 0.72, 0.0]
    assert [out[m]["overall_score"] for m in ("January", "February", "March")] == [1.0, 0.62, 0.31]
    assert out["January"]["hotel_price_score"] == 1.0


def test_scoring_arithmetic_standalone_rules(spark):
    weather = table(spark, "monthly_weather",
                    [(1.0, 2.0, "Testville", m, t, None, tm, r, s, T0) for m, t, tm, r, s, _, _ in SCORING])
    flight = table(spark, "monthly_flight", [("Testville", m, f, None, T0) for m, *_, f, _ in SCORING])
    hotel = table(spark, "monthly_hotel", [("Testville", m, h, T0) for m, *_, h in SCORING])
    out = {r["months"]: r for r in M.best_time_neutral(weather, flight, hotel).collect()}
    assert [out[m]["overall_score"] for m in ("January", "February", "March")] == [0.89, 0.5, 0.2]
    assert out["February"]["weather_score"] == 0.72
    assert out["January"]["hotel_price_score"] == 0.5


def _history(spark, prices, location="Testville", start=dt.datetime(2025, 1, 6, 19)):
    return table(spark, "hist_flight", [(location, p, start + dt.timedelta(days=2 * i))
                                        for i, p in enumerate(prices)])


def test_fare_trend_example(spark):
    trend = M.mart_hist_flight(_history(spark, [100.0, 110.0, 90.0, 100.0, 120.0, 80.0]))
    rows = sorted(trend.collect(), key=lambda r: r["fetch_date"])
    assert [r["rolling_4wk_avg"] for r in rows] == [100, 105, 100, 100, 105, 97.5]
    assert [r["wow_change"] for r in rows] == [None, 10, -20, 10, 20, -40]
    assert [r["wow_pct_change"] for r in rows] == [None, 10, -18.18, 11.11, 20, -33.33]
    assert [r["vs_avg"] for r in rows] == [0, 10, -10, 0, 20, -20]
    assert [r["price_signal"] for r in rows] == ["Neutral", "Wait", "Book Now", "Neutral", "Wait",
                                                 "Book Now"]
    assert [r["price_rank"] for r in rows] == [3, 5, 2, 3, 6, 1]


def test_fare_trend_zero_null_and_same_day(spark):
    hist = _history(spark, [0.0, 50.0, None]).unionByName(
        table(spark, "hist_flight", [("Testville", 40.0, dt.datetime(2025, 1, 6, 19))]))
    rows = sorted(M.mart_hist_flight(hist).collect(),
                  key=lambda r: (r["fetch_date"], r["flight_price"] is None, r["flight_price"] or 0))
    assert [r["flight_price"] for r in rows] == [0.0, 40.0, 50.0, None]
    assert rows[1]["wow_change"] == 40.0 and rows[1]["wow_pct_change"] == 0.0
    assert rows[3]["price_signal"] == "Neutral" and rows[3]["price_rank"] == 4
    assert rows[3]["rolling_4wk_avg"] == 30.0


@pytest.mark.parametrize("as_of,offset,start,end", [
    ("2026-07-31", 4, dt.date(2026, 11, 30), dt.date(2026, 12, 7)),
    ("2026-07-31", 7, dt.date(2027, 2, 28), dt.date(2027, 3, 7)),
    ("2026-01-24", 1, dt.date(2026, 2, 24), dt.date(2026, 2, 28)),
])
def test_sampling_calendar(spark, as_of, offset, start, end):
    dests = table(spark, "destinations", [("Testville", "DVX", None)])
    rows = {r["offset"]: r for r in sampling_calendar(dests, as_of).collect()}
    assert len(rows) == 10
    assert (rows[offset]["start_date"], rows[offset]["end_date"]) == (start, end)
    assert rows[offset]["airport"] is None
