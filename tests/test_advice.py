"""Traveller reports on small tables with known answers."""

import datetime as dt
import os

from rows import offer, prop, responses, table
from sojourn.operators import dealing
from sojourn.plans import advice, jobs
from sojourn.plans import loaders as L
from sojourn.sources.tables import read_table
from sojourn.streaming import fares

DAY = dt.datetime(2025, 1, 6, 9)


def _after(days):
    return DAY + dt.timedelta(days=days)


def test_fares_by_weeks_ahead(spark):
    out, back = dt.date(2025, 1, 27), dt.date(2025, 2, 3)
    rows = [("Testville", "AAA", "AAA", out, back, price, _after(day))
            for day, price in [(0, 100.0), (0, 100.0), (20, 400.0), (22, 900.0)]]
    rows += [("Testville", "AAA", "AAA", out, None, 0.0, DAY), ("Testville", None, None, out, back, 5.0, DAY)]
    found = advice.booking_lead_fares(table(spark, "route_fares", rows)).collect()
    assert sorted(map(tuple, found)) == [("Testville", "AAA", 0, 1, 1, 2.0),
                                         ("Testville", "AAA", 3, 1, 2, 0.5)]


def test_signals_are_judged_by_later_fares_only(spark):
    rows = [("Testville", p, _after(d)) for d, p in
            [(0, 100.0), (1, 50.0), (1, None), (2, 90.0), (60, 10.0)]]
    once = advice.backtest_booking_signal(table(spark, "hist_flight", rows)).collect()
    assert sorted(map(tuple, once)) == [("Testville", "Book Now", 1, 1, 0, 40.0),
                                        ("Testville", "Neutral", 1, 0, 1, -30.0)]
    assert sorted(advice.backtest_booking_signal(table(spark, "hist_flight", rows * 2)).collect()) \
        == sorted(once)


def test_trip_quotes_take_the_newest_priced_responses(spark):
    flight, hotel = {"kind": "flight_offers"}, {"kind": "hotel_offers"}
    landed = responses(spark, [
        {**flight, "body": {"other_flights": [offer(50.0)]}, "fetched_at": DAY},
        {**flight, "body": {"other_flights": [offer(80.0), offer(70.0)]}, "fetched_at": _after(1)},
        {**flight, "body": {"other_flights": [offer(None)]}, "fetched_at": _after(2)},
        {**hotel, "body": {"properties": [prop("Inn", 30.0), prop("Old Inn", 40.0)]}, "fetched_at": DAY},
        {**hotel, "body": None, "fetched_at": _after(1)},
        {**hotel, "body": {"properties": [prop("Far Inn", 1.0)]}, "location": "Elsewhere"}])
    (quote,) = advice.trip_quotes(landed).collect()
    assert (quote["flight_price"], quote["hotel_price"], quote["total_price"]) == (70.0, 30.0, 100.0)
    assert (quote["flight_fetched_at"], quote["hotel_fetched_at"]) == (_after(1), DAY)
    assert quote["hotel_name"] == "Inn"


def test_forecasts_are_held_against_the_last_observation(spark):
    def row(temp, rain, fetched):
        return ("Testville", 1.0, 2.0, 3.0, dt.date(2025, 1, 8), "10:00:00", temp, rain, fetched)
    rows = [row(5.0, 1.0, DAY), row(5.0, 1.0, DAY), row(8.0, None, _after(1)),
            row(9.0, 0.0, _after(3)), row(10.0, None, _after(4))]
    found = advice.weather_forecast_error(table(spark, "weather", rows)).collect()
    assert sorted(map(tuple, found)) == [("Testville", 1, 1, 2.0, 0, None),
                                         ("Testville", 2, 1, 5.0, 1, 1.0)]


def test_forecasts_with_odd_keys_and_repeated_rows(spark, monkeypatch):
    def row(temp, fetched, place="Testville", day=dt.date(2025, 1, 8), time="10:00:00", latitude=0.0):
        return (place, latitude, 2.0, 3.0, day, time, temp, None, fetched)
    rows = [row(5.0, DAY), row(5.0, DAY, latitude=-0.0), row(6.0, DAY, time="10:00"), row(None, DAY),
            row(7.0, DAY, day=None, time="2025-01-08 10:00:00"), row(9.0, DAY, day=None), row(9.0, DAY, time=None),
            row(8.0, _after(3), time="10:00"), row(10.0, _after(3)), row(11.0, None), row(None, _after(4)),
            row(1.0, DAY, place=None), row(2.0, _after(3), place=None)]
    for most in (dealing.ROWS, 2):
        monkeypatch.setattr(dealing, "ROWS", most)
        found = advice.weather_forecast_error(table(spark, "weather", rows)).collect()
        assert [tuple(r) for r in found] == [("Testville", 2, 3, 4.0, 0, None)]


def test_repair_respells_once_and_for_all(spark, odd, tmp_folder):
    first = {r["table_name"]: r for r in jobs.repair_raw_tables(spark, odd, tmp_folder).collect()}
    source = os.path.join(tmp_folder, "again")
    read_table(spark, odd, "destinations").write.parquet(os.path.join(source, "destinations.parquet"))
    for name in first:
        spark.table(f"RAW.{name}").write.parquet(os.path.join(source, f"{name}.parquet"))
    again = jobs.repair_raw_tables(spark, source, os.path.join(tmp_folder, "second")).collect()
    for r in again:
        assert r["respelled"] == 0 and r["rows_before"] == r["rows_after"]
        assert r["rows_after"] == first[r["table_name"]]["rows_after"]
    assert first["hist_flight"]["rows_before"] == first["hist_flight"]["rows_after"]


def test_repair_of_odd_spellings_and_repeated_rows(spark, tmp_folder, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS", 2)
    listed = [(name, "AAA", "BBB") for name in ("Testville", "Elsewhere", "elsewhere", " Far ")]
    places = ["Testville", " testville", "TESTVILLE", "ELSEWHERE", "elsewhere", "far", "Nowhere", "", None, None]
    hotels = [(place, "May", price, DAY) for place in places for price in (0.0, -0.0, None)]
    for name in ["destinations", *jobs.MODEL_INPUTS]:
        rows = {"destinations": listed, "monthly_hotel": hotels,
                "hist_flight": [("testville", 1.0, DAY)] * 2}.get(name, [])
        table(spark, name, rows).write.parquet(os.path.join(tmp_folder, f"{name}.parquet"))
    report = {r[0]: tuple(r)[1:] for r in jobs.repair_raw_tables(spark, tmp_folder).collect()}
    assert report == {name: (0, 0, 0, 0) for name in jobs.MODEL_INPUTS} | {
        "monthly_hotel": (30, 9, 15, 14), "hist_flight": (2, 2, 0, 2)}
    stored = spark.table("RAW.monthly_hotel").select("location", "price").collect()
    assert {tuple(r) for r in stored} == {(place, price) for price in (0.0, None) for place in
                                          ("Testville", "ELSEWHERE", "elsewhere", " Far ", "Nowhere", "", None)}


def test_alerts_follow_landing_order_across_files(spark, sf001, tmp_folder):
    landed = read_table(spark, sf001, "responses")
    zone = os.path.join(tmp_folder, "zone")
    landed.repartition(4, "response_id").write.parquet(zone)  # files out of landing order
    found = fares.new_low_fare_alerts(spark, zone, tmp_folder, files_per_batch=1).collect()
    offers = L.P.parse_flight_offers(landed).where("reason IS NULL").collect()
    lows, expected = {}, {}
    for r in sorted(offers, key=lambda r: (r["landed_at"], r["response_id"])):
        prices = [o["price"] for o in r["offers"] if o["price"] is not None]
        if prices:
            before = lows.get(r["location"])
            if before is not None and min(prices) < before:
                expected[r["response_id"]] = (min(prices), before)
            lows[r["location"]] = min(prices + ([] if before is None else [before]))
    assert {r["response_id"]: (r["price"], r["previous_low"]) for r in found} == expected
    assert len(found) == len(expected) > 0
