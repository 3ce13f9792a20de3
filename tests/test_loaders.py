"""Loaders on made-up API responses, including broken ones."""

import datetime as dt

from rows import offer, prop, responses
from sojourn.plans import loaders as L


def _one(spark, kind, body, **kw):
    return responses(spark, [dict(kind=kind, body=body, **kw)])


def test_offer_list_stops_at_missing_price_key(spark):
    r = _one(spark, "flight_offers", {"other_flights": [offer(100), offer(200), offer(), offer(50)]})
    assert sorted(x["price"] for x in L.load_flight_offers(r).collect()) == [100, 200]
    assert [x["price"] for x in L.fare_snapshot_run(r).collect()] == [150.0]
    cut = L.offer_list_cutoffs(r).collect()[0]
    assert (cut["listed"], cut["kept"], cut["cut_at"]) == (4, 2, 2)


def test_explicit_null_price_does_not_stop(spark):
    r = _one(spark, "flight_offers", {"other_flights": [offer(100), offer(None), offer(50)]})
    assert len(L.load_flight_offers(r).collect()) == 3
    assert [x["price"] for x in L.fare_snapshot_run(r).collect()] == [75.0]


def test_first_leg_and_whole_offer_duration(spark):
    legs = [{"airline": "A1", "flight_number": "1", "airplane": "P", "legroom": "30 in",
             "departure_airport": {"time": "2025-02-15 06:25"},
             "arrival_airport": {"time": "2025-02-15 09:00"}},
            {"airline": "A2", "flight_number": "2", "airplane": "Q",
             "departure_airport": {"time": "2025-02-15 10:00"},
             "arrival_airport": {"time": "2025-02-15 18:00"}}]
    r = _one(spark, "flight_offers", {"other_flights": [offer(99, legs=legs, duration=695)]})
    row = L.load_flight_offers(r).collect()[0]
    assert (row["airline"], row["arrival_date"], row["arrival_time"]) == ("A1", "2025-02-15", "09:00")
    assert (row["departure_time"], row["duration"], row["leg_room"]) == ("06:25", 695, "30 in")


def test_missing_flights_key_ends_list(spark):
    r = _one(spark, "flight_offers",
             {"other_flights": [offer(1), offer(2, with_flights=False), offer(3)]})
    assert [x["price"] for x in L.load_flight_offers(r).collect()] == [1]


def test_empty_legs_or_missing_time_quarantines_response(spark):
    r = responses(spark, [
        dict(kind="flight_offers", body={"other_flights": [offer(1), offer(2, legs=[])]}),
        dict(kind="flight_offers", body={"other_flights": [offer(1, legs=[
            {"departure_airport": {}, "arrival_airport": {"time": "2025-02-15 09:00"}}])]}),
        dict(kind="flight_offers", body={"error": "quota"}),
        dict(kind="flight_offers", body='{"other_flights": [{"price": 1'),  # made-up truncated body
        dict(kind="flight_offers", body=None),
        dict(kind="flight_offers", body={"search_metadata": {}}),
    ])
    assert L.load_flight_offers(r).count() == 0
    reasons = {x["response_id"]: x["reason"] for x in L.quarantine_bad_payloads(r).collect()}
    assert reasons == {1: "empty_legs", 2: "missing_leg_time", 3: "error", 4: "unparseable",
                       5: "null_body", 6: "no_offers"}
    assert L.fare_snapshot_run(r).count() == 0


def test_hotels_stop_at_unpriced_and_skip_untyped(spark):
    r = _one(spark, "hotel_offers", {"properties": [prop("A", 100), prop("B"), prop("C", 300)]})
    assert [x["name"] for x in L.load_hotel_offers(r).collect()] == ["A"]
    r = _one(spark, "hotel_offers",
             {"properties": [prop("A", 100), prop("B", 200, type_=None), prop("C", 300)]})
    assert [x["name"] for x in L.load_hotel_offers(r).collect()] == ["A", "C"]


def test_monthly_hotel_mean_skips_unpriced_and_keeps_failures(spark):
    r = responses(spark, [
        dict(kind="hotel_monthly", body={"properties": [prop("A", 100), prop("B"), prop("C", 300)]}),
        dict(kind="hotel_monthly", body={"error": "down"}, start_date=dt.date(2025, 3, 1)),
    ])
    out = {x["months"]: x["price"] for x in L.load_monthly_hotel(r).collect()}
    assert out == {"February": 200.0, "March": None}


def test_price_insights_rows_keep_failures(spark):
    r = responses(spark, [
        dict(kind="price_insights", body={"price_insights": {"lowest_price": 123.456,
                                                            "price_level": "low",
                                                            "typical_price_range": [1, 2]}}),
        dict(kind="price_insights", body={"error": "x"}, start_date=dt.date(2025, 4, 2)),
        dict(kind="price_insights", body={"price_insights": {"price_level": "high"}},
             start_date=dt.date(2025, 5, 2)),
    ])
    out = {x["months"]: (x["price"], x["price_range"]) for x in L.load_monthly_flight(r).collect()}
    assert out == {"February": (123.46, "low"), "April": (None, None), "May": (None, "high")}
    ok = {x["response_id"]: (x["ok"], x["typical_high"]) for x in L.parse_price_insights(r).collect()}
    assert ok == {1: (True, 2.0), 2: (False, None), 3: (True, None)}


def test_hotel_text_fields(spark):
    props = [
        prop("A", 1, info=["Sleeps 6", "2 bedrooms", "3 beds", "1.5 bathrooms"],
             places=[{"name": "North AIRPORT"}]),
        prop("B", 1, info=["1 bed"], check_out=None, check_in="2:00 PM", places=[]),
        prop("C", 1, info=["2 beds", "4 beds"]),
        prop("D", 1, info=["Sleeps 4 in 2 beds"]),
    ]
    r = _one(spark, "hotel_offers", {"properties": props})
    out = {x["name"]: x for x in L.load_hotel_offers(r).collect()}
    a = out["A"]
    assert (a["noPeople"], a["bedroom"], a["beds"], a["bathroom"]) == (6, 2, 3, 1)
    assert a["close_to_airport"] == "Yes" and out["B"]["close_to_airport"] == "No"
    assert out["B"]["check_in_out"] == "2:00 PM - N/A"
    assert all(out["B"][c] is None for c in ("noPeople", "beds", "bedroom", "bathroom"))
    assert out["C"]["beds"] == 4
    assert all(out["D"][c] is None for c in ("noPeople", "beds", "bedroom", "bathroom"))


def _hourly(days=28):
    times = [(dt.datetime(2025, 1, 1) + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M")
             for h in range(24 * days)]
    return {"latitude": 60.5928944, "longitude": 138.635, "elevation": 403.0,
            "hourly": {"time": times, "temperature_2m": [1.5] * len(times),
                       "precipitation": [0.0] * len(times)}}


def test_hourly_weather_rows_and_bad_arrays(spark):
    bad = _hourly(1)
    bad["hourly"]["precipitation"] = bad["hourly"]["precipitation"][:-1]
    missing = _hourly(1)
    del missing["hourly"]["temperature_2m"]
    r = responses(spark, [dict(kind="hourly_weather", body=_hourly()),
                          dict(kind="hourly_weather", body=bad),
                          dict(kind="hourly_weather", body=missing)])
    rows = L.load_hourly_weather(r).collect()
    assert len(rows) == 672 and len(rows[0]) == 9
    assert rows[0]["latitude"] == 60.59 and rows[5]["hour_time"] == "05:00:00"
    reasons = {x["response_id"]: x["reason"] for x in L.quarantine_bad_payloads(r).collect()}
    assert reasons == {2: "unequal_arrays", 3: "no_hourly"}


def _daily(days, temps, suns):
    return {"latitude": 10.0, "longitude": 20.0, "daily": {
        "time": days, "temperature_2m_mean": temps, "temperature_2m_max": temps,
        "temperature_2m_min": temps, "precipitation_hours": [1.0] * len(days),
        "sunshine_duration": suns}}


def test_monthly_weather_means_and_empty_months(spark):
    body = _daily(["2025-01-01", "2025-01-02", "2025-03-05"], [10.0, None, 4.0], [3600.0, 7200.0, 0.0])
    r = _one(spark, "daily_weather", body)
    out = {x["months"]: x for x in L.load_monthly_weather(r).collect()}
    assert set(out) == {"January", "February", "March"}
    assert out["January"]["temperature_2m"] == 10.0 and out["January"]["sunshine_duration"] == 1.5
    assert out["February"]["temperature_2m"] is None and out["February"]["latitude"] is None
    assert L.flatten_daily_weather(r).count() == 3
