"""Tracker runs, open requests and row checks on small tables with known answers."""

import datetime as dt
import os

from rows import leg, offer, prop, responses, table
from sojourn.plans import jobs, monitoring
from sojourn.sources.tables import read_table

MONDAY = dt.datetime(2025, 1, 6, 19, 5)
GOOD = {"other_flights": [offer(50.0)]}
BAD = {"error": "quota"}


def _call(location, body, days=0, landed_after=0, **more):
    fetched = MONDAY + dt.timedelta(days=days)
    return {"kind": "flight_offers", "location": location, "body": body, "fetched_at": fetched,
            "landed_at": fetched + dt.timedelta(days=landed_after), **more}


def test_runs_on_time_late_failed_and_absent(spark):
    landed = responses(spark, [
        _call("Testville", GOOD), _call(" testville", BAD), _call("Elsewhere", BAD),
        _call("Testville", GOOD, days=1),  # a Tuesday
        _call("Testville", GOOD, days=-0.5),  # before the run starts
        _call("Testville", GOOD, days=4, landed_after=9), _call("Elsewhere", GOOD, days=4),
        _call("Elsewhere", GOOD, days=4, landed_after=9)])
    runs = monitoring.tracker_run_sla(landed).orderBy("run_at").collect()
    assert [(r["run_at"].day, *r[1:]) for r in runs] == [
        (6, 2, 1, 0, 1, False), (8, 0, 0, 0, 0, True), (10, 2, 1, 1, 0, True)]
    assert {r["run_at"].hour for r in runs} == {19}


def test_a_run_is_on_time_up_to_the_end_of_its_window(spark):
    end = dt.datetime(2025, 1, 14, 19)
    for landed_at, on_time in [(end, 1), (end + dt.timedelta(seconds=1), 0)]:
        call = _call("Testville", GOOD) | {"landed_at": landed_at}
        (run,) = monitoring.tracker_run_sla(responses(spark, [call])).collect()
        assert (run["n_on_time"], run["n_late"], run["missed"]) == (on_time, 1 - on_time, not on_time)


def test_no_responses_mean_no_runs_and_no_requests(spark):
    none = responses(spark, [_call("Testville", GOOD)]).limit(0)
    assert monitoring.tracker_run_sla(none).collect() == []
    places = table(spark, "destinations", [("Testville", "AAA", None)])
    assert monitoring.unanswered_requests(none, places).collect() == []


def test_requests_stay_open_until_any_spelling_is_answered(spark):
    fare = lambda price: {"price_insights": {"lowest_price": price}}
    stays = lambda rate: {"properties": [prop(rate=rate)]}
    landed = responses(spark, [
        _call("Testville", BAD), _call("Testville", BAD, landed_after=1), _call("TESTVILLE ", None, days=2),
        _call("Elsewhere", GOOD), _call("elsewhere", BAD, days=2),
        _call("Unlisted", BAD),
        _call("Testville", fare(None), kind="price_insights"),
        _call("Elsewhere", fare(9.0), kind="price_insights"),
        _call("Testville", stays(None), kind="hotel_monthly"),
        _call("Elsewhere", stays(7.0), kind="hotel_monthly"),
        _call("Elsewhere", stays(None), kind="hotel_offers")])
    places = table(spark, "destinations", [("Testville", "AAA", None), ("Elsewhere", "BBB", "CCC")])
    found = monitoring.unanswered_requests(landed, places).collect()
    assert sorted((r["location"], r["kind"], r["n_calls"], r["last_fetched_at"].day) for r in found) == [
        ("Testville", "flight_offers", 2, 8), ("Testville", "hotel_monthly", 1, 6),
        ("Testville", "price_insights", 1, 6)]


def test_rows_that_break_a_rule_are_put_aside_once(spark, tmp_folder):
    hours = {"latitude": 1.0, "longitude": 2.0, "elevation": 3.0, "hourly": {
        "time": ["2025-01-06T00:00", "2025-01-06T01:00", "2025-01-06T02:00"],
        "temperature_2m": [5.0, None, 6.0], "precipitation": [0.0, None, 250.0]}}
    flights = [offer(10.0), offer(None), offer(1e12), offer(20.0, legs=[leg(dep="2025-02-30 14:50")])]
    source = os.path.join(tmp_folder, "source")
    responses(spark, [
        _call("Testville", {"other_flights": flights}), _call("Testville", None),
        _call("Testville", hours, kind="hourly_weather"),
        _call("Testville", {"properties": [prop(rate=99.94), prop(None, rate=1.0)]}, kind="hotel_offers"),
        _call("Testville", {"price_insights": {"lowest_price": 1e9}}, kind="price_insights"),
        _call("Testville", {"properties": [prop(rate=None)]}, kind="hotel_monthly"),
    ]).write.parquet(os.path.join(source, "responses.parquet"))
    report = jobs.validate_before_load(spark, source, os.path.join(tmp_folder, "warehouse")).collect()
    assert sorted(map(tuple, report)) == [
        (1, "flight", "departure_date", "unreadable", 1), (1, "flight", "price", "missing", 1),
        (1, "flight", "price", "overflow", 1),
        (3, "weather", "hour_precipitation", "missing", 1),
        (3, "weather", "hour_precipitation", "overflow", 1), (3, "weather", "hour_temp", "missing", 1),
        (4, "hotel", "name", "missing", 1), (5, "monthly_flight", "price", "overflow", 1)]
    loaded = {t: spark.table(f"RAW.{t}").count() for t in jobs.LOADERS}
    assert loaded == {"flight": 1, "weather": 1, "hotel": 1, "monthly_weather": 0, "monthly_flight": 0,
                      "monthly_hotel": 1}
    assert spark.table("RAW.rejects").count() == 7
    assert [r["response_id"] for r in spark.table("RAW.quarantine").collect()] == [2]


def test_checked_rows_and_rejects_are_all_flattened_rows(spark, odd, tmp_folder):
    jobs.validate_before_load(spark, odd, tmp_folder)
    landed = read_table(spark, odd, "responses")
    rejects = {r["table_name"]: r["count"] for r in
               spark.table("RAW.rejects").groupBy("table_name").count().collect()}
    for name, load in jobs.LOADERS.items():
        assert spark.table(f"RAW.{name}").count() + rejects.get(name, 0) == load(landed).count()
