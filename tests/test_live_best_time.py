"""The live mart equals one batch mart over the newest known monthly rows."""

import datetime as dt
import os

from compare import diff
from rows import responses
from sojourn.plans import loaders as L
from sojourn.plans import marts as M
from sojourn.sources.tables import RAW_SCHEMAS, read_table
from sojourn.streaming.best_time import live_best_time


def _newest(spark, name, rows, value, month):
    best = {}
    for r in rows.collect():
        key = (r["location"], r["months"])
        rank = (r[value] is not None, r["fetched_at"], r["response_id"], r[month])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    fields = RAW_SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r[f] for f in fields) for _, r in best.values()], RAW_SCHEMAS[name])


def _expected(spark, landed):
    return M.mart_best_time(
        _newest(spark, "monthly_weather", L.load_monthly_weather(landed, "response_id", "month"),
                "temperature_2m", "month"),
        *[_newest(spark, name, load(landed, "response_id", "start_date"), "price", "start_date")
          for name, load in (("monthly_flight", L.load_monthly_flight),
                             ("monthly_hotel", L.load_monthly_hotel))]).collect()


def test_batches_in_any_order_give_the_mart_of_the_newest_rows(spark, sf001, tmp_folder):
    landed = read_table(spark, sf001, "responses")
    zone, out = os.path.join(tmp_folder, "zone"), os.path.join(tmp_folder, "out")
    parts = landed.randomSplit([0.5, 0.5], seed=3)
    parts[1].coalesce(1).write.parquet(zone)
    live_best_time(spark, zone, out, files_per_batch=1)
    parts[0].repartition(2, "response_id").write.mode("append").parquet(zone)  # a restart with older rows
    found = live_best_time(spark, zone, out, files_per_batch=1).collect()
    assert not diff(found, _expected(spark, landed))
    places = {r["location"] for r in found}
    assert len(found) == 12 * len(places) > 0


def test_a_failed_call_keeps_the_known_price(spark, tmp_folder):
    day = dt.datetime(2025, 1, 6)
    weather = {"latitude": 1.0, "longitude": 2.0, "daily": {
        "time": ["2025-01-01", "2025-02-01"], "temperature_2m_mean": [1.0, 2.0],
        "temperature_2m_max": [1.0, 2.0], "temperature_2m_min": [1.0, 2.0],
        "precipitation_hours": [0.0, 1.0], "sunshine_duration": [0.0, 3600.0]}}
    zone = os.path.join(tmp_folder, "zone")
    fare = lambda price: {"kind": "price_insights", "body": {"price_insights": {"lowest_price": price}}}
    calls = [[{"kind": "daily_weather", "body": weather, "fetched_at": day}],
             [{**fare(30.0), "fetched_at": day + dt.timedelta(days=2), "response_id": 8}],
             [{**fare(20.0), "fetched_at": day + dt.timedelta(days=1), "response_id": 9},
              {"kind": "price_insights", "body": None, "fetched_at": day + dt.timedelta(days=3)}]]
    for call in calls:
        responses(spark, call).coalesce(1).write.mode("append").parquet(zone)
        mart = live_best_time(spark, zone, os.path.join(tmp_folder, "out")).collect()
    assert len(mart) == 12
    assert {str(r["avg_flight_price"]) for r in mart if r["months"] == "February"} == {"30.00"}
