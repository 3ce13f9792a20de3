"""Builders for small input tables used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from sojourn.sources.tables import RAW_SCHEMAS

T0 = dt.datetime(2025, 1, 6, 16, 24, 0)


def responses(spark, items):
    """items: (kind, body, location=..., start_date=..., ...) dicts -> responses DataFrame."""
    rows = []
    for i, item in enumerate(items):
        body = item.get("body")
        rows.append((
            item.get("response_id", i + 1), item.get("location", "Testville"), item["kind"],
            item.get("start_date", dt.date(2025, 2, 15)), item.get("end_date", dt.date(2025, 2, 22)),
            item.get("fetched_at", T0), item.get("landed_at", T0 + dt.timedelta(minutes=i)),
            body if (body is None or isinstance(body, str)) else json.dumps(body)))
    return spark.createDataFrame(rows, RAW_SCHEMAS["responses"])


def table(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def leg(dep="2025-02-15 14:50", arr="2025-02-16 01:31", airline="Skyvale", number="SV 256"):
    out = {"airline": airline, "flight_number": number, "airplane": "A350", "legroom": "34 in",
           "departure_airport": {"id": "DVX", "time": dep} if dep else {"id": "DVX"},
           "arrival_airport": {"id": "OTK", "time": arr} if arr else {"id": "OTK"}}
    return out


def offer(price=..., legs=None, duration=641, with_flights=True):
    o = {"total_duration": duration, "type": "Round trip"}
    if price is not ...:
        o["price"] = price
    if with_flights:
        o["flights"] = [leg()] if legs is None else legs
    return o


def prop(name="Inn", rate=..., type_="hotel", info=None, check_in="3:00 PM", check_out="11:00 AM",
         places=None, rating=4.5):
    p = {"name": name, "location_rating": rating, "essential_info": info or []}
    if type_ is not None:
        p["type"] = type_
    if rate is not ...:
        p["total_rate"] = {"lowest": "x", "extracted_lowest": rate}
    if check_in is not None:
        p["check_in_time"] = check_in
    if check_out is not None:
        p["check_out_time"] = check_out
    if places is not None:
        p["nearby_places"] = places
    return p
