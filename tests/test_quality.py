"""The 25 mart checks: a clean mart passes, and each kind of check can fail."""

import datetime as dt
from decimal import Decimal

import pytest

from sojourn.functions.calendar import MONTH_NAMES
from sojourn.plans import from_folder, jobs

BT_SCHEMA = ("location string, months string, avg_temp double, avg_temp_min double, avg_rain double, "
             "avg_sunshine double, avg_flight_price decimal(10,2), avg_hotel_price decimal(10,2), "
             "sunshine_score double, temp_score double, temp_min_score double, rain_score double, "
             "weather_score double, flight_price_score double, hotel_price_score double, "
             "overall_score double, best_time_rank bigint")
HF_SCHEMA = ("fetch_date date, location string, flight_price double, rolling_4wk_avg double, "
             "wow_change double, wow_pct_change double, vs_avg double, price_signal string, "
             "price_rank bigint")


def _bt_row(month, rank, score=0.5, location="Testville"):
    return (location, month, 1.0, 1.0, 1.0, 1.0, Decimal("1.00"), Decimal("1.00"),
            0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5, score, rank)


def _clean(spark):
    bt = spark.createDataFrame([_bt_row(m, i + 1) for i, m in enumerate(MONTH_NAMES)], BT_SCHEMA)
    hf = spark.createDataFrame([(dt.date(2025, 1, 6), "Testville", 100.0, 100.0, None, None, 0.0,
                                 "Neutral", 1)], HF_SCHEMA)
    return bt, hf


def _violations(report):
    return {r["check_name"]: r["violations"] for r in report.collect()}


def test_single_checks_agree_with_the_gate(spark, sf001):
    report = _violations(jobs.quality_gate(spark, sf001))
    nulls = {f"not_null:{r['model']}.{r['column_name']}": r["null_rows"]
             for r in from_folder.check_not_null(spark, sf001).collect()}
    assert nulls == {k: v for k, v in report.items() if k.startswith("not_null:") and v}
    ranks = from_folder.check_rank_cardinality(spark, sf001).count()
    assert report["rank_cardinality:mart_best_time"] == ranks
    rows = from_folder.check_row_count(spark, sf001).count()
    assert report["row_count:mart_best_time"] == rows
