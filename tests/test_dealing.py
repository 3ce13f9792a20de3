"""Rows reach their task before they are grouped, so no task groups a whole input split."""

import datetime as dt
import re

import pytest
from rows import T0, table

from sojourn.operators import dealing
from sojourn.plans import advice, jobs, reports


@pytest.fixture()
def weather(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS", 10)
    day = dt.date(2025, 1, 6)
    return table(spark, "weather", [
        ("Testville", 1.0, 2.0, 3.0, day, f"{i % 24:02d}:00:00", float(i), zero, T0)
        for i in range(48) for zero in (0.0, -0.0)])


def grouped_before_dealt(df):
    """Whether a plan groups rows below the step that deals them."""
    above, step, below = df._jdf.queryExecution().executedPlan().toString().rpartition("REPARTITION_BY_NUM")
    return not step or "Aggregate" in below or "REPARTITION" in above


def test_repeated_rows_are_counted_once_dealt(weather):
    found = reports.repeated_loads({"weather": weather})
    assert not grouped_before_dealt(found)
    assert [tuple(r) for r in found.collect()] == [("weather", 96, 48, 48)]


def test_hours_are_reduced_once_dealt(weather):
    found = reports.latest_hourly_weather(weather)
    assert not grouped_before_dealt(found)
    assert sorted(r.hour_temp for r in found.collect()) == [float(i) for i in range(24, 48)]


def test_days_are_summarized_from_dealt_hours(weather):
    found = reports.hourly_weather_daily_summary(weather)
    assert not grouped_before_dealt(found)
    assert [(r.hours, r.min_temp, r.max_temp) for r in found.collect()] == [(24, 24.0, 47.0)]


def test_days_are_summarized_where_their_hours_are_reduced(weather):
    plan = reports.hourly_weather_daily_summary(weather)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_forecasts_meet_their_truth_where_they_are_dealt(weather):
    plan = advice.weather_forecast_error(weather)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2  # the second sends one row for each destination, lead and task
    assert "Join" not in plan


def test_repaired_tables_drop_repeats_once_dealt(spark, weather, tmp_folder, monkeypatch):
    for name in ["destinations", *jobs.MODEL_INPUTS]:
        rows = weather if name == "weather" else table(spark, name, [])
        rows.write.parquet(f"{tmp_folder}/{name}.parquet")
    saved, save = {}, jobs.save_table
    monkeypatch.setattr(jobs, "save_table", lambda df, name: saved.update({name: df}) or save(df, name))
    report = {r.table_name: r for r in jobs.repair_raw_tables(spark, tmp_folder).collect()}
    above, step, _ = (saved["RAW.weather"]._jdf.queryExecution().executedPlan().toString()
                      .partition("REPARTITION_BY_NUM"))
    assert step and above.count("Exchange") == 1
    assert re.search(r"hashpartitioning\(location#\d+, fetched_at#\d+, \d+\), $", above)  # whole loads
    assert (report["weather"].rows_before, report["weather"].rows_after) == (96, 48)
