"""Run each model or report against a folder of raw Parquet tables.

Every function takes ``(spark, folder)``: ``folder`` holds one Parquet
dataset per raw table (``<folder>/<table>.parquet``).  The functions only
read; jobs that write live in :mod:`sojourn.plans.jobs` and
:mod:`sojourn.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sojourn.functions.calendar import MONTH_NAMES
from sojourn.operators import quality as Q
from sojourn.operators.trend import SIGNALS
from sojourn.plans import advice as A
from sojourn.plans import forecast, monitoring
from sojourn.plans import intermediate as I
from sojourn.plans import loaders as L
from sojourn.plans import marts as M
from sojourn.plans import reports as R
from sojourn.plans import staging as S
from sojourn.operators.ordered import number_rows
from sojourn.sources.tables import read_table

# Sampling anchor and traveller budget used when none is given.
DEFAULT_AS_OF = "2026-07-31"
DEFAULT_BUDGET = "100000.00"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _monthly(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (_t(spark, folder, "monthly_weather"), _t(spark, folder, "monthly_flight"),
            _t(spark, folder, "monthly_hotel"))


# -- staging -----------------------------------------------------------------

def stg_flight(spark, folder):
    return S.stg_flight(_t(spark, folder, "flight"))


def stg_hotel(spark, folder):
    return S.stg_hotel(_t(spark, folder, "hotel"))


def stg_weather(spark, folder):
    return S.stg_weather(_t(spark, folder, "weather"))


def weather_overflows(spark, folder):
    return S.weather_overflows(_t(spark, folder, "weather"))


def stg_monthly_weather(spark, folder):
    return S.stg_monthly_weather(_t(spark, folder, "monthly_weather"))


def stg_monthly_flight(spark, folder):
    return S.stg_monthly_flight(_t(spark, folder, "monthly_flight"))


def stg_monthly_hotel(spark, folder):
    return S.stg_monthly_hotel(_t(spark, folder, "monthly_hotel"))


def stg_hist_flight(spark, folder):
    return S.stg_hist_flight(_t(spark, folder, "hist_flight"))


# -- intermediate ------------------------------------------------------------

def month_spine(spark, folder):
    return I.month_spine(_t(spark, folder, "monthly_weather"))


def int_monthly_flight(spark, folder):
    spine = I.month_spine(_t(spark, folder, "monthly_weather"))
    return I.int_monthly_flight(spine, S.stg_monthly_flight(_t(spark, folder, "monthly_flight")))


def int_monthly_hotel(spark, folder):
    spine = I.month_spine(_t(spark, folder, "monthly_weather"))
    return I.int_monthly_hotel(spine, S.stg_monthly_hotel(_t(spark, folder, "monthly_hotel")))


def fill_price_gaps_calendar(spark, folder):
    spine = I.month_spine(_t(spark, folder, "monthly_weather"))
    return R.fill_price_gaps_calendar(spine, _t(spark, folder, "monthly_flight"))


# -- marts -------------------------------------------------------------------

def mart_best_time(spark, folder):
    return M.mart_best_time(*_monthly(spark, folder))


def mart_hist_flight(spark, folder):
    return M.mart_hist_flight(_t(spark, folder, "hist_flight"))


def best_time_neutral(spark, folder):
    return M.best_time_neutral(*_monthly(spark, folder))


def best_time_rank_per_location(spark, folder):
    return M.best_time_rank_per_location(mart_best_time(spark, folder))


def top_destinations_per_month(spark, folder, k: int = 10):
    return M.top_destinations_per_month(mart_best_time(spark, folder), k)


def trips_within_budget(spark, folder, budget: str = DEFAULT_BUDGET):
    return M.trips_within_budget(mart_best_time(spark, folder), budget)


def rescore_with_weights(spark, folder, **weights):
    return M.rescore_with_weights(*_monthly(spark, folder), **weights)


def cheapest_month(spark, folder):
    mw, mf, mh = _monthly(spark, folder)
    spine = I.month_spine(mw)
    return M.cheapest_month(I.int_monthly_flight(spine, S.stg_monthly_flight(mf)),
                            I.int_monthly_hotel(spine, S.stg_monthly_hotel(mh)))


def compare_best_time_methods(spark, folder):
    monthly = _monthly(spark, folder)
    return M.compare_best_time_methods(M.mart_best_time(*monthly), M.best_time_neutral(*monthly))


def fare_trend_run_mean(spark, folder):
    return M.fare_trend_run_mean(_t(spark, folder, "hist_flight"))


def fare_trend_by_origin(spark, folder):
    return M.fare_trend_by_origin(_t(spark, folder, "route_fares"))


def fare_trend_daily_low(spark, folder):
    return M.fare_trend_daily_low(_t(spark, folder, "hist_flight"))


def latest_fare_signal(spark, folder):
    return M.latest_fare_signal(S.stg_hist_flight(_t(spark, folder, "hist_flight")))


def number_flight_rows(spark, folder, max_id: int = 0):
    numbered = number_rows(_t(spark, folder, "flight"), "id", start=max_id + 1)
    return numbered.selectExpr("id", *S.STG_FLIGHT_COLUMNS)


# -- quality -----------------------------------------------------------------

def _marts(spark, folder):
    return mart_best_time(spark, folder), mart_hist_flight(spark, folder)


def check_not_null(spark, folder):
    bt, hf = _marts(spark, folder)
    return (Q.check_not_null(bt, "mart_best_time", Q.BEST_TIME_NOT_NULL)
            .unionByName(Q.check_not_null(hf, "mart_hist_flight", Q.HIST_NOT_NULL)))


def check_accepted_values(spark, folder):
    bt, hf = _marts(spark, folder)
    return (Q.check_accepted_values(bt, "mart_best_time", "months", MONTH_NAMES)
            .unionByName(Q.check_accepted_values(hf, "mart_hist_flight", "price_signal", SIGNALS)))


def check_score_range(spark, folder):
    return Q.check_range(mart_best_time(spark, folder), "overall_score")


def check_row_count(spark, folder):
    return Q.check_row_count(mart_best_time(spark, folder))


def check_rank_cardinality(spark, folder):
    return Q.check_rank_cardinality(mart_best_time(spark, folder))


# -- loaders -----------------------------------------------------------------

def _responses(spark, folder):
    return _t(spark, folder, "responses")


def flatten_daily_weather(spark, folder):
    return L.flatten_daily_weather(_responses(spark, folder))


def parse_price_insights(spark, folder):
    return L.parse_price_insights(_responses(spark, folder))


def flatten_hotel_monthly(spark, folder):
    return L.flatten_hotel_monthly(_responses(spark, folder))


def offer_list_cutoffs(spark, folder):
    return L.offer_list_cutoffs(_responses(spark, folder))


def daily_weather_extremes(spark, folder):
    return L.daily_weather_extremes(L.flatten_daily_weather(_responses(spark, folder)))


def best_time_from_responses(spark, folder):
    """The standalone score computed from the monthly rows the loaders derive."""
    r = _responses(spark, folder)
    return M.best_time_neutral(L.load_monthly_weather(r), L.load_monthly_flight(r),
                               L.load_monthly_hotel(r))


# -- reports -----------------------------------------------------------------

def resolve_location(spark, folder):
    return R.resolve_location(_t(spark, folder, "destinations"), _t(spark, folder, "gazetteer"))


def plan_price_requests(spark, folder, as_of: str = DEFAULT_AS_OF):
    return R.plan_price_requests(_t(spark, folder, "destinations"), as_of)


def coverage_report(spark, folder):
    return R.coverage_report(_t(spark, folder, "destinations"), *_monthly(spark, folder))


LOCATION_TABLES = ["destinations", "weather", "flight", "hotel", "monthly_weather",
                   "monthly_flight", "monthly_hotel", "hist_flight", "responses"]
REPEAT_TABLES = ["flight", "hotel", "weather", "monthly_weather", "monthly_flight",
                 "monthly_hotel", "hist_flight"]


def location_variants(spark, folder):
    return R.location_variants({n: _t(spark, folder, n).select("location") for n in LOCATION_TABLES})


def repeated_loads(spark, folder):
    return R.repeated_loads({n: _t(spark, folder, n) for n in REPEAT_TABLES})


def latest_load_per_destination(spark, folder):
    return R.latest_load_per_destination(*_monthly(spark, folder))


def latest_hourly_weather(spark, folder):
    return R.latest_hourly_weather(_t(spark, folder, "weather"))


def hourly_weather_daily_summary(spark, folder):
    return R.hourly_weather_daily_summary(_t(spark, folder, "weather"))


def fare_quantiles_approx(spark, folder):
    return R.fare_quantiles_approx(_t(spark, folder, "hist_flight"))


def distinct_properties_approx(spark, folder):
    return R.distinct_properties_approx(_t(spark, folder, "hotel"))


# -- advice ------------------------------------------------------------------

def booking_lead_fares(spark, folder):
    return A.booking_lead_fares(_t(spark, folder, "route_fares"))


def backtest_booking_signal(spark, folder):
    return A.backtest_booking_signal(_t(spark, folder, "hist_flight"))


def trip_quotes(spark, folder):
    return A.trip_quotes(_responses(spark, folder))


def weather_forecast_error(spark, folder):
    return A.weather_forecast_error(_t(spark, folder, "weather"))


def cheaper_alternatives(spark, folder, **gaps):
    return A.cheaper_alternatives(mart_best_time(spark, folder), **gaps)


def fare_forecast(spark, folder, cutoff=None):
    return forecast.fare_forecast(_t(spark, folder, "route_fares"), cutoff)


# -- monitoring --------------------------------------------------------------

def tracker_run_sla(spark, folder, window_days: int = 8):
    return monitoring.tracker_run_sla(_responses(spark, folder), window_days)
