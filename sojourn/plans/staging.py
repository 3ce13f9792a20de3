"""Staging models: typed, renamed views of the raw tables.

The pure projection models are defined once as Spark SQL select expressions,
so the same definition builds the DataFrame (``selectExpr``) and the published
view (``CREATE VIEW ... AS SELECT``).  Money is rounded half away from zero
and cast to decimal; values that do not fit their staging type become NULL
(``try_cast``) and are reported by :func:`weather_overflows`.

The monthly price models also fill gaps with the tiered neighbour rule; see
:mod:`sojourn.operators.gapfill`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.calendar import calendar_index
from sojourn.operators.gapfill import neighbours_sql, tiered_fill


def _time_of_day(c: str) -> str:
    """``H:mm`` or ``H:mm:ss`` as ``HH:mm:ss``; NULL for anything that is not a valid time.

    One anchored regular expression validates the value; padding uses plain
    string functions, so it stays cheap on every row.
    """
    rest = f"substring({c}, instr({c}, ':') + 1)"
    return (f"CASE WHEN {c} RLIKE '^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$' THEN "
            f"concat(lpad(substring_index({c}, ':', 1), 2, '0'), ':', "
            f"CASE WHEN length({rest}) = 2 THEN concat({rest}, ':00') ELSE {rest} END) END")


def _half_up(x: str) -> str:
    """Round a double half away from zero to an integer.

    ``floor(|x| + 0.5)`` is exact for |x| >= 1 and avoids a decimal per row;
    smaller values, where adding 0.5 can round, take Spark's ``round``.
    """
    return f"(CASE WHEN abs({x}) >= 1 THEN signum({x}) * floor(abs({x}) + 0.5) ELSE round({x}) END)"


def _money(c: str, precision: int, scale: int) -> str:
    factor = 10 ** scale
    return (f"try_cast({_half_up(f'({c} * {factor}d)')} / {factor}d "
            f"as decimal({precision},{scale}))")


def _day(c: str) -> str:
    """A ``yyyy-MM-dd`` string as a date (no time zone involved); NULL if not a valid date."""
    return f"try_to_date({c}, 'yyyy-MM-dd')"


STG_FLIGHT_COLUMNS = [
    "airline", "airplane",
    f"{_day('departure_date')} as departure_date",
    f"{_time_of_day('departure_time')} as departure_time",
    f"{_day('arrival_date')} as arrival_date",
    f"{_time_of_day('arrival_time')} as arrival_time",
    "duration", "leg_room",
    f"{_money('price', 11, 2)} as price",
    "flight_number", "fetched_at", "location",
]

STG_HOTEL_COLUMNS = [
    "name", "stay_type", "rating", "noPeople as no_people", "beds", "bedroom", "bathroom",
    "check_in_out", "close_to_airport", "fetched_at",
    f"{_money('price', 10, 2)} as price",
    "location",
]

STG_WEATHER_COLUMNS = [
    f"{_money('latitude', 9, 4)} as latitude",
    f"{_money('longitude', 9, 4)} as longitude",
    f"{_money('elevation', 7, 1)} as elevation",
    "hour_date",
    f"{_time_of_day('hour_time')} as hour_time",
    f"{_money('hour_temp', 5, 1)} as hour_temp",
    f"{_money('hour_precipitation', 3, 1)} as hour_precipitation",
    "fetched_at", "location",
]

STG_MONTHLY_WEATHER_COLUMNS = [
    "cast(latitude as double) as latitude", "cast(longitude as double) as longitude",
    "location", "months",
    "cast(temperature_2m as double) as temperature_2m",
    "cast(temperature_2m_max as double) as temperature_2m_max",
    "cast(temperature_2m_min as double) as temperature_2m_min",
    "cast(precipitation as double) as precipitation",
    "cast(sunshine_duration as double) as sunshine_duration",
    "fetched_at",
]

STG_HIST_FLIGHT_COLUMNS = [
    "to_date(fetched_at) as fetch_date", "location", "cast(price as double) as flight_price",
]

MONTHLY_PRICE = _money("price", 10, 2)  # of both monthly price tables

# Model name -> (raw table, select expressions) for the projection models.
PROJECTION_MODELS = {
    "stg_flight": ("flight", STG_FLIGHT_COLUMNS),
    "stg_hotel": ("hotel", STG_HOTEL_COLUMNS),
    "stg_weather": ("weather", STG_WEATHER_COLUMNS),
    "stg_monthly_weather": ("monthly_weather", STG_MONTHLY_WEATHER_COLUMNS),
    "stg_hist_flight": ("hist_flight", STG_HIST_FLIGHT_COLUMNS),
}


def stg_flight(flight: DataFrame) -> DataFrame:
    """Flight offers with dates, ``HH:mm:ss`` times and decimal(11,2) price."""
    return flight.selectExpr(*STG_FLIGHT_COLUMNS)


def stg_hotel(hotel: DataFrame) -> DataFrame:
    """Hotel offers; ``noPeople`` becomes ``no_people``, price decimal(10,2) (stay total)."""
    return hotel.selectExpr(*STG_HOTEL_COLUMNS)


def stg_weather(weather: DataFrame) -> DataFrame:
    """Hourly weather with fixed-precision measures; overflowing values become NULL."""
    return weather.selectExpr(*STG_WEATHER_COLUMNS)


def weather_overflows(weather: DataFrame) -> DataFrame:
    """Raw weather rows with a value that does not fit its staging type, and which column."""
    checks = [("latitude", 9, 4), ("longitude", 9, 4), ("elevation", 7, 1),
              ("hour_temp", 5, 1), ("hour_precipitation", 3, 1)]
    flagged = weather.withColumn("overflow_columns", F.filter(F.array(*[
        F.when(F.col(c).isNotNull() & F.expr(_money(c, p, s)).isNull(), F.lit(c))
        for c, p, s in checks]), lambda x: x.isNotNull()))
    return flagged.where(F.array_size("overflow_columns") > 0)


def stg_monthly_weather(monthly_weather: DataFrame) -> DataFrame:
    """Monthly climate as doubles, one row per raw row."""
    return monthly_weather.selectExpr(*STG_MONTHLY_WEATHER_COLUMNS)


def stg_hist_flight(hist_flight: DataFrame) -> DataFrame:
    """Fare history as (fetch_date, location, flight_price)."""
    return hist_flight.selectExpr(*STG_HIST_FLIGHT_COLUMNS)


def month_order(order: str) -> Column | str:
    """Order key for months: ``"name"`` (alphabetical) or ``"calendar"``."""
    if order == "name":
        return "months"
    if order == "calendar":
        return calendar_index("months")
    raise ValueError(f"unknown month order {order!r}")


def gap_filled_sql(source: str, extra: list[str], order_key: str = "months") -> str:
    """Query for the gap-filled monthly prices of ``source``; the staging views publish its text."""
    columns = ["months", "price", *extra, "location", "fetched_at"]
    listed = ", ".join(f"n.{c}" for c in columns)
    carried = ", ".join(["months", *extra, "location", "fetched_at", *{order_key} - {"months"}])
    return f"""
    WITH staged AS (SELECT {MONTHLY_PRICE} AS price, {carried} FROM {source}),
    means AS (
      SELECT location, try_divide(sum(price), count(price)) AS group_mean FROM staged GROUP BY location
    ),
    neighbours AS ({neighbours_sql('staged', columns, 'price', order_key)})
    SELECT {listed}, n.prev_value, n.next_value, n.price IS NULL AS is_stg_imputed,
      {tiered_fill('n.price', 'n.prev_value', 'n.next_value', 'm.group_mean')} AS imputed_price
    FROM neighbours n LEFT JOIN means m ON n.location = m.location"""


def _gap_filled(df: DataFrame, extra: list[str], order: str) -> DataFrame:
    key = month_order(order)
    if isinstance(key, str):
        return df.sparkSession.sql(gap_filled_sql("{raw}", extra, key), raw=df)
    keyed = df.withColumn("month_number", key)
    return df.sparkSession.sql(gap_filled_sql("{raw}", extra, "month_number"), raw=keyed)


def stg_monthly_flight(monthly_flight: DataFrame, order: str = "name") -> DataFrame:
    """Monthly lowest fares as decimal(10,2), gap-filled within each destination.

    Months are ordered by name unless ``order="calendar"``.
    """
    return _gap_filled(monthly_flight, ["price_range"], order)


def stg_monthly_hotel(monthly_hotel: DataFrame, order: str = "name") -> DataFrame:
    """Monthly hotel stay prices as decimal(10,2), gap-filled within each destination."""
    return _gap_filled(monthly_hotel, [], order)
