"""Reference SQL (DuckDB dialect) stating what the warehouse models return.

Each constant is one query over the raw tables, registered as views under
their table names.  The tests run them in DuckDB and compare the rows with the
Spark results.  Money is computed in integer cents so that half-cent means and
midpoints round the same way as Spark's exact decimals; doubles round through
``round(x * 100) / 100`` (half away from zero) or ``round_even`` (half to even).
"""

from __future__ import annotations

MONTHS_VALUES = ("(VALUES ('January'), ('February'), ('March'), ('April'), ('May'), ('June'), "
                 "('July'), ('August'), ('September'), ('October'), ('November'), ('December'))"
                 " AS m(months)")


def _dec(cents: str, precision: int = 10) -> str:
    """Integer cents to decimal(precision, 2)."""
    return f"CAST(CAST({cents} AS DECIMAL(18,0)) * 0.01 AS DECIMAL({precision},2))"


def _half_up_div(num: str, den: str) -> str:
    """num / den rounded half away from zero, for integers."""
    return (f"(CASE WHEN ({num}) >= 0 THEN (2 * ({num}) + ({den})) // (2 * ({den})) "
            f"ELSE -((2 * (-({num})) + ({den})) // (2 * ({den}))) END)")


def _r2(x: str) -> str:
    return f"(round(({x}) * 100) / 100)"


def _r2_even(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def _cents(x: str) -> str:
    return f"CAST(round(({x}) * 100) AS BIGINT)"


def _gap_fill_cte(table: str, extra: str, order: str = "months") -> str:
    """Staged monthly prices in cents with neighbours and the tiered fill."""
    mid = f"CASE WHEN prev_c IS NOT NULL AND next_c IS NOT NULL THEN {_half_up_div('prev_c + next_c', '2')} END"
    mean = f"CASE WHEN n_c > 0 THEN {_half_up_div('sum_c', 'n_c')} END"
    return f"""
    staged_{table} AS (
      SELECT months, {_cents('price')} AS pc, {extra} location, fetched_at FROM {table}
    ),
    loads_{table} AS (
      SELECT location, months, fetched_at, max(pc) AS high, min(pc) AS low
      FROM staged_{table} GROUP BY location, months, fetched_at
    ),
    around_{table} AS (
      SELECT location, months, fetched_at,
        last_value(high IGNORE NULLS) OVER (PARTITION BY location ORDER BY {order}, fetched_at
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_c,
        first_value(low IGNORE NULLS) OVER (PARTITION BY location ORDER BY {order}, fetched_at
          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_c
      FROM loads_{table}
    ),
    nb_{table} AS (
      SELECT s.*, a.prev_c, a.next_c,
        sum(s.pc) OVER (PARTITION BY s.location) AS sum_c,
        count(s.pc) OVER (PARTITION BY s.location) AS n_c
      FROM staged_{table} s JOIN around_{table} a
        ON s.location = a.location AND s.months = a.months AND s.fetched_at = a.fetched_at
    ),
    stg_{table} AS (
      SELECT *, pc IS NULL AS is_stg_imputed, coalesce(pc, {mid}, prev_c, next_c, {mean}) AS imp_c
      FROM nb_{table}
    )"""


SPINE_CTE = f"""
    spine AS (
      SELECT l.location, m.months
      FROM (SELECT DISTINCT location FROM monthly_weather WHERE location IS NOT NULL) l
      CROSS JOIN {MONTHS_VALUES}
    )"""


def _int_cte(table: str, name: str) -> str:
    mid = f"CASE WHEN prev_c IS NOT NULL AND next_c IS NOT NULL THEN {_half_up_div('prev_c + next_c', '2')} END"
    mean = f"CASE WHEN n_i > 0 THEN {_half_up_div('sum_i', 'n_i')} END"
    return f"""
    joined_{table} AS (
      SELECT s.location, s.months, f.imp_c, f.prev_c, f.next_c, f.is_stg_imputed,
        sum(f.imp_c) OVER (PARTITION BY s.location) AS sum_i,
        count(f.imp_c) OVER (PARTITION BY s.location) AS n_i
      FROM spine s LEFT JOIN stg_{table} f ON s.location = f.location AND s.months = f.months
    ),
    int_{table} AS (
      SELECT location, months, imp_c, prev_c, next_c, imp_c IS NULL AS is_int_imputed,
        is_stg_imputed, coalesce(imp_c, {mid}, prev_c, next_c, {mean}) AS {name}_c
      FROM joined_{table}
    )"""


def _norm(x: str, zero: str = "0.0") -> str:
    mn = f"min({x}) OVER (PARTITION BY location)"
    mx = f"max({x}) OVER (PARTITION BY location)"
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN {mx} = {mn} THEN {zero} "
            f"ELSE ({x} - {mn}) / ({mx} - {mn}) END)")


BEST_TIME_CTES = ("WITH " + _gap_fill_cte("monthly_flight", "price_range,") + ","
                  + _gap_fill_cte("monthly_hotel", "") + "," + SPINE_CTE + ","
                  + _int_cte("monthly_flight", "avg_flight_price") + ","
                  + _int_cte("monthly_hotel", "avg_hotel_price") + f""",
    features AS (
      SELECT f.location, f.months, w.temperature_2m AS avg_temp,
        w.temperature_2m_min AS avg_temp_min, w.precipitation AS avg_rain,
        w.sunshine_duration AS avg_sunshine, f.avg_flight_price_c, h.avg_hotel_price_c,
        CAST(f.avg_flight_price_c AS DOUBLE) / 100 AS fp, CAST(h.avg_hotel_price_c AS DOUBLE) / 100 AS hp
      FROM int_monthly_flight f
      LEFT JOIN monthly_weather w ON f.location = w.location AND f.months = w.months
      LEFT JOIN int_monthly_hotel h ON w.location = h.location AND w.months = h.months
    ),
    parts AS (
      SELECT *, {_norm('avg_sunshine')} AS sun, 1 - {_norm('avg_temp')} AS tmp,
        1 - {_norm('avg_temp_min')} AS tmin, 1 - {_norm('avg_rain')} AS rain,
        1 - {_norm('fp')} AS fl, 1 - {_norm('hp')} AS ho
      FROM features
    ),
    weathered AS (
      SELECT *, {_r2('0.30 * tmp + 0.25 * tmin + 0.25 * rain + 0.20 * sun')} AS weather_score
      FROM parts
    ),
    scored AS (
      SELECT *, {_r2('0.55 * weather_score + 0.23 * fl + 0.22 * ho')} AS overall_score
      FROM weathered
    ),
    mart AS (
      SELECT location, months, avg_temp, avg_temp_min, avg_rain, avg_sunshine,
        {_dec('avg_flight_price_c')} AS avg_flight_price, {_dec('avg_hotel_price_c')} AS avg_hotel_price,
        {_r2('sun')} AS sunshine_score, {_r2('tmp')} AS temp_score, {_r2('tmin')} AS temp_min_score,
        {_r2('rain')} AS rain_score, weather_score, {_r2('fl')} AS flight_price_score,
        {_r2('ho')} AS hotel_price_score, overall_score,
        row_number() OVER (ORDER BY overall_score DESC NULLS LAST, location, months,
          avg_temp NULLS FIRST, avg_temp_min NULLS FIRST, avg_rain NULLS FIRST,
          avg_sunshine NULLS FIRST, avg_flight_price_c NULLS FIRST,
          avg_hotel_price_c NULLS FIRST) AS best_time_rank
      FROM scored
    )""")


UNIT = "10000000000"  # prices are compared and summed exactly, in units of 1e-10
TO_CENTS = "100000000"


def _units(x: str) -> str:
    return f"CAST(round(({x}) * {UNIT}) AS HUGEINT)"


def _cents_of(num: str, den: str) -> str:
    """num / den in units, rounded half away from zero to cents, as a double."""
    return f"(CAST({_half_up_div(num, f'({den}) * {TO_CENTS}')} AS DOUBLE) / 100)"


def _signal(units: str, n: str, total: str) -> str:
    return (f"CASE WHEN 100 * {units} * {n} < 95 * {total} THEN 'Book Now' "
            f"WHEN 100 * {units} * {n} > 105 * {total} THEN 'Wait' ELSE 'Neutral' END")


def _trend_sql(source: str) -> str:
    return f"""
    WITH s AS ({source}),
    o AS (
      SELECT *, {_units('flight_price')} AS u,
        row_number() OVER (PARTITION BY location ORDER BY fetch_date,
        flight_price ASC NULLS LAST) AS rn FROM s
    ),
    w AS (
      SELECT *,
        sum(u) OVER (PARTITION BY location ORDER BY rn ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS r4s,
        count(u) OVER (PARTITION BY location ORDER BY rn ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS r4n,
        lag(flight_price) OVER (PARTITION BY location ORDER BY rn) AS prev,
        sum(u) OVER (PARTITION BY location) AS ms,
        count(u) OVER (PARTITION BY location) AS mn,
        rank() OVER (PARTITION BY location ORDER BY flight_price ASC NULLS LAST) AS pr
      FROM o
    )
    SELECT fetch_date, location, flight_price,
      CASE WHEN r4n > 0 THEN {_cents_of('r4s', 'r4n')} END AS rolling_4wk_avg,
      {_r2('flight_price - prev')} AS wow_change,
      CASE WHEN prev = 0 AND flight_price IS NOT NULL THEN 0.0
           WHEN prev = 0 THEN NULL
           ELSE {_r2('(flight_price - prev) / prev * 100')} END AS wow_pct_change,
      CASE WHEN mn > 0 THEN {_cents_of('mn * u - ms', 'mn')} END AS vs_avg,
      CASE WHEN u IS NULL OR mn = 0 THEN 'Neutral' ELSE {_signal('u', 'mn', 'ms')} END AS price_signal,
      CAST(pr AS BIGINT) AS price_rank
    FROM w"""


STG_HIST_FLIGHT = """
SELECT CAST(fetched_at AS DATE) AS fetch_date, location, CAST(price AS DOUBLE) AS flight_price
FROM hist_flight"""

MART_HIST_FLIGHT = _trend_sql(STG_HIST_FLIGHT)

FARE_TREND_DAILY_LOW = _trend_sql("""
SELECT CAST(fetched_at AS DATE) AS fetch_date, location, min(price) AS flight_price
FROM hist_flight WHERE price IS NOT NULL GROUP BY location, CAST(fetched_at AS DATE)""")

FARE_TREND_RUN_MEAN = _trend_sql(f"""
SELECT CAST(fetched_at AS DATE) AS fetch_date, location,
  CAST(total // size + CASE WHEN 2 * (total % size) > size
       OR (2 * (total % size) = size AND (total // size) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100
    AS flight_price
FROM (SELECT location, fetched_at, sum({_units('price')}) AS total,
        nullif(count(price), 0) * {TO_CENTS} AS size
      FROM hist_flight GROUP BY location, fetched_at)""")

LATEST_FARE_SIGNAL = f"""
WITH s AS (SELECT *, {_units('flight_price')} AS u FROM ({STG_HIST_FLIGHT})),
last_day AS (SELECT location, max(fetch_date) AS fetch_date FROM s GROUP BY location),
day AS (
  SELECT s.location, s.fetch_date, count(s.flight_price) AS n_fares, min(s.flight_price) AS lowest_fare
  FROM s JOIN last_day d ON s.location = d.location AND s.fetch_date = d.fetch_date
  GROUP BY s.location, s.fetch_date
),
m AS (SELECT location, sum(u) AS ms, count(u) AS mn FROM s GROUP BY location)
SELECT day.location, fetch_date, n_fares, lowest_fare,
  CASE WHEN mn > 0 THEN {_cents_of('ms', 'mn')} END AS location_mean,
  CASE WHEN lowest_fare IS NULL OR mn = 0 THEN 'Neutral'
       ELSE {_signal(_units('lowest_fare'), 'mn', 'ms')} END AS price_signal
FROM day JOIN m ON day.location = m.location"""

STG_MONTHLY_WEATHER = """
SELECT CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, location, months,
  CAST(temperature_2m AS DOUBLE) AS temperature_2m, CAST(temperature_2m_max AS DOUBLE) AS temperature_2m_max,
  CAST(temperature_2m_min AS DOUBLE) AS temperature_2m_min, CAST(precipitation AS DOUBLE) AS precipitation,
  CAST(sunshine_duration AS DOUBLE) AS sunshine_duration, fetched_at
FROM monthly_weather"""

MONTH_SPINE = "WITH " + SPINE_CTE + " SELECT location, months FROM spine"

STG_MONTHLY_FLIGHT = ("WITH " + _gap_fill_cte("monthly_flight", "price_range,") + f"""
SELECT months, {_dec('pc')} AS price, price_range, location, fetched_at, {_dec('prev_c')} AS prev_value,
  {_dec('next_c')} AS next_value, is_stg_imputed, {_dec('imp_c')} AS imputed_price
FROM stg_monthly_flight""")

STG_MONTHLY_HOTEL = ("WITH " + _gap_fill_cte("monthly_hotel", "") + f"""
SELECT months, {_dec('pc')} AS price, location, fetched_at, {_dec('prev_c')} AS prev_value,
  {_dec('next_c')} AS next_value, is_stg_imputed, {_dec('imp_c')} AS imputed_price
FROM stg_monthly_hotel""")


def _int_sql(table: str, name: str) -> str:
    return ("WITH " + _gap_fill_cte(table, "price_range," if table == "monthly_flight" else "")
            + "," + SPINE_CTE + "," + _int_cte(table, name) + f"""
SELECT location, months, {_dec('imp_c')} AS imputed_price, {_dec('prev_c')} AS prev_value,
  {_dec('next_c')} AS next_value, is_int_imputed, is_stg_imputed, {_dec(name + '_c')} AS {name}
FROM int_{table}""")


INT_MONTHLY_FLIGHT = _int_sql("monthly_flight", "avg_flight_price")
INT_MONTHLY_HOTEL = _int_sql("monthly_hotel", "avg_hotel_price")

MART_BEST_TIME = BEST_TIME_CTES + " SELECT * FROM mart"

BEST_TIME_RANK_PER_LOCATION = BEST_TIME_CTES + """
SELECT location, months, overall_score,
  row_number() OVER (PARTITION BY location ORDER BY overall_score DESC NULLS LAST, months) AS rank_in_location
FROM mart"""

TOP_DESTINATIONS_PER_MONTH = BEST_TIME_CTES + """,
best AS (SELECT months, location, max(overall_score) AS overall_score FROM mart
         WHERE overall_score IS NOT NULL GROUP BY months, location),
ranked AS (SELECT *, row_number() OVER (PARTITION BY months ORDER BY overall_score DESC, location) AS position
           FROM best)
SELECT months, CAST(position AS INTEGER) AS position, location, overall_score FROM ranked WHERE position <= 10"""

CHECK_SCORE_RANGE = BEST_TIME_CTES + """
SELECT location, months, overall_score FROM mart WHERE overall_score < 0 OR overall_score > 1"""

CHECK_ROW_COUNT = BEST_TIME_CTES + """,
c AS (SELECT count(*) AS total_rows, 12 * count(DISTINCT location) AS expected_rows FROM mart)
SELECT CAST(total_rows AS BIGINT) AS total_rows, CAST(expected_rows AS BIGINT) AS expected_rows
FROM c WHERE total_rows <> expected_rows"""

CHECK_RANK_CARDINALITY = BEST_TIME_CTES + """
SELECT location, count(DISTINCT best_time_rank) AS n_ranks FROM mart GROUP BY location
HAVING count(DISTINCT best_time_rank) <> 12"""

CHEAPEST_MONTH = ("WITH " + _gap_fill_cte("monthly_flight", "price_range,") + ","
                  + _gap_fill_cte("monthly_hotel", "") + "," + SPINE_CTE + ","
                  + _int_cte("monthly_flight", "avg_flight_price") + ","
                  + _int_cte("monthly_hotel", "avg_hotel_price") + f""",
pairs AS (
  SELECT f.location, f.months, f.avg_flight_price_c AS fc, h.avg_hotel_price_c AS hc,
    f.avg_flight_price_c + h.avg_hotel_price_c AS tc
  FROM int_monthly_flight f JOIN int_monthly_hotel h ON f.location = h.location AND f.months = h.months
  WHERE f.avg_flight_price_c IS NOT NULL AND h.avg_hotel_price_c IS NOT NULL
),
best AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY tc, months) AS rn FROM pairs)
SELECT location, months, {_dec('fc')} AS avg_flight_price, {_dec('hc')} AS avg_hotel_price,
  {_dec('tc', 11)} AS total
FROM best WHERE rn = 1""")


def _neutral(x: str) -> str:
    mn = f"min({x}) OVER (PARTITION BY location)"
    mx = f"max({x}) OVER (PARTITION BY location)"
    return f"(CASE WHEN {mx} = {mn} THEN 0.5 ELSE ({x} - {mn}) / ({mx} - {mn}) END)"


BEST_TIME_NEUTRAL = f"""
WITH w AS (
  SELECT location, months,
    0.3 * (1 - {_neutral('temperature_2m')}) + 0.25 * (1 - {_neutral('precipitation')})
      + 0.2 * {_neutral('sunshine_duration')} + 0.25 * (1 - {_neutral('temperature_2m_min')}) AS ws
  FROM monthly_weather
),
f AS (SELECT location, months, 1 - {_neutral('price')} AS fs FROM monthly_flight),
h AS (SELECT location, months, 1 - {_neutral('price')} AS hs FROM monthly_hotel),
j AS (
  SELECT w.location, w.months, w.ws, coalesce(f.fs, 0.5) AS fs, coalesce(h.hs, 0.5) AS hs
  FROM w LEFT JOIN f ON w.location = f.location AND w.months = f.months
  LEFT JOIN h ON w.location = h.location AND w.months = h.months
)
SELECT months, {_r2_even('ws')} AS weather_score, {_r2_even('fs')} AS flight_price_score,
  {_r2_even('hs')} AS hotel_price_score, {_r2_even('0.55 * ws + 0.23 * fs + 0.22 * hs')} AS overall_score,
  location
FROM j"""

STG_HOTEL = f"""
SELECT name, stay_type, rating, noPeople AS no_people, beds, bedroom, bathroom, check_in_out,
  close_to_airport, fetched_at, {_dec(_cents('price'))} AS price, location
FROM hotel"""

LATEST_HOURLY_WEATHER = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY location, hour_date, hour_time
    ORDER BY fetched_at DESC, hour_temp DESC NULLS LAST, hour_precipitation DESC NULLS LAST,
             latitude DESC NULLS LAST, longitude DESC NULLS LAST, elevation DESC NULLS LAST) AS rn
  FROM weather
)
SELECT location, latitude, longitude, elevation, hour_date, hour_time, hour_temp, hour_precipitation,
  fetched_at
FROM r WHERE rn = 1"""


def _latest(table: str, price: str, temp: str) -> str:
    return f"""
SELECT '{table}' AS source, t.location, t.months, {price} AS price, {temp} AS temperature_2m, t.fetched_at
FROM {table} t JOIN (SELECT location, max(fetched_at) AS m FROM {table} GROUP BY location) l
  ON t.location = l.location AND t.fetched_at = l.m"""


LATEST_LOAD_PER_DESTINATION = (
    _latest("monthly_weather", "CAST(NULL AS DOUBLE)", "t.temperature_2m") + " UNION ALL "
    + _latest("monthly_flight", "t.price", "CAST(NULL AS DOUBLE)") + " UNION ALL "
    + _latest("monthly_hotel", "t.price", "CAST(NULL AS DOUBLE)"))

RESOLVE_LOCATION = """
SELECT d.location, d.origin, d.airport, g.name, g.latitude, g.longitude
FROM destinations d LEFT JOIN gazetteer g ON lower(regexp_replace(d.location, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(g.place, '^\\s+|\\s+$', '', 'g'))"""

COVERAGE_REPORT = """
WITH rep AS (
  SELECT location, count(DISTINCT months) AS repeated_months FROM (
    SELECT location, months FROM monthly_weather GROUP BY location, months HAVING count(*) > 1
    UNION ALL SELECT location, months FROM monthly_flight GROUP BY location, months HAVING count(*) > 1
    UNION ALL SELECT location, months FROM monthly_hotel GROUP BY location, months HAVING count(*) > 1)
  GROUP BY location
)
SELECT d.location,
  EXISTS (SELECT 1 FROM monthly_weather w WHERE w.location = d.location) AS in_spine,
  (SELECT count(DISTINCT months) FROM monthly_weather w WHERE w.location = d.location
     AND w.temperature_2m IS NOT NULL) AS weather_months,
  (SELECT count(DISTINCT months) FROM monthly_flight f WHERE f.location = d.location
     AND f.price IS NOT NULL) AS flight_months,
  (SELECT count(DISTINCT months) FROM monthly_hotel h WHERE h.location = d.location
     AND h.price IS NOT NULL) AS hotel_months,
  coalesce(rep.repeated_months, 0) AS repeated_months
FROM destinations d LEFT JOIN rep ON d.location = rep.location"""

PLAN_PRICE_REQUESTS = """
SELECT d.location, d.origin, d.airport, CAST(o.i AS INTEGER) AS "offset",
  CAST(DATE '2026-07-31' + to_months(o.i) AS DATE) AS start_date,
  CAST((DATE '2026-07-31' + INTERVAL 7 DAY) + to_months(o.i) AS DATE) AS end_date
FROM destinations d CROSS JOIN (SELECT range AS i FROM range(10)) o"""

def _time_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') "
            f"THEN lpad(split_part({c}, ':', 1), 2, '0') || ':' || split_part({c}, ':', 2) || ':' "
            f"|| coalesce(nullif(split_part({c}, ':', 3), ''), '00') END")


def _day_sql(c: str) -> str:
    return f"CAST(try_strptime({c}, '%Y-%m-%d') AS DATE)"


def _fixed(c: str, precision: int, scale: int) -> str:
    f = 10 ** scale
    return f"TRY_CAST(round({c} * {f}) / {f} AS DECIMAL({precision},{scale}))"


STG_FLIGHT = f"""
SELECT airline, airplane, {_day_sql('departure_date')} AS departure_date,
  {_time_sql('departure_time')} AS departure_time, {_day_sql('arrival_date')} AS arrival_date,
  {_time_sql('arrival_time')} AS arrival_time, duration, leg_room,
  {_dec(_cents('price'), 11)} AS price, flight_number, fetched_at, location
FROM flight"""

STG_WEATHER = f"""
SELECT {_fixed('latitude', 9, 4)} AS latitude, {_fixed('longitude', 9, 4)} AS longitude,
  {_fixed('elevation', 7, 1)} AS elevation, hour_date, {_time_sql('hour_time')} AS hour_time,
  {_fixed('hour_temp', 5, 1)} AS hour_temp, {_fixed('hour_precipitation', 3, 1)} AS hour_precipitation,
  fetched_at, location
FROM weather"""

LOCATION_TABLES = ["destinations", "weather", "flight", "hotel", "monthly_weather", "monthly_flight",
                   "monthly_hotel", "hist_flight", "responses"]

LOCATION_VARIANTS = ("WITH all_locations AS ("
                     + " UNION ALL ".join(f"SELECT location FROM {t}" for t in LOCATION_TABLES)
                     + """),
spellings AS (SELECT location, count(*) AS n FROM all_locations WHERE location IS NOT NULL
              GROUP BY location)
SELECT lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')) AS canonical, list_sort(list(location)) AS spellings,
  CAST(sum(n) AS BIGINT) AS n_rows
FROM spellings GROUP BY lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')) HAVING count(*) >= 2""")

REPEAT_TABLES = ["flight", "hotel", "weather", "monthly_weather", "monthly_flight", "monthly_hotel",
                 "hist_flight"]

REPEATED_LOADS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS extra_rows"
    for t in REPEAT_TABLES)

DISTINCT_PROPERTIES = """
SELECT location, count(*) AS n_rows, count(DISTINCT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g'))) AS n_properties
FROM hotel GROUP BY location"""

TRIPS_WITHIN_BUDGET = BEST_TIME_CTES + """
SELECT location, months, CAST(avg_flight_price + avg_hotel_price AS DECIMAL(11,2)) AS total_price,
  overall_score, best_time_rank
FROM mart
WHERE avg_flight_price IS NOT NULL AND avg_hotel_price IS NOT NULL
  AND avg_flight_price + avg_hotel_price <= 100000.00"""

RESCORE_WITH_WEIGHTS = BEST_TIME_CTES + """
SELECT location, months, weather_score, overall_score, best_time_rank FROM mart"""

COMPARE_BEST_TIME_METHODS = BEST_TIME_CTES + f""",
neutral AS ({BEST_TIME_NEUTRAL}),
m AS (SELECT location, months, max(overall_score) AS mart_score FROM mart GROUP BY location, months),
n AS (SELECT location, months, max(overall_score) AS neutral_score FROM neutral
      GROUP BY location, months)
SELECT coalesce(m.location, n.location) AS location, coalesce(m.months, n.months) AS months,
  mart_score, neutral_score, mart_score - neutral_score AS diff
FROM m FULL OUTER JOIN n ON m.location = n.location AND m.months = n.months"""

BEST_TIME_NOT_NULL = ["location", "months", "avg_temp", "avg_temp_min", "avg_rain", "avg_sunshine",
                      "avg_flight_price", "avg_hotel_price", "sunshine_score", "temp_score",
                      "temp_min_score", "rain_score", "flight_price_score", "hotel_price_score",
                      "overall_score", "best_time_rank"]
HIST_NOT_NULL = ["fetch_date", "location", "flight_price", "price_signal"]

_MARTS_CTES = BEST_TIME_CTES + f""",
hist AS ({MART_HIST_FLIGHT})"""

CHECK_NOT_NULL = _MARTS_CTES + " " + " UNION ALL ".join(
    [f"SELECT 'mart_best_time' AS model, '{c}' AS column_name, count(*) AS null_rows FROM mart "
     f"WHERE {c} IS NULL HAVING count(*) > 0" for c in BEST_TIME_NOT_NULL]
    + [f"SELECT 'mart_hist_flight', '{c}', count(*) FROM hist WHERE {c} IS NULL HAVING count(*) > 0"
       for c in HIST_NOT_NULL])

MONTH_LIST = ", ".join(f"'{m}'" for m in ["January", "February", "March", "April", "May", "June",
                                          "July", "August", "September", "October", "November",
                                          "December"])

CHECK_ACCEPTED_VALUES = _MARTS_CTES + f"""
SELECT 'mart_best_time' AS model, 'months' AS column_name, months AS value, count(*) AS n_rows
FROM mart WHERE months IS NOT NULL AND months NOT IN ({MONTH_LIST}) GROUP BY months
UNION ALL
SELECT 'mart_hist_flight', 'price_signal', price_signal, count(*) FROM hist
WHERE price_signal IS NOT NULL AND price_signal NOT IN ('Book Now', 'Wait', 'Neutral')
GROUP BY price_signal"""

_GATE_CHECKS = (
    [f"SELECT 'not_null:mart_best_time.{c}' AS check_name, "
     f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM mart" for c in BEST_TIME_NOT_NULL]
    + [f"SELECT 'not_null:mart_hist_flight.{c}', count(*) FILTER (WHERE {c} IS NULL) FROM hist"
       for c in HIST_NOT_NULL]
    + [f"SELECT 'accepted_values:mart_best_time.months', "
       f"count(*) FILTER (WHERE months NOT IN ({MONTH_LIST})) FROM mart",
       "SELECT 'accepted_values:mart_hist_flight.price_signal', "
       "count(*) FILTER (WHERE price_signal NOT IN ('Book Now', 'Wait', 'Neutral')) FROM hist",
       "SELECT 'range:mart_best_time.overall_score', "
       "count(*) FILTER (WHERE overall_score < 0 OR overall_score > 1) FROM mart",
       "SELECT 'row_count:mart_best_time', "
       "CASE WHEN count(*) <> 12 * count(DISTINCT location) THEN 1 ELSE 0 END FROM mart",
       "SELECT 'rank_cardinality:mart_best_time', count(*) FROM (SELECT location FROM mart "
       "GROUP BY location HAVING count(DISTINCT best_time_rank) <> 12)"])

QUALITY_GATE = (_MARTS_CTES + ", checks AS (" + " UNION ALL ".join(_GATE_CHECKS) + ") "
                "SELECT check_name, CAST(violations AS BIGINT) AS violations, "
                "violations = 0 AS passed FROM checks")

CALENDAR_INDEX = ("CASE s.months " + " ".join(
    f"WHEN '{m}' THEN {i + 1}" for i, m in enumerate(
        ["January", "February", "March", "April", "May", "June", "July", "August", "September",
         "October", "November", "December"])) + " ELSE 0 END")

FILL_PRICE_GAPS_CALENDAR = "WITH " + SPINE_CTE + f""",
joined AS (
  SELECT s.location, s.months, {_cents('f.price')} AS pc, f.fetched_at, {CALENDAR_INDEX} AS idx
  FROM spine s LEFT JOIN monthly_flight f ON s.location = f.location AND s.months = f.months
),
loads AS (
  SELECT location, months, idx, fetched_at, max(pc) AS high, min(pc) AS low
  FROM joined GROUP BY location, months, idx, fetched_at
),
around AS (
  SELECT location, months, fetched_at,
    last_value(high IGNORE NULLS) OVER (PARTITION BY location ORDER BY idx, fetched_at NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_c,
    first_value(low IGNORE NULLS) OVER (PARTITION BY location ORDER BY idx, fetched_at NULLS FIRST
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_c
  FROM loads
),
nb AS (
  SELECT j.*, a.prev_c, a.next_c
  FROM joined j JOIN around a ON j.location = a.location AND j.months = a.months
    AND j.fetched_at IS NOT DISTINCT FROM a.fetched_at
)
SELECT location, months, {_dec('pc')} AS price,
  {_dec("coalesce(pc, CASE WHEN prev_c IS NOT NULL AND next_c IS NOT NULL THEN " + _half_up_div('prev_c + next_c', '2') + " END, prev_c, next_c)")} AS avg_flight_price,
  pc IS NULL AS is_imputed
FROM nb"""

HOURLY_WEATHER_DAILY_SUMMARY = f"""
WITH latest AS ({LATEST_HOURLY_WEATHER}),
days AS (
  SELECT location, hour_date, count(*) AS hours, min(hour_temp) AS min_temp, max(hour_temp) AS max_temp,
    sum({_units('hour_temp')}) AS ts, count(hour_temp) AS tn, sum({_units('hour_precipitation')}) AS ps,
    count(hour_precipitation) AS pn
  FROM latest GROUP BY location, hour_date
)
SELECT location, hour_date, hours, min_temp, max_temp,
  CASE WHEN tn > 0 THEN {_cents_of('ts', 'tn')} END AS mean_temp,
  CASE WHEN pn > 0 THEN {_cents_of('ps', '1')} END AS precipitation
FROM days"""

# Bodies that are JSON objects (NULL otherwise), so JSON paths are only applied to those.
_VALID = "(SELECT *, CASE WHEN json_valid(body) THEN body END AS vb FROM responses)"
_OBJECTS = f"(SELECT *, CASE WHEN json_type(vb) = 'OBJECT' THEN vb END AS ob FROM {_VALID})"
_USABLE = "coalesce(NOT list_contains(json_keys(ob), 'error'), false)"
PARSE_PRICE_INSIGHTS = f"""
WITH r AS (
  SELECT *, {_USABLE} AND coalesce(json_type(json_extract(ob, '$.price_insights')) = 'OBJECT', false) AS ok
  FROM {_OBJECTS} WHERE kind = 'price_insights'
)
SELECT response_id, location, start_date, end_date, fetched_at, ok,
  CASE WHEN ok THEN TRY_CAST(json_extract(ob, '$.price_insights.lowest_price') AS DOUBLE) END AS lowest_price,
  CASE WHEN ok THEN json_extract_string(ob, '$.price_insights.price_level') END AS price_level,
  CASE WHEN ok THEN TRY_CAST(json_extract(ob, '$.price_insights.typical_price_range[0]') AS DOUBLE) END AS typical_low,
  CASE WHEN ok THEN TRY_CAST(json_extract(ob, '$.price_insights.typical_price_range[1]') AS DOUBLE) END AS typical_high
FROM r"""
LOAD_MONTHLY_FLIGHT = f"""
WITH p AS ({PARSE_PRICE_INSIGHTS})
SELECT location, strftime(start_date, '%B') AS months, round_even(lowest_price * 100, 0) / 100 AS price,
  price_level AS price_range, fetched_at
FROM p"""
LOAD_MONTHLY_HOTEL = f"""
WITH r AS (
  SELECT *, {_USABLE} AND coalesce(json_type(json_extract(ob, '$.properties')) = 'ARRAY', false) AS ok
  FROM {_OBJECTS} WHERE kind = 'hotel_monthly'
)
SELECT location, strftime(start_date, '%B') AS months,
  CASE WHEN ok THEN round_even(list_avg(list_transform(
    json_extract(ob, '$.properties[*].total_rate.extracted_lowest'),
    lambda x: TRY_CAST(x AS DOUBLE))) * 100, 0) / 100 END AS price,
  fetched_at
FROM r"""

LOAD_HOURLY_WEATHER = f"""
WITH r AS (
  SELECT *, {_USABLE}
    AND coalesce(json_type(json_extract(ob, '$.hourly.time')) = 'ARRAY', false)
    AND coalesce(json_type(json_extract(ob, '$.hourly.temperature_2m')) = 'ARRAY', false)
    AND coalesce(json_type(json_extract(ob, '$.hourly.precipitation')) = 'ARRAY', false) AS has_arrays
  FROM {_OBJECTS} WHERE kind = 'hourly_weather'
),
ok AS (
  SELECT * FROM r WHERE has_arrays
    AND json_array_length(ob, '$.hourly.time') = json_array_length(ob, '$.hourly.temperature_2m')
    AND json_array_length(ob, '$.hourly.time') = json_array_length(ob, '$.hourly.precipitation')
),
hours AS (
  SELECT location, fetched_at, ob,
    unnest(json_extract_string(ob, '$.hourly.time[*]')) AS t,
    unnest(json_extract(ob, '$.hourly.temperature_2m[*]')) AS temp,
    unnest(json_extract(ob, '$.hourly.precipitation[*]')) AS rain
  FROM ok
)
SELECT location,
  round_even(TRY_CAST(json_extract(ob, '$.latitude') AS DOUBLE) * 100, 0) / 100 AS latitude,
  round_even(TRY_CAST(json_extract(ob, '$.longitude') AS DOUBLE) * 100, 0) / 100 AS longitude,
  TRY_CAST(json_extract(ob, '$.elevation') AS DOUBLE) AS elevation,
  CAST(TRY_CAST(t AS TIMESTAMP) AS DATE) AS hour_date, strftime(TRY_CAST(t AS TIMESTAMP), '%H:%M:%S') AS hour_time,
  TRY_CAST(temp AS DOUBLE) AS hour_temp, TRY_CAST(rain AS DOUBLE) AS hour_precipitation, fetched_at
FROM hours"""

STREAM_HOURLY_WEATHER = ("WITH loaded AS (" + LOAD_HOURLY_WEATHER + "), "
                         + LATEST_HOURLY_WEATHER.strip().removeprefix("WITH ")
                         .replace("FROM weather", "FROM loaded"))

FARE_SNAPSHOT_RUN = f"""
WITH r AS (
  SELECT *, {_USABLE} AND coalesce(json_type(json_extract(ob, '$.other_flights')) = 'ARRAY', false) AS ok
  FROM {_OBJECTS} WHERE kind = 'flight_offers'
),
listed AS (
  SELECT *, json_extract(ob, '$.other_flights[*]') AS offers FROM r WHERE ok
),
cut AS (
  SELECT *, list_position(list_transform(offers, lambda e: coalesce(
      list_contains(json_keys(e), 'price') AND list_contains(json_keys(e), 'flights'), false)), false) AS c
  FROM listed
),
kept AS (
  SELECT *, CASE WHEN c IS NULL OR c = 0 THEN offers ELSE offers[1:c - 1] END AS k FROM cut
),
checked AS (
  SELECT *, list_bool_or(list_transform(k, lambda e:
      coalesce(json_array_length(e, '$.flights'), 0) < 1
      OR json_extract_string(e, '$.flights[0].departure_airport.time') IS NULL
      OR json_extract_string(e, '$.flights[0].arrival_airport.time') IS NULL)) AS bad
  FROM kept
)
SELECT location,
  round_even(list_avg(list_transform(k, lambda e: TRY_CAST(json_extract(e, '$.price') AS DOUBLE))) * 100, 0) / 100 AS price,
  fetched_at
FROM checked WHERE NOT coalesce(bad, false)"""

ORACLE_SQL: dict[str, str] = {
    "stg_hist_flight": STG_HIST_FLIGHT,
    "mart_hist_flight": MART_HIST_FLIGHT,
    "fare_trend_daily_low": FARE_TREND_DAILY_LOW,
    "fare_trend_run_mean": FARE_TREND_RUN_MEAN,
    "latest_fare_signal": LATEST_FARE_SIGNAL,
    "stg_monthly_weather": STG_MONTHLY_WEATHER,
    "month_spine": MONTH_SPINE,
    "stg_monthly_flight": STG_MONTHLY_FLIGHT,
    "stg_monthly_hotel": STG_MONTHLY_HOTEL,
    "int_monthly_flight": INT_MONTHLY_FLIGHT,
    "int_monthly_hotel": INT_MONTHLY_HOTEL,
    "mart_best_time": MART_BEST_TIME,
    "best_time_rank_per_location": BEST_TIME_RANK_PER_LOCATION,
    "top_destinations_per_month": TOP_DESTINATIONS_PER_MONTH,
    "check_score_range": CHECK_SCORE_RANGE,
    "check_row_count": CHECK_ROW_COUNT,
    "check_rank_cardinality": CHECK_RANK_CARDINALITY,
    "cheapest_month": CHEAPEST_MONTH,
    "best_time_neutral": BEST_TIME_NEUTRAL,
    "stg_hotel": STG_HOTEL,
    "latest_hourly_weather": LATEST_HOURLY_WEATHER,
    "latest_load_per_destination": LATEST_LOAD_PER_DESTINATION,
    "resolve_location": RESOLVE_LOCATION,
    "coverage_report": COVERAGE_REPORT,
    "plan_price_requests": PLAN_PRICE_REQUESTS,
    "stg_flight": STG_FLIGHT,
    "stg_weather": STG_WEATHER,
    "location_variants": LOCATION_VARIANTS,
    "repeated_loads": REPEATED_LOADS,
    "distinct_properties_approx": DISTINCT_PROPERTIES,
    "trips_within_budget": TRIPS_WITHIN_BUDGET,
    "rescore_with_weights": RESCORE_WITH_WEIGHTS,
    "compare_best_time_methods": COMPARE_BEST_TIME_METHODS,
    "check_not_null": CHECK_NOT_NULL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "quality_gate": QUALITY_GATE,
    "fill_price_gaps_calendar": FILL_PRICE_GAPS_CALENDAR,
    "hourly_weather_daily_summary": HOURLY_WEATHER_DAILY_SUMMARY,
    "parse_price_insights": PARSE_PRICE_INSIGHTS,
    "load_monthly_flight": LOAD_MONTHLY_FLIGHT,
    "load_monthly_hotel": LOAD_MONTHLY_HOTEL,
    "load_hourly_weather": LOAD_HOURLY_WEATHER,
    "stream_hourly_weather": STREAM_HOURLY_WEATHER,
    "fare_snapshot_run": FARE_SNAPSHOT_RUN,
    "stream_fare_snapshots": FARE_SNAPSHOT_RUN,
}
