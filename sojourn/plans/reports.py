"""Reports on the raw tables: coverage, spelling variants, repeats, snapshots, sketches.

All are grouped aggregates or joins on keys; none orders a whole destination
in one task.  Approximate figures use Spark's mergeable sketches
(``approx_count_distinct``, ``percentile_approx``), whose partial states are
bounded in size and combine before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.calendar import sampling_calendar
from sojourn.functions.numeric import exact, rounded, to_money
from sojourn.functions.text import canonical_place
from sojourn.operators.dealing import dealt
from sojourn.operators.gapfill import midpoint, neighbour_values
from sojourn.plans.staging import month_order


def resolve_location(destinations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every destination with its matching gazetteer rows (trimmed, case-insensitive).

    The gazetteer side is joined on the canonical key; a destination without
    a match keeps one row with NULL name and coordinates.
    """
    d = destinations.withColumn("_key", canonical_place("location"))
    g = gazetteer.select(canonical_place("place").alias("_key"), "name", "latitude", "longitude")
    return d.join(g, "_key", "left").select("location", "origin", "airport", "name", "latitude",
                                            "longitude")


def plan_price_requests(destinations: DataFrame, as_of: str) -> DataFrame:
    """The ten monthly one-week stays per destination sampled from ``as_of``."""
    return sampling_calendar(destinations, as_of)


def coverage_report(destinations: DataFrame, monthly_weather: DataFrame,
                    monthly_flight: DataFrame, monthly_hotel: DataFrame) -> DataFrame:
    """Per destination: months of climate, flight and hotel prices, and repeated months."""
    def months_with(df: DataFrame, value: str, name: str) -> DataFrame:
        return (df.where(F.col(value).isNotNull()).groupBy("location")
                .agg(F.countDistinct("months").alias(name)))

    def per_month(df: DataFrame) -> DataFrame:
        return df.groupBy("location", "months").agg(F.count(F.lit(1)).alias("_n"))

    repeated = (per_month(monthly_weather).unionByName(per_month(monthly_flight))
                .unionByName(per_month(monthly_hotel))
                .where(F.col("_n") > 1).groupBy("location")
                .agg(F.countDistinct("months").alias("repeated_months")))
    spine = monthly_weather.select("location").distinct().withColumn("in_spine", F.lit(True))
    out = (destinations.select("location")
           .join(spine, "location", "left")
           .join(months_with(monthly_weather, "temperature_2m", "weather_months"), "location", "left")
           .join(months_with(monthly_flight, "price", "flight_months"), "location", "left")
           .join(months_with(monthly_hotel, "price", "hotel_months"), "location", "left")
           .join(repeated, "location", "left"))
    return out.select(
        "location", F.coalesce("in_spine", F.lit(False)).alias("in_spine"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ["weather_months", "flight_months", "hotel_months", "repeated_months"]])


def location_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Destinations spelled several ways (case or outer white space) across raw tables.

    Rows are counted per exact spelling in each table first (partial
    aggregation), so only distinct spellings travel to the grouping step.
    """
    counts = reduce(DataFrame.unionByName, [
        df.where(F.col("location").isNotNull()).groupBy("location")
        .agg(F.count(F.lit(1)).alias("_n")) for df in tables.values()])
    spellings = counts.groupBy("location").agg(F.sum("_n").alias("_n"))
    return (spellings.groupBy(canonical_place("location").alias("canonical"))
            .agg(F.array_sort(F.collect_set("location")).alias("spellings"),
                 F.sum("_n").cast("long").alias("n_rows"))
            .where(F.array_size("spellings") >= 2))


def repeated_loads(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULLs equal) and the extra repeated rows."""
    parts = []
    for name, df in tables.items():
        # One grouping over all columns gives both figures: the group count is
        # the distinct count and the summed group sizes are the total.
        groups = dealt(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
                    (F.col("total_rows") - F.col("distinct_rows")).alias("extra_rows")))
    return reduce(DataFrame.unionByName, parts)


def latest_load(df: DataFrame, source: str) -> DataFrame:
    """Rows of each destination's most recent load (greatest ``fetched_at``).

    The latest time per destination is a grouped max joined back with a
    left-semi join, so repeated rows of that load stay repeated.
    """
    latest = df.groupBy("location").agg(F.max("fetched_at").alias("fetched_at"))
    kept = df.join(latest, ["location", "fetched_at"], "left_semi")
    cols = kept.columns
    return kept.select(
        F.lit(source).alias("source"), "location", "months",
        (F.col("price").cast("double") if "price" in cols else F.lit(None).cast("double")).alias("price"),
        (F.col("temperature_2m").cast("double") if source == "monthly_weather"
         else F.lit(None).cast("double")).alias("temperature_2m"),
        "fetched_at")


def latest_load_per_destination(monthly_weather: DataFrame, monthly_flight: DataFrame,
                                monthly_hotel: DataFrame) -> DataFrame:
    """Each monthly table reduced to each destination's most recent load."""
    return (latest_load(monthly_weather, "monthly_weather")
            .unionByName(latest_load(monthly_flight, "monthly_flight"))
            .unionByName(latest_load(monthly_hotel, "monthly_hotel")))


DAY = ["location", "hour_date"]
HOUR = [*DAY, "hour_time"]


def latest_hourly_weather(weather: DataFrame) -> DataFrame:
    """One row per (location, hour_date, hour_time): the latest fetch's value."""
    return latest_of_hours(dealt(weather, HOUR))


def latest_of_hours(weather: DataFrame) -> DataFrame:
    """:func:`latest_hourly_weather` for few rows, such as those that have just landed.

    A ``max`` over a struct ordered (fetched_at, hour_temp, hour_precipitation)
    is a plain grouped aggregate; NULLs sort lowest inside the struct.
    """
    pick = F.max(F.struct("fetched_at", "hour_temp", "hour_precipitation", "latitude",
                          "longitude", "elevation")).alias("w")
    return (weather.groupBy(*HOUR).agg(pick)
            .select("location", "w.latitude", "w.longitude", "w.elevation", "hour_date",
                    "hour_time", "w.hour_temp", "w.hour_precipitation", "w.fetched_at"))


def hourly_weather_daily_summary(weather: DataFrame) -> DataFrame:
    """Per destination and day: the day's weather from the latest fetch of each hour.

    Overlapping fetches are first reduced to one value per hour
    (:func:`latest_of_hours`), then each day is summarized: hours
    observed, minimum, maximum and mean temperature (NULLs ignored) and total
    precipitation.  Both steps are grouped aggregates; all rows of a day are
    in one task, which therefore holds a sum per day and not one per hour.
    """
    latest = latest_of_hours(dealt(weather, DAY))
    temp, rain = exact(F.col("hour_temp")), exact(F.col("hour_precipitation"))
    return (latest.groupBy(*DAY)
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.min("hour_temp").alias("min_temp"),
                 F.max("hour_temp").alias("max_temp"),
                 F.try_divide(F.sum(temp), F.count(temp)).alias("mean_temp"),
                 F.sum(rain).alias("precipitation"))
            .select("location", "hour_date", "hours", "min_temp", "max_temp",
                    rounded(F.col("mean_temp")).alias("mean_temp"),
                    rounded(F.col("precipitation")).alias("precipitation")))


def fare_quantiles_approx(hist_flight: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each destination's fares.

    Each is an actual price whose rank is within 1/``accuracy`` of the target.  The sketches have
    bounded size and merge before the shuffle.
    """
    return hist_flight.where(F.col("price").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("n_fares"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q")).select(
        "location", "n_fares", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def distinct_properties_approx(hotel: DataFrame, rsd: float | None = None) -> DataFrame:
    """Rows and distinct property names (trimmed, lower-cased) per destination.

    By default the distinct count is exact: Spark plans it as a two-phase
    aggregate over distinct (location, name) pairs, which spreads a hot
    destination over many tasks, and it meets any error bound.  Pass ``rsd``
    to use the HyperLogLog++ sketch instead (bounded state per destination,
    relative standard deviation ``rsd``).
    """
    name = canonical_place("name")
    distinct = (F.countDistinct(name) if rsd is None
                else F.approx_count_distinct(name, rsd))
    return (hotel.groupBy("location")
            .agg(F.count(F.lit(1)).alias("n_rows"), distinct.cast("long").alias("n_properties")))


def fill_price_gaps_calendar(spine: DataFrame, monthly_flight: DataFrame) -> DataFrame:
    """Densify flight prices to twelve months first, then fill from calendar neighbours."""
    joined = spine.join(monthly_flight.select("location", "months", "price", "fetched_at"),
                        ["location", "months"], "left")
    staged = joined.select("location", "months", to_money("price").alias("price"), "fetched_at")
    filled = neighbour_values(staged, "price", month_order("calendar"))
    return filled.select(
        "location", "months", "price",
        F.coalesce("price", F.expr(midpoint("prev_value", "next_value")), "prev_value", "next_value")
        .alias("avg_flight_price"),
        F.col("price").isNull().alias("is_imputed"))
