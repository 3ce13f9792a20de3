"""Reports for travellers: when to book, what a trip costs now, which forecasts to trust."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.numeric import exact, rounded
from sojourn.functions.text import canonical_place
from sojourn.operators.dealing import dealt
from sojourn.operators.trend import price_signal
from sojourn.sources import payloads as P


def booking_lead_fares(route_fares: DataFrame) -> DataFrame:
    """Per origin and destination, fares by weeks left before departure.

    Every fare is compared with the mean of its own trip (route and travel dates), so dear and
    cheap trips count alike.  Trips whose mean fare is 0 are left out.
    """
    fetched = F.to_date("fetched_at")
    used = route_fares.where(
        "price IS NOT NULL AND origin IS NOT NULL AND outbound_date IS NOT NULL"
    ).where(fetched <= F.col("outbound_date")).select(
        F.struct("location", "origin", "outbound_date", "return_date").alias("trip"), "price",
        F.floor(F.date_diff("outbound_date", fetched) / 7).cast("int").alias("weeks_ahead"))
    means = used.groupBy("trip").agg(
        (F.sum(exact(F.col("price"))) / F.count("price")).cast("double").alias("mean"))
    return used.join(means.where("mean != 0"), "trip").groupBy(
        "trip.location", "trip.origin", "weeks_ahead").agg(
        F.countDistinct("trip").alias("n_trips"), F.count(F.lit(1)).alias("n_fares"),
        F.avg(F.col("price") / F.col("mean")).alias("mean_ratio"))


def backtest_booking_signal(hist_flight: DataFrame, horizon: int = 28) -> DataFrame:
    """How fares moved within ``horizon`` days after each booking signal.

    A day's signal uses only fares known by then.  Its lowest fare is compared with the mean of the
    daily lowest fares that followed.  Windows hold one row per destination and day.
    """
    price = exact(F.col("price"))
    days = hist_flight.where("price IS NOT NULL").groupBy(
        "location", F.to_date("fetched_at").alias("day")).agg(
        F.min(price).alias("low"), F.sum(price).alias("total"), F.count(price).alias("n"))
    by_day = Window.partitionBy("location").orderBy(F.unix_date("day"))
    known, ahead = by_day.rowsBetween(Window.unboundedPreceding, 0), by_day.rangeBetween(1, horizon)
    signals = days.select(
        "location", "low",
        price_signal(F.col("low"), F.sum("total").over(known), F.sum("n").over(known))
        .alias("price_signal"),
        F.try_divide(F.sum("low").over(ahead), F.count("low").over(ahead)).alias("later"))
    return signals.where("later IS NOT NULL").groupBy("location", "price_signal").agg(
        F.count(F.lit(1)).alias("n_dates"), F.count_if(F.col("later") > F.col("low")).alias("n_dearer"),
        F.count_if(F.col("later") < F.col("low")).alias("n_cheaper"),
        rounded(F.avg(F.col("later") - F.col("low"))).alias("mean_change"))


def _latest_quotes(parsed: DataFrame, items: str, price: str, name: str) -> DataFrame:
    """(trip, quote): the lowest price of the newest priced responses of each trip."""
    priced = F.filter(items, lambda i: _field(i, price).isNotNull())
    # The greatest struct is the newest quote and, among those, the lowest price.
    best = F.array_max(F.transform(priced, lambda i: F.struct(
        F.col("fetched_at"), (-_field(i, price)).alias("minus_price"), _field(i, name).alias("name"))))
    quotes = P.rows_where(parsed, F.col("reason").isNull(),
                          F.struct("location", "start_date", "end_date").alias("trip"), best.alias("quote"))
    return quotes.groupBy("trip").agg(F.max("quote").alias("quote")).where("quote IS NOT NULL")


def _field(item: Column, path: str) -> Column:
    for part in path.split("."):
        item = F.get(item, int(part)) if part.isdigit() else item[part]
    return item


def trip_quotes(responses: DataFrame) -> DataFrame:
    """Cheapest current flight plus cheapest current stay per destination and travel dates."""
    flights = _latest_quotes(P.parse_flight_offers(responses), "offers", "price",
                             "flights.0.flight_number").withColumnRenamed("quote", "f")
    stays = _latest_quotes(P.parse_hotel_offers(responses), "properties",
                           "total_rate.extracted_lowest", "name").withColumnRenamed("quote", "h")
    flight_price, hotel_price = -F.col("f.minus_price"), -F.col("h.minus_price")
    return flights.join(stays, "trip").select(
        "trip.*", flight_price.alias("flight_price"), hotel_price.alias("hotel_price"),
        (flight_price + hotel_price).alias("total_price"),
        F.col("f.fetched_at").alias("flight_fetched_at"),
        F.col("h.fetched_at").alias("hotel_fetched_at"),
        F.col("f.name").alias("flight_number"), F.col("h.name").alias("hotel_name"))


def weather_forecast_error(weather: DataFrame) -> DataFrame:
    """Mean absolute forecast error per destination and whole days of lead.

    Rows fetched before their hour are forecasts; the latest later fetch of that hour is the truth.
    The rows of a destination's day are sorted in one task, where each hour's forecasts meet their truth
    and repeated rows each other, so no row is sent twice.
    """
    hour = F.concat_ws(" ", F.col("hour_date").cast("string"), "hour_time").try_cast("timestamp_ntz")
    day = F.coalesce("hour_date", F.to_date(hour))  # a time without a date may still name its day
    keys, others = ["location", "day", "hour"], [c for c in weather.columns if c != "location"]
    # Sorted before the windows add their columns, which the sort would hold in memory too.
    rows = (dealt(weather.where("location IS NOT NULL").withColumn("day", day), keys[:2])
            .withColumn("hour", hour).sortWithinPartitions(*keys, *others))
    in_order = Window.partitionBy(*keys).orderBy(*others)
    same_hour = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def error(measure: str) -> Column:
        observed = (F.col("hour") <= F.col("fetched_at")) & F.col(measure).isNotNull()
        newest = F.max(F.when(observed, F.struct("fetched_at", measure))).over(same_hour)
        return F.abs(F.col(measure) - newest[measure])

    row = F.struct(*others)
    compared = rows.select(
        "location", "hour", "fetched_at", F.lag(row).over(in_order).eqNullSafe(row).alias("repeated"),
        error("hour_temp").alias("temp"), error("hour_precipitation").alias("rain")
    ).where("hour > fetched_at AND NOT repeated AND (temp IS NOT NULL OR rain IS NOT NULL)")
    lead_days = F.extract(F.lit("DAY"), F.col("hour") - F.col("fetched_at")).cast("int")
    return compared.groupBy("location", lead_days.alias("lead_days")).agg(
        F.count("temp").alias("temp_hours"), F.avg("temp").alias("temp_error"),
        F.count("rain").alias("rain_hours"), F.avg("rain").alias("rain_error"))


# Climate measures of the best-time mart by which destinations are alike.
CLIMATE = ["avg_temp", "avg_rain", "avg_sunshine"]


def cheaper_alternatives(best_time: DataFrame, k: int = 3, temp_gap: float = 2.0,
                         rain_gap: float = 1.0, sun_gap: float = 1.0) -> DataFrame:
    """Per destination and month, the ``k`` cheapest other destinations with a similar climate.

    Measures are compared as fractions of whole hundredths, without float error.  Destinations are
    laid out on a grid whose cells are as wide as the gaps, so each meets those of its own and the
    adjacent cells only.
    """
    hundredths = lambda c: (F.round(exact(F.col(c)), 2) * 100).cast("long")
    gaps = dict(zip(CLIMATE, [round(100 * g) for g in (temp_gap, rain_gap, sun_gap)]))
    price = (F.col("avg_flight_price") + F.col("avg_hotel_price")).cast("decimal(11,2)")
    places = best_time.groupBy(canonical_place("location").alias("place"), "months").agg(
        F.min(price).alias("total_price"),
        *[F.struct(F.sum(hundredths(c)).alias("total"), F.count(c).alias("n")).alias(c) for c in CLIMATE]
    ).where(" AND ".join(["total_price IS NOT NULL", *[f"{c}.n > 0" for c in CLIMATE]]))
    cell = {c: F.floor(F.col(f"{c}.total") / (F.col(f"{c}.n") * max(gap, 1))) for c, gap in gaps.items()}
    others = places.select("months", *[cell[c].alias(f"cell_{c}") for c in CLIMATE],
                           F.struct("total_price", "place", *CLIMATE).alias("other"))
    own = places
    for c in CLIMATE:
        own = own.withColumn(f"cell_{c}", F.explode(F.array(*[cell[c] + step for step in (-1, 0, 1)])))
    alike = F.col("other.total_price") < F.col("total_price")
    for c, gap in gaps.items():
        total, n, other_total, other_n = (F.col(x) for x in (f"{c}.total", f"{c}.n", f"other.{c}.total",
                                                             f"other.{c}.n"))
        alike &= F.abs(total * other_n - other_total * n) <= gap * n * other_n
    cheapest = Window.partitionBy("place", "months").orderBy("other.total_price", "other.place")
    return (own.join(others, ["months", *[f"cell_{c}" for c in CLIMATE]]).where(alike)
            .withColumn("position", F.row_number().over(cheapest)).where(F.col("position") <= k)
            .select("place", "months", "position", F.col("other.place").alias("alternative"),
                    "total_price", F.col("other.total_price").alias("alternative_price")))
